"""Filter audits, near-duplicate vectors and fill-in-the-middle against plain
versions, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import numpy as np
import pytest

from longshot.llm import fill_middle, filter_audit, near_vectors

WORDS = "the of and river stone light over under green walks sings quickly house été straße".split()
DOCS = "doc_id long, text string, lang string, part string, digest string, row int, at string"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) if n else ""


def odd_texts() -> list[tuple]:
    """Texts that fail different filters, copies, nulls, and clashing columns."""
    unique = " ".join(f"w{i}x" for i in range(250))
    texts = [unique, unique, f"{unique} $", unique.upper(), None, "", "", " \t", "ONE", "a <P> mark", "漢字 & x\x0b\x0cy\x1cz",
             prose(1, 300), prose(2, 900), f"{unique} next", "x" * 20_000, "a1" * 9000, *(prose(s, s) for s in range(5, 40))]
    return [(i, t, [None, "", "en", "de"][i % 4], "x", None, 1, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    found = odd_texts()
    return [*found, found[0], (None, found[0][1], "en", "x", None, 1, "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).cache()


def plain_audit(rows: list[tuple], quality: dict, toxic: dict) -> set[tuple]:
    """Every order of the filters, applied document by document."""
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failed, parts = [], {}
    for at, (doc_id, text, lang, *_) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed.append({name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search("[#$%&*|]", text),
            "E": doc_id is not None and first[text] < doc_id}.items() if fails})
        parts.setdefault(lang or "", []).append(at)
    report = set()
    for part, members in parts.items():
        totals, steps = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                kept = [i for i in left if name not in failed[i]]
                totals[name] += len(gone)
                steps.append((part, "".join(order), step, len(kept), len(gone),
                              sum(name in failed[i] for i in members) - len(gone), sum(failed[i] == {name} for i in members),
                              sum(quality.get(rows[i][0]) == 1 for i in gone), sum(toxic.get(rows[i][0]) == 1 for i in gone)))
                left = kept
        report |= {(*s, totals[s[1][s[2] - 1]]) for s in steps}
    return report


def test_audit_equals_every_order_applied(spark, rows, docs):
    quality, toxic = {i: i % 2 for i in range(0, 40, 3)}, {i: i % 5 == 0 for i in range(0, 40, 3)}
    labels = spark.createDataFrame([(i, q, int(toxic[i])) for i, q in quality.items()] + [(0, 0, 0), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.failed_filters(docs, labels))
    assert got.count() == 3 * 600
    assert set(map(tuple, got.collect())) == plain_audit(rows, quality, toxic)
    assert filter_audit.audit_filters(filter_audit.failed_filters(docs.limit(0), labels)).collect() == []


def test_shapley_values_are_means_over_all_orders():
    worth = [0, 5, 3, 9, 4, 8, 8, 11]
    means = [sum(worth[sum(1 << j for j in o[:o.index(i) + 1])] - worth[sum(1 << j for j in o[:o.index(i)])]
                 for o in permutations(range(3))) for i in range(3)]
    assert [6 * v for v in filter_audit.shapley_values(worth, 3)] == means
    assert filter_audit.shapley_values([0, 7], 1) == [7]


def plain_rearranged(doc_id, text: str) -> tuple:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    h = [int(hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    lengths = len(prefix), len(middle)
    if h[3] % 100 < 20:
        return len(units), "spm", *lengths, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", *lengths, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("units", [7, 8192])
def test_infill_equals_the_plain_version_and_comes_back(monkeypatch, rows, docs, units):
    monkeypatch.setattr(fill_middle, "PIECE_UNITS", units)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [(r[0], *plain_rearranged(r[0], r[1] or ""), r[1] or "") for r in rows]
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    order = lambda r: tuple(map(str, r))
    got = fill_middle.restored_digests(fill_middle.output_pieces(docs)).collect()
    assert sorted(map(tuple, got), key=order) == sorted([(*w[:5], sha(w[5]), sha(w[6])) for w in want], key=order)
    texts = fill_middle.rearranged_texts(docs).collect()
    assert sorted(map(tuple, texts), key=order) == sorted([w[:6] for w in want], key=order)


def test_infill_of_no_texts(docs):
    assert fill_middle.restored_digests(fill_middle.output_pieces(docs.limit(0))).collect() == []


def plain_groups(ids, labels, values, least) -> dict:
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = (units @ units.T >= least) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    root = np.array(ids)
    for _ in ids:
        root = np.minimum(root, np.where(linked, root, root.max()).min(axis=1))
    return {i: (int(n), int(r), i == r) for i, n, r in zip(ids, linked.sum(axis=1), root)}


@pytest.fixture(scope="module")
def vectors(spark):
    """Groups of near copies of every closeness, equal vectors, and odd rows."""
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 24))
    values = centres[rng.integers(0, 60, 900)] + rng.uniform(0.05, 0.35, (900, 1)) * rng.standard_normal((900, 24))
    values[100:160] = values[100]
    values[200] = 3 * values[201]
    labels = rng.integers(0, 2, 900).tolist()
    rows = [(i, v.tolist(), label, "x", 1) for i, (v, label) in enumerate(zip(values, labels))]
    near = values[0].tolist()
    odd = [(1000, None, 0), (1001, near, None), (1002, [0.0] * 24, 0), (1003, [None, *near[1:]], 0),
           (1004, [float("nan"), *near[1:]], 0), (1005, [float("inf"), *near[1:]], 0), (1006, [], 0), (1007, near[:3], 0),
           (None, near, 0)]
    schema = "vec_id long, embedding array<double>, label int, cell string, copies int"
    return values, labels, spark.createDataFrame(rows + [(*o, "x", 1) for o in odd], schema).cache()


@pytest.mark.parametrize("cell, block", [(1000, 2048), (1000, 50), (40, 2048), (6, 16)])
def test_near_vectors_equal_all_pairs(monkeypatch, vectors, cell, block):
    monkeypatch.setattr(near_vectors, "CELL", cell)
    monkeypatch.setattr(near_vectors, "CENTRES", 8)
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    monkeypatch.setattr(near_vectors, "REACH", 5.0)  # beyond every step in 24 dimensions
    values, labels, table = vectors
    want = plain_groups(list(range(900)), labels, values, 0.93)
    assert sum(w[0] > 0 for w in want.values()) > 300
    want |= {i: (0, i, True) for i in range(1000, 1008)} | {None: (0, None, True)}
    got = near_vectors.near_vectors(table)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == want


def test_cells_miss_few_links(monkeypatch, vectors):
    monkeypatch.setattr(near_vectors, "CELL", 20)
    values, labels, table = vectors
    want = plain_groups(list(range(900)), labels, values, 0.93)
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(table).collect()}
    assert all(got[i] <= want[i][0] for i in want)
    assert sum(got[i] for i in want) >= 0.97 * sum(w[0] for w in want.values())


def test_near_vectors_of_none(vectors):
    assert near_vectors.near_vectors(vectors[2].limit(0)).collect() == []
