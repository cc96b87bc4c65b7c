"""Corpus operators against plain versions of what they compute, on small
tables with odd rows. All texts and identifiers are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from longshot.llm import (chat, identifiers, near_duplicates, packing, quality, sharding,
                          token_counts, top_k)
from longshot.llm.common import tokenizer_file
from longshot.llm.components import components

WORDS = "the of and river stone light over under green walks sings quickly house été straße".split()
DOCS = "doc_id long, text string, source string, cluster int, node string"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def make_docs(spark):
    """Nulls, empty and long texts, copies, repeated rows, and columns whose
    names the operators use themselves."""
    base = prose(1, 80)
    texts = [base, base, base + " end", None, "", " ", "one", "漢字 ​x", prose(2, 9000), "a" * 30_000,
             "mail me@example.org or 10.0.0.1", *(prose(s, 30) for s in range(10, 30))]
    rows = [(i, t, None if i == 3 else f"s{i % 3}", 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, base, "s0", None, None)], DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs(spark).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_token_counts(docs, empty):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    want = [(r.doc_id, len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in docs.collect()]
    assert [tuple(r) for r in token_counts.token_counts(docs, path).collect()] == want
    assert token_counts.token_counts(empty, path).collect() == []


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    known = docs.filter("doc_id > 0")
    ids = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
           for r in known.collect()}
    pieces = packing.pack(known, path, window=256, weights={"s0": 3, "s1": 1}).toPandas()
    for doc_id, found in pieces.sort_values("start").groupby("doc_id"):
        assert found.start.tolist() == [0, *found.length.cumsum()[:-1]]
        assert found.length.sum() == len(ids[doc_id]) == found.doc_tokens.iloc[0]
        for p in found.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[doc_id][p.start:p.start + p.length].tobytes())
    filled = pieces.groupby("sequence_id").length.sum()
    assert set(pieces.doc_id) == set(ids) and (filled[:-1] == 256).all()
    for _, found in pieces.sort_values("offset").groupby("sequence_id"):
        assert found.offset.tolist() == [0, *found.length.cumsum()[:-1]]
    assert packing.pack(empty, path).collect() == []


@pytest.mark.parametrize("weight", [0, -1, float("nan")])
def test_packing_refuses_useless_weights(empty, weight):
    with pytest.raises(ValueError, match="above zero"):
        packing.pack(empty, tokenizer_file("word_bpe_49k.json"), weights={"s0": 1, "s1": weight})


def test_queues_hold_their_shares():
    queues = packing.Queues.of([10_000, 5000, 5000], [2, 1, 1], window=400, least_packet=64)
    owner = np.full(20_000, -1)
    for q, total in enumerate([10_000, 5000, 5000]):
        for start, length, place in zip(*queues.cut(q, 0, total, 400)):
            assert (owner[place:place + length] == -1).all()
            owner[place:place + length] = q
    assert all(abs(np.bincount(w, minlength=3) - [200, 100, 100]).max() <= 1 for w in owner.reshape(-1, 400))


def test_small_sources_hold_their_shares(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 3)
    rows = [(100 * s + i, prose(100 * s + i, 300), f"s{s}") for s in range(8) for i in range(14 if s < 2 else 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    path = tokenizer_file("word_bpe_49k.json")
    for weights in (None, {"s7": 3, "s0": 1}):
        pieces = packing.pack(docs, path, window=2048, weights=weights).toPandas()
        for _, found in pieces.sort_values("start").groupby("doc_id"):
            assert found.start.tolist() == [0, *found.length.cumsum()[:-1]]
            assert found.length.sum() == found.doc_tokens.iloc[0]
        for _, found in pieces.sort_values("offset").groupby("sequence_id"):
            assert found.offset.tolist() == [0, *found.length.cumsum()[:-1]]
        assert (pieces.groupby("sequence_id").length.sum()[:-1] == 2048).all()
        tokens = pieces.groupby("source").length.sum()
        share = tokens / tokens.sum() if weights is None else (tokens * 0 + 0.1).where(tokens.index != "s7", 0.3)
        for k in range(4):
            held = pieces[pieces.sequence_id == k].groupby("source").length.sum() / 2048
            assert set(held.index) == set(share.index) and (held - share).abs().max() < 0.06


def test_near_duplicates(spark, docs, empty):
    texts = {i: prose(100 + i // 6, 60).split() for i in range(60)}
    for i, words in texts.items():
        for edit in range(i % 6):
            words[edit * 11] = f"new{edit % 3}"
    texts = {i: " ".join(w) for i, w in texts.items()}
    sets = {i: {tuple(t.split()[k:k + 4]) for k in range(57)} for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:  # spread the smallest id until nothing changes
        for i in texts:
            root[i] = min(root[j] for j in texts if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4)
    assert {r.doc_id: r.component_id for r in got.collect()} == root

    odd = [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()]
    by_id = {r[0]: r for r in odd}
    assert len(odd) == docs.count() and by_id[1][2:] == (0, False) and by_id[2][2] == 0
    assert by_id[3] == (3, 0, 3, True) and by_id[5] == (5, 0, 5, True) and by_id[None][2:] == (None, True)
    assert near_duplicates.near_duplicates(empty).collect() == []


def test_repeated_and_missing_ids_leave_one_copy(spark):
    rows = [(None, prose(1, 80)), (4, prose(1, 80)), (1, prose(1, 80)), (1, prose(1, 80)), (2, prose(2, 80)), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[2], rows[4], rows[5]], key=str)


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = prose(5, 200).split()
    rows = [(i, " ".join([*base[:i], f"n{i}", *base[i:]])) for i in range(30)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(21)}, 40: 40, 50: 40}


def test_chat_round_trip(spark):
    said = [("user", "a <next> & </turn>\n&lt;"), ("user", ""), ("assistant", "x\\"), ("<r>", None), (None, "y")]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)] + [(2, None, "assistant", "only")],
                                  "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.format_conversations(turns).withColumn(
        "turns", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in rows[1].turns] == [(r or "", t or "") for r, t in said]
    assert "".join(s.text for s in rows[1].segments) == rows[1].formatted
    assert [s.text for s in rows[1].segments if s.loss] == ["x\\"]
    digest = chat.conversation_digests(turns).filter("conv_id = 2").first()
    assert digest.loss_sha256 == hashlib.sha256(b"only").hexdigest() and digest.n_turns == 1
    assert chat.conversation_digests(turns.limit(0)).collect() == []


def test_words_of_one_stem_share_its_tokens():
    cache = packing._word_ids(tokenizer_file("word_bpe_49k.json"))
    cache.prepare(["Greenstone,", "GREENSTONE"])
    assert cache["GREENSTONE"] is cache["greenstone"]
    assert cache["Greenstone,"][:len(cache["greenstone"])] == cache["greenstone"]


def _vectors(spark, n=400, dims=8):
    rng = np.random.default_rng(3)
    values = rng.standard_normal((n, dims))
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    values[50:90] = values[50]  # many equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(1000, None, "x"), (1020, [float("nan")] * dims, "x"), (1040, [None] * dims, "x"), (None, [0.1] * dims, "x")]
    return values, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, part string")


def test_exact_top_k(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES", 90)
    monkeypatch.setattr(top_k, "QUERIES", 7)
    values, vectors = _vectors(spark)
    whole, want = np.floor(256 * values), []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        order = [j for j in np.lexsort((np.arange(400), -scores)) if j != q][:5]
        want += [(q, i + 1, j, int(scores[j])) for i, j in enumerate(order)]
    got = top_k.exact_top_k(vectors, vectors.filter("vec_id % 20 = 0"), 5)
    assert sorted(map(tuple, got.collect())) == want
    few = vectors.filter("vec_id < 3")
    assert top_k.exact_top_k(few, few, 5).count() == 6
    assert top_k.exact_top_k(few.limit(0), few, 5).collect() == []


def test_exact_top_k_returns_very_low_scores(spark):
    a = 2.0**19
    few = spark.createDataFrame([(0, [a, a]), (1, [-a, -a]), (2, [-a, 0.0])], "vec_id long, embedding array<double>")
    got = top_k.exact_top_k(few, few, 5).filter("query_id = 0")
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 2, -2**54), (0, 2, 1, -2**55)]


def test_identifiers(spark, docs, empty):
    key = "0123456789abcdef" * 2
    rows = [(i, f"{prose(i, 8)} token = \"{key[i:]}{i}{key[:i]}\" {prose(i + 50, 5)}") for i in range(12)]
    rows += [(20, 'my token = "short-9917"'), (21, "Ring +1 (234) 567-8901 or a@b.cx_y@d.e; 4111 1111 1111 1111, 1.2.3.400")]
    got = {r.doc_id: r for r in identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    named = lambda r, spans: [(identifiers.KINDS[s.kind], rows[r][1][s.start:s.end]) for s in spans]
    assert named(12, got[20].spans) == [("found", "short-9917")]
    assert named(13, got[21].base) == [("email", "a@b.cx"), ("email", "_y@d.e"), ("card", "4111 1111 1111 1111"),
                                       ("phone", "+1 (234) 567-8901")]
    clean = {r.doc_id: r.text for r in identifiers.redact(docs).collect()}
    assert clean[10] == "mail [email] or [ip]" and clean[3] is None and clean[0] == prose(1, 80)
    assert identifiers.redact(docs).columns == docs.columns and identifiers.redact(empty).collect() == []


def test_keys_are_found_wherever_they_stand(spark):
    key = "0123456789abcdef" * 2  # made up
    rows = [(0, key), (1, f"Commit {key.upper()} broke it"), (2, f'rare "{key}"'), (3, f"{key}@example.org"),
            (4, f"It was id={key}.")]
    got = identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [(identifiers.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in got} == {
        0: [("found", 0, 32)], 1: [("found", 7, 39)], 2: [("found", 6, 38)], 3: [("email", 0, 44)],
        4: [("found", 10, 42)]}


def test_telling_contexts_hold_values_of_any_form(spark):
    # All values are made up.
    values = ["x7", "hunter", "correct horse", "GB82 WEST 1234 5698 7654 32"]
    texts = [f'{prose(i, 8)} token = "{"0123456789abcdef" * 2}{i}" over' for i in range(12)]
    texts += [f'the token = "{v}" over' for v in values] + ["My Token = GB82 WEST 1234 5698 7654 32 and more"]
    texts += [f"please call me +1 (234) 567-{8000 + i}" for i in range(12)]
    texts += [f"please call me {w}" for w in [*WORDS, "back", "soon", "later"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in identifiers.redact(docs).collect()}
    assert [clean[i] for i in range(12, 17)] == ['the token = "[found]" over'] * 4 + ["My Token = [found] and more"]
    assert all(clean[i] == f"{prose(i, 8)} token = \"[found]\" over" for i in range(12))
    assert all(clean[i] == texts[i] for i in range(29, len(texts)))


def test_common_phrases_stay(spark):
    """Addresses after a phrase that plain words follow more often."""
    texts = [f"{prose(i, 9)} and or a{i}x@mail{i}.example {prose(i, 5)}" for i in range(12)]
    texts += [f"{prose(i, 9)} and or {w}" for i in range(3) for w in [*WORDS, "2024-2025", "season-2026"]]
    clean = identifiers.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all((r.text == texts[r.doc_id]) == (r.doc_id >= 12) for r in clean)


def test_columns_with_names_of_our_own_come_back(spark):
    rows = spark.createDataFrame([("a@b.example", 5, "x", "y", 7)], "text string, _row int, base string, spans string, row int")
    assert [tuple(r) for r in identifiers.redact(rows).collect()] == [("[email]", 5, "x", "y", 7)]
    assert identifiers.find_identifiers(rows).columns == ["_row", "row", "base", "spans"]
    assert identifiers.redact(rows.select("text")).first().text == "[email]"


# The fixed patterns as they read without possessive repeats and look-behinds.
PLAIN_PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                  "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                  "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_base_spans_equal_plain_patterns(spark):
    stored = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    texts = [r.text for r in stored.select("text").distinct().collect()]
    found = identifiers.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in found.collect():
        text = texts[r.doc_id] or ""
        want = [(identifiers.KINDS.index(kind), *m.span()) for kind, pattern in PLAIN_PATTERNS.items()
                for m in re.finditer(pattern, text) if _valid(kind, m[0])]
        assert [tuple(s) for s in r.base] == want


def test_quality(spark, docs, empty):
    rows = [(i, prose(i, 40) if i % 2 else "### ".join(prose(i, 40).upper().split())) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.fit_quality(texts, labels)
    held_out = texts.filter("doc_id >= 200").select("doc_id", quality.quality_score(model)("text").alias("s")).collect()
    assert all((r.s > 0.5) == bool(r.doc_id % 2) for r in held_out)
    assert all(0 <= r.s <= 1 for r in docs.select(quality.quality_score(model)("text").alias("s")).collect())
    unfitted = quality.fit_quality(empty, labels.limit(0))
    assert docs.select(quality.quality_score(unfitted)("text").alias("s")).first().s == 0.5


def test_sharding(spark, docs, empty):
    got = sharding.shard_documents(docs, shards=4).toPandas()
    sizes = got.groupby("shard").size()
    assert len(got) == docs.count() and sizes.max() - sizes.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    copies = spark.createDataFrame([(i, f"text {i // 5}" if i < 50 else f"own {i}") for i in range(200)],
                                   "doc_id long, text string")
    placed = sharding.shard_documents(copies).toPandas()
    linked = placed[placed.doc_id < 50]
    assert linked.groupby("text_crc32").shard.nunique().max() == 1
    hot = sharding.shard_documents(copies.withColumn("text", F.lit("same"))).toPandas()
    assert hot.groupby("shard").size().tolist() == [25] * 8
    assert sharding.shard_documents(empty).collect() == []


def test_plain_words_are_encoded_as_in_their_text():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    text = "It's The END, of\x1cx  STRASSE. <|endoftext|>a é don't!? 　 9a,b.\n"
    cache = packing._word_ids(path)
    words = re.sub("[\n\t\r]", " ", text).split(" ")
    cache.prepare(words)
    ids = np.frombuffer(b"".join(cache[w] for w in words), "<u4").tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_texts_are_encoded_alike_whatever_is_known(monkeypatch):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    texts = ["The END. the end", "", "Don't\tstop,\nSTRASSE.. \u0130 H\u0331!", "<|endoftext|> <|ENDOFTEXT|>, 9a,b. ", "the é É;"]
    expected = [[*e.ids, 2] for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]

    def encoded(known):
        return [np.frombuffer(ids, "<u4").tolist() for ids in packing.encode_texts(pa.array(texts), known).to_pylist()]

    known = packing.KnownParts(path, 2)
    assert encoded(known) == expected
    # Known words are not encoded again.
    monkeypatch.setattr(known.words, "compute", None)
    known.words.clear()
    assert encoded(known) == expected
    monkeypatch.undo()
    monkeypatch.setattr(packing, "KEPT_PARTS", 3)
    assert encoded(known) == encoded(known) == expected


def test_pipeline_on_odd_and_empty_tables(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    stored = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, folder)
    assert 0 < pieces.select("doc_id").distinct().count() <= stored.count()
    good = corpus_pipeline.keep_good_texts(spark, stored, folder)
    assert good.columns == stored.columns and 0 < good.count() < stored.count()
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / name))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
