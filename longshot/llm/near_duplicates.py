"""Near-duplicate documents: SuperMinHash, banding, verification, union-find.

A document is the set of its word shingles. Documents with equal sets are one
node from the start. SuperMinHash signatures, cut into bands, propose
candidates; candidates that share bands, directly or through others, form a
cluster. Full shingle sets are then sent once to their cluster, where every
link is confirmed exactly and joined by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.llm.common import written
from longshot.llm.components import components
from longshot.sources.tables import read_table

# 30 bands of 5 slots: two documents of similarity 0.8 share no band once in
# 140,000 pairs; at 0.3 they share one in 14. The number of slots is prime, so
# that a start and a step visit all of them.
BANDS, ROWS, SLOTS = 30, 5, 151
# Documents compared in one task; larger clusters are compared block by block.
BLOCK = 2048
SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, bands array<long>"

MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z count as a-z; words are separated by ASCII white space. A text of
    fewer words is one shingle, a text without words has none.
    """
    found = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if not len(found):
        return hashes
    width = min(words, len(found))
    n = len(found) - width + 1
    joined = np.full(n, np.uint64(width))
    for i in range(width):
        joined = mix(joined * STEP + hashes[i:i + n])
    return np.unique(joined)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures (sets x slots) of non-empty sets.

    Each element visits the slots in an order of its own. Its value at the
    j-th slot it visits is j plus a random fraction, so a set is finished as
    soon as none of its slots is empty: later visits only bring larger values.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full((len(sets), SLOTS), empty)
    flat = out.reshape(-1)
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    start = (mix(elements ^ STEP) % np.uint64(SLOTS)).astype(np.int64)
    step = (mix(elements ^ MIX_1) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for j in range(SLOTS):
        fraction = mix(elements + np.uint64((j + 1) * int(STEP) % 2**64)) >> np.uint64(32)
        np.minimum.at(flat, owner * SLOTS + (start + j * step) % SLOTS, fraction | np.uint64(j << 32))
        open_sets = (out == empty).any(axis=1)
        going = open_sets[owner]
        if not going.any():
            break
        if not going.all():
            elements, owner, start, step = elements[going], owner[going], start[going], step[going]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and signature."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signature), BANDS))
    for r in range(ROWS):
        keys = mix(keys * STEP + signature[:, r * BANDS:(r + 1) * BANDS])
    return keys.view(np.int64)


def sketch_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t, words) for t in batch.column("text").to_pylist()]
        bands: list = [None] * len(sets)
        full = [i for i, s in enumerate(sets) if len(s)]
        for at in range(0, len(full), 256):
            part = full[at:at + 256]
            for i, keys in zip(part, band_keys(signatures([sets[i] for i in part]))):
                bands[i] = keys
        prints = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "fingerprint", "bands"])


def set_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t, words).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("cluster"), batch.column("doc_id"),
                                          batch.column("blocks"), pa.array(sets, pa.binary())],
                                         names=["cluster", "doc_id", "blocks", "shingles"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the sizes of all pairwise intersections."""
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(codes) > 1
    owner, codes = owner[common[codes]], (np.cumsum(common) - 1)[codes[common[codes]]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, 8_000_000 // len(sets))  # columns at a time: 32 MB
    for low in range(0, int(common.sum()), width):
        part = slice(*np.searchsorted(codes, [low, low + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], codes[part] - low] = 1
        shared += held @ held.T
    return shared


def link_cluster(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Each document with the smallest one it is linked to, within these rows."""
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    ids = rows["doc_id"].to_numpy()
    sizes = np.array([len(s) for s in sets], np.float64)
    shared = shared_counts(sets)
    root = np.full(len(ids), -1)
    for i in range(len(ids)):
        if root[i] >= 0:
            continue
        root[i], reached = i, [i]
        while reached:
            at = reached.pop()
            both = shared[at].astype(np.float64)
            linked = np.flatnonzero((100 * both >= percent * (sizes[at] + sizes - both)) & (root < 0))
            root[linked] = i
            reached.extend(linked.tolist())
    moved = root != np.arange(len(ids))
    return pd.DataFrame({"node": ids[moved], "other": ids[root[moved]]})


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies of every document.

    Documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` / 100. Returns (doc_id,
    n_shingles, component_id, kept): component_id is the smallest doc_id that
    links lead to, and ``kept`` marks that document.

    A null or empty text has no shingles and no links. Rows that share a
    doc_id count as one document; a row without one links to nothing, has no
    component and is kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = written(texts.mapInArrow(lambda b: sketch_batches(b, words), SKETCH_SCHEMA), "sketches")

    # Equal sets are one node, named after the smallest document.
    nodes = written(sketches.filter("fingerprint is not null and doc_id is not null")
                    .groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    keys = (sketches.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
            .select("doc_id", F.explode("bands").alias("key")))
    first = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    clusters = components(keys.join(first, "key").filter("doc_id > first").select("doc_id", "first"))

    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # Once its size is known, Spark sends a small table to the texts.
    members = written(clusters.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks"), "members")
    sets = (texts.join(members, "doc_id").select("cluster", "doc_id", "blocks", "text")
            .mapInArrow(lambda b: set_batches(b, words), "cluster long, doc_id long, blocks int, shingles binary"))
    # Every pair of a large cluster's blocks is a task of its own.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = (sets.withColumn("block", block)
             .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("cluster", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")))
    links = cells.applyInPandas(lambda rows: link_cluster(rows, percent), "node long, other long")
    groups = components(links)

    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
        F.coalesce("component", "first_copy", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "fingerprint")
            .join(nodes.select("fingerprint", F.col("node").alias("first_copy")), "fingerprint", "left")
            .join(groups.withColumnRenamed("node", "first_copy"), "first_copy", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def run_near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies by four-word shingles among all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4)
