"""Near-duplicate vectors: spherical k-means cells, compared block by block.

Vectors are compared within their cell only. A vector close to the border of a
cell is a guest there as well, so that near copies on both sides of the border
meet. Cells are cut again as long as they would be large, each time by one set
of centres for all cells, so that the centres stay few whatever the input.

Equal vectors are one node. A task compares two blocks of a cell and returns
the number of links of each vector and a way to reach all that it is linked to,
not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.llm.common import join_spread, written
from longshot.llm.components import components
from longshot.sources.tables import read_table

CELL = 1000        # vectors that a cell should hold
CENTRES = 256      # centres per level
SAMPLE = 20_000    # vectors that the centres are fitted on
BLOCK = 2048       # vectors of a cell compared in one task, with as many others
# How far over a border guests come from, in standard deviations of a random
# step between linked vectors. In up to nine dimensions that covers every step.
REACH = 3.0
UNITS = "vec_id long, digest binary, grouping string, vector binary"


def unit_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors of length one, what they must share to be compared, and a digest
    of both; all null where a vector takes no part."""
    for rows in batches:
        out = []
        for vec_id, label, values in zip(rows["vec_id"], rows["label"], rows["embedding"]):
            largest = 0.0 if label is None or values is None or not len(values) else np.abs(values).max()
            if not 0 < largest < np.inf:
                out.append((vec_id, None, None, None))
                continue
            unit = np.asarray(values, float) / largest
            unit = (unit / np.sqrt(unit @ unit) + 0.0).tobytes()  # + 0.0 makes -0.0 positive
            grouping = f"{len(values)}:{label}"
            out.append((vec_id, xxhash.xxh3_128_digest(f"{grouping}\n".encode() + unit), grouping, unit))
        yield pd.DataFrame(out, columns=["vec_id", "digest", "grouping", "vector"]).astype({"vec_id": "Int64"})


def fit_levels(vectors: np.ndarray, largest: int, least: float) -> list[np.ndarray]:
    """Centres per level: of the vectors, then of what is left of them beside
    their centre, until the largest group is cut into cells."""
    levels, rng = [], np.random.default_rng(5)
    while largest > CELL and len(vectors) > 1:
        k = min(CENTRES, -(-largest // CELL), len(vectors))
        centres = vectors[rng.choice(len(vectors), k, replace=False)]
        for _ in range(12):
            home = nearest(vectors, centres)[0]
            sums = np.zeros_like(centres)
            np.add.at(sums, home, vectors)
            held = np.bincount(home, minlength=len(centres))
            centres = sums[held > 0] / held[held > 0, None]
            if not levels:
                centres = centres[np.linalg.norm(centres, axis=1) > 1e-9]
                centres /= np.linalg.norm(centres, axis=1, keepdims=True)
        # Centres closer than linked vectors would only cut groups of copies.
        apart = [i for i in range(len(centres)) if not i or np.linalg.norm(
            centres[:i] - centres[i], axis=1).min() > np.sqrt(2 - 2 * least)]
        centres = centres[apart]
        levels.append(centres)
        vectors = vectors - centres[nearest(vectors, centres)[0]]
        largest //= k
    return levels


def nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of every vector, and how near all of them are."""
    near = vectors @ centres.T - (centres**2).sum(axis=1) / 2
    return near.argmax(axis=1), near


def place(batches: Iterator[pd.DataFrame], levels: list[np.ndarray], reach: float) -> Iterator[pd.DataFrame]:
    """The cells of every vector. ``guest`` has bit i set where the vector is a
    guest at level i.

    Two vectors meet in the lower of their home cells, so only vectors from
    higher cells are guests; they don't meet another guest there.
    """
    for rows in batches:
        at, guest = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        cells = rows["grouping"].to_numpy(object)
        size = levels[0].shape[1] if levels else 0
        whole = np.array([len(v) == 8 * size for v in rows["vector"]], bool)
        kept = [(at[~whole], guest[~whole], cells[~whole])]
        at, guest, cells = at[whole], guest[whole], cells[whole]
        left = np.frombuffer(b"".join(rows["vector"][whole]), float).reshape(len(at), size) if len(at) else None
        for level, centres in enumerate(levels if len(at) else []):
            home, near = nearest(left, centres)
            between = np.linalg.norm(centres[:, None] - centres, axis=2)
            step = near[np.arange(len(at)), home, None] - near
            comes = (step <= reach * between[home]) & (np.arange(len(centres)) <= home[:, None])
            row, cell = np.nonzero(comes)
            guest = guest[row] | np.where(cell == home[row], 0, 1 << level)
            at, left = at[row], left[row] - centres[cell]
            cells = np.array([f"{a}/{b}" for a, b in zip(cells[row], cell)], object)
        kept.append((at, guest, cells))
        at, guest, cells = (np.concatenate(c) for c in zip(*kept))
        yield pd.DataFrame({"cell": cells, "id": rows["id"].to_numpy()[at], "copies": rows["copies"].to_numpy()[at],
                            "guest": guest, "vector": rows["vector"].to_numpy()[at]})


def compare_blocks(rows: pd.DataFrame, least: float, within: bool) -> pd.DataFrame:
    """(id, other, links) of the vectors linked within one block, or between
    two: each with the smallest one that links lead to, and the number of
    vectors it is linked to."""
    rows = rows.sort_values("id", ignore_index=True)
    vectors = np.frombuffer(b"".join(rows["vector"]), float).reshape(len(rows), -1)
    ids, block, guest = (rows[c].to_numpy() for c in ("id", "block", "guest"))
    linked = np.zeros((len(rows), len(rows)), bool)
    for at in range(0, len(rows), 512):
        part = slice(at, at + 512)
        linked[part] = (vectors[part] @ vectors.T >= least) & ((guest[part, None] & guest) == 0)
        if not within:
            linked[part] &= block[part, None] != block
    np.fill_diagonal(linked, False)
    linked |= linked.T  # a product may round differently either way
    links = linked @ rows["copies"].to_numpy(float)
    root = np.arange(len(rows))
    waiting = links > 0
    for i in np.flatnonzero(waiting):
        if not waiting[i]:
            continue
        waiting[i], reached = False, [i]
        while reached:
            new = np.flatnonzero(linked[reached.pop()] & waiting)
            waiting[new], root[new] = False, i
            reached.extend(new.tolist())
    some = links > 0
    return pd.DataFrame({"id": ids[some], "other": ids[root[some]], "links": links[some].astype(np.int64)})


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Groups of near copies among vectors with the same label.

    Links join vectors whose cosine, in double precision, is at least
    ``least``. Links are never wrong, but one between vectors far from their
    centres' borders can be missed. Returns (vec_id, n_links, component_id,
    kept): the number of other vectors linked directly, the smallest vec_id
    that links lead to, and whether that is the vector itself.

    Vectors that are null, zero or hold null or non-finite components link
    with nothing, nor do vectors without a label or of different lengths. Every
    row is a vector; rows that share a vec_id are one in the links of others
    only if they are equal. A row without a vec_id links to nothing and is
    kept. Other columns are ignored.
    """
    vec_id = F.col("vec_id").cast("long")
    units = written(vectors.select(
        vec_id.alias("vec_id"), F.when(vec_id.isNotNull(), F.col("label").cast("string")).alias("label"),
        F.when(F.forall("embedding", lambda x: x.isNotNull()), F.col("embedding").cast("array<double>")).alias("embedding"))
        .mapInPandas(unit_vectors, UNITS), "units")

    nodes = written(units.filter("digest is not null").groupBy("digest").agg(
        F.min(F.struct("vec_id", "grouping", "vector")).alias("first"), F.count("*").alias("copies")).select(
        "digest", F.col("first.vec_id").alias("id"), "copies", "first.grouping", "first.vector"), "nodes")
    largest, total = nodes.groupBy("grouping").count().agg(
        F.coalesce(F.max("count"), F.lit(0)), F.coalesce(F.sum("count"), F.lit(0))).first()
    some = F.pmod(F.xxhash64("id"), F.lit(-(-total // SAMPLE) or 1)) == 0
    sample = [np.frombuffer(r.vector) for r in nodes.filter(some).select("vector").limit(2 * SAMPLE).collect()]
    usual = max({len(v): None for v in sample}, key=[len(v) for v in sample].count, default=0)
    levels = fit_levels(np.array([v for v in sample if len(v) == usual]), largest, least) if sample else []
    reach = min(1.0, REACH / max(usual, 1)**0.5) * (2 - 2 * least)**0.5
    placed = written(nodes.drop("digest").mapInPandas(
        lambda b: place(b, levels, reach), "cell string, id long, copies long, guest long, vector binary"), "cells")

    sizes = placed.groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    pairs = (join_spread(placed, sizes, "cell").withColumn("block", block)
             .withColumn("partner", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .groupBy("cell", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")))
    links = written(pairs.applyInPandas(lambda key, rows: compare_blocks(rows, least, key[1] == key[2]),
                                        "id long, other long, links long"), "links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(links.select("id", "other")).withColumnRenamed("node", "id")

    found = (nodes.select("digest", "id", F.col("copies").alias("n")).join(counts, "id", "left").join(groups, "id", "left")
             .select("digest", "n", F.coalesce("component", "id").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links")))
    rows = units.select("vec_id", "digest")
    alone = rows.filter("digest is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = join_spread(rows.filter("digest is not null"), found, "digest").select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def run_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all vectors."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
