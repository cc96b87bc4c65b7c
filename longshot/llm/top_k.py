"""Exact top-k search by distributed histogram selection.

Queries and candidates meet in cells of bounded size, every pair in exactly
one. In each pass all pairs are scored, and cells report how many scores fall
into each bin of a query's current range; the sums show which bin holds the
k-th best score, and that bin is the next range. Once it is a single value,
a last pass lets through only what reaches it, ties by smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longshot.sources.tables import materialize, read_table

CANDIDATES, QUERIES = 8192, 2048  # per cell, on average
BINS = 1024
CELL = ["part", "query_part", "dims"]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components: (vec_id, embedding)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.filter("vec_id is not null and embedding is not null").filter(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def _integers(rows: pd.DataFrame) -> np.ndarray:
    values = np.stack(rows["embedding"].to_numpy()).astype(float)
    return np.clip(np.floor(256 * values), -2.0**53, 2.0**53)


def _blocks(candidates: pd.DataFrame, queries: pd.DataFrame):
    """(query rows, scores) for some queries at a time; a query's own row
    scores below everything else."""
    if not len(candidates) or not len(queries):
        return
    left, right = _integers(queries), _integers(candidates)
    # Doubles hold integers exactly up to 2^53.
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1] >= 2.0**53:
        left, right = left.astype(np.int64), right.astype(np.int64)
    ids = candidates["vec_id"].to_numpy()
    for at in range(0, len(queries), 256):
        part = queries.iloc[at:at + 256]
        scores = (left[at:at + 256] @ right.T).astype(np.int64)
        scores[part["query_id"].to_numpy()[:, None] == ids] = np.iinfo(np.int64).min
        yield part, scores


def count_bins(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """Scores per query and bin, from the best bin down to the one that holds
    the cell's own last wanted score: the overall one can't lie lower."""
    out = []
    for part, scores in _blocks(candidates, queries):
        for row, mine in zip(part.itertuples(), scores):
            width = -(-(row.high - row.low) // BINS)
            bins = (mine[(mine >= row.low) & (mine < row.high)] - row.low) // width
            found, counts = np.unique(bins, return_counts=True)
            found, counts = found[::-1], counts[::-1]
            upto = np.searchsorted(np.cumsum(counts), row.wanted) + 1
            out += zip([row.query_id] * upto, found[:upto].tolist(), counts[:upto].tolist())
    return pd.DataFrame(out, columns=["query_id", "bin", "n"])


def best_rows(candidates: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The cell's best k candidates of each query that reach its k-th score."""
    out = []
    for part, scores in _blocks(candidates, queries):
        for row, mine in zip(part.itertuples(), scores):
            at = np.flatnonzero(mine >= row.low)
            ids = candidates["vec_id"].to_numpy()[at]
            best = np.lexsort((ids, -mine[at]))[:k]
            out += zip([row.query_id] * len(best), ids[best].tolist(), mine[at][best].tolist())
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best candidates of every query: (query_id, rank, vec_id, score).

    Both tables have the columns vec_id and embedding. Components x count as
    floor(256 * x), held within 2^53; the score is the integer inner product,
    which has to fit a long. A query meets every vector of its length but
    those under its own id. Vectors that are null or have a null or non-finite
    component take no part. Repeated candidates count each; of queries that
    share an id, the smallest vector counts. Other columns are ignored.
    """
    vectors = usable(vectors)
    queries = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n_parts, n_query_parts = (1 + n // size for n, size in ((vectors.count(), CANDIDATES), (queries.count(), QUERIES)))
    spread = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dims = F.size("embedding").alias("dims")
    candidates = vectors.select("vec_id", "embedding", dims, spread(n_parts).alias("part"),
                                all_of(n_query_parts).alias("query_part")).groupBy(*CELL)

    # No score exceeds the sum of a query's components times the largest one.
    largest = vectors.agg(F.max(F.array_max(F.transform("embedding", F.abs)))).first()[0] or 0.0
    reach = F.aggregate("embedding", F.lit(1.0), lambda total, x: total + F.abs(x) * 256 + 1) * (256 * largest + 1)
    reach = F.least(reach, F.lit(2.0**52)).cast("long")
    ranges = materialize(queries.select(F.col("vec_id").alias("query_id"), (-reach).alias("low"),
                                        (reach + 1).alias("high"), F.lit(k).cast("long").alias("wanted")))

    def cells(state: DataFrame):
        placed = queries.select(F.col("vec_id").alias("query_id"), "embedding", dims,
                                spread(n_query_parts).alias("query_part"), all_of(n_parts).alias("part"))
        return candidates.cogroup(placed.join(state, "query_id").groupBy(*CELL))

    best_first = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    while not ranges.filter("low < high").isEmpty():
        counts = cells(ranges.filter("low < high")).applyInPandas(count_bins, "query_id long, bin long, n long")
        upto = (counts.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
                .withColumn("upto", F.sum("n").over(best_first)))
        hit = (upto.join(ranges, "query_id").filter("upto >= wanted").groupBy("query_id")
               .agg(F.min(F.struct("upto", "bin", "n")).alias("hit")))
        # A bin of width one is the k-th score itself: low equals high from
        # then on. Without a hit, fewer than k candidates lie in the range, and
        # all below it are wanted too, down to the mark of the query's own row.
        width = F.ceil((F.col("high") - F.col("low")) / F.lit(BINS)).cast("long")
        low = F.when(F.col("hit").isNull(), F.lit(1 - 2**63)).otherwise(F.col("low") + F.col("hit.bin") * width)
        high = F.when(F.col("hit").isNull() | (width <= 1), low).otherwise(F.least(low + width, F.col("high")))
        ranges = materialize(ranges.join(hit, "query_id", "left").select(
            "query_id", low.alias("low"), high.alias("high"),
            F.coalesce(F.col("wanted") - F.col("hit.upto") + F.col("hit.n"), F.col("wanted")).alias("wanted")))

    found = cells(ranges).applyInPandas(lambda c, q: best_rows(c, q, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_top_vectors(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The best matches of every ``every``-th vector among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return exact_top_k(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
