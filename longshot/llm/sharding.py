"""Balanced sharding of linked documents by label propagation.

Documents with equal texts are linked. Every document starts in a shard drawn
from its id; then groups pull their members together: in each round, members
move to the shard that holds most of their group, until linked documents fill
that shard's quota. Last, full shards hand documents to short ones, those without links
first, until row counts differ by one at most.

All rounds work on counts per group and shard, never on the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longshot.llm.common import written
from longshot.sources.tables import materialize, read_table

# Rows numbered in one task.
ROWS_PER_BUCKET = 20_000


def numbered(rows: DataFrame, by: str, name: str, first: Column | None = None, total: int = 0) -> DataFrame:
    """Number the rows of every ``by`` value from 0 without gaps.

    Rows with a smaller ``first`` come first; the order is drawn from the ids
    otherwise. Rows are dealt into buckets, numbered there, and moved on by
    the rows of the buckets before, so no value's rows meet in one task.
    """
    buckets = 1 + total // ROWS_PER_BUCKET
    dealt = rows.withColumns({"_first": F.lit(0) if first is None else first,
                              "_bucket": F.pmod(F.xxhash64("doc_id", "link"), F.lit(buckets))})
    keys = [by, "_first", "_bucket"]
    earlier = Window.partitionBy(by).orderBy("_first", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(*keys).count()
               .select(*keys, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset")))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id", "link")) - 1
    return (dealt.withColumn("_within", within).join(offsets, keys)
            .withColumn(name, F.col("_within") + F.col("_offset")).drop("_within", "_offset", "_first", "_bucket"))


def _pull_together(cells: DataFrame, shards: int, room: dict[int, int]) -> DataFrame:
    """One round: (link, start, shard, n) with members moved to their group's
    largest shard, each cell of them wholly or not at all."""
    held = cells.groupBy("link", "shard").agg(F.sum("n").alias("held"))
    home = held.groupBy("link").agg(F.max(F.struct("held", "shard"))["shard"].alias("home"))
    asked = cells.join(home, "link")
    moves = F.col("shard") != F.col("home")
    demand = {r["home"]: r["n"] for r in asked.filter(moves).groupBy("home").agg(F.sum("n").alias("n")).collect()}
    # Where more want in than the quota lets in, a draw by hash decides.
    ratio = [max(0.0, min(1.0, room[s] / demand[s])) if s in demand else 1.0 for s in range(shards)]
    drawn = F.pmod(F.xxhash64("link", "start"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    let_in = drawn < F.array(*map(F.lit, ratio))[F.col("home")]
    return asked.select("link", "start", F.when(moves & let_in, F.col("home")).otherwise(F.col("shard")).alias("shard"),
                        "n")


def shard_documents(docs: DataFrame, shards: int = 8, rounds: int = 6) -> DataFrame:
    """Put every document into one of ``shards`` shards.

    Returns (doc_id, size, text_crc32, law, shard, slot, grown_shard). ``size``
    is the text's UTF-8 bytes plus one, ``slot`` numbers a shard's documents
    from 0. The law kept is "rows": row counts differ by one at most.
    ``grown_shard`` is null, as rows move freely when a shard is added.

    A null text counts as empty; empty texts are not linked. Repeated rows and
    null ids are placed like others; other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.lit(shards)).cast("int")
    rows = written(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.crc32(text), F.octet_length(text)).alias("link"),
        start.alias("start")), "sizes")
    total = rows.count()

    # Members of one group that start in one shard are one cell.
    grouped = rows.filter("size > 1").groupBy("link", "start").agg(F.count("*").alias("n"))
    linked = grouped.groupBy("link").agg(F.sum("n").alias("members")).filter("members > 1").select("link")
    cells = materialize(grouped.join(linked, "link").select("link", "start", F.col("start").alias("shard"), "n"))
    held: dict[int, int] = {}
    for _ in range(rounds if total else 0):
        before, held = held, {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        if held == before:
            break
        # Documents without links make room in the end, so only linked ones count.
        cells = materialize(_pull_together(cells, shards, {s: total // shards - held.get(s, 0) for s in range(shards)}))

    placed = (rows.join(cells.select("link", "start", F.col("shard").alias("pulled")), ["link", "start"], "left")
              .withColumns({"shard": F.coalesce("pulled", "start"), "linked": F.col("pulled").isNotNull().cast("int")}))
    placed = written(numbered(placed.drop("pulled"), "shard", "position", F.col("linked"), total), "placed")

    counts = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    fair = {s: total // shards + (s < total % shards) for s in range(shards)}
    surplus = {s: max(0, counts.get(s, 0) - fair[s]) for s in range(shards)}
    # Documents a full shard hands on are numbered through all shards and fill
    # the short ones in turn.
    handed, taken, base, ends = 0, 0, [], []
    for s in range(shards):
        base.append(handed)
        handed += surplus[s]
        taken += max(0, fair[s] - counts.get(s, 0))
        ends.append(taken)
    of_shard = lambda values: F.array(*map(F.lit, values))[F.col("shard")]
    number = of_shard(base) + F.col("position")
    taker = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= number))
    settled = placed.withColumn("shard", F.when(F.col("position") < of_shard(list(surplus.values())), taker)
                                .otherwise(F.col("shard")).cast("int"))
    return numbered(settled, "shard", "slot", total=total).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, equal texts together."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
