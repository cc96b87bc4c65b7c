"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.sources import tables

# Entries a Python worker keeps per word cache; at about 200 bytes each, a
# full cache takes some 70 MB.
CACHED_WORDS = 350_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def written(df: DataFrame, name: str) -> DataFrame:
    """An intermediate table of the corpus operators, written and read back."""
    return tables.written(df, name, "longshot-llm")


def _is_stored(docs: DataFrame) -> bool:
    """True for a table read from files that is at most filtered and projected."""
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and bool(docs.inputFiles())


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """(row, doc): every row as a struct, with a number that stays the same
    however often the rows are read.

    Rows of a stored table are numbered by their places in its files. Those of
    anything else are written first.
    """
    if not _is_stored(docs):
        docs = written(docs, "numbered")
    place = docs.metadataColumn("_metadata")
    rows = docs.select(F.struct("*").alias("doc"), place["file_path"].alias("file"), place["row_index"].alias("index"))
    # As many as the driver lists anyway to plan the scan.
    names = sorted(r.file for r in rows.select("file").distinct().collect())
    files = docs.sparkSession.createDataFrame([(n, i << 40) for i, n in enumerate(names)], "file string, first long")
    return rows.join(F.broadcast(files), "file").select((F.col("first") + F.col("index")).alias("row"), "doc")


def join_spread(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join to a table with one row per key and ``n``, how many of
    ``rows`` have that key.

    Rows of frequent keys stay where they are, and those keys are sent to them:
    no task gets all rows of one key. A key is frequent if it has more than a
    quarter of an even partition, so there are at most four per partition.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = rows.count() / (4 * partitions)
    frequent = F.broadcast(lookup.filter(F.col("n") > limit))
    return rows.join(frequent, key).unionByName(
        rows.join(frequent.select(key), key, "left_anti").join(lookup.filter(F.col("n") <= limit), key))


class WordCache(dict):
    """Values of words, computed in batches for words not seen before.

    ``prepare(words)`` makes sure all of them are present, so that a text is
    then a plain lookup per word. The cache empties when it is full: it never
    outgrows ``limit`` by more than the distinct words of one batch.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = CACHED_WORDS):
        super().__init__()
        self.compute, self.limit = compute, limit

    def prepare(self, words: Iterable[str]) -> None:
        words = set(words)
        new = [w for w in words if w not in self]
        if len(self) + len(new) > self.limit:
            self.clear()
            new = list(words)
        if new:
            self.update(zip(new, self.compute(new)))
