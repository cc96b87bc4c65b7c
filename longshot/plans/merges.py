"""Upsert jobs: landed odds and fixture batches merged into the base tables.

Each job reads the stored table and the landed batch from a tables folder,
reduces the batch to one winner per key, checkpoints the winners and writes
the merged table as a new version in the table store. An empty batch writes
nothing and returns the stored table unchanged.

Jobs take the store to build on: with one, they read the version that the
last load wrote; without one, they start from the landed table and write to a
store of their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot import schemas
from longshot.operators import merge as M
from longshot.session import warehouse_dir
from longshot.sources.bucketed import BucketedStore
from longshot.sources.tables import (TableStore, conform, describe_columns, ensure_table,
                                     landed_path, materialize, read_table)

# The moment the stored data describes; loads stamp new rows with it by default.
DATA_AS_OF = "2026-01-18 00:00:00"

# Partition column of each base table in the store.
PARTITIONS = {"historical_odds": ["competition"], "fixtures": ["league"]}


def job_store(spark: SparkSession, store: TableStore | None, job: str) -> TableStore:
    """The given store, or a new and empty one for a single run of ``job``."""
    return store or TableStore(spark, f"{warehouse_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}")


def current_table(store: TableStore, tables_dir: str, name: str) -> DataFrame:
    """A base table as the last load left it, or as it landed."""
    if store.exists(name):
        return store.read(name, schemas.BASE_TABLES[name])
    return read_table(store.spark, tables_dir, name)


def ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def upsert_odds(stored: DataFrame, batch: DataFrame, now: str = DATA_AS_OF) -> DataFrame | None:
    """Merged odds table, or None for an empty batch."""
    winners = materialize(M.dedup_odds(batch))
    if winners.isEmpty():
        return None
    return M.merge(stored, winners, M.odds_spec(ts(now)))


def upsert_fixtures(stored: DataFrame, batch: DataFrame) -> DataFrame | None:
    """Merged fixtures table, or None for an empty batch."""
    winners = materialize(M.dedup_fixtures(batch).select(*schemas.FIXTURE_COLUMNS))
    if winners.isEmpty():
        return None
    return M.merge(stored, winners, M.fixtures_spec())


def upsert_fixtures_seasonless(stored: DataFrame, batch: DataFrame) -> DataFrame | None:
    spec = M.seasonless_fixtures_spec()
    winners = materialize(M.dedup_fixtures(batch, spec.keys).select(*schemas.FIXTURE_COLUMNS))
    if winners.isEmpty():
        return None
    return M.merge(stored, winners, spec)


def save_base_table(store: TableStore, df: DataFrame, name: str) -> DataFrame:
    schema = schemas.BASE_TABLES[name]
    return store.write(conform(df, schema), name, partition_by=PARTITIONS[name], schema=schema)


# --------------------------------------------------------------------------
# Jobs


def run_upsert_odds(spark: SparkSession, tables_dir: str, now: str = DATA_AS_OF,
                    store: TableStore | None = None) -> DataFrame:
    store = job_store(spark, store, "upsert_odds")
    stored = current_table(store, tables_dir, "historical_odds")
    merged = upsert_odds(stored, read_table(spark, tables_dir, "odds_updates"), now)
    if merged is None:
        return stored
    return save_base_table(store, merged, "historical_odds")


def run_upsert_fixtures(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    store = job_store(spark, store, "upsert_fixtures")
    stored = current_table(store, tables_dir, "fixtures")
    merged = upsert_fixtures(stored, read_table(spark, tables_dir, "fixture_batch"))
    if merged is None:
        return stored
    return save_base_table(store, merged, "fixtures")


def run_upsert_fixtures_seasonless(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_table(spark, tables_dir, "fixtures")
    merged = upsert_fixtures_seasonless(stored, read_table(spark, tables_dir, "fixture_batch"))
    return stored if merged is None else merged


def _into_buckets(spark: SparkSession, tables_dir: str, name: str) -> BucketedStore:
    """A new store that holds a landed base table in buckets of its key."""
    store = BucketedStore(spark, f"{warehouse_dir(spark)}/bucketed-{uuid.uuid4().hex[:12]}",
                          buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    store.adopt(conform(read_table(spark, tables_dir, name), schemas.BASE_TABLES[name]), name)
    return store


def run_upsert_odds_in_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the stored odds into buckets of their id, then merge the landed
    batch, which is all that this merge shuffles."""
    return run_upsert_odds(spark, tables_dir, store=_into_buckets(spark, tables_dir, "historical_odds"))


def run_upsert_fixtures_in_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same for fixtures, in buckets of season, round and both teams."""
    return run_upsert_fixtures(spark, tables_dir, store=_into_buckets(spark, tables_dir, "fixtures"))


def run_dedup_odds_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.dedup_odds(read_table(spark, tables_dir, "odds_updates"))


def run_dedup_fixture_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.dedup_fixtures(read_table(spark, tables_dir, "fixture_batch"))


def run_odds_batch_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds rows without a usable id, written to a quarantine table."""
    rejects = M.odds_rejects(read_table(spark, tables_dir, "odds_updates"))
    return TableStore(spark).write(rejects, "quarantine_odds_updates")


def run_odds_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_table(spark, tables_dir, "historical_odds")
    winners = materialize(M.dedup_odds(read_table(spark, tables_dir, "odds_updates")))
    return M.odds_changes(stored, winners)


def ensure_base_tables(spark: SparkSession, tables_dir: str | None = None,
                       store: TableStore | None = None) -> DataFrame:
    """Create each base table that exists neither in ``tables_dir`` nor in
    the store, empty with its fixed schema; existing tables stay untouched.
    Returns one row per column of the two tables as they now stand."""
    store = store or TableStore(spark)
    found = {}
    for name, schema in schemas.BASE_TABLES.items():
        existing = None
        if tables_dir is not None:
            try:
                existing = spark.read.parquet(landed_path(spark, tables_dir, name)).schema
            except FileNotFoundError:
                existing = None
        if existing is None:
            ensure_table(store, name, schema, partition_by=PARTITIONS[name])
            existing = store.read(name, schema).schema
        found[name] = existing
    rows = describe_columns(found)
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def run_ensure_base_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_base_tables(spark, tables_dir)
