"""Daily fixtures load: landed API payloads to the fixtures table.

Payloads are validated, failed ones set aside in a quarantine table (one bad
league no longer empties the whole batch), elements are shaped into fixture
rows, team names aliased to the odds site's spelling, and the batch merged
into ``fixtures`` by (season, round, home_team, away_team).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot import schemas
from longshot.operators import ingest
from longshot.operators import merge as M
from longshot.plans.merges import DATA_AS_OF, current_table, job_store, save_base_table, ts
from longshot.sources import fixture_payloads as P
from longshot.sources.tables import TableStore, materialize, read_table, spread, written


def fixture_batch(payloads: DataFrame, aliases: DataFrame, now: str = DATA_AS_OF,
                  zone: str = "UTC") -> DataFrame:
    """Shaped, aliased and stamped fixture rows of the loadable payloads,
    with ``fetched_at`` kept for ordering."""
    rows = ingest.flatten_fixtures(P.elements(payloads, loadable_only=True), zone)
    rows = ingest.normalize_teams(rows, aliases)
    return rows.withColumn("inserted_at", ts(now)).withColumn("updated_at", ts(now))


def latest_fixtures(batch: DataFrame) -> DataFrame:
    """One row per fixture key: the latest fetch; on equal fetch times the
    larger home_goals (NULL lowest), then the other values, win."""
    return M.latest_per_key(batch, schemas.FIXTURE_KEY, ["fetched_at", "home_goals"]) \
        .select(*schemas.FIXTURE_COLUMNS)


def daily_load(stored: DataFrame, payloads: DataFrame, aliases: DataFrame,
               now: str = DATA_AS_OF, zone: str = "UTC") -> DataFrame:
    winners = materialize(latest_fixtures(fixture_batch(payloads, aliases, now, zone)))
    return M.merge(stored, winners, M.fixtures_spec())


# --------------------------------------------------------------------------
# Jobs


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "fixture_payloads"))


def run_fixture_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.elements(_payloads(spark, tables_dir))


def run_flatten_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.flatten_fixtures(P.elements(_payloads(spark, tables_dir)))


def run_normalize_team_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ingest.flatten_fixtures(P.elements(_payloads(spark, tables_dir)))
    return ingest.normalize_teams(rows, read_table(spark, tables_dir, "team_aliases"))


def quarantine_payloads(store: TableStore, payloads: DataFrame) -> DataFrame:
    """Write failed payloads, bodies included, to the quarantine table."""
    return store.write(P.rejects(payloads), "quarantine_fixture_payloads")


def run_fixture_payload_rejects(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return quarantine_payloads(job_store(spark, store, "payload_rejects"), _payloads(spark, tables_dir)).drop("body")


def run_fixtures_daily_load(spark: SparkSession, tables_dir: str, now: str = DATA_AS_OF,
                            store: TableStore | None = None) -> DataFrame:
    store = job_store(spark, store, "fixtures_load")
    # Parsed once for both; only the bodies of failed payloads are kept.
    payloads = written(P.with_items(_payloads(spark, tables_dir)).withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))), "parsed-payloads")
    quarantine_payloads(store, payloads)
    merged = daily_load(current_table(store, tables_dir, "fixtures"), payloads,
                        read_table(spark, tables_dir, "team_aliases"), now)
    return save_base_table(store, merged, "fixtures")
