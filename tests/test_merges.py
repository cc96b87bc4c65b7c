"""Upserts and batch reduction against their SQL statements, plus laws."""

from __future__ import annotations

import pytest

from longshot.operators import merge as M
from longshot.plans import merges as J
from longshot.plans import merges_sql as Q
from longshot.sources.tables import read_table
from tests.conftest import duck, rows_of, same_rows, tables_dir

CASES = [
    ("run_dedup_odds_batch", Q.DEDUP_ODDS_BATCH_SQL),
    ("run_dedup_fixture_batch", Q.DEDUP_FIXTURE_BATCH_SQL),
    ("run_odds_batch_rejects", Q.ODDS_BATCH_REJECTS_SQL),
    ("run_upsert_odds", Q.UPSERT_ODDS_SQL),
    ("run_upsert_fixtures", Q.UPSERT_FIXTURES_SQL),
    ("run_upsert_fixtures_seasonless", Q.UPSERT_FIXTURES_SEASONLESS_SQL),
    ("run_odds_upsert_changes", Q.ODDS_UPSERT_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0][4:] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    same_rows(getattr(J, job)(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("limit", ["-1", "1g"])
def test_broadcast_and_shuffle_merges_agree(spark, limit):
    folder = tables_dir("odd")
    stored = read_table(spark, folder, "historical_odds")
    batch = read_table(spark, folder, "odds_updates")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        same_rows(J.upsert_odds(stored, batch), duck(folder, Q.UPSERT_ODDS_SQL))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_upsert_is_idempotent(spark):
    folder = tables_dir("odd")
    stored = read_table(spark, folder, "historical_odds")
    batch = read_table(spark, folder, "odds_updates")
    once = J.upsert_odds(stored, batch)
    twice = J.upsert_odds(once, batch)
    assert rows_of(once) == rows_of(twice)
    ids = stored.select("id").union(M.dedup_odds(batch).select("id")).distinct().count()
    assert once.count() == ids


def test_fixture_upsert_one_row_per_key(spark):
    folder = tables_dir("odd")
    merged = J.run_upsert_fixtures(spark, folder)
    assert merged.count() == merged.select("season", "round", "home_team", "away_team").distinct().count()


def test_empty_batch_changes_nothing(spark):
    folder = tables_dir("sf0.01")
    stored = read_table(spark, folder, "historical_odds")
    empty = read_table(spark, folder, "odds_updates").limit(0)
    assert J.upsert_odds(stored, empty) is None


def test_ensure_base_tables_creates_once(spark):
    from longshot.sources.tables import TableStore
    import tempfile
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = rows_of(J.ensure_base_tables(spark, None, store))
    assert len(first) == 29
    assert ("fixtures", "date", 3, "timestamp_ntz") in first
    path = store.current_path("fixtures")
    again = rows_of(J.ensure_base_tables(spark, None, store))
    assert again == first and store.current_path("fixtures") == path
