"""Merges into bucketed tables: the same rows, and only the batch is shuffled."""

from __future__ import annotations

import re
import tempfile

import pytest

from longshot import schemas
from longshot.operators import merge as M
from longshot.plans import merges, merges_sql
from longshot.sources.bucketed import BucketedStore
from longshot.sources.tables import TableStore, materialize, read_table
from tests.conftest import duck, rows_of, same_rows, tables_dir


def shuffled_scans(df) -> int:
    """How many scans of files have a shuffle above them in the plan."""
    above, found = [], 0
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        branch = re.match(r"[ :]*[+:]- ", line)
        depth = len(branch.group()) if branch else 0
        above = [(d, node) for d, node in above if d < depth]
        found += "FileScan" in line and any("Exchange" in node for _, node in above)
        above.append((depth, line))
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_moved_tables_take_batches(spark, scale):
    folder = tables_dir(scale)
    same_rows(merges.run_upsert_odds_in_buckets(spark, folder), duck(folder, merges_sql.UPSERT_ODDS_SQL))
    same_rows(merges.run_upsert_fixtures_in_buckets(spark, folder), duck(folder, merges_sql.UPSERT_FIXTURES_SQL))


@pytest.mark.parametrize("name, job, sql, spec, winners", [
    ("historical_odds", merges.run_upsert_odds, merges_sql.UPSERT_ODDS_SQL, M.odds_spec, M.dedup_odds),
    ("fixtures", merges.run_upsert_fixtures, merges_sql.UPSERT_FIXTURES_SQL, M.fixtures_spec, M.dedup_fixtures)])
def test_merges_shuffle_only_the_batch(spark, name, job, sql, spec, winners):
    folder, root = tables_dir("odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = BucketedStore(spark, root, buckets=8)
    merged = job(spark, folder, store=store)
    same_rows(merged, duck(folder, sql))
    assert rows_of(job(spark, folder, store=store)) == rows_of(merged)  # from the buckets, where a replay changes nothing

    # Another session doesn't know the table yet.
    spark.sql(f"DROP TABLE {store._table(store.current_path(name))}")
    plain = TableStore(spark, root)
    plain.write(merged, name)
    batch = read_table(spark, folder, {"historical_odds": "odds_updates", "fixtures": "fixture_batch"}[name])
    batch = materialize(winners(batch).select(*[c for c in schemas.BASE_TABLES[name].fieldNames() if c in batch.columns]))
    how = spec(merges.ts(merges.DATA_AS_OF)) if name == "historical_odds" else spec()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert shuffled_scans(M.merge(store.read(name), batch, how)) == 0
        assert shuffled_scans(M.merge(plain.read(name), batch, how)) == 2
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert rows_of(store.read(name)) == rows_of(merged)
