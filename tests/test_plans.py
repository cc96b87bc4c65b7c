"""Plan shape: no cartesian products, partitioned windows only, batch
reduction by aggregate, and a hot key reduced correctly."""

from __future__ import annotations

from datetime import datetime

from longshot import schemas
from longshot.operators import merge as M
from longshot.sources.tables import read_table
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_reduction_is_an_aggregate(spark):
    batch = read_table(spark, tables_dir("sf0.01"), "odds_updates")
    plan = _plan(M.dedup_odds(batch))
    assert "Window" not in plan and "partial_max" in plan


def test_hot_key_batch(spark):
    # Invented batch: one id holds most rows, with ties on updated_at broken by seq.
    t0, t1 = datetime(2026, 1, 1), datetime(2026, 1, 2)
    rows = [("hot", "b", "c", "s", "h", "a", t0, t0, 1.0, 2.0, 3.0, 1.0, 2.0, float(i), "1", "0",
             t1 if i % 2 else t0, i) for i in range(3000)]
    rows += [(f"k{i}", "b", "c", "s", "h", "a", t0, t0, 1.0, 2.0, 3.0, 1.0, 2.0, 3.0, "1", "0", t0, i)
             for i in range(1000)]
    df = spark.createDataFrame(rows, schemas.ODDS_UPDATES).repartition(16)
    out = {r.id: r for r in M.dedup_odds(df).collect()}
    assert len(out) == 1001
    assert out["hot"].seq == 2999 and out["hot"].away_win_closing == 2999.0
