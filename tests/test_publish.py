"""Publishing without a connection, and the merge statement text."""

from __future__ import annotations

import pytest

from longshot.plans import merges_sql
from longshot.plans import publish as P
from longshot.plans import publish_sql as Q
from longshot.sources import jdbc
from tests.conftest import duck, same_rows, tables_dir


def test_publish_rows_equal_tables(spark):
    folder = tables_dir("odd")
    same_rows(P.run_publish_odds(spark, folder), duck(folder, Q.PUBLISHED_ODDS_SQL))
    same_rows(P.run_publish_fixtures(spark, folder), duck(folder, Q.PUBLISHED_FIXTURES_SQL))


def test_no_connection_writes_nothing(spark):
    folder = tables_dir("sf0.01")
    summary = P.run_publish_facts(spark, folder).collect()
    assert {r.table_name for r in summary} == {"fct__surprises_per_season", "fct__favourites_success_per_season",
                                               "fct__surprises_per_club"}
    assert not any(r.published for r in summary)


def test_merge_statement():
    sql = jdbc.merge_statement("fixtures", "fixtures__stage", ["season", "round", "date"], ["season", "round"])
    assert sql == ('INSERT INTO "fixtures" ("season", "round", "date") SELECT "season", "round", "date" '
                   'FROM "fixtures__stage" ON CONFLICT ("season", "round") DO UPDATE SET "date" = EXCLUDED."date"')


def test_seasonless_publish_keeps_latest_season(spark):
    from longshot import schemas
    from datetime import datetime
    t = datetime(2025, 1, 1)
    rows = [("Sat", "R - 1", t, "A", 1, 0, "B", "EPL", "2024-2025", t, t),
            ("Sat", "R - 1", t, "A", 2, 2, "B", "EPL", "2025-2026", t, t)]
    df = spark.createDataFrame(rows, schemas.FIXTURES)
    out = jdbc.fixtures_to_publish(df, ["round", "home_team", "away_team"]).collect()
    assert len(out) == 1 and out[0].season == "2025-2026"


def test_daily_refresh_runs(spark):
    out = {r.table_name: r.rows for r in P.run_daily_refresh(spark, tables_dir("sf0.01")).collect()}
    assert out["fixtures"] > 0 and out["historical_odds"] > 0 and len(out) == 8


def test_publishing_statements(spark):
    """Statements and their order; a failed merge still drops its stage."""
    rows = spark.createDataFrame([("a", 1.5)], "id string, price double")
    ran = []
    conn = jdbc.Connection("jdbc:none")
    assert jdbc.publish_keyed(rows, "t", ["id"], conn, run=ran.append, write=lambda stage: None)
    create, merge, drop = ran[0]
    assert create == 'CREATE TABLE IF NOT EXISTS "t" ("id" text, "price" double precision, PRIMARY KEY ("id"))'
    assert merge.startswith('INSERT INTO "t"') and 'ON CONFLICT ("id")' in merge
    assert drop.startswith('DROP TABLE IF EXISTS "t__stage_')

    def fail_once(statements):
        ran.append(statements)
        if len(statements) > 1:
            raise RuntimeError("merge failed")

    with pytest.raises(RuntimeError):
        jdbc.publish_keyed(rows, "t", ["id"], conn, run=fail_once, write=lambda stage: None)
    assert len(ran[-1]) == 1 and ran[-1][0].startswith("DROP TABLE")


def test_facts_are_swapped_in_one_transaction(spark):
    """A new table is filled first; dropping and renaming go together."""
    rows, conn = spark.createDataFrame([(1, 2)], "round int, value int"), jdbc.Connection("jdbc:none")
    ran, filled = [], []
    assert jdbc.replace_table(rows, "fct", conn, run=ran.append, write=filled.append)
    assert ran == [['DROP TABLE IF EXISTS "fct"', f'ALTER TABLE "{filled[0]}" RENAME TO "fct"']]
    assert not jdbc.replace_table(rows.limit(0), "fct", conn, run=ran.append, write=filled.append)

    def full(stage):
        filled.append(stage)
        raise RuntimeError("the disk of the database is full")

    with pytest.raises(RuntimeError):
        jdbc.replace_table(rows, "fct", conn, run=ran.append, write=full)
    assert len(ran) == 2 and ran[1] == [f'DROP TABLE IF EXISTS "{filled[1]}"']  # the old table is still there


def test_only_changed_rows_are_sent(spark):
    columns = "id string, price double, note string"
    target = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, "x"), ("c", None, "x"), ("gone", 1.0, "x")], columns)
    source = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, "X"), ("c", 3.0, "x"), ("d", None, None)], columns)
    sent = jdbc.changed_rows(source, target, ["id"])
    assert {(r.id, r.change) for r in sent.collect()} == {("b", "update"), ("c", "update"), ("d", "insert")}
    after = jdbc.after_merge(target, sent.drop("change"), ["id"])
    assert jdbc.changed_rows(source, after, ["id"]).isEmpty()


def test_changes_lead_from_the_stored_to_the_merged_tables(spark):
    folder = tables_dir("sf0.1")
    sent = {(r.table_name, r.id or (r.season, r.round, r.home_team, r.away_team)): r.change
            for r in P.run_publish_changes(spark, folder).collect()}
    want = {}
    for name, merged, key in (("historical_odds", merges_sql.UPSERT_ODDS_SQL, lambda r: r[0]),
                              ("fixtures", merges_sql.UPSERT_FIXTURES_SQL, lambda r: (r[8], r[1], r[3], r[6]))):
        before = {key(r): r for r in duck(folder, f"SELECT * FROM {name}")}
        want |= {(name, key(r)): "update" if key(r) in before else "insert"
                 for r in duck(folder, merged) if before.get(key(r)) != r}
    assert sent == want and "insert" in want.values() and "update" in want.values()
