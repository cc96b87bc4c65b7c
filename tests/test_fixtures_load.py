"""Fixture payload loading against its SQL statements, plus laws."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from longshot import schemas
from longshot.operators import ingest
from longshot.plans import fixtures as J
from longshot.plans import fixtures_sql as Q
from longshot.sources import fixture_payloads as P
from tests.conftest import duck, rows_of, same_rows, tables_dir

CASES = [
    ("run_fixture_payload_rejects", Q.FIXTURE_PAYLOAD_REJECTS_SQL),
    ("run_fixture_elements", Q.FIXTURE_ELEMENTS_SQL),
    ("run_flatten_fixtures", Q.FLATTEN_FIXTURES_SQL),
    ("run_normalize_team_names", Q.NORMALIZE_TEAM_NAMES_SQL),
    ("run_fixtures_daily_load", Q.FIXTURES_DAILY_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0][4:] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    same_rows(getattr(J, job)(spark, folder), duck(folder, sql))


def _payloads(spark, bodies):
    from datetime import datetime
    rows = [("EPL", 2025, datetime(2026, 1, i + 1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.FIXTURE_PAYLOADS)


def test_reject_reasons(spark):
    # Invented payload bodies, one per failure class.
    bodies = [
        '{"errors": [], "response": []}',
        '{"errors": {"requests": "limit"}, "response": []}',
        '{"errors": ["x"], "response": [{}]}',
        '{"errors": {}, "response": {"a": 1}}',
        '[1, 2]',
        '{"response": [',
        '{"errors": [], "response": []} trailing',
        'null',
    ]
    got = [r.reason for r in P.parsed(_payloads(spark, bodies)).orderBy("fetched_at").collect()]
    assert got == [None, "provider_error", "provider_error", "no_response", "no_response",
                   "invalid_json", "invalid_json", "no_response"]


def test_elements_types_and_nulls(spark):
    # An invented element with a missing team and a JSON-null goal.
    body = ('{"errors": [], "response": [{"fixture": {"id": 7, "timestamp": 1755284400, '
            '"status": {"short": "NS"}}, "league": {"round": "Regular Season - 1"}, '
            '"teams": {"home": {"name": "Åland \\u00e9"}}, "goals": {"home": null, "away": 1}}]}')
    rows = P.elements(_payloads(spark, [body])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.fixture_id, r.kickoff_epoch, r.status, r.round, r.home_name, r.away_name,
            r.home_goals, r.away_goals) == (7, 1755284400, "NS", "Regular Season - 1", "Åland é",
                                             None, None, 1)
    flat = ingest.flatten_fixtures(P.elements(_payloads(spark, [body]))).first()
    assert flat.weekday == "Fri" and str(flat.date) == "2025-08-15 19:00:00"
    assert flat.season == "2025-2026"


def test_alias_rules(spark):
    # Invented aliases: repeated pair, near-miss spellings, one alias for two teams.
    aliases = spark.createDataFrame(
        [("X FC", "X"), ("X FC", "X"), ("Y", "Zeta"), ("Y", "Alpha"), ("x fc", "nope"), ("W ", "W2")],
        schemas.TEAM_ALIASES)
    df = spark.createDataFrame([("X FC", "Y"), ("X FC ", "W"), ("x fc", "Q")], "home_team string, away_team string")
    got = rows_of(ingest.normalize_teams(df, aliases))
    assert got == [("X", "Alpha"), ("X FC ", "W"), ("nope", "Q")]


def test_daily_load_replay_changes_nothing(spark):
    folder = tables_dir("odd")
    from longshot.sources.tables import read_table
    payloads = read_table(spark, folder, "fixture_payloads")
    aliases = read_table(spark, folder, "team_aliases")
    once = J.daily_load(read_table(spark, folder, "fixtures"), payloads, aliases)
    twice = J.daily_load(once, payloads, aliases)
    assert rows_of(once) == rows_of(twice)


def test_payloads_of_one_file_are_parsed_once_and_by_several_tasks(spark, tmp_path):
    rows = [("epl", 2024, datetime(2025, 1, 1, 0, i), '{"response": []}' if i % 2 else "{") for i in range(40)]
    spark.createDataFrame(rows, "league string, year int, fetched_at timestamp_ntz, body string").coalesce(1).write.parquet(
        str(tmp_path / "fixture_payloads.parquet"))
    payloads = J._payloads(spark, str(tmp_path))
    assert payloads.select(F.spark_partition_id()).distinct().count() > 1
    failed = P.rejects(payloads)
    assert failed.count() == 20
    plan = failed._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not any("parseJson" in step for step in plan if "Filter" in step.split("(")[0])


def test_daily_load_parses_each_payload_once(spark, tmp_path, monkeypatch):
    # Invented payloads, one of them broken.
    for name, rows in (("fixture_payloads", _payloads(spark, ['{"response": []}', "{"])),
                       ("fixtures", spark.createDataFrame([], schemas.BASE_TABLES["fixtures"])),
                       ("team_aliases", spark.createDataFrame([], schemas.TEAM_ALIASES))):
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    parse, counts = P.parsed, []

    def noted(payloads):
        counts.append(payloads.count())
        return parse(payloads)
    monkeypatch.setattr(P, "parsed", noted)
    assert J.run_fixtures_daily_load(spark, str(tmp_path)).count() == 0 and counts == [2]
