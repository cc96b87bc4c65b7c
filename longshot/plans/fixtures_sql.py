"""The fixtures load of :mod:`longshot.plans.fixtures` stated in DuckDB SQL,
over tables registered under their own names."""

from longshot.plans.merges_sql import FIXTURE_MERGE_BODY

FIXTURE_PAYLOAD_REJECTS_SQL = """
SELECT league, year, fetched_at, reason FROM (
    SELECT league, year, fetched_at, CASE
        WHEN NOT json_valid(body) THEN 'invalid_json'
        WHEN (json_type(body, '$.errors') = 'OBJECT' AND len(json_keys(body, '$.errors')) > 0)
          OR (json_type(body, '$.errors') = 'ARRAY' AND json_array_length(body, '$.errors') > 0)
            THEN 'provider_error'
        WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.response'), '') <> 'ARRAY'
            THEN 'no_response'
    END AS reason
    FROM fixture_payloads
) WHERE reason IS NOT NULL
"""

_ELEMENTS_OF = """
WITH ok AS (
    SELECT league, year, fetched_at, body FROM fixture_payloads
    WHERE json_valid(body) AND json_type(body, '$.response') = 'ARRAY' {extra}
), e AS (
    SELECT league, year, fetched_at, unnest(json_extract(body, '$.response[*]')) AS el FROM ok
)
SELECT league, year, fetched_at,
       TRY_CAST(json_extract(el, '$.fixture.id') AS BIGINT) AS fixture_id,
       TRY_CAST(json_extract(el, '$.fixture.timestamp') AS BIGINT) AS kickoff_epoch,
       json_extract_string(el, '$.fixture.status.short') AS status,
       json_extract_string(el, '$.league.round') AS round,
       json_extract_string(el, '$.teams.home.name') AS home_name,
       json_extract_string(el, '$.teams.away.name') AS away_name,
       TRY_CAST(json_extract(el, '$.goals.home') AS INTEGER) AS home_goals,
       TRY_CAST(json_extract(el, '$.goals.away') AS INTEGER) AS away_goals
FROM e
"""

FIXTURE_ELEMENTS_SQL = _ELEMENTS_OF.format(extra="")

_LOADABLE = """AND NOT ((json_type(body, '$.errors') = 'OBJECT' AND len(json_keys(body, '$.errors')) > 0)
                 OR (json_type(body, '$.errors') = 'ARRAY' AND json_array_length(body, '$.errors') > 0))"""

_FLATTEN = """
SELECT strftime(make_timestamp(kickoff_epoch * 1000000), '%a') AS weekday, round,
       make_timestamp(kickoff_epoch * 1000000) AS date, home_name AS home_team, home_goals, away_goals,
       away_name AS away_team, league, CAST(year AS VARCHAR) || '-' || CAST(year + 1 AS VARCHAR) AS season,
       fetched_at
FROM ({elements})
"""

FLATTEN_FIXTURES_SQL = _FLATTEN.format(elements=FIXTURE_ELEMENTS_SQL)

_NORMALIZE = """
WITH rows AS ({rows}), amap AS (SELECT alias, min(team) AS team FROM team_aliases GROUP BY alias)
SELECT r.weekday, r.round, r.date, coalesce(h.team, r.home_team) AS home_team, r.home_goals, r.away_goals,
       coalesce(a.team, r.away_team) AS away_team, r.league, r.season, r.fetched_at
FROM rows r LEFT JOIN amap h ON r.home_team = h.alias LEFT JOIN amap a ON r.away_team = a.alias
"""

NORMALIZE_TEAM_NAMES_SQL = _NORMALIZE.format(rows=FLATTEN_FIXTURES_SQL)

_BATCH = _NORMALIZE.format(rows=_FLATTEN.format(elements=_ELEMENTS_OF.format(extra=_LOADABLE)))

FIXTURES_DAILY_LOAD_SQL = f"""
WITH batch AS ({_BATCH}), w AS (
    SELECT weekday, round, date, home_team, home_goals, away_goals, away_team, league, season,
           TIMESTAMP '2026-01-18 00:00:00' AS inserted_at, TIMESTAMP '2026-01-18 00:00:00' AS updated_at
    FROM batch
    QUALIFY row_number() OVER (PARTITION BY season, round, home_team, away_team
        ORDER BY fetched_at DESC, home_goals DESC NULLS LAST, weekday DESC NULLS LAST,
                 date DESC NULLS LAST, away_goals DESC NULLS LAST, league DESC NULLS LAST) = 1
)""" + FIXTURE_MERGE_BODY
