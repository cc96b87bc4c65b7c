"""The upsert jobs of :mod:`longshot.plans.merges` stated in DuckDB SQL,
over tables registered under their own names."""

_ODDS_VALUES = ["id", "bookie", "competition", "season", "home_team", "away_team",
                "opening_time", "closing_time", "home_win_opening", "draw_opening", "away_win_opening",
                "home_win_closing", "draw_closing", "away_win_closing", "home_score", "away_score"]
_FIXTURE_COLUMNS = ["weekday", "round", "date", "home_team", "home_goals", "away_goals", "away_team",
                    "league", "season", "inserted_at", "updated_at"]

DEDUP_ODDS_BATCH_SQL = """
SELECT * FROM odds_updates WHERE id IS NOT NULL AND id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, seq DESC) = 1
"""

DEDUP_FIXTURE_BATCH_SQL = """
SELECT * FROM fixture_batch
QUALIFY row_number() OVER (PARTITION BY season, round, home_team, away_team
                           ORDER BY updated_at DESC, seq DESC) = 1
"""

ODDS_BATCH_REJECTS_SQL = """
SELECT * FROM odds_updates WHERE id IS NULL OR id = ''
"""

_ODDS_PICKS = ",\n       ".join(
    f"CASE WHEN w.id IS NOT NULL THEN w.{c} ELSE s.{c} END AS {c}" for c in _ODDS_VALUES[1:])

UPSERT_ODDS_SQL = f"""
WITH w AS ({DEDUP_ODDS_BATCH_SQL})
SELECT coalesce(w.id, s.id) AS id,
       {_ODDS_PICKS},
       CASE WHEN s.id IS NOT NULL THEN s.inserted_at ELSE TIMESTAMP '2026-01-18 00:00:00' END AS inserted_at,
       CASE WHEN w.id IS NOT NULL THEN w.updated_at ELSE s.updated_at END AS updated_at
FROM historical_odds s FULL OUTER JOIN w ON s.id = w.id
"""

_FIXTURE_KEY = ["season", "round", "home_team", "away_team"]
_FIXTURE_UPDATES = ["weekday", "date", "home_goals", "away_goals", "league", "updated_at"]


def _fixture_pick(c: str) -> str:
    if c in _FIXTURE_KEY:
        return f"coalesce(s.{c}, w.{c}) AS {c}"
    if c in _FIXTURE_UPDATES:
        return f"CASE WHEN w.season IS NOT NULL THEN w.{c} ELSE s.{c} END AS {c}"
    return f"CASE WHEN s.season IS NOT NULL THEN s.{c} ELSE w.{c} END AS {c}"


# Merge of winner rows ``w`` (defined by the query that uses it) into fixtures.
FIXTURE_MERGE_BODY = f"""
SELECT {", ".join(_fixture_pick(c) for c in _FIXTURE_COLUMNS)}
FROM fixtures s FULL OUTER JOIN w
  ON s.season = w.season AND s.round = w.round AND s.home_team = w.home_team AND s.away_team = w.away_team
"""

UPSERT_FIXTURES_SQL = f"WITH w AS ({DEDUP_FIXTURE_BATCH_SQL})" + FIXTURE_MERGE_BODY

_SEASONLESS_UPDATES = ["weekday", "date", "home_goals", "away_goals", "league", "season"]


def _seasonless_pick(c: str) -> str:
    if c in ("round", "home_team", "away_team"):
        return f"s.{c}"
    if c in _SEASONLESS_UPDATES:
        return f"CASE WHEN w.round IS NOT NULL THEN w.{c} ELSE s.{c} END AS {c}"
    return f"s.{c}"


UPSERT_FIXTURES_SEASONLESS_SQL = f"""
WITH w AS (
    SELECT * FROM fixture_batch
    QUALIFY row_number() OVER (PARTITION BY round, home_team, away_team
                               ORDER BY updated_at DESC, seq DESC) = 1
)
SELECT {", ".join(_seasonless_pick(c) for c in _FIXTURE_COLUMNS)}
FROM fixtures s LEFT JOIN w ON s.round = w.round AND s.home_team = w.home_team AND s.away_team = w.away_team
UNION ALL
SELECT {", ".join(_FIXTURE_COLUMNS)} FROM w
WHERE NOT EXISTS (SELECT 1 FROM fixtures s WHERE s.round = w.round AND s.home_team = w.home_team
                  AND s.away_team = w.away_team)
"""

_SAME = " AND ".join(f"w.{c} IS NOT DISTINCT FROM s.{c}" for c in _ODDS_VALUES[1:])

ODDS_UPSERT_CHANGES_SQL = f"""
WITH w AS ({DEDUP_ODDS_BATCH_SQL})
SELECT w.id,
       CASE WHEN s.id IS NULL THEN 'insert' WHEN {_SAME} THEN 'unchanged' ELSE 'update' END AS change,
       (s.id IS NOT NULL AND w.opening_time = TIMESTAMP '1899-01-01 00:00:00'
        AND s.opening_time IS DISTINCT FROM TIMESTAMP '1899-01-01 00:00:00') AS placeholder_overwrite,
       (s.id IS NOT NULL AND ((w.home_score IS NULL AND s.home_score IS NOT NULL)
                              OR (w.away_score IS NULL AND s.away_score IS NOT NULL))) AS scores_erased
FROM w LEFT JOIN historical_odds s ON s.id = w.id
"""
