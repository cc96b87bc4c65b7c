"""Fixed schemas of the warehouse tables and the landing tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, F32, I32, I64 = T.StringType(), T.TimestampNTZType(), T.FloatType(), T.IntegerType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# historical_odds: one row per site match id.
ODDS_VALUE_COLUMNS = [
    "id", "bookie", "competition", "season", "home_team", "away_team",
    "opening_time", "closing_time",
    "home_win_opening", "draw_opening", "away_win_opening",
    "home_win_closing", "draw_closing", "away_win_closing",
    "home_score", "away_score",
]
HISTORICAL_ODDS = _struct(
    ("id", S), ("bookie", S), ("competition", S), ("season", S), ("home_team", S), ("away_team", S),
    ("opening_time", TS), ("closing_time", TS),
    ("home_win_opening", F32), ("draw_opening", F32), ("away_win_opening", F32),
    ("home_win_closing", F32), ("draw_closing", F32), ("away_win_closing", F32),
    ("home_score", S), ("away_score", S), ("inserted_at", TS), ("updated_at", TS),
)
ODDS_COLUMNS = HISTORICAL_ODDS.fieldNames()
ODDS_KEY = ["id"]

# fixtures: one row per scheduled match, keyed by season, round and both teams.
FIXTURES = _struct(
    ("weekday", S), ("round", S), ("date", TS), ("home_team", S),
    ("home_goals", I32), ("away_goals", I32), ("away_team", S), ("league", S), ("season", S),
    ("inserted_at", TS), ("updated_at", TS),
)
FIXTURE_COLUMNS = FIXTURES.fieldNames()
FIXTURE_KEY = ["season", "round", "home_team", "away_team"]
FIXTURE_UPDATE_COLUMNS = ["weekday", "date", "home_goals", "away_goals", "league", "updated_at"]

# Landed odds batch: the 16 value columns, the batch stamp and landing order.
ODDS_UPDATES = _struct(*[(f.name, f.dataType) for f in HISTORICAL_ODDS.fields if f.name != "inserted_at"],
                       ("seq", I64))
# Landed, already shaped fixture batch.
FIXTURE_BATCH = _struct(*[(f.name, f.dataType) for f in FIXTURES.fields], ("seq", I64))

FIXTURE_PAYLOADS = _struct(("league", S), ("year", I32), ("fetched_at", TS), ("body", S))
TEAM_ALIASES = _struct(("alias", S), ("team", S))
LISTING_HTML = _struct(("competition", S), ("season", S), ("url", S), ("page", I32),
                       ("fetched_at", TS), ("html", S))
RESPONSES = _struct(("match_url", S), ("response_url", S), ("seq", I64), ("captured_at", TS), ("body", S))

MATCH_LINKS = _struct(("competition", S), ("season", S), ("url", S), ("home_team", S),
                      ("away_team", S), ("fetched_at", TS), ("page", I32))

# Element of a fixture API payload's ``response`` array, as far as it is read.
FIXTURE_ELEMENT = (
    "struct<fixture:struct<id:bigint,timestamp:bigint,status:struct<short:string>>,"
    "league:struct<round:string>,"
    "teams:struct<home:struct<name:string>,away:struct<name:string>>,"
    "goals:struct<home:int,away:int>>"
)

BASE_TABLES = {"historical_odds": HISTORICAL_ODDS, "fixtures": FIXTURES}
LANDED_TABLES = {
    "historical_odds": HISTORICAL_ODDS, "fixtures": FIXTURES,
    "odds_updates": ODDS_UPDATES, "fixture_batch": FIXTURE_BATCH,
    "fixture_payloads": FIXTURE_PAYLOADS, "team_aliases": TEAM_ALIASES,
    "listing_html": LISTING_HTML, "responses": RESPONSES,
}
