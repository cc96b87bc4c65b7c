"""Joins of odds rows to fixture rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.rounds import round_number

PAIRING_KEY = ["home_team", "away_team", "season"]

# Odds columns read by the round analytics.
ANALYSIS_ODDS_COLUMNS = ["id", "competition", "season", "home_team", "away_team",
                         "home_win_opening", "draw_opening", "away_win_opening",
                         "home_score", "away_score"]


def attach_rounds(odds: DataFrame, fixtures: DataFrame,
                  fixture_columns: tuple[str, ...] = ("round",)) -> DataFrame:
    """Left join of odds rows to fixtures on home team, away team and season.

    The league is not part of the key, so a pairing listed twice in a season
    yields two rows; odds rows without a fixture keep NULL fixture columns.
    The fixture ``round`` comes out as ``round_label``. Both sides shuffle on
    the pairing key (AQE may broadcast a small fixtures side at run time and
    splits a skewed odds partition). Odds rows with a NULL key part can
    never match, so they bypass the join instead of all hashing to one
    shuffle partition.
    """
    renamed = [F.col(c).alias("round_label") if c == "round" else F.col(c) for c in fixture_columns]
    right = fixtures.select(*PAIRING_KEY, *renamed)
    keyed = F.col("home_team").isNotNull() & F.col("away_team").isNotNull() & F.col("season").isNotNull()
    matched = odds.where(keyed).join(right, on=PAIRING_KEY, how="left")
    blanks = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields
              if f.name not in PAIRING_KEY]
    unmatched = odds.where(~keyed).select("*", *blanks)
    return matched.unionByName(unmatched)


def odds_without_fixture(odds: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Odds rows that no fixture matches on the pairing key."""
    return (odds.join(fixtures.select(*PAIRING_KEY), on=PAIRING_KEY, how="left_anti")
            .select(*odds.columns))
