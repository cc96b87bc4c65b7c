"""Shaping landed data into warehouse rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Epoch seconds of the years 1 to 9999; others stand for no time.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def epoch_to_wall_clock(epoch: str | Column, zone: str = "UTC") -> Column:
    """Zone-less wall-clock time in ``zone`` of epoch seconds, independent of
    the session time zone; NULL outside the years 1 to 9999."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    e = F.when(e.between(FIRST_SECOND, LAST_SECOND), e).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=e)
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def flatten_fixtures(elements: DataFrame, zone: str = "UTC") -> DataFrame:
    """Fixture rows from payload elements: weekday, round, kick-off, teams as
    given, goals, league label and season text ``year-(year+1)``."""
    date = epoch_to_wall_clock("kickoff_epoch", zone)
    return elements.select(
        F.date_format(date, "EEE").alias("weekday"),
        F.col("round"),
        date.alias("date"),
        F.col("home_name").alias("home_team"),
        F.col("home_goals").cast("int"),
        F.col("away_goals").cast("int"),
        F.col("away_name").alias("away_team"),
        F.col("league"),
        F.concat(F.col("year").cast("string"), F.lit("-"), (F.col("year") + 1).cast("string")).alias("season"),
        F.col("fetched_at"),
    )


def alias_map(aliases: DataFrame) -> DataFrame:
    """One team per alias; of several, the smallest in code-point order."""
    return aliases.groupBy("alias").agg(F.min("team").alias("team"))


def normalize_teams(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rename both team columns through the alias table (exact, case- and
    space-sensitive); names without an alias pass through."""
    amap = alias_map(aliases)
    cols = df.columns
    home = amap.select(F.col("alias").alias("__h_alias"), F.col("team").alias("__h_team"))
    away = amap.select(F.col("alias").alias("__a_alias"), F.col("team").alias("__a_team"))
    out = (df.join(home, df["home_team"] == home["__h_alias"], "left")
             .join(away, F.col("away_team") == away["__a_alias"], "left"))
    return out.select(*[
        F.coalesce(F.col("__h_team"), F.col("home_team")).alias("home_team") if c == "home_team" else
        F.coalesce(F.col("__a_team"), F.col("away_team")).alias("away_team") if c == "away_team" else
        F.col(c) for c in cols])
