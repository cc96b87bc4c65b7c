"""Matching the fixture feed to the odds site, match by match and club by club."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.functions.rounds import competition_slug, round_number
from longshot.operators.joins import PAIRING_KEY, attach_rounds
from longshot.plans.fixtures import run_flatten_fixtures
from longshot.sources.tables import read_table

FROM_FIXTURE = ["league", "round_label", "date", "home_goals", "away_goals"]


def nearest_fixtures(odds: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Every odds row with the one fixture it was quoted for.

    Of the fixtures with its teams and season, that is the one closest to the
    closing time, or the earliest where that is unknown. Ties go to the earlier
    date, then to the first round label. The meetings of a pairing in a season
    are a handful, so they travel as one array and odds rows never multiply.
    """
    meeting = F.struct("date", F.col("round").alias("round_label"), "league", "home_goals", "away_goals")
    meetings = fixtures.groupBy(*PAIRING_KEY).agg(F.collect_list(meeting).alias("meetings"))
    paired = attach_rounds(odds.select("id", "competition", "closing_time", *PAIRING_KEY), meetings, ("meetings",))
    away = lambda m: F.abs(F.timestamp_diff("MICROSECOND", "closing_time", m["date"]))
    chosen = F.array_min(F.transform("meetings", lambda m: F.struct(away(m).alias("away"), m.alias("fixture"))))["fixture"]
    rows = paired.withColumn("fixture", chosen).select(
        "id", "competition", "season", "home_team", "away_team", *[F.col(f"fixture.{c}") for c in FROM_FIXTURE],
        F.coalesce(F.size("meetings"), F.lit(0)).cast("bigint").alias("candidates"))
    return rows.select(*rows.columns[:7], round_number("round_label").alias("round"), *rows.columns[7:])


def best_assignment(shared: np.ndarray) -> np.ndarray:
    """For every row the column assigned to it, or -1, so that no column is
    used twice and the assigned cells have the greatest sum.

    Rows are placed one after the other. Each takes the cheapest chain of moves
    that makes room for it, measured by prices that make all moves so far free.
    """
    rows, columns = shared.shape
    # A column of its own lets every row stay without a partner.
    costs = -np.hstack([shared, np.zeros((rows, rows))]).astype(float)
    held = np.full(columns + rows, -1)
    row_price, price = np.zeros(rows), np.zeros(columns + rows)
    for new in range(rows):
        distance, came_from = np.full(len(price), np.inf), np.full(len(price), -1)
        done = np.zeros(len(price), bool)
        row, at, reached = new, -1, 0.0
        while True:
            through = reached + costs[row] - row_price[row] - price
            closer = ~done & (through < distance)
            distance[closer], came_from[closer] = through[closer], at
            at = int(np.where(done, np.inf, distance).argmin())
            reached, done[at] = distance[at], True
            if held[at] < 0:
                break
            row = held[at]
        row_price[new] += reached
        passed = done & (held >= 0)
        row_price[held[passed]] += reached - distance[passed]
        price[done] -= reached - distance[done]
        while at >= 0:
            before = came_from[at]
            held[at] = held[before] if before >= 0 else new
            at = before
    found = np.full(rows, -1)
    for column in np.flatnonzero(held[:columns] >= 0):
        if shared[held[column], column] > 0:
            found[held[column]] = column
    return found


def _assign(pairs: pd.DataFrame) -> pd.DataFrame:
    table = pairs.pivot_table(index="feed_name", columns="odds_name", values="shared", fill_value=0)
    chosen = best_assignment(table.to_numpy())
    some = chosen >= 0
    return pd.DataFrame({"competition": pairs["competition"].iloc[0], "feed_name": table.index[some],
                         "odds_name": table.columns[chosen[some]],
                         "shared": table.to_numpy()[some, chosen[some]].astype(np.int64)})


def assign_team_names(feed: DataFrame, odds: DataFrame) -> DataFrame:
    """The odds site's name of every club in the feed, without an alias list.

    Matches of the same competition, season, day and score speak for their
    home names being the same club, and their away names. Names are assigned
    one to one within a competition so that the most matches agree. Clubs that
    share no match stay without a name.
    """
    competition = competition_slug("league").alias("competition")
    goals = lambda score: F.when(F.col(score).rlike(r"^\s*[+-]?[0-9]+\s*$"), F.col(score).try_cast("int"))
    day = ["competition", "season", "day", "home_goals", "away_goals"]
    played = feed.where("home_goals is not null and away_goals is not null").select(
        competition, "season", F.to_date("date").alias("day"), "home_goals", "away_goals", "home_team", "away_team").distinct()
    quoted = odds.select("competition", "season", F.to_date("closing_time").alias("day"), goals("home_score").alias("home_goals"),
                         goals("away_score").alias("away_goals"), F.col("home_team").alias("home"), F.col("away_team").alias("away"))
    sides = F.inline(F.array(*[F.struct(F.col(f"{s}_team").alias("feed_name"), F.col(s).alias("odds_name")) for s in ("home", "away")]))
    pairs = (played.join(quoted, day).select("competition", sides).where("feed_name is not null and odds_name is not null")
             .groupBy("competition", "feed_name", "odds_name").agg(F.count("*").alias("shared")))
    # What is left per competition is a table of its clubs' names.
    assigned = pairs.groupBy("competition").applyInPandas(
        _assign, "competition string, feed_name string, odds_name string, shared long")
    names = feed.select(competition, F.explode(F.array("home_team", "away_team")).alias("feed_name")).where(
        "feed_name is not null").distinct()
    return names.join(assigned, ["competition", "feed_name"], "left").select(
        "competition", "feed_name", "odds_name", F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"))


def run_odds_nearest_fixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_fixtures(read_table(spark, tables_dir, "historical_odds"), read_table(spark, tables_dir, "fixtures"))


def run_assign_team_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assign_team_names(run_flatten_fixtures(spark, tables_dir), read_table(spark, tables_dir, "historical_odds"))
