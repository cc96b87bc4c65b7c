"""League tables round by round, and hints for missing team aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longshot.functions.rounds import competition_slug
from longshot.sources.tables import read_table

LEAGUE_ROUND = r"^Regular Season - (-?[0-9]+)\z"
TOTALS = ["played", "won", "drawn", "lost", "goals_for", "goals_against"]


def league_matches(fixtures: DataFrame) -> DataFrame:
    """Matches of numbered league rounds; ``round`` is the number."""
    number = F.regexp_extract("round", LEAGUE_ROUND, 1).try_cast("int")
    return fixtures.select("league", "season", number.alias("round"), "home_team", "away_team", "home_goals", "away_goals"
                           ).where(F.col("round").isNotNull())


def standings_by_round(fixtures: DataFrame) -> DataFrame:
    """The league table after every round in which a match was played.

    A match counts in the round of its label, whenever it was played. Clubs
    yet to play are listed with zeros; clubs equal in points, goal difference
    and goals share a position.
    """
    season, club = ["league", "season"], ["league", "season", "club"]
    matches = league_matches(fixtures)
    played = matches.where("home_goals is not null and away_goals is not null")

    def side(team: str, scored: str, conceded: str) -> Column:
        a, b = F.col(scored), F.col(conceded)
        values = [F.lit(1), (a > b).cast("int"), (a == b).cast("int"), (a < b).cast("int"), a, b]
        return F.struct(F.col(team).alias("club"), *[v.cast("bigint").alias(t) for v, t in zip(values, TOTALS)])

    results = played.select(*season, "round", F.inline(F.array(
        side("home_team", "home_goals", "away_goals"), side("away_team", "away_goals", "home_goals"))))
    clubs = matches.select(*season, F.explode(F.array("home_team", "away_team")).alias("club")).distinct()
    idle = clubs.join(played.select(*season, "round").distinct(), season).select(
        *club, "round", *[F.lit(0).cast("bigint").alias(t) for t in TOTALS])

    so_far = Window.partitionBy(*club).orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = (results.unionByName(idle).groupBy(*club, "round").agg(*[F.sum(t).alias(t) for t in TOTALS])
             .select(*club, "round", *[F.sum(t).over(so_far).alias(t) for t in TOTALS])
             .withColumn("points", 3 * F.col("won") + F.col("drawn")))
    order = Window.partitionBy(*season, "round").orderBy(
        F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"))
    return table.select(*season, "round", "club", F.rank().over(order).alias("position"), *TOTALS, "points")


def alias_suggestions(odds: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Team names that may mean the same club.

    Odds rows and fixtures without a partner are paired where competition,
    season and one team agree; the other team's two names are a suggestion,
    and equal scores speak for it.
    """
    match = ["season", "home_team", "away_team"]

    def goals(score: str) -> Column:
        return F.when(F.col(score).rlike(r"^\s*[+-]?[0-9]+\s*$"), F.col(score).try_cast("int"))

    lost_odds = odds.join(fixtures.select(*match).distinct(), match, "left_anti").select(
        "competition", *match, goals("home_score").alias("home_score"), goals("away_score").alias("away_score"))
    lost_fixtures = fixtures.join(odds.select(*match).distinct(), match, "left_anti").select(
        competition_slug("league").alias("competition"), *match, "home_goals", "away_goals")

    def pairs(shared: str, other: str) -> DataFrame:
        return (lost_odds.withColumnRenamed(other, "odds_name")
                .join(lost_fixtures.withColumnRenamed(other, "fixture_name"), ["competition", "season", shared])
                .where("odds_name != fixture_name")
                .select("competition", "season", "odds_name", "fixture_name",
                        ((F.col("home_score") == F.col("home_goals")) & (F.col("away_score") == F.col("away_goals"))).alias("same"),
                        (F.col("home_score") + F.col("away_score") + F.col("home_goals") + F.col("away_goals"))
                        .isNotNull().alias("known")))

    names = ["competition", "season", "odds_name"]
    found = (pairs("home_team", "away_team").unionByName(pairs("away_team", "home_team"))
             .groupBy(*names, "fixture_name")
             .agg(F.count("*").alias("meetings"), F.count_if(F.col("known") & F.col("same")).alias("same_score"),
                  F.count_if(F.col("known") & ~F.col("same")).alias("other_score")))
    return found.withColumn("place", F.rank().over(Window.partitionBy(*names).orderBy(F.desc("same_score"))))


def run_standings_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings_by_round(read_table(spark, tables_dir, "fixtures"))


def run_alias_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alias_suggestions(read_table(spark, tables_dir, "historical_odds"), read_table(spark, tables_dir, "fixtures"))
