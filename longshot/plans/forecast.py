"""Forecasts of unfinished seasons from the results so far."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.functions.rounds import competition_slug
from longshot.plans.ratings import SEASON, SHARES, fit_chances, result_shares
from longshot.plans.standings import league_matches
from longshot.sources.tables import read_table

# Seasons played out at random. A title chance is then off by 0.0025 at most
# in two of three cases, and practically never by 0.01.
TRIALS = 40_000
FORECAST = ("league string, season string, club string, points long, matches_left long, "
            "expected_points double, title_chance double")


def outcome_chances(results: pd.DataFrame, home: np.ndarray, away: np.ndarray) -> np.ndarray:
    """Chances of home win, draw and away win of pairings. A club without
    results is average; without any results all three are equally likely."""
    clubs, codes = np.unique(np.r_[results["home_team"], results["away_team"]].astype(str), return_inverse=True)
    n = len(results)
    fit = fit_chances(codes[:n], codes[n:], results[SHARES].to_numpy(), len(clubs)) if n else np.zeros(2)
    strengths = dict(zip(clubs, fit))
    x = fit[-2] + np.array([strengths.get(h, 0.0) - strengths.get(a, 0.0) for h, a in zip(home, away)])
    chances = np.exp(np.stack([x, np.full_like(x, fit[-1]), -x], axis=1))
    return chances / chances.sum(axis=1, keepdims=True)


def play_out(points: np.ndarray, home: np.ndarray, away: np.ndarray, left: np.ndarray, chances: np.ndarray,
             trials: int = TRIALS) -> np.ndarray:
    """Each club's chance to have the most points after all open matches;
    clubs level at the top share it."""
    rng = np.random.default_rng(0)
    final = np.repeat(points[:, None], trials, axis=1)
    for h, a, n, p in zip(home, away, left, chances):
        won, drawn, lost = rng.multinomial(n, p, trials).T
        final[h] += 3 * won + drawn
        final[a] += 3 * lost + drawn
    first = final == final.max(axis=0)
    return (first / first.sum(axis=0)).mean(axis=1)


def _forecast(rows: pd.DataFrame) -> pd.DataFrame:
    """Forecasts of a competition's season, one league label after the other."""
    rows, out = rows.sort_values(["home_team", "away_team"]), []
    results = rows[rows["kind"] == "result"]
    for league, games in rows[rows["kind"] == "league"].groupby("league"):
        names = games[["home_team", "away_team"]].to_numpy().astype(str)
        clubs, codes = np.unique(names, return_inverse=True)
        home, away = codes.reshape(-1, 2).T
        won, drawn, lost = games[SHARES].to_numpy().astype(np.int64).T
        left = games["n"].to_numpy()
        chances = outcome_chances(results, *names.T)

        def per_club(at_home: np.ndarray, as_guest: np.ndarray) -> np.ndarray:
            return np.bincount(home, at_home, len(clubs)) + np.bincount(away, as_guest, len(clubs))

        points = per_club(3 * won + drawn, 3 * lost + drawn).astype(np.int64)
        ahead = per_club(left * (chances @ [3, 1, 0]), left * (chances @ [0, 1, 3]))
        is_open = left > 0
        out.append(pd.DataFrame({
            "league": league, "season": games["season"].iloc[0], "club": clubs, "points": points,
            "matches_left": per_club(left, left * (home != away)).astype(np.int64), "expected_points": points + ahead,
            "title_chance": play_out(points, home[is_open], away[is_open], left[is_open], chances[is_open])}))
    return pd.concat(out) if out else pd.DataFrame(columns=[c.split()[0] for c in FORECAST.split(", ")])


def season_forecast(fixtures: DataFrame) -> DataFrame:
    """Expected final points and title chance of every club in each season
    that has league matches without a result.

    Chances of open matches come from strengths fitted to all results of the
    competition's season. Spark reduces matches to one row per pairing, so a
    season is small however many rows it has.
    """
    season = ["league", "season"]
    goals, conceded = F.col("home_goals"), F.col("away_goals")
    pairings = league_matches(fixtures).groupBy(*season, "home_team", "away_team").agg(
        *[F.count_if(outcome).cast("double").alias(s) for outcome, s in zip(
            [goals > conceded, goals == conceded, goals < conceded], SHARES)],
        F.count_if(goals.isNull() | conceded.isNull()).alias("n"))
    unfinished = pairings.where("n > 0").select(*season).distinct()
    games = pairings.join(unfinished, season, "left_semi").withColumns(
        {"competition": competition_slug("league"), "kind": F.lit("league")})
    results = result_shares(fixtures).join(games.select(*SEASON).distinct(), SEASON, "left_semi")
    return games.unionByName(results, allowMissingColumns=True).groupBy(*SEASON).applyInPandas(_forecast, FORECAST)


def run_season_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_forecast(read_table(spark, tables_dir, "fixtures"))
