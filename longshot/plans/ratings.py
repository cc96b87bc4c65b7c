"""Club strengths from results, and from the prices that were quoted.

A club's strength says how much it moves the chances of a match. Fitting
strengths once to what was played and once to the opening prices shows which
clubs the market over- or underrates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.functions.rounds import competition_slug
from longshot.sources.tables import read_table

SEASON = ["competition", "season"]
SHARES = ["home", "draw", "away"]
RATINGS = "competition string, season string, club string, matches long, result_rating double, price_rating double"


def fit_chances(home: np.ndarray, away: np.ndarray, shares: np.ndarray, clubs: int) -> np.ndarray:
    """Strengths of clubs 0..n-1 from pairings and how their outcomes divide,
    followed by the home advantage and the draw parameter.

    With x = advantage + s(home) - s(away), the outcomes have chances in
    proportion to exp(x), exp(draw) and exp(-x). The likelihood, less half the
    square of every parameter, has one maximum, which Newton's method finds.
    """
    lead = np.zeros((len(home), clubs + 2))  # by strengths, then advantage, then draw
    np.add.at(lead, (np.arange(len(home)), home), 1.0)
    np.add.at(lead, (np.arange(len(home)), away), -1.0)
    lead[:, clubs] = 1.0
    draw = np.zeros(clubs + 2)
    draw[-1] = 1.0
    total, parameters = shares.sum(axis=1), np.zeros(clubs + 2)
    for _ in range(100):
        x = lead @ parameters
        powers = np.stack([x, np.full_like(x, parameters[-1]), -x], axis=1)
        chances = np.exp(powers - powers.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        edge, level = chances[:, 0] - chances[:, 2], chances[:, 1]
        missed = shares - total[:, None] * chances
        slope = lead.T @ (missed[:, 0] - missed[:, 2]) + draw * missed[:, 1].sum() - parameters
        cross = np.outer(lead.T @ (-total * edge * level), draw)
        curve = (lead.T * (total * (1 - level - edge**2))) @ lead + cross + cross.T + np.outer(draw, draw) * (
            total * level * (1 - level)).sum() + np.eye(clubs + 2)
        step = np.linalg.solve(curve, slope)
        parameters += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-12:
            break
    return parameters


def fit_strengths(home: np.ndarray, away: np.ndarray, shares: np.ndarray, clubs: int) -> np.ndarray:
    """The strengths alone."""
    return fit_chances(home, away, shares, clubs)[:clubs]


def _rate(rows: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for kind, part in rows.groupby("kind"):
        clubs, codes = np.unique(np.r_[part["home_team"], part["away_team"]].astype(str), return_inverse=True)
        home, away = codes[:len(part)], codes[len(part):]
        ratings = np.exp(fit_strengths(home, away, part[SHARES].to_numpy(), len(clubs)))
        played = np.bincount(home, part["n"], len(clubs)) + np.bincount(away, part["n"] * (home != away), len(clubs))
        out[kind] = pd.DataFrame({f"{kind}_rating": ratings, f"{kind}_n": played}, index=clubs)
    both = pd.concat([out.get(k, pd.DataFrame(columns=[f"{k}_rating", f"{k}_n"], dtype=float)) for k in ("result", "price")], axis=1)
    return pd.DataFrame({"competition": rows["competition"].iloc[0], "season": rows["season"].iloc[0], "club": both.index,
                         "matches": both["result_n"].fillna(0).astype(np.int64), "result_rating": both["result_rating"],
                         "price_rating": both["price_rating"]})


def _shares(rows: DataFrame, kind: str, weights: list[Column]) -> DataFrame:
    """How the outcomes of each pairing divide. Matches of one pairing have
    equal chances, so their shares add up."""
    pairing = [*SEASON, "home_team", "away_team"]
    return (rows.select(*pairing, *[w.cast("double").alias(s) for w, s in zip(weights, SHARES)])
            .groupBy(*pairing).agg(*[F.sum(s).alias(s) for s in SHARES], F.count("*").alias("n"))
            .withColumn("kind", F.lit(kind)))


def result_shares(fixtures: DataFrame) -> DataFrame:
    """Home wins, draws and away wins per season and pairing."""
    goals, conceded = F.col("home_goals"), F.col("away_goals")
    played = fixtures.withColumn("competition", competition_slug("league")).where(
        "home_goals is not null and away_goals is not null")
    return _shares(played, "result", [(goals > conceded).cast("int"), (goals == conceded).cast("int"), (goals < conceded).cast("int")])


def club_strengths(fixtures: DataFrame, odds: DataFrame) -> DataFrame:
    """Strengths of every club of a season by results and by opening prices.

    Ratings are exp(strength): 1 is average, and all of a season multiply to 1.
    A club without results, or without prices, has no rating there.
    """
    prices = ["home_win_opening", "draw_opening", "away_win_opening"]
    priced = odds.where("home_team is not null and away_team is not null").where(" and ".join(f"{p} > 0" for p in prices))
    inverse = [1 / F.col(p).cast("double") for p in prices]
    quoted = _shares(priced, "price", [i / sum(inverse[1:], inverse[0]) for i in inverse])
    return result_shares(fixtures).unionByName(quoted).groupBy(*SEASON).applyInPandas(_rate, RATINGS)


def run_club_strengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return club_strengths(read_table(spark, tables_dir, "fixtures"), read_table(spark, tables_dir, "historical_odds"))
