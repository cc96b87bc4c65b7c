"""Nearest fixtures, name assignment and club strengths against plain versions."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest

from longshot.plans import fixtures, matching, ratings
from longshot.sources.tables import read_table
from tests.conftest import tables_dir


def test_assignments_are_the_best_possible():
    rng = np.random.default_rng(1)
    for _ in range(300):
        shared = rng.integers(0, 5, rng.integers(1, 6, 2)) * rng.integers(0, 2)
        chosen = matching.best_assignment(shared)
        used = chosen[chosen >= 0]
        assert len(set(used)) == len(used) and all(shared[i, j] > 0 for i, j in enumerate(chosen) if j >= 0)
        wide = np.hstack([shared, np.zeros((len(shared),) * 2, int)])
        best = max(sum(wide[i, j] for i, j in enumerate(p)) for p in permutations(range(wide.shape[1]), len(wide)))
        assert sum(shared[i, j] for i, j in enumerate(chosen) if j >= 0) == best


def test_names_are_found_without_aliases(spark):
    """At least 95 % of the clubs whose spelling is in the alias list get the
    name it gives, though the list isn't read."""
    folder = tables_dir("sf0.1")
    got = matching.run_assign_team_names(spark, folder).toPandas()
    assert not got.duplicated(["competition", "feed_name"]).any()
    assert not got.dropna(subset="odds_name").duplicated(["competition", "odds_name"]).any()
    assert ((got.shared > 0) == got.odds_name.notna()).all()
    aliases = dict(read_table(spark, folder, "team_aliases").collect())
    listed = got[got.feed_name.isin(list(aliases))]
    assert len(listed) > 10 and (listed.feed_name.map(aliases) == listed.odds_name).mean() >= 0.95


def test_names_of_an_empty_feed(spark):
    folder = tables_dir("odd")
    feed = fixtures.run_flatten_fixtures(spark, folder)
    assert matching.assign_team_names(feed.limit(0), read_table(spark, folder, "historical_odds")).collect() == []


def test_strengths_are_at_the_maximum():
    rng = np.random.default_rng(2)
    home, away = rng.integers(0, 6, (2, 80))
    shares = rng.dirichlet([2, 1, 1], 80)

    def value(p):
        x, draw = p[6] + p[home] - p[away], p[7]
        powers = np.stack([x, np.full(80, draw), -x], axis=1)
        return (shares * (powers - np.log(np.exp(powers).sum(axis=1, keepdims=True)))).sum() - (p @ p) / 2

    found = ratings.fit_strengths(home, away, shares, 6)
    # The other two parameters by a plain search, then no direction leads up.
    best = max(((value(np.r_[found, h, c]), h, c) for h in np.linspace(-1, 1, 201) for c in np.linspace(-1, 1, 201)))
    for i in range(6):
        for step in (-0.02, 0.02):
            moved = np.r_[found, best[1:]]
            moved[i] += step
            assert value(moved) < best[0]
    assert abs(found.sum()) < 1e-9


def test_strengths_of_every_season(spark):
    got = ratings.run_club_strengths(spark, tables_dir("sf0.01")).toPandas()
    assert not got.duplicated(["competition", "season", "club"]).any() and len(got) > 30
    for column in ("result_rating", "price_rating"):
        logs = got.assign(log=np.log(got[column])).groupby(["competition", "season"]).log.sum()
        assert np.allclose(logs, 0, atol=1e-8) and got[column].notna().any()
    assert ((got.matches > 0) == got.result_rating.notna()).all()
    played = read_table(spark, tables_dir("sf0.01"), "fixtures").where("home_goals is not null and away_goals is not null")
    assert got.matches.sum() == 2 * played.count()
    assert np.corrcoef(*np.log(got[["result_rating", "price_rating"]].dropna().to_numpy().T))[0, 1] > 0
