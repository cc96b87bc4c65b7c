"""Season forecasts, bookmaker accuracy and fetch plans against plain versions."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest

from longshot.operators.odds import MARKET, _price, _score
from longshot.plans import accuracy, crawl, forecast, odds, standings
from longshot.sources.tables import read_table
from tests.conftest import tables_dir


def test_title_chances_equal_all_ways_to_finish():
    points, home, away = np.array([4, 3, 3, 0]), np.array([0, 1, 2, 3]), np.array([1, 2, 0, 1])
    left, chances = np.array([1, 2, 1, 1]), np.random.default_rng(3).dirichlet([2, 1, 2], 4)
    games = [(h, a, p) for h, a, n, p in zip(home, away, left, chances) for _ in range(n)]
    want = np.zeros(4)
    for outcomes in product(range(3), repeat=len(games)):
        final, chance = points.copy(), 1.0
        for (h, a, p), o in zip(games, outcomes):
            final[h] += (3, 1, 0)[o]
            final[a] += (0, 1, 3)[o]
            chance *= p[o]
        want += chance * (final == final.max()) / (final == final.max()).sum()
    assert np.abs(forecast.play_out(points, home, away, left, chances) - want).max() < 0.01


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecasts_of_unfinished_seasons(spark, scale):
    fixtures = read_table(spark, tables_dir(scale), "fixtures")
    got = forecast.season_forecast(fixtures).toPandas()
    season = ["league", "season"]
    assert len(got) and not got.duplicated([*season, "club"]).any()
    assert np.allclose(got.groupby(season).title_chance.sum(), 1)
    games = standings.league_matches(fixtures).toPandas()
    open_games = games[games.home_goals.isna() | games.away_goals.isna()]
    assert set(map(tuple, got[season].to_numpy())) == set(map(tuple, open_games[season].to_numpy()))
    table = standings.standings_by_round(fixtures).toPandas().sort_values("round").groupby([*season, "club"]).last()
    for r in got.itertuples():
        mine = open_games[(open_games.league == r.league) & (open_games.season == r.season)
                          & ((open_games.home_team == r.club) | (open_games.away_team == r.club))]
        assert r.matches_left == len(mine)
        assert r.points == (table.points.get((r.league, r.season, r.club), 0))
        assert r.points <= r.expected_points <= r.points + 3 * r.matches_left
    leader = got.groupby(season).points.transform("max")
    assert (got.title_chance[got.points + 3 * got.matches_left < leader] == 0).all()


def test_forecast_without_results(spark):
    rows = [("EPL", "2025-2026", f"Regular Season - {i}", *pair, None, None) for i, pair in enumerate(["AB", "BA", "AC"])]
    schema = "league string, season string, round string, home_team string, away_team string, home_goals int, away_goals int"
    got = {r.club: r for r in forecast.season_forecast(spark.createDataFrame(rows, schema)).collect()}
    assert [round(got[c].expected_points, 9) for c in "ABC"] == [4.0, round(8 / 3, 9), round(4 / 3, 9)]
    finished = [("EPL", "2025-2026", "Regular Season - 1", "A", "B", 1, 0)]
    assert forecast.season_forecast(spark.createDataFrame(finished, schema)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_losses_of_all_bookmakers(spark, scale):
    losses = defaultdict(dict)
    for row in odds.run_pair_match_payloads(spark, tables_dir(scale)).collect():
        try:
            score = json.loads(row.score_text)["d"]
            home, away = (int(_score(score[k])) for k in ("homeResult", "awayResult"))
            market = json.loads(row.odds_text)["d"]["oddsdata"]["back"][MARKET]
        except (KeyError, TypeError):
            continue
        for phase, part in (("opening", "openingOdd"), ("closing", "odds")):
            books = market.get(part) if isinstance(market, dict) else None
            for book, quoted in (books if isinstance(books, dict) else {}).items():
                found = [_price(quoted.get(o)) for o in "012"] if isinstance(quoted, dict) else [None]
                if all(p is not None and p > 0 for p in found):
                    inverse = [1 / float(np.float32(p)) for p in found]
                    happened = 0 if home > away else 1 if home == away else 2
                    losses[book, phase][row.match_url] = -math.log(inverse[happened] / sum(inverse))
    got = {(r.bookie_id, r.phase): r[2:] for r in accuracy.run_bookmaker_accuracy(spark, tables_dir(scale)).collect()}
    assert got.keys() == losses.keys() and ("16", "closing") in got
    mean = lambda values: sum(values) / len(values) if values else None
    for (book, phase), mine in losses.items():
        own = losses["16", phase]
        both = [m for m in mine if m in own]
        want = (len(mine), mean(mine.values()), len(both), mean([mine[m] for m in both]), mean([own[m] for m in both]))
        assert got[book, phase] == pytest.approx(want, nan_ok=True)


def _page(*matches: str) -> str:
    """A listing page made up for the test."""
    return "".join(f'<div class="hover:bg-[#f9e9cc]"><a href="/{m}/">x</a></div>' for m in matches)


def test_pages_that_change_often_come_first(spark):
    start, rows, rng = datetime(2025, 1, 30), [], np.random.default_rng(4)
    rates = {"fast": 1.0, "slow": 0.1, "still": 0.0}
    for name, rate in rates.items():
        at, shown = 0.0, 0
        for _ in range(400):
            rows.append(("c", "s", name, 1, start + timedelta(days=at), _page(str(shown))))
            gap = float(rng.choice([0.25, 1.0, 3.0]))
            at, shown = at + gap, shown + int(rng.poisson(rate * gap))
    rows += [rows[0], ("c", "s", "once", 1, start, '<a class="pagination-link" data-number="2">2</a>')]
    listing = spark.createDataFrame(rows, "competition string, season string, url string, page int, fetched_at timestamp_ntz, html string")
    got = crawl.fetch_plan(listing, 10).collect()
    assert [(r.place, r.url) for r in got] == [(1, "fast"), (2, "slow"), (3, "once#/page/2/"), (4, "once"), (5, "still")]
    assert got[0].changes_per_day == pytest.approx(1.0, rel=0.25) and got[1].changes_per_day == pytest.approx(0.1, rel=0.4)
    assert got[4].changes == 0 and got[4].intervals == 399 and got[4].changes_per_day < 0.001
    assert [r.url for r in crawl.fetch_plan(listing, 2).collect()] == ["fast", "slow"]


def test_plan_over_stored_pages(spark):
    got = crawl.run_listing_fetch_plan(spark, tables_dir("sf0.01")).collect()
    expected = {r.url for r in odds.run_expected_listing_pages(spark, tables_dir("sf0.01")).collect()}
    assert {r.url for r in got} == expected and got[0].intervals > 0 and got[0].changes > 0
    assert crawl.fetch_plan(read_table(spark, tables_dir("odd"), "listing_html").limit(0), 5).collect() == []
