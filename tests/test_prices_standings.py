"""Price histories, best prices, betting returns, league tables and aliases."""

from __future__ import annotations

import json
from itertools import groupby

import pytest

from longshot.operators.odds import MARKET, _price
from longshot.plans import odds, prices, prices_sql, publish, standings, standings_sql
from tests.conftest import duck, same_rows, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (prices.run_betting_returns, prices_sql.BETTING_RETURNS_SQL),
    (standings.run_standings_by_round, standings_sql.STANDINGS_BY_ROUND_SQL),
    (standings.run_alias_suggestions, standings_sql.ALIAS_SUGGESTIONS_SQL),
], ids=["betting_returns", "standings", "aliases"])
def test_matches_sql(spark, job, sql, scale):
    same_rows(job(spark, tables_dir(scale)), duck(tables_dir(scale), sql))


def _readings(spark, folder):
    """(match, bookmaker, seq, prices) from the decoded payloads, read in plain Python."""
    for row in odds.run_decode_payloads(spark, folder).collect():
        try:
            books = json.loads(row.plaintext or "")["d"]["oddsdata"]["back"][MARKET]["odds"]
        except (ValueError, KeyError, TypeError):
            continue
        if "match-event" in row.response_url and isinstance(books, dict):
            for bookie, quoted in books.items():
                if isinstance(quoted, dict):
                    yield row.match_url, bookie, row.seq, tuple(_price(quoted.get(o)) for o in "012")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_history(spark, scale):
    expected = []
    for _, series in groupby(sorted(set(_readings(spark, tables_dir(scale)))), lambda r: r[:2]):
        last, n = None, 0
        for url, bookie, seq, quoted in series:
            if quoted != last:
                n, last = n + 1, quoted
                expected.append((url, bookie, seq, n))
    readings = prices._readings(spark, tables_dir(scale))
    assert expected
    for span in (prices.SEQ_SPAN, 50):  # short spans exercise what they hand on
        got = prices.price_history(readings, span).select("match_url", "bookie_id", "seq", "change_no")
        same_rows(got, expected)


def test_best_prices(spark, small):
    latest = {}
    for url, bookie, seq, quoted in _readings(spark, small):
        latest.setdefault(url, {}).setdefault(seq, {})[bookie] = quoted
    got = {r.match_url: r for r in prices.run_best_market_prices(spark, small).collect()}
    assert got.keys() == latest.keys()
    for url, captures in latest.items():
        books = captures[max(captures)]
        best = [max((q[i] for q in books.values() if q[i] and q[i] > 0), default=None) for i in range(3)]
        row = got[url]
        assert row.bookies == len(books)
        assert [row.best_home_win, row.best_draw, row.best_away_win] == pytest.approx(best)
        assert row.best_book is None or row.own_book is None or row.best_book <= row.own_book


def test_league_publish_leaves_other_leagues_alone(spark, small):
    before = publish.run_publish_odds(spark, small)
    after = publish.run_publish_league_odds(spark, small)
    others = "competition != 'premier-league'"
    assert after.count() == after.select("id").distinct().count()
    assert after.where(others).exceptAll(before.where(others)).count() == 0
    assert after.exceptAll(before).count() > 0


def test_landed_fixtures_keep_one_row_per_key(spark, small):
    rows = publish.run_publish_landed_fixtures(spark, small)
    assert rows.count() == rows.select("round", "home_team", "away_team").distinct().count() > 0
