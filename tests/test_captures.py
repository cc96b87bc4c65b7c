"""Listing pages, payload decoding, pairing and odds extraction."""

from __future__ import annotations

from datetime import datetime
from html.parser import HTMLParser

import json
import pytest
from pyspark.sql import functions as F

from longshot.functions.documents import is_complete_json
from longshot.operators.odds import _cut, _paths, classify, extract_odds, needed_parts
from longshot.plans import odds as J
from longshot.plans import odds_sql as Q
from longshot.sources import listing as L
from tests.conftest import duck, rows_of, same_rows, tables_dir

CASES = [
    ("run_listing_page_counts", Q.LISTING_PAGE_COUNTS_SQL),
    ("run_expected_listing_pages", Q.EXPECTED_LISTING_PAGES_SQL),
    ("run_missing_listing_pages", Q.MISSING_LISTING_PAGES_SQL),
    ("run_match_ids", Q.MATCH_IDS_SQL),
    ("run_capture_volume", Q.CAPTURE_VOLUME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0][4:] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    same_rows(getattr(J, job)(spark, folder), duck(folder, sql))


M = {"d": {"oddsdata": {"back": {"E-1-2-0-0-0": {
    "openingOdd": {"16": {"0": 4.0, "1": 3.5, "2": 1.8}}, "odds": {"16": {"0": 4.2, "1": 3.6, "2": 1.75}},
    "openingChangeTime": {"16": {"0": 1754000000}}, "changeTime": {"16": {"0": 1755284000}}}}}}}


def _odds(**change):
    import copy
    import json
    doc = copy.deepcopy(M)
    market = doc["d"]["oddsdata"]["back"]["E-1-2-0-0-0"]
    for path, value in change.items():
        *head, last = path.split("__")
        target = market
        for k in head:
            target = target[k]
        if value is KeyError:
            del target[last]
        else:
            target[last] = value
    return json.dumps(doc)


SCORE = '{"d": {"homeResult": "2", "awayResult": "1"}}'


def parts_of(*texts):
    """Payloads cut down to what is read of them."""
    paths = sum(_paths("16"), [])
    return [json.dumps(_cut(json.loads(text), paths)) for text in texts]


@pytest.mark.parametrize("odds,score,status", [
    (_odds(), SCORE, "ok"),
    (_odds(), '{"d": {"homeResult": "2"}}', "no_score"),
    (_odds(openingOdd__16=KeyError), SCORE, "dropped"),
    (_odds(openingOdd__16=[4.0, 3.5, 1.8]), SCORE, "placeholder"),
    (_odds(openingOdd=None), SCORE, "placeholder"),
    (_odds(changeTime__16__0="soon"), SCORE, "placeholder"),
    (_odds(changeTime__16__0="soon"), '{"d": {"homeResult": "2"}}', "dropped"),
    (_odds(openingOdd__16__1=KeyError), SCORE, "dropped"),
    (_odds(), '{"x": 1}', "dropped"),
    (_odds(), '{"d": []}', "placeholder"),
])
def test_classification(odds, score, status):
    assert classify(odds, score, "16")[0] == status
    assert classify(*parts_of(odds, score), "16") == classify(odds, score, "16")


def test_needed_parts_are_small(spark):
    """The payload is made up for the test."""
    odds = json.loads(_odds())
    odds["d"]["oddsdata"]["back"]["E-1-2-0-0-0"]["odds"].update({str(b): {"0": "1.5"} for b in range(100, 900)})
    texts = [json.dumps(odds), "no JSON", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, plaintext string")
    got = [r.plaintext for r in needed_parts(rows).orderBy("seq").collect()]
    assert got[1:] == ["", None] and len(got[0]) < 500 and json.loads(got[0]) == json.loads(parts_of(_odds(), "{}")[0])


def test_values_and_blanks():
    got = classify(_odds(openingOdd__16__1="", odds__16__2="null"), '{"d": {"homeResult": 2, "awayResult": ""}}', "16")
    assert got == ("ok", 1754000000.0, 1755284000.0, 4.0, None, 1.8, 4.2, 3.6, None, "2", None)


def test_extract_odds_row(spark):
    paired = spark.createDataFrame(
        [("https://h.example/football/x/y/a-b-Zz9/", _odds(), SCORE, "premier-league", "2025-2026", "A", "B"),
         ("https://h.example/football/x/y/", _odds(), SCORE, "premier-league", "2025-2026", "C", "D")],
        "match_url string, odds_text string, score_text string, competition string, season string, "
        "home_team string, away_team string")
    rows = extract_odds(paired).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.id, r.status, r.home_score, r.away_score) == ("Zz9", "ok", "2", "1")
    assert r.opening_time == datetime(2025, 7, 31, 22, 13, 20)
    assert abs(r.home_win_opening - 4.0) < 1e-6


def test_links_parser_edge_cases():
    # Invented listing markup: a row without href, entities, a single title.
    html = ('<div class="x hover:bg-[#f9e9cc]"><a href="/m/a-b-1/"></a><a title="A &amp; Co"></a>'
            '<a title=""></a><a title="B"></a></div>'
            '<div class="hover:bg-[#f9e9cc]"><a title="C"></a><a href="/m/2/"></a></div>'
            '<div class="hover:bg-[#f9e9cc] y"><a href="/m/3/"><span>t</span></a><a title="Ü"></a></div>'
            '<a class="pagination-link" data-number="3">3</a>')
    assert L.match_rows(html) == [("/m/a-b-1/", "A & Co", "B"), ("/m/3/", "Ü", None)]


def test_links_keep_repeats(spark):
    folder = tables_dir("odd")
    links = J.run_extract_match_links(spark, folder)
    listing = spark.read.parquet(f"{folder}/listing_html.parquet").collect()
    expected = sum(len(L.match_rows(r.html)) for r in listing)
    assert links.count() == expected


def test_approx_listed_matches_within_bound(spark):
    folder = tables_dir("sf0.01")
    approx = {(r[0], r[1]): r[2] for r in J.run_approx_listed_matches(spark, folder).collect()}
    links = L.extract_match_links(spark.read.parquet(f"{folder}/listing_html.parquet"))
    exact = {(r[0], r[1]): r[2] for r in links.groupBy("competition", "season")
             .agg(F.countDistinct("url")).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_capture_outcomes_account_for_every_page(spark):
    folder = tables_dir("odd")
    out = J.run_capture_outcomes(spark, folder)
    links = L.extract_match_links(spark.read.parquet(f"{folder}/listing_html.parquet"))
    urls = links.select("url").union(
        spark.read.parquet(f"{folder}/responses.parquet").select("match_url")).distinct().count()
    assert out.count() == urls == out.select("url").distinct().count()
    extracted = J.run_extract_match_odds(spark, folder)
    counts = dict(out.groupBy("outcome").count().collect())
    assert counts.get("ok", 0) == extracted.where("status = 'ok'").count()


def test_league_load_replay(spark):
    folder = tables_dir("odd")
    first = rows_of(J.run_odds_league_load(spark, folder))
    second = rows_of(J.run_odds_league_load(spark, folder))
    assert first == second
    assert len(first) == len({r[0] for r in first})


@pytest.mark.parametrize("text, whole", [
    ("{}", True), ('{"a": 1}\n', True), ("[1, 2]", True), ("7", True), ('{"a": 1, "a": 2}', True), ("{}}", False),
    ("{} {}", False), ("{}, {}", False), ('{"a": 1} junk', False), ('{"a": 1', False), ("", False), (None, False),
])
def test_complete_json(spark, text, whole):
    """Texts are made up for the test."""
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(is_complete_json("t")).first()[0] is whole


def test_classification_rules_in_order():
    """Payloads are made up for the test: two faults at once, and odd values."""
    fine = '{"d": {"homeResult": "2", "awayResult": "1"}}'
    assert classify(_odds(openingOdd__16__1=2.0), fine, "16")[0] == "ok"
    absent_and_wrong = json.loads(_odds())
    market = absent_and_wrong["d"]["oddsdata"]["back"]["E-1-2-0-0-0"]
    market["odds"] = None
    assert classify(json.dumps(absent_and_wrong), fine, "16")[0] == "placeholder"
    assert classify(json.dumps(absent_and_wrong), '{"d": {"homeResult": "2"}}', "16")[0] == "dropped"
    del market["openingOdd"]["16"]
    assert classify(json.dumps(absent_and_wrong), fine, "16")[0] == "dropped"
    late = json.loads(_odds())
    late["d"]["oddsdata"]["back"]["E-1-2-0-0-0"]["changeTime"]["16"]["0"] = 10**15
    assert classify(json.dumps(late), fine, "16")[0] == "placeholder"
    for text, goals in (("2.0", None), ("1e1", None), ("1_0", None), (" 03 ", "3")):
        score = json.dumps({"d": {"homeResult": text, "awayResult": "0"}})
        assert classify(_odds(), score, "16")[-2:] == (goals, "0")


def test_page_numbers_in_any_quoting(spark):
    """Pages are made up for the test."""
    pages = ["<a class='x pagination-link' data-number='7'>", "<a class=pagination-link data-number=12>",
             '<a data-class="pagination-link" data-number="9">', None]
    rows = spark.createDataFrame([(p,) for p in pages], "html string")
    assert [r[0] for r in rows.select(L._page_count("html")).collect()] == [7, 12, 1, 1]


def test_very_long_numbers_stop_nothing():
    digits = "7" * 5000
    for text, goals in ((digits, digits), (f" -00{digits}", f"-{digits}"), ("-0", "0"), ("+000", "0")):
        score = json.dumps({"d": {"homeResult": text, "awayResult": "1"}})
        assert classify(_odds(), score, "16")[-2:] == (goals, "1")
    number = '{"d": {"homeResult": %s, "awayResult": 1}}' % digits
    assert classify(_odds(), number, "16")[-2:] == (None, "1")


class _Tags(HTMLParser):
    def __init__(self):
        super().__init__()
        self.seen = []

    def handle_starttag(self, tag, attrs):
        self.seen.append((tag, attrs))

    def handle_endtag(self, tag):
        self.seen.append(tag)


@pytest.mark.parametrize("html, plain", [
    ('<!DOCTYPE html><script src="a.js"></script><div class="a b"><a title="A &amp; Co">1 > 0</a><br/></div>', True),
    ('<script>"<a>"</script><a>', False), ("<a title='x'></a>", False), ('<a title="&copy x">', False),
    ("1 < 2<b>", False), ("<!-- <a> --><b>", False), ("<title><b></title><i>", False), ("", True),
])
def test_plain_pages_are_read_without_the_slow_parser(monkeypatch, html, plain):
    """Pages are made up for the test."""
    expected, got, fed = _Tags(), _Tags(), []
    expected.feed(html)
    expected.close()
    monkeypatch.setattr(got, "feed", lambda text: (fed.append(text), HTMLParser.feed(got, text)))
    L.read_tags(got, html)
    assert got.seen == expected.seen and bool(fed) is not plain
