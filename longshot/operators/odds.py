"""Odds rows from paired odds and score payloads.

The first rule that applies decides what becomes of a match:

1. an odds value or the score object is absent (its key is missing where it
   belongs): dropped;
2. a score is absent: ``no_score``, both scores NULL; but dropped if another
   value has a wrong type;
3. a value has a wrong type (no object where one belongs, no usable epoch):
   ``placeholder``, with 1899-01-01 times and NULL prices and scores;
4. otherwise ``ok``.

Telling an absent key from a wrong type takes a walk through the document, so
a small Python helper does it in ``mapInPandas`` over the paired rows (one per
match page, after decoding and pairing have run JVM-side). Times, ids and
output typing are Spark expressions again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.documents import is_complete_json
from longshot.functions.urls import match_id
from longshot.operators.ingest import FIRST_SECOND, LAST_SECOND, epoch_to_wall_clock

# Market of 1X2 full-time prices, and the outcomes home, draw and away.
MARKET = "E-1-2-0-0-0"
OUTCOMES = ("0", "1", "2")
PLACEHOLDER_TIME = "1899-01-01 00:00:00"
SCORE_KEYS = ("homeResult", "awayResult")

CLASSIFIED = ("match_url string, competition string, season string, home_team string, "
              "away_team string, status string, opening_epoch double, closing_epoch double, "
              "home_win_opening float, draw_opening float, away_win_opening float, "
              "home_win_closing float, draw_closing float, away_win_closing float, "
              "home_score string, away_score string")


ABSENT, WRONG = object(), object()
NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*").fullmatch
INTEGER = re.compile(r"\s*(\+|(-))?0*([0-9]+)\s*").fullmatch
# Longer whole numbers in JSON are read as floats: Python refuses to parse
# very long ones, and floats end at 10**308.
LONGEST_WHOLE = 300


def _find(document, *path):
    """The value at a path, ABSENT where an object lacks a key, or WRONG where
    something else stands in an object's place."""
    for key in path:
        if not isinstance(document, dict):
            return WRONG
        if key not in document:
            return ABSENT
        document = document[key]
    return document


def _is_number(value) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _price(value) -> float | None:
    if _is_number(value) or isinstance(value, str) and NUMBER(value):
        return float(value)
    return None


def _score(value) -> str | None:
    """A whole number or its text as decimal digits, whatever its length."""
    if isinstance(value, int) and not isinstance(value, bool):
        return str(value)
    found = INTEGER(value) if isinstance(value, str) else None
    return found and (found[2] or "" if found[3] != "0" else "") + found[3]


def _parsed(text: str):
    return json.loads(text, parse_int=lambda n: int(n) if len(n) <= LONGEST_WHOLE else float(n))


def _paths(bookie_id: str) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Where a payload holds a bookmaker's two epochs and six prices, and the two scores."""
    market = ("d", "oddsdata", "back", MARKET)
    return ([(*market, part, bookie_id, "0") for part in ("openingChangeTime", "changeTime")],
            [(*market, part, bookie_id, outcome) for part in ("openingOdd", "odds") for outcome in OUTCOMES],
            [("d", key) for key in SCORE_KEYS])


def _cut(value, paths: list[tuple]):
    """A document with nothing but the given paths. Whatever is absent stays
    absent, and an object or array where none belongs becomes null."""
    if not all(paths):
        return None if isinstance(value, (dict, list)) else value
    if not isinstance(value, dict):
        return None
    return {key: _cut(value[key], [p[1:] for p in paths if p[0] == key])
            for key in dict.fromkeys(p[0] for p in paths) if key in value}


def needed_parts(decoded: DataFrame, bookie_id: str = "16") -> DataFrame:
    """Decoded payloads cut down to what one bookmaker's odds rows need, a few
    hundred bytes each. A text that isn't JSON becomes empty; NULL stays NULL."""
    paths = sum(_paths(bookie_id), [])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [json.dumps(_cut(_parsed(text), paths)) if complete else None if text is None else ""
                     for text, complete in zip(pdf["plaintext"], pdf["complete"])]
            yield pdf.drop(columns="complete").assign(plaintext=pd.Series(texts, pdf.index, object))
    return decoded.withColumn("complete", is_complete_json("plaintext")).mapInPandas(run, decoded.schema)


def classify(odds_text: str, score_text: str, bookie_id: str) -> tuple:
    """(status, opening epoch, closing epoch, six prices, two scores)."""
    odds, score = _parsed(odds_text), _parsed(score_text)
    epoch_paths, price_paths, score_paths = _paths(bookie_id)
    epochs, prices = ([_find(odds, *path) for path in paths] for paths in (epoch_paths, price_paths))
    scores = [_find(score, *path) for path in score_paths]

    unusable = [not _is_number(e) or not FIRST_SECOND <= e <= LAST_SECOND for e in epochs]
    wrong = any(unusable) or any(v is WRONG for v in prices + scores)
    if any(v is ABSENT for v in epochs + prices) or _find(score, "d") is ABSENT:
        status = "dropped"
    elif any(v is ABSENT for v in scores):
        status = "dropped" if wrong else "no_score"
    else:
        status = "placeholder" if wrong else "ok"
    if status in ("dropped", "placeholder"):
        return (status,) + (None,) * 10
    goals = [None, None] if status == "no_score" else map(_score, scores)
    return (status, *map(float, epochs), *map(_price, prices), *goals)


def _classifier(bookie_id: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [classify(o, s, bookie_id) for o, s in zip(pdf["odds_text"], pdf["score_text"])]
            out = pd.DataFrame(rows, columns=[
                "status", "opening_epoch", "closing_epoch", "home_win_opening", "draw_opening",
                "away_win_opening", "home_win_closing", "draw_closing", "away_win_closing",
                "home_score", "away_score"])
            keep = pdf[["match_url", "competition", "season", "home_team", "away_team"]].reset_index(drop=True)
            yield pd.concat([keep, out], axis=1)
    return run


def extract_odds(paired: DataFrame, bookie_id: str = "16", bookie_name: str = "Northbet",
                 zone: str = "UTC", keep_dropped: bool = False) -> DataFrame:
    """One typed odds row per paired match page (needs ``match_url``,
    ``odds_text``, ``score_text`` and the link's ``competition``, ``season``,
    ``home_team``, ``away_team``). Dropped matches, and matches without a
    usable id, are removed unless ``keep_dropped``."""
    cols = ["match_url", "odds_text", "score_text", "competition", "season", "home_team", "away_team"]
    classified = paired.select(*cols).mapInPandas(_classifier(bookie_id), CLASSIFIED)
    placeholder = F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz")
    valued = F.col("status").isin("ok", "no_score")

    def at(epoch: str):
        return F.when(valued, epoch_to_wall_clock(epoch, zone)) \
            .otherwise(placeholder)
    out = classified.select(
        "match_url", match_id("match_url").alias("id"), F.lit(bookie_name).alias("bookie"),
        "competition", "season", "home_team", "away_team",
        at("opening_epoch").alias("opening_time"), at("closing_epoch").alias("closing_time"),
        "home_win_opening", "draw_opening", "away_win_opening",
        "home_win_closing", "draw_closing", "away_win_closing",
        "home_score", "away_score", "status")
    return out if keep_dropped else usable_odds(out)


def usable_odds(rows: DataFrame) -> DataFrame:
    """Without dropped matches and matches that have no id."""
    usable = (F.col("status") != "dropped") & F.col("id").isNotNull() & (F.col("id") != "")
    return rows.where(usable).drop("match_url")
