"""Price histories, best prices across bookmakers, and betting returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longshot.functions import outcomes
from longshot.functions.codec import with_plaintext
from longshot.functions.documents import is_complete_json
from longshot.functions.urls import match_id
from longshot.operators.odds import MARKET, OUTCOMES
from longshot.plans.odds import BOOKIE_ID, payload_key
from longshot.sources.responses import DAT_MARK, ODDS_MARK
from longshot.sources.tables import materialize, read_table

PRICES = ["home_win", "draw", "away_win"]
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Captures numbered in one task: a match that is polled all the time has far
# more readings than a task should sort.
SEQ_SPAN = 1_000_000


def quoted_price(outcome: str) -> Column:
    """The price of an outcome in the variant ``quoted``; NULL if it is no number."""
    text = F.try_variant_get("quoted", f"$['{outcome}']", "string")
    return F.when(text.rlike(NUMBER), F.trim(text).try_cast("double").cast("float"))


def price_readings(responses: DataFrame, key: bytes) -> DataFrame:
    """The 1X2 prices of every bookmaker in every captured odds payload:
    (match_url, bookie_id, seq, captured_at, home_win, draw, away_win)."""
    url = F.col("response_url")
    captured = responses.where(url.contains(DAT_MARK) & url.contains(ODDS_MARK)).select(
        "match_url", "seq", "captured_at", "body")
    document = F.when(is_complete_json("plaintext"), F.try_parse_json("plaintext"))
    books = F.try_variant_get(document, f"$.d.oddsdata.back['{MARKET}'].odds", "map<string,variant>")
    # The outer form keeps Spark from testing the map, and so decoding the
    # body, a second time before the explode.
    rows = with_plaintext(captured, "body", key).select(
        "match_url", "seq", "captured_at", F.explode_outer(books).alias("bookie_id", "quoted"))

    return rows.where(F.schema_of_variant("quoted").startswith("OBJECT")).select(
        "match_url", "bookie_id", "seq", "captured_at", *[quoted_price(o).alias(p) for o, p in zip(OUTCOMES, PRICES)])


def price_history(readings: DataFrame, span: int = SEQ_SPAN) -> DataFrame:
    """Readings that differ from the one before, numbered per match and bookmaker.

    Readings are compared within spans of ``seq``; each span then learns from
    one small row what the spans before it ended with and how often they changed.
    """
    series = ["match_url", "bookie_id"]
    readings = readings.withColumns({"span": F.floor(F.col("seq") / span), "prices": F.struct(*PRICES)})
    within = Window.partitionBy(*series, "span").orderBy("seq")
    spans = Window.partitionBy(*series).orderBy("span")

    ends = (readings.groupBy(*series, "span").agg(F.max_by("prices", "seq").alias("last"))
            .select(*series, "span", F.lag("last").over(spans).alias("carried")))
    compared = readings.withColumn("before", F.lag("prices").over(within)).join(ends, [*series, "span"])
    before = F.coalesce("before", "carried")
    changes = materialize(compared.where(before.isNull() | ~before.eqNullSafe(F.col("prices")))
                          .select(*series, "span", "seq", "captured_at", *PRICES))

    earlier = F.sum("count").over(spans.rowsBetween(Window.unboundedPreceding, -1))
    offsets = changes.groupBy(*series, "span").count().select(*series, "span", F.coalesce(earlier, F.lit(0)).alias("offset"))
    numbered = changes.withColumn("n", F.row_number().over(within)).join(offsets, [*series, "span"])
    return numbered.select("match_url", match_id("match_url").alias("match_id"), "bookie_id", "seq", "captured_at",
                           *PRICES, (F.col("n") + F.col("offset")).cast("bigint").alias("change_no"))


def best_market_prices(readings: DataFrame, bookie_id: str = BOOKIE_ID) -> DataFrame:
    """Per match the best price of each outcome in its latest payload, and the
    sum of inverse prices (the book) at the best prices and at one bookmaker's."""
    latest = readings.groupBy("match_url").agg(F.max("seq").alias("seq"))
    offered = {p: F.when(F.col(p) > 0, F.col(p)) for p in PRICES}
    own = F.col("bookie_id") == bookie_id
    best = readings.join(latest, ["match_url", "seq"]).groupBy("match_url").agg(
        F.count("*").alias("bookies"),
        *[F.max(offered[p]).alias(f"best_{p}") for p in PRICES],
        *[F.max(F.when(own, offered[p])).alias(f"own_{p}") for p in PRICES])

    def book(prefix: str) -> Column:
        home, draw, away = (1 / F.col(f"{prefix}_{p}").cast("double") for p in PRICES)
        return (home + draw + away).alias(f"{prefix}_book")

    return best.select("match_url", match_id("match_url").alias("match_id"), "bookies",
                       *[f"best_{p}" for p in PRICES], book("best"), book("own"))


def betting_returns(odds: DataFrame, threshold: float = outcomes.UPSET_THRESHOLD,
                    min_gap: float = outcomes.FAVOURITE_GAP) -> DataFrame:
    """What one unit on every long shot ("upset"), or on every clear favourite,
    returned per competition and season. Matches without scores carry no bets."""
    home, draw, away = (F.col(f"{p}_opening") for p in PRICES)
    ours, theirs = F.col("home_score"), F.col("away_score")
    clear = F.abs(home - away) >= min_gap
    options = [("upset", home >= threshold, ours > theirs, home),
               ("upset", draw >= threshold, ours == theirs, draw),
               ("upset", away >= threshold, ours < theirs, away),
               ("favourite", clear & (home < away), ours > theirs, home),
               ("favourite", clear & (away < home), ours < theirs, away)]
    # A test on a missing price or score is NULL and counts as no bet.
    bets = F.array(*[F.struct(F.lit(strategy).alias("strategy"), (placed & won.isNotNull()).alias("placed"),
                              (placed & won).alias("won"), price.cast("double").alias("price"))
                     for strategy, placed, won, price in options])
    return (odds.select("competition", "season", F.inline(bets)).groupBy("competition", "season", "strategy")
            .agg(F.count_if("placed").alias("bets"), F.count_if("won").alias("wins"),
                 F.coalesce(F.sum(F.when(F.col("won"), F.col("price"))), F.lit(0.0)).alias("returned"))
            .select("competition", "season", "strategy", "bets", "wins",
                    F.try_divide("returned", "bets").alias("return_per_unit")))


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(price_readings(read_table(spark, tables_dir, "responses"), payload_key(spark)))


def run_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_history(_readings(spark, tables_dir))


def run_best_market_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_market_prices(_readings(spark, tables_dir))


def run_betting_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return betting_returns(read_table(spark, tables_dir, "historical_odds"))
