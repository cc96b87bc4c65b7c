"""How well bookmakers' prices foretold the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.operators.odds import MARKET, OUTCOMES, SCORE_KEYS
from longshot.plans.odds import BOOKIE_ID, payload_key
from longshot.plans.prices import PRICES, quoted_price
from longshot.sources.responses import pair_responses
from longshot.sources.tables import materialize, read_table

PHASES = {"opening": "openingOdd", "closing": "odds"}
WHOLE = r"^\s*[+-]?[0-9]+\s*$"


def _goals(key: str) -> Column:
    """A score given as a whole number or its text, of up to 38 digits."""
    value = F.try_variant_get(F.try_parse_json("score_text"), f"$.d.{key}", "variant")
    text = F.try_variant_get(value, "$", "string")
    whole = F.schema_of_variant(value).rlike(r"^(STRING|BIGINT|DECIMAL\([0-9]+,0\))$") & text.rlike(WHOLE)
    return F.when(whole, F.trim(text).try_cast("decimal(38,0)"))


def price_losses(pairs: DataFrame) -> DataFrame:
    """(match_url, bookie_id, phase, loss) for all prices of matches with a result.

    The loss is -ln of the chance that the prices gave to what happened; the
    inverse prices, scaled to sum 1, are the chances.
    """
    home, away = F.col("home"), F.col("away")
    market = F.try_parse_json("odds_text")
    books = F.explode(F.array(*[F.struct(F.lit(phase).alias("phase"), F.try_variant_get(
        market, f"$.d.oddsdata.back['{MARKET}'].{part}", "map<string,variant>").alias("books"))
        for phase, part in PHASES.items()])).alias("market")
    quoted = (pairs.select("match_url", "odds_text", *[_goals(k).alias(s) for k, s in zip(SCORE_KEYS, ("home", "away"))])
              .where(home.isNotNull() & away.isNotNull())
              .select("match_url", F.when(home > away, 0).when(home == away, 1).otherwise(2).alias("outcome"), books)
              .select("match_url", "outcome", "market.phase", F.explode("market.books").alias("bookie_id", "quoted"))
              .where(F.schema_of_variant("quoted").startswith("OBJECT"))
              .select("match_url", "bookie_id", "phase", "outcome", *[quoted_price(o).cast("double").alias(p) for o, p in zip(OUTCOMES, PRICES)]))
    usable = [(F.col(p) > 0) & (F.col(p) < float("inf")) for p in PRICES]
    happened = F.array(*PRICES)[F.col("outcome")]
    total = sum((F.try_divide(F.lit(1.0), p) for p in PRICES[1:]), F.try_divide(F.lit(1.0), PRICES[0]))
    return quoted.where(usable[0] & usable[1] & usable[2]).select(
        "match_url", "bookie_id", "phase", F.ln(happened * total).alias("loss"))


def bookmaker_accuracy(losses: DataFrame, bookie_id: str = BOOKIE_ID) -> DataFrame:
    """Average loss of every bookmaker's opening and closing prices.

    As bookmakers cover different matches, each is also compared with
    ``bookie_id`` over the matches that both have prices for.
    """
    own = losses.where(F.col("bookie_id") == bookie_id).select("match_url", "phase", F.col("loss").alias("own"))
    shared = F.col("own").isNotNull()
    return losses.join(own, ["match_url", "phase"], "left").groupBy("bookie_id", "phase").agg(
        F.count("*").alias("matches"), F.avg("loss").alias("mean_loss"), F.count("own").alias("common"),
        F.avg(F.when(shared, F.col("loss"))).alias("common_loss"), F.avg("own").alias("own_loss"))


def run_bookmaker_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = pair_responses(read_table(spark, tables_dir, "responses"), payload_key(spark))
    return bookmaker_accuracy(materialize(price_losses(pairs)))
