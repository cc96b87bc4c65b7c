"""Odds load: stored listing pages and captured responses to odds rows.

Listing pages give the match links (competition, season, team names);
captured responses give the encrypted odds and score payloads. The job
decodes the payloads with a key derived once on the driver, pairs the
latest odds and score payload per match page, extracts one typed row per
match for one bookmaker and merges the rows into ``historical_odds``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.functions.codec import derive_key
from longshot.session import prepare
from longshot.functions.urls import match_id
from longshot.operators.odds import extract_odds
from longshot.plans.merges import DATA_AS_OF, current_table, job_store, save_base_table, ts
from longshot.operators import merge as M
from longshot.sources import listing as L
from longshot.sources import responses as R
from longshot.sources.tables import TableStore, materialize, read_table, spread, written

# Settings of the odds site's payload encryption and of the bookmaker read.
# Callers on other deployments pass their own through the Spark settings
# ``spark.longshot.payload.password`` and ``spark.longshot.payload.secret-salt``
# (Spark hides settings of such names in its logs).
SITE_PASSWORD = "amber-quokka-7731"
SITE_SALT = "fen-lantern-0x5e"
BOOKIE_ID, BOOKIE_NAME = "16", "Northbet"
CURRENT_SEASON = "2025-2026"


def payload_key(spark: SparkSession) -> bytes:
    """AES key of the payloads, derived once per job on the driver."""
    prepare(spark)
    password = spark.conf.get("spark.longshot.payload.password", None) or SITE_PASSWORD
    salt = spark.conf.get("spark.longshot.payload.secret-salt", None) or SITE_SALT
    return derive_key(password, salt)


def odds_batch(links: DataFrame, responses: DataFrame | None, key: bytes, keep_dropped: bool = False,
               bookie_id: str = BOOKIE_ID, bookie_name: str = BOOKIE_NAME,
               decoded: DataFrame | None = None, season: str | None = None) -> DataFrame:
    """Typed odds rows of every paired match page that has a link, or whose
    latest link is of one ``season``; already decoded payloads may be passed
    instead of raw responses. Payloads of other pages are not decoded."""
    best = L.latest_links(links).select(F.col("url").alias("match_url"), "competition", "season",
                                        "home_team", "away_team")
    if season is not None:
        best = best.where(F.col("season") == season)
    if decoded is None:
        best = written(best, "latest-links")
        paired = R.pair_responses(responses, key, best.select("match_url"))
    else:
        paired = R.pair_payloads(decoded)
    return extract_odds(paired.join(best, on="match_url", how="inner"), bookie_id, bookie_name,
                        keep_dropped=keep_dropped)


def capture_outcomes(links: DataFrame, responses: DataFrame, key: bytes) -> DataFrame:
    """Every listed or captured match page with the stage at which it was
    lost, or its odds row status. Payloads are decoded once and shared by
    the pairing and extraction steps."""
    decoded = materialize(R.decode_payloads(responses, key))
    listed = links.select(F.col("url")).distinct().withColumn("listed", F.lit(True))
    captured = responses.select(F.col("match_url").alias("url")).distinct().withColumn("captured", F.lit(True))
    paired = R.pair_payloads(decoded).select(F.col("match_url").alias("url")).withColumn("paired", F.lit(True))
    extracted = odds_batch(links, None, key, keep_dropped=True, decoded=decoded)
    status = extracted.select(F.col("match_url").alias("url"), "status")
    all_urls = listed.join(captured, "url", "full_outer").join(paired, "url", "left")
    ids = match_id("url")
    return all_urls.join(status, "url", "left").select(
        "url", ids.alias("match_id"),
        F.when(F.col("captured").isNull(), "not_captured")
         .when(F.col("listed").isNull(), "no_link")
         .when(F.col("paired").isNull(), "unpaired")
         .when(F.col("status").isNull() | (F.col("status") == "dropped")
               | ids.isNull() | (ids == ""), "dropped")
         .otherwise(F.col("status")).alias("outcome"))


def load_odds(stored: DataFrame, batch: DataFrame, now: str = DATA_AS_OF) -> DataFrame:
    """Merge extracted odds rows into the stored table, stamped ``now``."""
    rows = materialize(batch.drop("status").withColumn("updated_at", ts(now))
                       .withColumn("seq", F.lit(0).cast("bigint")))
    winners = materialize(M.dedup_odds(rows))
    return M.merge(stored, winners, M.odds_spec(ts(now)))


# --------------------------------------------------------------------------
# Jobs


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses")


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "listing_html"))


def write_links(store: TableStore, listing: DataFrame) -> DataFrame:
    """Extract and store the match links table."""
    prepare(store.spark)
    return store.write(L.extract_match_links(listing), "match_links")


def run_extract_match_links(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return write_links(job_store(spark, store, "match_links"), _listing(spark, tables_dir))


def run_listing_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.page_counts(_listing(spark, tables_dir))


def run_expected_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.expected_pages(_listing(spark, tables_dir)).drop("set_at")


def run_missing_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.missing_pages(_listing(spark, tables_dir)).drop("set_at")


def run_approx_listed_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = L.extract_match_links(_listing(spark, tables_dir))
    return links.groupBy("competition", "season").agg(
        F.approx_count_distinct("url", 0.01).alias("matches"))


def run_decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.decode_payloads(_responses(spark, tables_dir), payload_key(spark))


def run_decode_payloads_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.decode_payloads(_responses(spark, tables_dir), payload_key(spark), lenient=True)


def run_pair_match_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.pair_responses(_responses(spark, tables_dir), payload_key(spark))


def run_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.match_ids(_responses(spark, tables_dir))


def run_capture_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.capture_volume(_responses(spark, tables_dir))


def run_extract_match_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = L.extract_match_links(_listing(spark, tables_dir))
    return odds_batch(links, _responses(spark, tables_dir), payload_key(spark))


def run_capture_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = materialize(L.extract_match_links(_listing(spark, tables_dir)))
    return capture_outcomes(links, _responses(spark, tables_dir), payload_key(spark))


def run_odds_league_load(spark: SparkSession, tables_dir: str, now: str = DATA_AS_OF,
                         season: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Merge the odds of all listed matches, or of one season's; every
    season's links are stored either way."""
    store = job_store(spark, store, "odds_load")
    links = write_links(store, _listing(spark, tables_dir))
    batch = odds_batch(links, _responses(spark, tables_dir), payload_key(spark), season=season)
    merged = load_odds(current_table(store, tables_dir, "historical_odds"), batch, now)
    return save_base_table(store, merged, "historical_odds")


def run_odds_current_season_load(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return run_odds_league_load(spark, tables_dir, season=CURRENT_SEASON, store=store)
