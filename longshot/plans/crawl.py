"""Which listing pages to fetch next."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from longshot.sources.listing import expected_pages, match_rows
from longshot.sources.tables import materialize, read_table

# Before anything is known of a page, it counts as if half a change had been
# seen in 30 days.
PRIOR_CHANGES, PRIOR_DAYS = 0.5, 30.0
# Steps of the search for a rate between one change in 3,000 years and a
# million a day; each halves the range of its logarithm.
STEPS, SLOWEST, FASTEST = 40, -14.0, 14.0


@F.pandas_udf(T.StringType())
def _listed(pages: pd.Series) -> pd.Series:
    """The match links of a page, in order."""
    return pages.map(lambda html: "\n".join(href for href, _, _ in match_rows(html)))


def page_intervals(listing: DataFrame) -> DataFrame:
    """(url, days, changed): the time between successive fetches of each page,
    and whether it then listed other matches.

    Fetches are compared within months; each month then learns from one small
    row how the one before it ended, so a page that is fetched all the time is
    no burden.
    """
    fetches = listing.select("url", "fetched_at", F.xxhash64(_listed("html")).alias("matches")).groupBy(
        "url", "fetched_at").agg(F.max("matches").alias("matches"))
    fetches = materialize(fetches.select("url", F.trunc("fetched_at", "month").alias("month"),
                                         F.struct("fetched_at", "matches").alias("fetch")))
    months = Window.partitionBy("url").orderBy("month")
    ends = fetches.groupBy("url", "month").agg(F.max("fetch").alias("last")).select(
        "url", "month", F.lag("last").over(months).alias("carried"))
    before = F.coalesce(F.lag("fetch").over(Window.partitionBy("url", "month").orderBy("fetch")), "carried")
    seconds = F.timestamp_diff("MICROSECOND", F.col("before.fetched_at"), F.col("fetch.fetched_at")) / 1e6
    return fetches.join(ends, ["url", "month"]).select("url", "fetch", before.alias("before")).where("before is not null").select(
        "url", (seconds / 86400).alias("days"), (F.col("before.matches") != F.col("fetch.matches")).alias("changed"))


def change_rates(intervals: DataFrame) -> DataFrame:
    """(url, intervals, changes, changes_per_day) for pages fetched repeatedly.

    Changes come at random at a page's own rate, and several between two
    fetches look like one. The rate is the likeliest one given all intervals,
    whatever their lengths, and the prior. Intervals of nearly equal length
    (within 5 %) count by their average, which bounds what is held per page.
    """
    sizes = intervals.groupBy("url", "changed", F.floor(F.log2("days") * 14).alias("size")).agg(
        F.count("*").alias("n"), F.avg("days").alias("days"))
    pages = sizes.groupBy("url").agg(
        F.sum("n").alias("intervals"), F.coalesce(F.sum(F.when(F.col("changed"), F.col("n"))), F.lit(0)).alias("changes"),
        F.coalesce(F.sum(F.when(~F.col("changed"), F.col("n") * F.col("days"))), F.lit(0.0)).alias("quiet_days"),
        F.collect_list(F.when(F.col("changed"), F.struct("n", "days"))).alias("changed"))

    def too_slow(rate: Column) -> Column:
        """Whether the likelihood still grows with the rate."""
        pull = F.aggregate("changed", PRIOR_CHANGES / rate, lambda s, c: s + F.coalesce(
            F.try_divide(c["n"] * c["days"], F.expm1(F.least(rate * c["days"], F.lit(700.0)))), F.lit(0.0)))
        return pull > F.col("quiet_days") + PRIOR_DAYS

    def halve(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        slow = too_slow(F.exp(middle))
        return F.struct(F.when(slow, middle).otherwise(span["low"]).alias("low"),
                        F.when(slow, span["high"]).otherwise(middle).alias("high"))

    whole = F.struct(F.lit(SLOWEST).alias("low"), F.lit(FASTEST).alias("high"))
    rate = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), whole, halve, lambda span: F.exp(span["low"]))
    return pages.select("url", "intervals", "changes", rate.alias("changes_per_day"))


def fetch_plan(listing: DataFrame, budget: int) -> DataFrame:
    """The ``budget`` listing pages to fetch next, in order.

    All pages that listings announce are candidates. Those that change most
    often come first; among equals, pages never fetched, then those whose last
    fetch is the longest ago.
    """
    last = listing.groupBy("url").agg(F.max("fetched_at").alias("last_fetched_at"))
    pages = (expected_pages(listing).select("competition", "season", "url", "page").distinct()
             .join(change_rates(page_intervals(listing)), "url", "left").join(last, "url", "left")
             .withColumns({"intervals": F.coalesce("intervals", F.lit(0)), "changes": F.coalesce("changes", F.lit(0)),
                           "changes_per_day": F.coalesce("changes_per_day", F.lit(PRIOR_CHANGES / PRIOR_DAYS))}))
    order = [F.desc("changes_per_day"), F.asc_nulls_first("last_fetched_at"), "url", "competition", "season"]
    chosen = pages.orderBy(*order).limit(budget)
    return chosen.select(F.row_number().over(Window.orderBy(*order)).alias("place"), "competition", "season", "url", "page",
                         "last_fetched_at", "intervals", "changes", "changes_per_day")


def run_listing_fetch_plan(spark: SparkSession, tables_dir: str, budget: int = 500) -> DataFrame:
    return fetch_plan(read_table(spark, tables_dir, "listing_html"), budget)
