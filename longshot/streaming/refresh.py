"""Incremental, restartable refreshes on Structured Streaming.

Landed files are read as a file stream with a checkpoint and processed with
``trigger(availableNow=True)``: everything landed is processed, then the query
stops; a later start resumes after the last committed micro-batch.

Spark keeps the latest row of every key as the stream's state, whatever the
arrival order, and hands each micro-batch the keys that changed. Those are
merged into the target table in ``foreachBatch``. A micro-batch that is
replayed after a failure merges the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot import schemas
from longshot.operators import merge as M
from longshot.operators.odds import extract_odds, needed_parts, usable_odds
from longshot.plans.analytics import refresh_analytics, refreshed_rows
from longshot.plans.fixtures import fixture_batch
from longshot.plans.merges import DATA_AS_OF, job_store, save_base_table, ts
from longshot.plans.odds import payload_key
from longshot.plans.upkeep import bring_up_to_date, note_changes, with_changes
from longshot.sources import fixture_payloads as P
from longshot.sources import listing as L
from longshot.sources import responses as R
from longshot.sources.tables import TableStore, landed_path, materialize, read_table


def landed_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The Parquet files of table ``name`` as a stream: ``path`` is one file,
    or a folder that is searched at every depth."""
    return (spark.readStream.schema(schemas.LANDED_TABLES[name])
            .option("recursiveFileLookup", "true").parquet(path))


def run_available(stream: DataFrame, handle, checkpoint: str) -> None:
    """Process everything landed so far in micro-batches, then stop."""
    query = (stream.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class Refresh:
    """A target table kept current from a stream of landed rows."""

    def __init__(self, store: TableStore, seed_dir: str | None = None, now: str = DATA_AS_OF):
        self.store = store
        self.seed_dir = seed_dir
        self.now = now

    def update_analytics(self) -> None:
        """Compute the analytics again that noted changes touch."""
        bring_up_to_date(self.store, self.current("historical_odds"), self.current("fixtures"))

    def current(self, name: str) -> DataFrame:
        if self.store.exists(name):
            return self.store.read(name, schemas.BASE_TABLES[name])
        if self.seed_dir is None:
            return self.store.spark.createDataFrame([], schemas.BASE_TABLES[name])
        return read_table(self.store.spark, self.seed_dir, name)


class OddsRefresh(Refresh):
    """Landed odds batches merged into historical_odds."""

    def __init__(self, store: TableStore, seed_dir: str | None = None, now: str = DATA_AS_OF,
                 rebuild_analytics: bool = True):
        super().__init__(store, seed_dir, now)
        self.rebuild_analytics = rebuild_analytics

    def run(self, landed: DataFrame, checkpoint: str) -> None:
        run_available(M.dedup_odds(landed), self, checkpoint)

    def __call__(self, winners: DataFrame, epoch: int) -> None:
        winners = materialize(winners)
        if winners.isEmpty():
            return
        stored = self.current("historical_odds")
        if self.rebuild_analytics:
            note_changes(self.store, "historical_odds", stored, winners, schemas.ODDS_KEY)
        save_base_table(self.store, M.merge(stored, winners, M.odds_spec(ts(self.now))), "historical_odds")
        if self.rebuild_analytics:
            self.update_analytics()


class FixturesRefresh(Refresh):
    """Landed fixture batches merged into fixtures."""

    STARTED_WITH = "stream_started_with_fixtures"

    def __init__(self, store: TableStore, seed_dir: str | None = None, now: str = DATA_AS_OF,
                 rebuild_analytics: bool = False):
        super().__init__(store, seed_dir, now)
        self.rebuild_analytics = rebuild_analytics

    def run(self, landed: DataFrame, checkpoint: str) -> None:
        run_available(M.dedup_fixtures(landed), self, checkpoint)

    def __call__(self, winners: DataFrame, epoch: int) -> None:
        winners = materialize(winners.select(*schemas.FIXTURE_COLUMNS))
        if winners.isEmpty():
            return
        keys = schemas.FIXTURE_KEY
        stored = self.current("fixtures")
        # A key that the stream itself inserted is inserted anew from its new
        # winner, as one merge of all landed rows would do.
        if not self.store.exists(self.STARTED_WITH):
            self.store.write(stored.select(*keys).distinct(), self.STARTED_WITH)
        new = winners.join(self.store.read(self.STARTED_WITH), keys, "left_anti").select(*keys)
        if self.rebuild_analytics:
            note_changes(self.store, "fixtures", stored, winners, keys)
        merged = M.merge(stored.join(new, keys, "left_anti"), winners, M.fixtures_spec())
        save_base_table(self.store, merged, "fixtures")
        if self.rebuild_analytics:
            self.update_analytics()


class PayloadsRefresh(FixturesRefresh):
    """Fixture payloads merged into fixtures; failed ones go to quarantine."""

    def __init__(self, store: TableStore, aliases: DataFrame, seed_dir: str | None = None, now: str = DATA_AS_OF):
        super().__init__(store, seed_dir, now)
        self.aliases = aliases
        self.quarantine = f"{store.root}/quarantine_landed_payloads"

    def run(self, landed: DataFrame, checkpoint: str) -> None:
        rejects = (P.rejects(landed).writeStream.format("parquet").option("path", self.quarantine)
                   .option("checkpointLocation", checkpoint + "-quarantine").trigger(availableNow=True).start())
        rejects.awaitTermination()
        rows = fixture_batch(landed, self.aliases, self.now)
        run_available(M.latest_per_key(rows, schemas.FIXTURE_KEY, ["fetched_at", "home_goals"]), self, checkpoint)

    def rejected(self) -> DataFrame:
        """All payloads set aside so far, with the reason."""
        return self.store.spark.read.parquet(self.quarantine)


class CapturesRefresh(Refresh):
    """Captured responses turned into the latest odds row per match page.

    The stream's state holds, for each page, the few values that are read of
    its latest payloads. Each micro-batch appends what became of its pages to a
    log and upserts their odds into historical_odds.
    """

    LOG = "captured_match_odds"
    ORDER = ["odds_seq", "score_seq"]  # both only ever grow

    def __init__(self, store: TableStore, links: DataFrame, key: bytes, seed_dir: str | None = None,
                 now: str = DATA_AS_OF):
        super().__init__(store, seed_dir, now)
        self.links = links
        self.key = key
        self.log = f"{store.root}/{self.LOG}"

    def run(self, landed: DataFrame, checkpoint: str) -> None:
        run_available(R.latest_payloads(needed_parts(R.decode_payloads(landed, self.key))), self, checkpoint)

    def __call__(self, latest: DataFrame, epoch: int) -> None:
        latest = materialize(latest)
        links = L.latest_links(self.links).withColumnRenamed("url", "match_url")
        # Texts that weren't JSON are empty.
        rows = extract_odds(latest.where("odds_text != '' and score_text != ''").join(links, "match_url"), keep_dropped=True)
        # A page without a row is logged too: it replaces an earlier one with nothing.
        rows = materialize(latest.select("match_url", *self.ORDER).join(rows, "match_url", "left"))
        rows.write.mode("append").parquet(self.log)
        batch = (usable_odds(rows).drop("status", *self.ORDER).withColumn("updated_at", ts(self.now))
                 .withColumn("seq", F.lit(epoch).cast("bigint")))
        merged = M.merge(self.current("historical_odds"), M.dedup_odds(batch), M.odds_spec(ts(self.now)))
        save_base_table(self.store, merged, "historical_odds")

    def result(self) -> DataFrame:
        """Odds rows of every match page captured so far.

        Of a page's log entries the one from the latest payloads counts, so one
        that a replayed micro-batch wrote again does no harm.
        """
        logged = self.store.spark.read.parquet(self.log)
        return usable_odds(M.latest_per_key(logged, ["match_url"], self.ORDER)).drop(*self.ORDER)


# --------------------------------------------------------------------------
# Jobs: each call uses a new store and checkpoint, seeded from the tables
# folder, so that it computes the whole landed history.


def _landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return landed_stream(spark, landed_path(spark, tables_dir, name), name)


def run_landed_odds_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    refresh = OddsRefresh(job_store(spark, None, "landed_odds_refresh"), seed_dir=tables_dir)
    refresh.run(_landed(spark, tables_dir, "odds_updates"), refresh.store.root + "/checkpoint")
    return refresh.current("historical_odds")


def run_landed_fixtures_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    refresh = FixturesRefresh(job_store(spark, None, "landed_fixtures_refresh"), seed_dir=tables_dir)
    refresh.run(_landed(spark, tables_dir, "fixture_batch"), refresh.store.root + "/checkpoint")
    return refresh.current("fixtures")


def run_landed_analytics_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the odds and fixture batches on tables whose analytics are built,
    and return every row of the six analytics tables with whether it changed."""
    store = job_store(spark, None, "landed_analytics_refresh")
    odds = OddsRefresh(store, seed_dir=tables_dir)
    fixtures = FixturesRefresh(store, seed_dir=tables_dir, rebuild_analytics=True)
    before = refreshed_rows(refresh_analytics(store, odds.current("historical_odds"), odds.current("fixtures")))
    odds.run(_landed(spark, tables_dir, "odds_updates"), store.root + "/odds-checkpoint")
    fixtures.run(_landed(spark, tables_dir, "fixture_batch"), store.root + "/fixtures-checkpoint")
    after = refreshed_rows(bring_up_to_date(store, odds.current("historical_odds"), odds.current("fixtures")))
    return with_changes(before, after)


def run_fixture_payloads_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    refresh = PayloadsRefresh(job_store(spark, None, "fixture_payloads_stream"),
                              read_table(spark, tables_dir, "team_aliases"), seed_dir=tables_dir)
    refresh.run(_landed(spark, tables_dir, "fixture_payloads"), refresh.store.root + "/checkpoint")
    return refresh.current("fixtures")


def run_responses_stream_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = materialize(L.extract_match_links(read_table(spark, tables_dir, "listing_html")))
    refresh = CapturesRefresh(job_store(spark, None, "responses_stream_odds"), links, payload_key(spark),
                              seed_dir=tables_dir)
    refresh.run(_landed(spark, tables_dir, "responses"), refresh.store.root + "/checkpoint")
    return refresh.result()
