"""Publishing jobs and the daily chain.

Publishing needs a JDBC connection in the session settings
(``spark.longshot.publish.url``, ``.user``, ``.password``) and the target
database's driver on the classpath. Without one the jobs write nothing and
return the rows they would publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot import schemas
from longshot.functions.rounds import LEAGUE_SLUGS
from longshot.plans import analytics, fixtures, merges, odds
from longshot.plans.merges import current_table, job_store
from longshot.sources import jdbc
from longshot.sources.tables import TableStore, materialize, read_table


def run_publish_odds(spark: SparkSession, tables_dir: str, competition: str | None = None,
                     store: TableStore | None = None) -> DataFrame:
    """Publish the stored odds, or one competition's; returns the target."""
    stored = current_table(job_store(spark, store, "publish"), tables_dir, "historical_odds")
    rows = jdbc.odds_to_publish(analytics.competition_odds(stored, competition))
    conn = jdbc.configured(spark)
    jdbc.publish_keyed(rows, "historical_odds", schemas.ODDS_KEY, conn)
    return jdbc.published(spark, "historical_odds", rows, conn)


def run_publish_fixtures(spark: SparkSession, tables_dir: str, keys: list[str] | None = None,
                         store: TableStore | None = None) -> DataFrame:
    """Publish the stored fixtures by their key, or by ``keys`` (without the
    season, the latest one wins); returns the target."""
    stored = current_table(job_store(spark, store, "publish"), tables_dir, "fixtures")
    rows = jdbc.fixtures_to_publish(stored, keys)
    conn = jdbc.configured(spark)
    jdbc.publish_keyed(rows, "fixtures", keys or schemas.FIXTURE_KEY, conn)
    return jdbc.published(spark, "fixtures", rows, conn)


def run_publish_league_odds(spark: SparkSession, tables_dir: str, league: str = "epl") -> DataFrame:
    """Merge the landed odds, then publish one league's rows into the target
    that all leagues share; returns the target, which held the stored odds."""
    before = jdbc.odds_to_publish(read_table(spark, tables_dir, "historical_odds"))
    merged = merges.run_upsert_odds(spark, tables_dir)
    competition = LEAGUE_SLUGS.get(league.lower(), league.lower())
    rows = jdbc.odds_to_publish(analytics.competition_odds(merged, competition))
    conn = jdbc.configured(spark)
    jdbc.publish_keyed(rows, "historical_odds", schemas.ODDS_KEY, conn)
    return jdbc.published(spark, "historical_odds", jdbc.after_merge(before, rows, schemas.ODDS_KEY), conn)


def run_publish_landed_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed fixtures, then publish them by round and both teams,
    where the latest season wins; returns the target, which held the stored ones."""
    keys = ["round", "home_team", "away_team"]
    before = jdbc.fixtures_to_publish(read_table(spark, tables_dir, "fixtures"), keys).drop("inserted_at")
    rows = jdbc.fixtures_to_publish(merges.run_upsert_fixtures(spark, tables_dir), keys).drop("inserted_at")
    conn = jdbc.configured(spark)
    jdbc.publish_keyed(rows, "fixtures_by_round", keys, conn)
    return jdbc.published(spark, "fixtures_by_round", jdbc.after_merge(before, rows, keys), conn)


def run_publish_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed odds and fixtures, then send only the rows that the
    targets lack, which held the stored tables; returns the rows sent."""
    conn, out = jdbc.configured(spark), None
    for name, keys, prepare, upsert in (
            ("historical_odds", schemas.ODDS_KEY, jdbc.odds_to_publish, merges.run_upsert_odds),
            ("fixtures", schemas.FIXTURE_KEY, jdbc.fixtures_to_publish, merges.run_upsert_fixtures)):
        before = prepare(read_table(spark, tables_dir, name))
        rows = materialize(jdbc.changed_rows(prepare(upsert(spark, tables_dir)), before, keys))
        jdbc.publish_keyed(rows.drop("change"), name, keys, conn)
        sent = rows.select(F.lit(name).alias("table_name"), *[
            F.col(c) if c in keys or c in ("season", "home_team", "away_team") else F.lit(None).cast("string").alias(c)
            for c in ("id", "season", "round", "home_team", "away_team")], "change", "updated_at")
        out = sent if out is None else out.unionByName(sent)
    return out


def publish_facts(spark: SparkSession, facts: dict[str, DataFrame]) -> DataFrame:
    """Replace each fact table in the database; returns, per table, its
    rows and whether it was published (empty tables are skipped)."""
    conn = jdbc.configured(spark)
    summary = []
    for name in analytics.FACT_TABLES:
        df = facts[name]
        summary.append((name, df.count(), jdbc.replace_table(df, name, conn)))
    return spark.createDataFrame(summary, "table_name string, rows bigint, published boolean")


def _facts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    odds_rows = read_table(spark, tables_dir, "historical_odds")
    fixture_rows = read_table(spark, tables_dir, "fixtures")
    return analytics.refresh_analytics(job_store(spark, None, "publish_facts"), odds_rows, fixture_rows)


def run_publish_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_facts(spark, _facts(spark, tables_dir))


def run_publish_facts_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the fact tables and return every cell with its column's name and place."""
    built = _facts(spark, tables_dir)
    publish_facts(spark, built)
    out = None
    for name in analytics.FACT_TABLES:
        rows = analytics.cells(built[name], analytics.fact_keys(name)).withColumn("table_name", F.lit(name))
        identity = [(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c)
                    for c, t in (("competition", "string"), ("round", "int"), ("season", "string"), ("club", "string"))]
        rows = rows.select("table_name", *identity, "column_name", "column_position", "value")
        out = rows if out is None else out.unionByName(rows)
    return out


def run_daily_refresh(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Fixtures load, odds load for every league, analytics refresh, then
    publishing of odds, fixtures and facts; returns the row count of every
    table written."""
    store = job_store(spark, store, "daily_refresh")
    fixture_rows = fixtures.run_fixtures_daily_load(spark, tables_dir, store=store)
    odds_rows = odds.run_odds_league_load(spark, tables_dir, store=store)
    built = analytics.refresh_analytics(store, odds_rows, fixture_rows)
    conn = jdbc.configured(spark)
    jdbc.publish_keyed(jdbc.odds_to_publish(odds_rows), "historical_odds", schemas.ODDS_KEY, conn)
    jdbc.publish_keyed(jdbc.fixtures_to_publish(fixture_rows), "fixtures", schemas.FIXTURE_KEY, conn)
    published = {r.table_name: r.published for r in publish_facts(spark, built).collect()}
    summary = [("fixtures", fixture_rows.count(), conn is not None),
               ("historical_odds", odds_rows.count(), conn is not None)]
    summary += [(name, df.count(), published.get(name, False)) for name, df in built.items()]
    return spark.createDataFrame(summary, "table_name string, rows bigint, published boolean")


def run_daily_refresh_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every table after the daily chain."""
    return run_daily_refresh(spark, tables_dir).select("table_name", F.col("rows").alias("row_count"))
