"""Publishing to an external relational database over JDBC.

Rows are written in parallel by the executors to a staging table; the
driver then runs one merge statement (stage into target, keyed), drops the
stage and commits, all in one transaction, so readers of the target never
see a partial publish. The merge is written for PostgreSQL
(``INSERT ... ON CONFLICT ... DO UPDATE``). Nothing is written when no
connection is configured or there are no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot import schemas
from longshot.operators.merge import among, latest_per_key

URL_CONF = "spark.longshot.publish.url"
USER_CONF = "spark.longshot.publish.user"
PASSWORD_CONF = "spark.longshot.publish.password"
DRIVER_CONF = "spark.longshot.publish.driver"


@dataclass
class Connection:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None  # class of the JDBC driver, where it came with --jars or --packages

    def properties(self) -> dict[str, str]:
        props = {}
        if self.user:
            props["user"] = self.user
        if self.password:
            props["password"] = self.password
        if self.driver:
            props["driver"] = self.driver
        return props


def configured(spark: SparkSession) -> Connection | None:
    """The publish connection from the session settings, if any."""
    url = spark.conf.get(URL_CONF, None)
    if not url:
        return None
    return Connection(url, *(spark.conf.get(name, None) for name in (USER_CONF, PASSWORD_CONF, DRIVER_CONF)))


def quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def merge_statement(target: str, stage: str, columns: list[str], keys: list[str]) -> str:
    """Keyed upsert of every stage row into the target (PostgreSQL)."""
    cols = ", ".join(quote(c) for c in columns)
    updates = ", ".join(f"{quote(c)} = EXCLUDED.{quote(c)}" for c in columns if c not in keys)
    return (f"INSERT INTO {quote(target)} ({cols}) SELECT {cols} FROM {quote(stage)} "
            f"ON CONFLICT ({', '.join(quote(k) for k in keys)}) DO UPDATE SET {updates}")


def create_statement(target: str, df: DataFrame, keys: list[str]) -> str:
    """Creates the keyed target unless it exists (PostgreSQL types)."""
    types = {"string": "text", "timestamp_ntz": "timestamp", "timestamp": "timestamptz", "float": "real",
             "double": "double precision", "int": "integer", "bigint": "bigint"}
    columns = ", ".join(f"{quote(c)} {types[t]}" for c, t in df.dtypes)
    return (f"CREATE TABLE IF NOT EXISTS {quote(target)} ({columns}, "
            f"PRIMARY KEY ({', '.join(quote(k) for k in keys)}))")


def _run_in_transaction(spark: SparkSession, conn: Connection, statements: list[str]) -> None:
    if conn.driver:
        # Java's driver manager doesn't see classes that Spark loaded later.
        spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(conn.driver)
    props = spark._jvm.java.util.Properties()
    for k, v in conn.properties().items():
        props.setProperty(k, v)
    jdbc = spark._jvm.java.sql.DriverManager.getConnection(conn.url, props)
    try:
        jdbc.setAutoCommit(False)
        stmt = jdbc.createStatement()
        for sql in statements:
            stmt.execute(sql)
        jdbc.commit()
    except Exception:
        jdbc.rollback()
        raise
    finally:
        jdbc.close()


def _through_stage(df: DataFrame, target: str, conn: Connection, statements: Callable[[str], list[str]],
                   run: Callable[[list[str]], None] | None, write: Callable[[str], None] | None) -> None:
    """Fill a staging table, then run what ``statements`` makes of its name in
    one transaction. When either fails, the target is as before and the stage
    is dropped."""
    stage = f"{target}__stage_{uuid.uuid4().hex[:8]}"
    run = run or (lambda sql: _run_in_transaction(df.sparkSession, conn, sql))
    write = write or (lambda name: df.write.jdbc(conn.url, quote(name), mode="error", properties=conn.properties()))
    try:
        write(stage)
        run(statements(stage))
    except Exception:
        run([f"DROP TABLE IF EXISTS {quote(stage)}"])
        raise


def publish_keyed(df: DataFrame, target: str, keys: list[str], conn: Connection | None,
                  run: Callable[[list[str]], None] | None = None, write: Callable[[str], None] | None = None) -> bool:
    """Stage ``df`` and merge it into ``target`` by ``keys``; False when
    skipped (no connection or no rows). ``write`` fills the stage and ``run``
    runs statements in one transaction; both go over JDBC by default."""
    if conn is None or df.isEmpty():
        return False
    _through_stage(df, target, conn, lambda stage: [
        create_statement(target, df, keys), merge_statement(target, stage, df.columns, keys),
        f"DROP TABLE IF EXISTS {quote(stage)}"], run, write)
    return True


def changed_rows(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``source`` that ``target`` lacks, with ``change``: 'update' where
    it has another row with the same keys, else 'insert'. NULL equals NULL."""
    new = among(source, target.select(*source.columns), "left_anti")
    known = target.select(*keys).distinct().withColumn("known", F.lit(True))
    return new.join(known, keys, "left").select(
        *source.columns, F.when(F.col("known"), "update").otherwise("insert").alias("change"))


def published(spark: SparkSession, target: str, source: DataFrame, conn: Connection | None) -> DataFrame:
    """The target's rows; without a connection, those it would be given."""
    if conn is None:
        return source
    return spark.read.jdbc(conn.url, quote(target), properties=conn.properties()).select(*source.columns)


def after_merge(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``target`` once ``source`` is merged into it by ``keys``."""
    return target.join(source.select(*keys), keys, "left_anti").select(*source.columns).unionByName(source)


def replace_table(df: DataFrame, target: str, conn: Connection | None,
                  run: Callable[[list[str]], None] | None = None, write: Callable[[str], None] | None = None) -> bool:
    """Put a table with the rows of ``df`` in the place of ``target``; False
    when skipped (no connection or no rows), so the old copy stays.

    The new table is filled first. Dropping the old one and renaming the new
    one is one transaction, so readers always find a whole table.
    """
    if conn is None or df.isEmpty():
        return False
    _through_stage(df, target, conn, lambda stage: [
        f"DROP TABLE IF EXISTS {quote(target)}", f"ALTER TABLE {quote(stage)} RENAME TO {quote(target)}"], run, write)
    return True


def odds_to_publish(odds: DataFrame) -> DataFrame:
    """One row per id (greatest updated_at), prices widened to double."""
    latest = latest_per_key(odds.select(*schemas.ODDS_COLUMNS), ["id"], ["updated_at"])
    prices = {"home_win_opening", "draw_opening", "away_win_opening",
              "home_win_closing", "draw_closing", "away_win_closing"}
    return latest.select(*[F.col(c).cast("double").alias(c) if c in prices else F.col(c)
                           for c in schemas.ODDS_COLUMNS])


def fixtures_to_publish(fixtures: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """All fixtures rows; with a three-column key (no season) one row per
    key, the greatest season then greatest updated_at winning."""
    rows = fixtures.select(*schemas.FIXTURE_COLUMNS)
    keys = keys or schemas.FIXTURE_KEY
    if set(schemas.FIXTURE_KEY) <= set(keys):
        return rows
    return latest_per_key(rows, keys, ["season", "updated_at"])
