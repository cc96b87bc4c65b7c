"""Base tables in buckets of their keys.

A merge joins a stored table with a batch by key. Where the table lies in
buckets of that key, only the batch has to be shuffled, and the merged rows are
written from the tasks that joined them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from longshot import schemas
from longshot.session import warehouse_dir
from longshot.sources.tables import TableStore

KEYS = {"historical_odds": schemas.ODDS_KEY, "fixtures": schemas.FIXTURE_KEY}


class BucketedStore(TableStore):
    """A table store that keeps the tables named in ``keys`` in buckets.

    All loads and refreshes that take a store work with it. Choose at least
    ``spark.sql.shuffle.partitions`` buckets, and so many that one fits into a
    task's memory. Stores of different numbers of buckets are kept apart.

    Within buckets, rows are sorted by what would otherwise be the partition
    column, so a scan of one competition still skips most row groups. Spark
    knows buckets by its catalog only: each version is an external table there,
    which is registered again when a session doesn't know it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, buckets: int = 200,
                 keys: dict[str, list[str]] | None = None):
        super().__init__(spark, f"{(root or warehouse_dir(spark)).rstrip('/')}/in-{buckets}-buckets")
        self.buckets = buckets
        self.keys = KEYS if keys is None else keys

    @staticmethod
    def _table(path: str) -> str:
        return "longshot_" + hashlib.sha256(path.encode()).hexdigest()[:24]

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.current_path(name)
        if name not in self.keys or path is None:
            return super().read(name, schema)
        table = self._table(path)
        if not self.spark.catalog.tableExists(table):
            stored = self.spark.read.parquet(path).schema
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.fields)
            by = ", ".join(f"`{k}`" for k in self.keys[name])
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet "
                           f"CLUSTERED BY ({by}) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        rows = self.spark.table(table)
        return rows.select(*schema.fieldNames()) if schema else rows

    def adopt(self, df: DataFrame, name: str) -> DataFrame:
        """Move a table that isn't in buckets yet into this store: one shuffle,
        and one file a bucket."""
        return self.write(df.repartition(self.buckets, *self.keys[name]), name)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              schema: T.StructType | None = None) -> DataFrame:
        if name not in self.keys:
            return super().write(df, name, partition_by, schema)
        versions = self._versions(name)
        path = self._version_path(name, versions[-1][0] + 1 if versions else 1)
        writer = df.write.format("parquet").bucketBy(self.buckets, *self.keys[name])
        if partition_by:
            writer = writer.sortBy(*partition_by)
        writer.option("path", path).saveAsTable(self._table(path))
        return self.read(name).select(*df.columns)
