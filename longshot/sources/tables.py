"""Landed tables and the versioned table store.

Landed tables are Parquet files or folders named ``<name>.parquet`` (or just
``<name>``) under a tables folder. Tables this package writes live in a
:class:`TableStore`: every write goes to a new version folder and becomes
visible only once Spark's commit protocol has written ``_SUCCESS``, so a
reader never sees a half-written table and a job may read the version it
replaces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from longshot import schemas
from longshot.session import warehouse_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def landed_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    base = tables_dir.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"table {name!r} not found under {tables_dir}")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a landed table; the known schema is applied when there is one."""
    schema = schema or schemas.LANDED_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(landed_path(spark, tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows evenly to tasks. Large texts compress so well that many of
    them lie in one part of a file, which a single task would parse."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared
    checkpoint folder, so reuse and task retries do not recompute it."""
    from longshot.session import shared_dir
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str, folder: str = "longshot-steps") -> DataFrame:
    """Write ``df`` as a Parquet table in the cluster's shared folder and read
    it back: later steps read only the columns they need and know its size, and
    a lost executor costs no recomputation."""
    from longshot.session import shared_dir
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{folder}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project and cast to a fixed schema, in its column order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class TableStore:
    """Tables written by this package, each a folder of committed versions."""

    VERSION_PREFIX = "version-"

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_dir(spark)).rstrip("/")

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        fs, p = _fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            leaf = st.getPath().getName()
            if st.isDirectory() and leaf.startswith(self.VERSION_PREFIX):
                try:
                    n = int(leaf[len(self.VERSION_PREFIX):])
                except ValueError:
                    continue
                committed = bool(fs.exists(st.getPath().suffix("/_SUCCESS")))
                out.append((n, committed))
        return sorted(out)

    def _version_path(self, name: str, n: int) -> str:
        return f"{self.root}/{name}/{self.VERSION_PREFIX}{n:08d}"

    def current_path(self, name: str) -> str | None:
        committed = [n for n, ok in self._versions(name) if ok]
        return self._version_path(name, committed[-1]) if committed else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        reader = self.spark.read
        if schema is None:
            return reader.parquet(path)
        # Partition columns come back last; restore the schema's order.
        return reader.schema(schema).parquet(path).select(*schema.fieldNames())

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              schema: T.StructType | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back.

        Reading back cuts the lineage: later steps start from the committed
        files, not from a recomputation of ``df``.
        """
        versions = self._versions(name)
        n = (versions[-1][0] + 1) if versions else 1
        path = self._version_path(name, n)
        if partition_by:
            # One file per partition value where it is small, several where not.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        reader = self.spark.read
        # Partition columns come back last; restore the written column order.
        reader = reader.schema(schema or df.schema)
        out = reader.parquet(path)
        return out.select(*df.columns)


def ensure_table(store: TableStore, name: str, schema: T.StructType,
                 partition_by: list[str] | None = None) -> bool:
    """Create ``name`` empty with ``schema`` unless it exists; True if created."""
    if store.exists(name):
        return False
    empty = store.spark.createDataFrame([], schema)
    store.write(empty, name, partition_by=partition_by, schema=schema)
    return True


def describe_columns(tables: dict[str, T.StructType]) -> list[tuple[str, str, int, str]]:
    """(table_name, column_name, position, data_type) rows for fixed schemas."""
    return [(t, f.name, i + 1, f.dataType.simpleString())
            for t, s in tables.items() for i, f in enumerate(s.fields)]
