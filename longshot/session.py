"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.longshot.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Rows per Arrow batch handed to Python workers: listing pages run to tens
# of kilobytes each, so batches stay in the tens of megabytes.
ARROW_BATCH_ROWS = 1024


def build_session(master: str | None = None, app_name: str = "longshot",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Session with the settings these jobs rely on.

    AQE re-plans joins and coalesces shuffle partitions at run time and splits
    skewed join partitions; the session zone is UTC because every stored time
    is a zone-less UTC wall-clock value.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_BATCH_ROWS))
               .config("spark.ui.enabled", "false"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Session settings every job needs, applied to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Feeds repeat keys in JSON objects; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_BATCH_ROWS))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"no shared folder: set {CHECKPOINT_CONF} (or {WAREHOUSE_CONF}) to a "
            "location every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the table store: ``spark.longshot.warehouse`` or a folder
    under the shared checkpoint folder."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return shared_dir(spark) + "/longshot-warehouse"
