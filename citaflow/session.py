"""Session helpers: a tuned local session and checkpoints in shared storage."""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Whether the shuffle files of a query are deleted as soon as it has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    warehouse_dir: str | None = None,
    checkpoint_dir: str | None = None,
    app_name: str = "citaflow",
) -> SparkSession:
    """Create (or return) a session configured the way the jobs expect.

    AQE stays on so shuffle partitions coalesce and skewed joins split at
    run time; the session time zone is pinned to UTC so timestamp
    arithmetic never depends on the machine; the web UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        # Checkpoint files go when no frame reads them any more.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; it is never invented there.  Only a local-mode
    session without one gets a fresh private folder, so tests and
    single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that cut lineage"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="citaflow-ckpt-"))
    return sc.getCheckpointDir()


@contextlib.contextmanager
def _freed_shuffles(spark: SparkSession):
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def checkpoint(df: DataFrame) -> DataFrame:
    """Store ``df`` in the checkpoint folder and go on from there.

    The shuffle files behind it are deleted at once: whatever is lost later is
    read from the stored rows, so a job of many steps needs the disk of one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    with _freed_shuffles(df.sparkSession):
        # The setting holds for frames that are made under it.
        return df.select("*").checkpoint()


def checkpoint_columns(df: DataFrame) -> DataFrame:
    """As :func:`checkpoint`, but stored as Parquet: smaller for long tables of numbers, and read by column."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/columns-{uuid.uuid4().hex}"
    with _freed_shuffles(spark):
        df.select("*").write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
