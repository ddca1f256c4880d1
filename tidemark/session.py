"""Session helpers: a tuned local session for tests and tools, and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "tidemark",
                  checkpoint_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with AQE, UTC time and no web UI.

    On a cluster, pass the cluster's own master and leave ``checkpoint_dir``
    unset so the shared ``spark.checkpoint.dir`` of the cluster applies.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.constraintPropagation.enabled", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
    return value or None


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder, for jobs whose files all executors must reach.

    A local session without one gets a new temporary folder; a cluster has to name its own.
    """
    folder = checkpoint_dir(spark)
    if not folder:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def reuse(df: DataFrame) -> DataFrame:
    """Materialise a frame that several later plans read.

    With a shared checkpoint folder the frame is written once as a Parquet
    table there and read back: the lineage is cut, a lost executor does not
    force a recompute from the scans, and later plans see the table's real
    size.  The table goes when the session's JVM ends.  Without a checkpoint
    folder the frame is persisted to memory and disk.
    """
    base = checkpoint_dir(df.sparkSession)
    if base:
        path = f"{base.rstrip('/')}/tables/{uuid.uuid4().hex}"
        df.write.parquet(path)
        context = df.sparkSession.sparkContext
        table = context._jvm.org.apache.hadoop.fs.Path(path)
        table.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(table)
        return df.sparkSession.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
