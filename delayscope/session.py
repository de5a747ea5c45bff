"""Session-level helpers: time zone, durable work folders and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The feed stores wall-clock local times as UTC instants; only a UTC session
# reads hours and days back as they were typed.
FEED_TIME_ZONE = "UTC"


def use_feed_time_zone(spark: SparkSession) -> None:
    """Pin the session time zone so wall-clock fields keep their values."""
    if spark.conf.get("spark.sql.session.timeZone", None) != FEED_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", FEED_TIME_ZONE)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    use_feed_time_zone(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, stream checkpoints or reliable
    checkpoints put them here, so a lost executor never loses them.  A local
    session without the setting gets a private temporary folder; a cluster
    session without it is an error, because a machine-local folder is not
    visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs "
            "that write intermediate tables"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="delayscope-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/delayscope/{purpose}-{uuid.uuid4().hex}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any storage that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as Python opens it, or None if it is on storage that only Spark
    reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return storage.makeQualified(hadoop_path).toUri().getPath() if storage.getUri().getScheme() == "file" else None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return a frame
    that reads it back.  Used where a plan would otherwise recompute the same
    input in several branches; it also cuts the lineage, so a lost executor
    never forces a recomputation from the source."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
