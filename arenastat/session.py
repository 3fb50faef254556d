"""Session settings and the shared folders jobs write to.

Jobs that store tables, checkpoints or stream state write below the shared
folder the cluster names in ``spark.checkpoint.dir``. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
from contextlib import contextmanager
import uuid

from pyspark.sql import SparkSession

TEXT_ROWS = 1000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (the conf key or the folder set on the
    SparkContext). When neither is set, a local-mode session gets a fresh
    folder; on a cluster this raises, since a job that must store state has
    no safe default there.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        # In local mode this machine is the whole cluster, so a fresh local folder is shared.
        value = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="arenastat-"))
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables or state "
            "need a shared folder"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def machine_zone(spark: SparkSession) -> str:
    """The time zone of the machine's own clock, whatever zone the session computes in."""
    return spark._jvm.java.util.TimeZone.getDefault().getID()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/arenastat/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Set ``fallback`` as checkpoint folder only if the session has none."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback


def write_table(df, path: str, partition_by: list[str] | None = None):
    """Write ``df`` as a Parquet table at ``path`` and return it read back.

    Reading back cuts the lineage, so the returned DataFrame no longer holds
    the plan that built it.
    """
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Run a block with one setting of the session changed, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def shuffle_partitions(spark: SparkSession, n: int):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``, then restore it.

    A stateful stream fixes its state partitions from this setting when its
    checkpoint is created, so start such streams inside this block with a
    count sized to the state, not to the largest batch job.
    """
    return setting(spark, "spark.sql.shuffle.partitions", str(n))


def text_batches(spark: SparkSession):
    """Run a block in which at most ``TEXT_ROWS`` rows pass between Spark and Python at once.

    Spark's own limit suits numbers. With whole texts or token ids, such a batch
    takes tens of MB in each task, on both sides, and neither gives them back.
    """
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS))


def _hadoop(spark: SparkSession, path: str):
    """The file system of ``path``, through Spark's own Hadoop client, and the path as it takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def folder_names(spark: SparkSession, path: str) -> set[str]:
    """Names of what lies in ``path``; none if it is missing."""
    files, target = _hadoop(spark, path)
    return {f.getPath().getName() for f in files.listStatus(target)} if files.exists(target) else set()


def publish_once(spark: SparkSession, tables: dict, folder: str, name: str) -> None:
    """Store ``tables`` (name to DataFrame) below ``folder``/``name`` in one step; does nothing if that exists.

    The rows are written under a hidden name first, so a reader of ``folder``
    sees all files of ``name`` or none, and sees them once.
    """
    files, target = _hadoop(spark, f"{folder}/{name}")
    if files.exists(target):
        return
    hidden = f"{folder}/.{uuid.uuid4().hex}"
    for table, df in tables.items():
        df.write.parquet(f"{hidden}/{table}")
    if not files.rename(_hadoop(spark, hidden)[1], target):
        raise OSError(f"could not publish {folder}/{name}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller wrote earlier in this run."""
    files, target = _hadoop(spark, path)
    files.delete(target, True)
