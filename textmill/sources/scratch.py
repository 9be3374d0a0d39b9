"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materialized results outlive the executors that computed them, so upstream model calls and file
operations are not repeated when an executor is lost or a result is reused.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from textmill.sources import hadoop

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="textmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_scratch_root(spark)}/textmill/{prefix}-{uuid.uuid4().hex}"


def temporary_workspace(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a job's scratch directory, which is deleted on exit."""
    return hadoop.own_folder(spark, f"{get_scratch_root(spark)}/textmill")


def stage(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back.

    Pass a :func:`temporary_workspace` as ``scratch_dir`` unless the result must outlive the job.
    """
    spark = df.sparkSession
    location = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_scratch_path(spark, "rows")
    )
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(hadoop.escape_glob(location))


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it outlives the job's temporary workspace.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints``, Spark deletes it once unreferenced.
    """
    sc = df.sparkSession.sparkContext
    scratch_root = get_scratch_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root)
    return df.checkpoint()


def load_or_compute(
    spark: SparkSession, location: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the result at ``location``, first calling ``compute`` and saving it if it is missing.

    The result is published atomically, so an interrupted job can resume safely.
    """
    if not hadoop.exists(spark, location):
        with hadoop.own_folder(spark, location.rpartition("/")[0]) as staging_dir:
            compute().write.parquet(staging_dir)
            hadoop.publish(spark, staging_dir, location)
    return spark.read.parquet(hadoop.escape_glob(location))
