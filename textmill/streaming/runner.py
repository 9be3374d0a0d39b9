"""Helpers for starting ``foreachBatch`` streaming queries."""

import threading
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textmill.session import get_target_parallelism, using_settings
from textmill.sources.media_column import SINGLE_ROW_BATCH_OPTIONS
from textmill.sources.per_file import CONTENT_COLUMN

# RocksDB keeps state on disk and checkpoints it incrementally, so it can exceed executor memory.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``process_batch``, which must be idempotent."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        milliseconds = interval // timedelta(milliseconds=1)
        writer = writer.trigger(processingTime=f"{milliseconds} milliseconds")
    # A query copies the session config on start, so the overrides can be reverted afterwards.
    with _query_start_lock, using_settings(
        stream.sparkSession, _get_default_configs(stream)
    ):
        return writer.foreachBatch(lambda batch, _: process_batch(batch)).start()


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create an empty stream that forces a micro-batch on every trigger."""
    reader = spark.readStream.format("rate-micro-batch")
    return reader.options(rowsPerBatch=1, numPartitions=1).load().filter("value < 0")


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Make every trigger run a micro-batch, even an empty one, without adding rows to the stream."""
    return stream.unionByName(
        create_heartbeat_stream(stream.sparkSession).select(), allowMissingColumns=True
    )


def _get_default_configs(stream: DataFrame) -> dict[str, str]:
    spark = stream.sparkSession
    defaults = {
        **STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_target_parallelism(spark)),
    }
    if (CONTENT_COLUMN, "binary") in stream.dtypes:
        defaults |= SINGLE_ROW_BATCH_OPTIONS
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
