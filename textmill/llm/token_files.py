"""Store token IDs as Parquet list columns, with a layout optimised for selective reads.

::

    tokens/   doc_id, shard, shard_start, n_tokens, ids    one sorted file per doc_id range
    shards/   shard, first_token, n_tokens, n_documents    written last; marks the dataset complete

Files are committed by Spark's native writer, so a failed task leaves no partial output. Sorting,
small pages and Parquet page indexes let a filter on ``doc_id`` skip files, row groups and pages.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from textmill.llm.batches import sizes_to_offsets, split_batches
from textmill.llm.byte_bpe import make_eos_encoder
from textmill.llm.rows import text_or_empty
from textmill.session import get_shuffle_partitions

TOKEN_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
SHARD_SCHEMA = "shard int, first_token long, n_tokens long, n_documents long"
MAX_SHARDS = 1 << 20
SLICE_BYTES = 10 << 20


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout for token IDs. Use ``dictionary`` for text, ``delta`` for IDs close in value."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "snappy"

    def options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options. Writer v2 delta-encodes non-dictionary columns."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.column.statistics.enabled#ids.list.element": False,
            "parquet.size.statistics.enabled": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
    shards: int | None = None,
) -> "TokenFiles":
    """Tokenise each text, append ``end_id`` and write the token IDs in ascending ``doc_id`` order.

    A null or empty text encodes to just ``end_id``. Null document IDs sort first, ties are broken
    by a hash of the text, and duplicate rows are preserved. Other columns are dropped. ``location``
    must be a new path. Writes one file per shuffle partition unless ``shards`` is given.
    """
    spark = docs.sparkSession
    encode = make_eos_encoder(spark, tokenizer_file, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.scalar(TaskContext.get().partitionId(), pa.int32())
        token_offset = 0
        for batch in split_batches(batches, SLICE_BYTES, "text"):
            ids = encode(batch["text"])
            sizes = ids.value_lengths().cast(pa.int64())
            offsets = token_offset + sizes_to_offsets(sizes.to_numpy())
            token_offset = offsets[-1]
            columns = [
                batch["doc_id"],
                pa.repeat(shard, len(batch)),
                offsets[:-1],
                sizes,
                ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "shard", "shard_start", "n_tokens", "ids"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    # Salt with the source partition ID to spread heavily duplicated rows across several files.
    partitioned_df = texts.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(
        min(shards or get_shuffle_partitions(spark), MAX_SHARDS), *sort_keys, "origin"
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    )
    sorted_df.mapInArrow(encode_partition, TOKEN_SCHEMA).write.options(
        **layout.options()
    ).parquet(f"{location}/tokens")

    files = TokenFiles(spark, location)
    shard_totals = (
        files.tokens()
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_documents"))
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_totals.withColumn("first_token", first_token).write.parquet(
        f"{location}/shards"
    )
    return files


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a dataset written by :func:`write_token_files`."""

    spark: SparkSession
    location: str

    def tokens(self) -> DataFrame:
        """Read the raw token rows."""
        return self.spark.read.schema(TOKEN_SCHEMA).parquet(f"{self.location}/tokens")

    def shards(self) -> DataFrame:
        """Read the shard index: one row per non-empty file, at most ``MAX_SHARDS`` rows."""
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.location}/shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

        ``ids`` is only read if selected, and a filter on ``doc_id`` reads only the matching pages.
        """
        return self._placed(self.tokens())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the documents overlapping the token range ``[start, end)``, sliced to that range."""
        first_token = F.col("first_token")
        overlapping_shards = self.shards().filter(
            (first_token < end) & (first_token + F.col("n_tokens") > start)
        )
        min_shard, max_shard, min_shard_offset, max_shard_offset = (
            overlapping_shards.agg(
                F.min("shard"), F.max("shard"), F.min(first_token), F.max(first_token)
            ).first()
        )
        shard = F.col("shard")
        shard_start = F.col("shard_start")
        df = self.tokens().filter(shard.between(F.lit(min_shard), F.lit(max_shard)))
        df = df.filter(
            (shard < F.lit(max_shard)) | (shard_start < end - (max_shard_offset or 0))
        )
        df = df.filter(
            (shard > F.lit(min_shard))
            | (shard_start + F.col("n_tokens") > start - (min_shard_offset or 0))
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = F.least(F.expr("start + n_tokens"), F.lit(end)) - slice_start
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        slice_columns = [
            slice_start.alias("start"),
            slice_length.alias("n_tokens"),
            ids.alias("ids"),
        ]
        return (
            self._placed(df).filter(slice_length > 0).select("doc_id", *slice_columns)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        joined_df = df.join(
            F.broadcast(self.shards().select("shard", "first_token")), "shard"
        )
        return joined_df.selectExpr(
            "doc_id", "first_token + shard_start AS start", "n_tokens", "ids"
        )


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the IDs as little-endian 32-bit integers."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["ids"].values.to_numpy().astype("<i4", copy=False)
            bounds = pairwise(batch["ids"].offsets.to_pylist())
            checksums = pa.array(
                [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
            )
            yield batch.drop_columns("ids").append_column("ids_crc32", checksums)

    schema = StructType(
        [*documents.drop("ids").schema, StructField("ids_crc32", LongType())]
    )
    return documents.mapInArrow(compute_checksums, schema)
