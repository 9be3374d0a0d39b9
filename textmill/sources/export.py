"""Reader for a service export: a folder with one Parquet file or folder per table."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill import schemas
from textmill.functions.paths import plain_path
from textmill.sources.media_column import replace_content_with_address, read_media
from textmill.sources.scratch import new_scratch_path
from textmill.sources.store import DocumentStore, Partitioning, open_store

TABLE_SCHEMAS = {
    "uploads": schemas.UPLOADS,
    "volume_files": schemas.VOLUME_FILES,
    "parsed_docs": schemas.DOCUMENTS,
    "parse_runs": schemas.PARSE_RUNS,
    "run_events": schemas.RUN_EVENTS,
    "status_changes": schemas.STATUS_CHANGES,
    "parser_replies": schemas.PARSER_REPLIES,
    "speech_replies": schemas.SPEECH_REPLIES,
    "batch_results": schemas.BATCH_RESULTS,
    "doc_requests": schemas.DOC_REQUESTS,
}

CLOCK_SETTING = "spark.textmill.export.clock"
MOUNT_SETTING = "spark.textmill.export.mount"
DEFAULT_CLOCK = "2024-02-01T00:00:00"
DEFAULT_MOUNT = "/vol"
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
# A job over a full export touches every partition, so finer partitioning has no benefit.
BULK_PARTITIONING = Partitioning(seconds=14 * 24 * 60 * 60, buckets=4)


@dataclass(frozen=True)
class ExportReader:
    """Read-only access to the tables at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def clock(self) -> datetime:
        """The export timestamp, used as the reference time for deadlines and ages."""
        exported_at = datetime.fromisoformat(
            self.spark.conf.get(CLOCK_SETTING, DEFAULT_CLOCK)
        )
        return (
            exported_at
            if exported_at.tzinfo
            else exported_at.replace(tzinfo=timezone.utc)
        )

    @property
    def mount(self) -> str:
        """The mount point of the media folder in the exported paths."""
        return self.spark.conf.get(MOUNT_SETTING, DEFAULT_MOUNT)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def media(self, name: str) -> DataFrame:
        """Read a table like :meth:`table`, for jobs that need the ``content`` column."""
        return read_media(
            self.spark, f"{self.folder}/{name}.parquet", TABLE_SCHEMAS[name]
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, with micro-batches sized to the cluster."""
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        # Use the batch read's schema to fail fast on a missing table; a stream would wait for it.
        reader = self.spark.readStream.schema(self.table(name).schema)
        # A file stream takes a folder or a glob, and only the glob also matches a single file.
        source = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(source)

    def files(self, streaming: bool = False) -> DataFrame:
        """Return the stored files, each with its normalized ``volume_path`` and content location."""
        read = self.stream if streaming else self.table
        return replace_content_with_address(read("volume_files")).withColumn(
            "volume_path", plain_path("path")
        )

    def requests(self, verb: str, streaming: bool = False) -> DataFrame:
        """Return the document requests with the given verb (``get`` or ``delete``)."""
        read = self.stream if streaming else self.table
        return read("doc_requests").filter(F.col("verb") == verb).drop("verb")

    def restore(self) -> DocumentStore:
        """Load the exported document table into a new scratch store, for jobs that modify it."""
        store = create_scratch_store(self.spark, self.mount)
        store.documents.append(self.table("parsed_docs"))
        return store


def create_scratch_store(
    spark: SparkSession, mount: str | None = None
) -> DocumentStore:
    """Create an empty store in the shared checkpoint folder."""
    root = new_scratch_path(spark, "store")
    return open_store(spark, root, mount=mount, partitioning=BULK_PARTITIONING)
