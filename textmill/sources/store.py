"""A document store: a directory of media files and their metadata tables."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textmill import schemas
from textmill.functions.columns import ColumnOrName
from textmill.functions.paths import LOCAL_SCHEME, is_descendant
from textmill.functions.status import FINISHED_FLAG, is_finished
from textmill.sources import hadoop
from textmill.sources.folder import list_files, to_spark_location, to_task_location
from textmill.sources.media_column import ADDRESS_COLUMN, replace_content_with_address
from textmill.sources.per_file import CONTENT_COLUMN
from textmill.sources.table import Table

DOCUMENT_TABLE = "documents"
UNDATED_SENTINEL = -(10**12)

_LAYOUT = "layout"


@dataclass(frozen=True)
class Partitioning:
    """Partition granularity for a store's tables. A change rewrites every partition it affects.

    Documents are partitioned by upload time into intervals of ``seconds``, which colocates the
    recent rows that change most often. Tables queried by ID are hash-partitioned into ``buckets``.
    """

    seconds: int = 24 * 60 * 60
    buckets: int = 32


@dataclass(frozen=True)
class DocumentStore:
    """The storage layout of a document collection. Use :func:`open_store` to get an instance.

    ``root`` holds the tables and ``folder`` the files. ``mount`` is the path prefix that table rows
    store for that folder; the two differ when the files are now accessed through another path.
    """

    spark: SparkSession
    root: str
    folder: str
    mount: str
    partitioning: Partitioning

    @cached_property
    def documents(self) -> Table:
        """The document table."""
        table = self.table(
            DOCUMENT_TABLE, schemas.DOCUMENTS, self.by_time("upload_timestamp")
        )
        return replace(table, flags={FINISHED_FLAG: is_finished()})

    def table(
        self, name: str, schema: StructType, partition_expr: Column | None = None
    ) -> Table:
        """Return a table in this store. It reads as empty until the first write."""
        partition_expr = F.lit(0) if partition_expr is None else partition_expr
        return Table(
            self.spark, f"{self.root}/{name}", schema, partition_expr.cast("long")
        )

    def by_time(self, column: str) -> Column:
        """Return a time partition expression. Values increase with time, and null sorts lowest."""
        return F.coalesce(
            F.floor(F.unix_seconds(column) / self.partitioning.seconds),
            F.lit(UNDATED_SENTINEL),
        )

    def by_hash(self, column: str) -> Column:
        """Return a hash partition expression for an ID column."""
        return F.pmod(F.xxhash64(column), F.lit(self.partitioning.buckets))

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named stream, under the store's root."""
        return f"{self.root}/checkpoints/{name}"

    def files(
        self, scratch_dir: str | None = None, suffixes: Sequence[str] | None = None
    ) -> DataFrame:
        """List the store's files (volume_path, modified_at, size_bytes), staged in a scratch directory."""
        files_df = list_files(self.spark, self.folder, scratch_dir, suffixes)
        relative_path = F.substr("location", F.lit(len(self.folder) + 1))
        volume_path = F.concat(F.lit(self.mount), relative_path).alias("volume_path")
        return files_df.select(volume_path, "modified_at", "size_bytes")

    def locate(self, path: ColumnOrName = "volume_path") -> Column:
        """Resolve a normalized path to its physical location, or null if it is outside the mount."""
        relative_path = F.substr(path, F.lit(len(self.mount) + 1))
        return F.when(
            is_descendant(path, self.mount), F.concat(F.lit(self.folder), relative_path)
        )

    def attach_content(
        self, df: DataFrame, files_df: DataFrame | None = None
    ) -> DataFrame:
        """Add a reference to the content at each normalized ``volume_path`` for model calls.

        Adds a ``location`` column, so tasks open only these files and no content is shuffled.
        If ``files_df`` is a Parquet table that holds the content, adds the content address instead
        and drops rows with no matching file.
        """
        if files_df is not None and CONTENT_COLUMN in files_df.columns:
            files_df = replace_content_with_address(files_df)
        if files_df is None or ADDRESS_COLUMN not in files_df.columns:
            return df.withColumn("location", self.locate())
        return df.join(files_df.select("volume_path", ADDRESS_COLUMN), "volume_path")


def is_store(spark: SparkSession, root: str) -> bool:
    """Return whether a store exists at ``root``."""
    return hadoop.exists(spark, f"{root}/{_LAYOUT}")


def open_store(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    *,
    mount: str | None = None,
    namespace: str | None = None,
    partitioning: Partitioning = Partitioning(),
    create: bool = True,
) -> DocumentStore:
    """Open a store, creating any missing components without modifying existing ones.

    A new store keeps its files in ``folder`` (default ``<root>/files``) and persists that path,
    ``mount`` and ``partitioning``. When reopening, pass ``folder`` only if the files have moved.
    If ``namespace`` is set, the document table is exposed to SQL as ``<namespace>.documents``.
    If ``create`` is False, a missing store raises ``FileNotFoundError``.
    """
    root = hadoop.qualify_path(spark, root)
    folder = folder and to_task_location(spark, folder)
    mount = mount and mount.removeprefix(LOCAL_SCHEME).rstrip("/")
    if not is_store(spark, root):
        if not create:
            raise FileNotFoundError(f"there is no store at {root}")
        initial_folder = folder or to_task_location(spark, f"{root}/files")
        paths = {"folder": initial_folder, "mount": mount or initial_folder}
        _save_partitioning(spark, root, paths | {"partitioning": asdict(partitioning)})
    layout = json.loads(hadoop.read_text(spark, f"{root}/{_LAYOUT}/{_LAYOUT}.json"))
    if mount not in (None, layout["mount"]):
        # With a different mount, no file would match its row and every file would look orphaned.
        raise ValueError(
            f"the rows at {root} call their folder {layout['mount']}, not {mount}"
        )
    if "partitioning" not in layout:
        raise ValueError(
            f"the store at {root} is from version 0.1; append its rows to a new one"
        )
    partitioning = Partitioning(**layout["partitioning"])
    store = DocumentStore(
        spark, root, folder or layout["folder"], layout["mount"], partitioning
    )
    if create:
        hadoop.make_folder(spark, to_spark_location(store.folder))
        hadoop.make_folder(spark, f"{root}/{DOCUMENT_TABLE}")
    if namespace is not None:
        quoted_namespace = ".".join(
            f"`{part.replace('`', '``')}`" for part in namespace.split(".")
        )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted_namespace} LOCATION :root",
            {"root": root},
        )
        store.documents.create_view(f"{quoted_namespace}.{DOCUMENT_TABLE}")
    return store


def _save_partitioning(spark: SparkSession, root: str, layout: dict) -> None:
    with hadoop.own_folder(spark, root) as staging_dir:
        hadoop.write_text(spark, f"{staging_dir}/{_LAYOUT}.json", json.dumps(layout))
        hadoop.publish(spark, staging_dir, f"{root}/{_LAYOUT}")
