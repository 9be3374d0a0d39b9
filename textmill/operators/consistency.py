"""Check the integrity of the document table and reconcile it with the stored files.

``files`` has one row per file, with a normalised ``volume_path``, ``modified_at`` and ``size_bytes``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.columns import ascending, timestamp_desc_fields
from textmill.functions.ids import is_uuid
from textmill.functions.paths import (
    file_extension,
    is_direct_child,
    is_descendant,
    name_stem,
    parent_folder,
    plain_path,
)
from textmill.functions.status import has_status, is_non_empty, is_finished
from textmill.operators.backlog import filter_candidate_files, get_registered_paths
from textmill.operators.keyed import join_skewed_lookup
from textmill.operators.lookups import validate_ids
from textmill.operators.updates import replace_rows
from textmill.schemas import OUTCOME_COLUMNS

IDENTITY_COLUMNS = ("upload_timestamp", "document_id", "filename", "file_type")


def find_inconsistent_rows(docs: DataFrame, folder: str) -> DataFrame:
    """Return flagged rows that lookups miss, that have duplicate keys or that no backfill repairs."""
    df = docs.withColumn("path", plain_path("volume_path"))
    is_empty_completed = has_status(rules.COMPLETED) & ~is_non_empty("parsed_content")
    annotated_df = df.withColumn("empty_completed", is_empty_completed)
    for key in ("document_id", "path"):
        key_counts = df.filter(F.isnotnull(key)).groupBy(key).count()
        duplicate_keys = key_counts.filter(F.col("count") > 1).toDF(key, f"{key}_rows")
        annotated_df = join_skewed_lookup(annotated_df, duplicate_keys, key)
    flags = {
        "unreachable_id": ~is_uuid("document_id"),
        "shared_id": F.isnotnull("document_id_rows"),
        "shared_path": F.isnotnull("path_rows"),
        "unsafe_path": ~is_descendant("path", folder),
        "unknown_status": ~has_status(*rules.KNOWN_STATUSES),
        "empty_completed": F.col("empty_completed"),
    }
    flagged_df = annotated_df.withColumns(flags).select(
        "document_id", "volume_path", *flags
    )
    return flagged_df.filter(F.greatest(*flags))


def reconcile(files: DataFrame, docs: DataFrame) -> DataFrame:
    """Compare stored files with the table and return one ``finding`` per path present in either."""
    path_counts = (
        docs.filter(F.isnotnull("volume_path"))
        .groupBy(plain_path("volume_path").alias("volume_path"))
        .agg(
            F.count("*").alias("table_rows"),
            F.count_distinct("document_id").alias("document_ids"),
        )
    )
    stored_files = files.select(
        "volume_path", "size_bytes", F.lit(True).alias("stored")
    )
    finding = (
        F.when(F.isnull("stored"), "missing_file")
        .when(F.col("table_rows") == 0, "orphan_file")
        .when(F.col("table_rows") == 1, "ok")
        .otherwise("multiple_rows")
    )
    return (
        stored_files.join(path_counts, "volume_path", "full")
        .fillna({"table_rows": 0, "document_ids": 0})
        .select(
            "volume_path",
            finding.alias("finding"),
            "table_rows",
            "document_ids",
            "size_bytes",
        )
    )


def summarize_usage_by_folder(
    files: DataFrame, docs: DataFrame, max_bytes: int = rules.MAX_UPLOAD_BYTES
) -> DataFrame:
    """Aggregate file count, total bytes, oversized files and unregistered bytes by folder and type."""
    registered_paths = get_registered_paths(docs).withColumn("registered", F.lit(True))
    return (
        files.join(registered_paths, "volume_path", "left")
        .groupBy(
            parent_folder("volume_path").alias("folder"),
            file_extension("volume_path").alias("file_type"),
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_if(F.col("size_bytes") > max_bytes).alias("oversized_files"),
            F.sum(F.nvl2("registered", F.lit(0), "size_bytes")).alias(
                "unregistered_bytes"
            ),
        )
    )


def find_orphan_files(files: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """Return the files directly in ``folder`` that are not referenced by any document row."""
    folder_files = files.filter(is_direct_child("volume_path", folder))
    return folder_files.join(get_registered_paths(docs), "volume_path", "left_anti")


def find_undeleted_recordings(
    files: DataFrame, docs: DataFrame, delete_requests: DataFrame, folder: str
) -> DataFrame:
    """Return recordings that still exist after a delete request and that a backfill would re-ingest."""
    orphans = find_orphan_files(filter_candidate_files(files, folder), docs, folder)
    # Each list holds at most four recordings, one per case variant of the file extension.
    recordings_by_stem = orphans.groupBy(
        name_stem("volume_path").alias("document_id")
    ).agg(F.collect_list(F.struct(*files.columns)).alias("recordings"))
    return (
        join_skewed_lookup(delete_requests, recordings_by_stem, "document_id", "inner")
        .select("document_id", "requested_at", F.inline("recordings"))
        .filter(F.col("requested_at") >= F.col("modified_at"))
        .groupBy(*files.columns, "document_id")
        .agg(
            F.count("*").alias("delete_requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


def purge_effects(
    delete_requests: DataFrame,
    docs: DataFrame,
    files: DataFrame,
    folder: str,
    require_uuid: bool = True,
) -> DataFrame:
    """Preview a purge: count the rows, files and bytes removed and the rows refused per requested ID."""
    requested_ids = validate_ids(
        delete_requests.filter(F.isnotnull("document_id")), require_uuid
    )
    doc_paths = docs.select(
        "document_id", plain_path("volume_path").alias("volume_path")
    )
    targets = (
        join_skewed_lookup(
            doc_paths,
            requested_ids.filter("valid_id").select("document_id"),
            "document_id",
            "left_semi",
        )
        .groupBy("document_id", "volume_path")
        .count()
    )
    is_removable = F.isnull("volume_path") | is_descendant("volume_path", folder)
    freed_bytes = F.when(is_removable, F.col("size_bytes"))
    purge_stats = (
        join_skewed_lookup(
            targets, files.select("volume_path", "size_bytes"), "volume_path"
        )
        .groupBy("document_id")
        .agg(
            F.sum(F.when(~is_removable, F.col("count"))).alias("rows_refused"),
            F.sum(F.when(is_removable, F.col("count"))).alias("rows_removed"),
            F.count(freed_bytes).alias("files_removed"),
            F.sum(freed_bytes).alias("bytes_freed"),
        )
    )
    return requested_ids.join(purge_stats, "document_id", "left").fillna(0)


def merge_aliases(docs: DataFrame) -> DataFrame:
    """Return the changes that deduplicate ``docs`` to one row per file, under its normalised path.

    Identity columns come from the file's oldest row, which the upload created with the client's
    filename. Outcome columns come from the top-ranked row: finished with text first, then newest.
    """
    df = docs.filter(F.isnotnull("volume_path")).withColumn(
        "path", plain_path("volume_path")
    )
    needs_merge = (F.count("*") > 1) | F.bool_or(F.col("path") != F.col("volume_path"))
    paths_to_merge = (
        df.groupBy("path").agg(needs_merge.alias("needs_merge")).filter("needs_merge")
    )
    aliases = join_skewed_lookup(df, paths_to_merge, "path", "left_semi")
    outcome_sort_keys = [
        ~is_finished(),
        *timestamp_desc_fields("upload_timestamp"),
        *ascending(*OUTCOME_COLUMNS),
    ]
    merged_df = aliases.groupBy("path").agg(
        F.min(F.struct(*ascending(*IDENTITY_COLUMNS))).alias("oldest"),
        F.min(F.struct(*outcome_sort_keys)).alias("best"),
    )
    replacement_df = merged_df.select(
        F.col("path").alias("volume_path"),
        *(f"oldest.{name}" for name in IDENTITY_COLUMNS),
        *(f"best.{name}" for name in OUTCOME_COLUMNS),
    )
    return replace_rows(aliases.drop("path", *OUTCOME_COLUMNS), replacement_df)
