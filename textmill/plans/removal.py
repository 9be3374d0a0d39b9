"""Jobs that purge documents and clean up orphan files.

The library never deletes a file that it did not just create. These jobs select the files eligible
for deletion, pass them to the folder owner's ``remove_files`` callback, and then verify which were
deleted. The callback receives a DataFrame with a single ``location`` column. It can delete the files
in Spark tasks, move them to a trash folder or call a storage service's bulk delete API, and it may
skip files that cannot be deleted.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.paths import name_ending, plain_path
from textmill.functions.times import utc_now
from textmill.operators.consistency import find_orphan_files
from textmill.operators.keyed import join_skewed_lookup
from textmill.operators.lookups import validate_ids
from textmill.operators.updates import delete_documents
from textmill.sources import folder
from textmill.sources.scratch import checkpoint_rows, stage, temporary_workspace
from textmill.sources.store import DocumentStore
from textmill.sources.table import WriteResult

logger = logging.getLogger(__name__)

FileRemover = Callable[[DataFrame], None]

# Per-file outcomes. A file that was already missing counts as deleted.
DELETED = "deleted"
REFUSED = "refused"
NOT_DELETED = "not_deleted"
KEPT_FOR_BACKFILL = "kept_for_backfill"
KEPT_RECENT = "kept_recent"


@dataclass(frozen=True)
class PurgeReport:
    """Result of a purge: invalid ids, the ``outcome`` per path and the number of deleted rows."""

    invalid_ids: DataFrame
    paths: DataFrame
    rows_removed: int


def delete_rows(store: DocumentStore, ids: DataFrame) -> WriteResult:
    """Delete the rows matching ``ids`` without validating UUIDs or deleting their files."""
    return store.documents.apply(lambda docs: delete_documents(docs, ids))


def purge(
    store: DocumentStore,
    ids: DataFrame,
    remove_files: FileRemover,
    require_uuid: bool = True,
) -> PurgeReport:
    """Delete the files of the requested documents, then the rows whose files no longer exist.

    A row is retained if its path is outside the store's folder or its file still exists. Files are
    deleted first because the next backfill would re-register any file left without a row.
    """
    table, checked_ids = store.documents, checkpoint_rows(
        validate_ids(ids, require_uuid)
    )
    valid_ids, normalized_path = checked_ids.filter("valid_id"), plain_path(
        "volume_path"
    )
    outcome = (
        F.when(F.col("file_state") == folder.MISSING, DELETED)
        .when(F.col("file_state") == folder.OUTSIDE, REFUSED)
        .otherwise(NOT_DELETED)
    )
    is_present = F.col("file_state") == folder.PRESENT
    path_outcomes = None

    def remove_files_then_rows(docs: DataFrame) -> DataFrame:
        nonlocal path_outcomes
        targets = stage(
            delete_documents(docs, valid_ids).withColumn(
                "volume_path", normalized_path
            ),
            scratch,
        )
        locations = targets.select("volume_path", store.locate().alias("location"))
        locations = locations.filter(F.isnotnull("volume_path")).distinct()
        states_before = stage(folder.probe_files(locations, store.folder), scratch)
        remove_files(states_before.filter(is_present).select("location"))
        states_after = folder.probe_files(
            states_before.filter(is_present).drop("file_state"), store.folder
        )
        final_states = states_after.unionByName(states_before.filter(~is_present))
        path_outcomes = checkpoint_rows(
            final_states.select("volume_path", outcome.alias("outcome"))
        )
        joined = join_skewed_lookup(targets, path_outcomes, "volume_path")
        return joined.filter(F.isnull("volume_path") | (F.col("outcome") == DELETED))

    table.overwriter()
    with temporary_workspace(store.spark) as scratch:
        rows_removed = table.apply(remove_files_then_rows).counts[rules.DELETED]
    invalid_ids = checked_ids.filter(~F.col("valid_id")).drop("valid_id")
    report = PurgeReport(invalid_ids, path_outcomes, rows_removed)
    if logger.isEnabledFor(logging.INFO):
        outcome_counts = dict(path_outcomes.groupBy("outcome").count().collect())
        logger.info("%d invalid ids; files: %s", invalid_ids.count(), outcome_counts)
    return report


def sweep_orphans(
    store: DocumentStore,
    remove_files: FileRemover,
    *,
    files: DataFrame | None = None,
    now: datetime | None = None,
    grace: timedelta = rules.ORPHAN_GRACE_PERIOD,
) -> DataFrame:
    """Delete files with no matching row; return every orphan with ``outcome`` and ``still_exists``.

    Recordings are retained because a backfill will register them. Files modified within ``grace``
    are also retained, as their rows may not be written yet. Pass ``files`` to use an existing
    inventory instead of listing the folder.
    """
    keep_reason = F.when(
        name_ending("volume_path").isin(*rules.AUDIO_TYPES), KEPT_FOR_BACKFILL
    ).when(F.col("modified_at") > (now or utc_now()) - grace, KEPT_RECENT)
    still_exists = F.col("file_state") != folder.MISSING
    outcome = F.coalesce(
        keep_reason, F.when(still_exists, NOT_DELETED).otherwise(DELETED)
    )
    with temporary_workspace(store.spark) as scratch:
        files = store.files(scratch) if files is None else files.drop("content")
        with store.documents.turn():
            orphans = find_orphan_files(files, store.documents.read(), store.mount)
            orphans = stage(orphans.withColumn("location", store.locate()), scratch)
        remove_files(orphans.filter(keep_reason.isNull()).select("location").dropna())
        states_after = folder.probe_files(orphans, store.folder)
        orphan_outcomes = states_after.withColumns(
            {"outcome": outcome, "still_exists": still_exists}
        )
        return checkpoint_rows(orphan_outcomes.drop("location", "file_state"))
