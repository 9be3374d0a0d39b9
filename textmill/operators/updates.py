"""Update and delete document rows by id.

Operators that modify the table return a change set: only the affected rows, each with its
``action``. See :meth:`textmill.sources.table.Table.apply`. Ids must match exactly, and unknown ids
are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.status import has_status
from textmill.operators.keyed import (
    get_latest_per_key,
    join_skewed_lookup,
    require_unique_keys,
)
from textmill.schemas import OUTCOME_COLUMNS

CHANGE_ORDER = ("changed_at", "change_id")


def latest_changes(status_changes: DataFrame) -> DataFrame:
    """Return the latest status change for each document."""
    return get_latest_per_key(status_changes, ["document_id"], CHANGE_ORDER)


def first_completions(status_changes: DataFrame) -> DataFrame:
    """Return each document's first change to ``completed``, falling back to its latest change."""
    change = F.struct(*CHANGE_ORDER, *OUTCOME_COLUMNS)
    effective_change = F.coalesce(
        F.min(F.when(has_status(rules.COMPLETED), change)), F.max(change)
    )
    deduplicated = status_changes.groupBy("document_id").agg(
        effective_change.alias("change")
    )
    return deduplicated.select("document_id", "change.*")


def apply_results(
    docs: DataFrame, results: DataFrame, protect_completed: bool = False
) -> DataFrame:
    """Return a change set that overwrites the outcome columns from one result per document.

    Nulls in ``results`` also overwrite existing values. With ``protect_completed``, rows that are
    already completed are marked ``skipped``.
    """
    source = require_unique_keys(
        results.select("document_id", *OUTCOME_COLUMNS), "document_id"
    )
    is_protected = has_status(rules.COMPLETED) & F.lit(protect_completed)
    action = F.when(is_protected, rules.SKIPPED).otherwise(rules.UPDATED)
    targets = docs.withColumn(rules.ACTION_COLUMN, action).drop(*OUTCOME_COLUMNS)
    return join_skewed_lookup(targets, source, "document_id", "inner")


def count_ignored_changes(
    labelled_docs: DataFrame, status_changes: DataFrame
) -> DataFrame:
    """Replace the ``action`` of a ``protect_completed`` update with an ``ignored_changes`` count.

    For a skipped row, all changes count as ignored. For an updated row, only those after its first
    completion do.
    """
    sort_key = F.struct(*CHANGE_ORDER)
    changes = status_changes.select("document_id", *CHANGE_ORDER, "parse_status")
    completions = changes.filter(has_status(rules.COMPLETED))
    completions = completions.groupBy("document_id").agg(
        F.min(sort_key).alias("completion")
    )
    change_counts = (
        join_skewed_lookup(changes, completions, "document_id")
        .select(
            "document_id",
            "change_id",
            (sort_key > F.col("completion")).alias("is_late"),
        )
        .distinct()
        .groupBy("document_id")
        .agg(F.count("*").alias("changes"), F.count_if("is_late").alias("late_changes"))
    )
    ignored_count = (
        F.when(F.col(rules.ACTION_COLUMN) == rules.SKIPPED, F.col("changes"))
        .when(F.col(rules.ACTION_COLUMN) == rules.UPDATED, F.col("late_changes"))
        .otherwise(0)
    )
    joined = join_skewed_lookup(labelled_docs, change_counts, "document_id").withColumn(
        "ignored_changes", ignored_count
    )
    return joined.drop(rules.ACTION_COLUMN, "changes", "late_changes")


def tag_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return a change set that sets only ``parse_metadata``, from one run id per document."""
    tags = runs.select("document_id", F.col("run_id").alias("parse_metadata"))
    tags = require_unique_keys(tags, "document_id")
    tagged = join_skewed_lookup(
        docs.drop("parse_metadata"), tags, "document_id", "inner"
    )
    return tagged.withColumn(rules.ACTION_COLUMN, F.lit(rules.UPDATED))


def apply_run_outcomes(docs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return a change set that records one run outcome per document.

    A run that is still in progress only updates the metadata.
    """
    source = outcomes.select(
        "document_id", F.struct("decided_at", *OUTCOME_COLUMNS).alias("run")
    )
    updated_columns = {
        "parse_status": F.nvl2("run.decided_at", "run.parse_status", "parse_status"),
        "parsed_content": F.nvl2(
            "run.decided_at", "run.parsed_content", "parsed_content"
        ),
        "parse_metadata": F.col("run.parse_metadata"),
        rules.ACTION_COLUMN: F.lit(rules.UPDATED),
    }
    return (
        join_skewed_lookup(docs, source, "document_id", "inner")
        .withColumns(updated_columns)
        .drop("run")
    )


def delete_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return a change set that deletes all rows matching ``ids``. It omits the document text."""
    ids_to_delete = ids.select("document_id").distinct()
    targets = join_skewed_lookup(
        docs.drop(*OUTCOME_COLUMNS), ids_to_delete, "document_id", "left_semi"
    )
    return targets.withColumn(rules.ACTION_COLUMN, F.lit(rules.DELETED))


def replace_rows(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return a change set that deletes ``old_rows`` and inserts ``new_rows``."""
    deletes = old_rows.withColumn(rules.ACTION_COLUMN, F.lit(rules.DELETED))
    inserts = new_rows.withColumn(rules.ACTION_COLUMN, F.lit(rules.INSERTED))
    return inserts.unionByName(deletes, allowMissingColumns=True)
