"""History queries over the status change log, as the document table holds only current state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.status import is_finished
from textmill.operators.keyed import join_skewed_lookup
from textmill.operators.ordered import order_rows
from textmill.operators.updates import CHANGE_ORDER


def build_status_periods(status_changes: DataFrame) -> DataFrame:
    """Collapse a document's consecutive changes with the same status into one validity period."""
    changes = status_changes.select(
        "document_id", *CHANGE_ORDER, "parse_status"
    ).distinct()
    starts_period = ~F.col("previous_status").eqNullSafe(F.col("parse_status"))
    numbered_changes = (
        order_rows(changes, CHANGE_ORDER, key="document_id")
        .with_last_before("previous_status", "parse_status")
        .with_sum_before("periods_before", starts_period.cast("long"))
        .rows()
        .withColumn("own_period", F.col("periods_before") + starts_period.cast("long"))
    )
    # A change that starts a period is also assigned to the previous period to set its valid_to.
    period_numbers = F.sequence(F.greatest("periods_before", F.lit(1)), "own_period")
    is_own_period = F.col("period_number") == F.col("own_period")
    status = F.when(is_own_period, F.col("parse_status")).otherwise(
        F.col("previous_status")
    )
    return (
        numbered_changes.withColumn("period_number", F.explode(period_numbers))
        .groupBy("document_id", "period_number", status.alias("parse_status"))
        .agg(
            F.min("changed_at").alias("valid_from"),
            F.max(F.when(~is_own_period, F.col("changed_at"))).alias("valid_to"),
            F.count_if(is_own_period).alias("change_count"),
        )
    )


def join_status_as_of(requests: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Join each request to its document's latest status change as of the request time.

    Requests and changes are unioned into one timeline and the latest change is forward-filled.
    A regular join would pair every request for a popular document with every one of its changes.
    """
    changes = status_changes.filter(F.isnotnull("document_id")).select(
        "document_id",
        F.col("changed_at").alias("instant"),
        "change_id",
        F.struct("parse_status", "changed_at", is_finished().alias("had_text")).alias(
            "change"
        ),
    )
    request_events = requests.select(
        "request_id", "document_id", F.col("requested_at").alias("instant")
    )
    timeline = changes.unionByName(request_events, allowMissingColumns=True)
    return (
        order_rows(
            timeline, ["instant", F.asc_nulls_last("change_id")], key="document_id"
        )
        .with_last_before("in_force", "change")
        .rows()
        .filter(F.isnull("change"))
        .select("request_id", "document_id", "in_force.*")
        .fillna({"had_text": False})
    )


def find_overwritten_texts(status_changes: DataFrame) -> DataFrame:
    """Return the last finished text of each document whose later changes left it without one."""
    changes = status_changes.withColumn("turn", F.struct(*CHANGE_ORDER))
    order_key = F.col("turn")
    last_finished_key = F.col("kept.turn")
    overwritten = (
        changes.groupBy("document_id")
        .agg(
            F.max(F.when(is_finished(), F.struct("turn", "parsed_content"))).alias(
                "kept"
            ),
            F.max(F.struct("turn", "parse_status")).alias("last"),
        )
        .filter(F.col("last.turn") > last_finished_key)
    )
    cutoffs = overwritten.select("document_id", last_finished_key.alias("until"))
    overwrite_times = (
        join_skewed_lookup(changes, cutoffs, "document_id", "inner")
        .filter(order_key > F.col("until"))
        .groupBy("document_id")
        .agg(F.min("changed_at").alias("lost_at"))
    )
    return overwritten.join(overwrite_times, "document_id").select(
        "document_id",
        "kept.turn.change_id",
        "kept.parsed_content",
        "lost_at",
        F.col("last.parse_status").alias("last_status"),
    )
