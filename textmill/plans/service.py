"""Sequential and concurrent orchestration of the service's jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.functions.times import utc_now
from textmill.models import Models
from textmill.operators.listing import count_documents
from textmill.plans.backfill import BackfillReport, backfill
from textmill.plans.ingest import IngestResult, ingest
from textmill.plans.outcomes import track_runs
from textmill.plans.removal import DELETED, FileRemover, purge
from textmill.sources.scratch import load_or_compute
from textmill.sources.store import DocumentStore


@dataclass(frozen=True)
class CycleInputs:
    """Input data received by the service since the last cycle."""

    uploads: DataFrame
    runs: DataFrame
    events: DataFrame
    delete_requests: DataFrame


def run_cycle(
    store: DocumentStore,
    inputs: CycleInputs,
    models: Models,
    remove_files: FileRemover,
    cycle_name: str,
    now: datetime | None = None,
) -> DataFrame:
    """Run the ingest, parse tracking, backfill, purge and dashboard steps; return their metrics.

    The metrics of each completed step are saved in the store under ``cycle_name``. Rerunning with
    the same name skips the completed steps.
    """
    now = now or utc_now()

    def ingest_step() -> DataFrame:
        return ingest(inputs.uploads, store, models).log.agg(
            F.count("*").alias("uploads"),
            F.count("reject_reason").alias("rejected"),
            F.count("store_error").alias("unstored"),
        )

    def track_step() -> DataFrame:
        return track_runs(
            store, inputs.runs, inputs.events, now=now, report=_count_statuses
        ).rows

    def backfill_step() -> DataFrame:
        return store.spark.range(1).select(
            *_metrics_to_columns(asdict(backfill(store, models, now=now)))
        )

    def purge_step() -> DataFrame:
        report = purge(store, inputs.delete_requests, remove_files)
        rows_removed = report.rows_removed
        return report.paths.agg(
            F.count_if(F.col("outcome") == DELETED).alias("paths_deleted"),
            F.count_if(F.col("outcome") != DELETED).alias("paths_kept"),
            *_metrics_to_columns(
                {
                    "invalid_ids": report.invalid_ids.count(),
                    "rows_removed": rows_removed,
                }
            ),
        )

    def dashboard_step() -> DataFrame:
        return count_documents(store.documents.read()).drop("any_processing")

    def run_step(
        step_number: int, name: str, step: Callable[[], DataFrame]
    ) -> DataFrame:
        metrics = load_or_compute(
            store.spark, f"{store.root}/cycles/{cycle_name}/{name}", step
        )
        labelled = metrics.select(
            F.lit(step_number).alias("step_number"), F.lit(name).alias("step"), "*"
        )
        return labelled.unpivot(
            ["step_number", "step"], metrics.columns, "measure", "value"
        )

    steps = {
        "ingest": ingest_step,
        "track": track_step,
        "backfill": backfill_step,
        "purge": purge_step,
        "dashboard": dashboard_step,
    }
    step_metrics = [
        run_step(step_number, *step)
        for step_number, step in enumerate(steps.items(), 1)
    ]
    return reduce(DataFrame.unionByName, step_metrics)


def ingest_and_backfill_concurrently(
    uploads: DataFrame,
    store: DocumentStore,
    models: Models,
    now: datetime | None = None,
) -> tuple[IngestResult, BackfillReport]:
    """Run ingestion and a backfill concurrently, with parallel inference and serialized writes."""
    with_session = inheritable_thread_target(store.spark)
    with ThreadPoolExecutor(1) as pool:
        backfill_future = pool.submit(with_session(backfill), store, models, now=now)
        return ingest(uploads, store, models), backfill_future.result()


def _count_statuses(before: DataFrame, changes: DataFrame) -> DataFrame:
    return count_documents(changes).select("completed", "failed", "processing")


def _metrics_to_columns(metrics: Mapping[str, int]) -> list[Column]:
    return [F.lit(value).cast("long").alias(name) for name, value in metrics.items()]
