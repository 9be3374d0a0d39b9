"""Forecasts of parse duration and failure risk, trained on historical runs.

Both models are generalised linear models of a file's type and size. Runs are first averaged per
type and size class, so fitting reads the history once and then iterates over a few hundred rows.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.paths import plain_path
from textmill.functions.times import seconds_between
from textmill.operators.keyed import join_skewed_lookup
from textmill.operators.runs import join_first_terminal_event
from textmill.sources.scratch import checkpoint_rows, stage, temporary_workspace

# Knots of the piecewise linear size effect, in log2 bytes (64 KB to 16 MB).
SIZE_KNOTS = (16, 18, 20, 22, 24)
SIZE_CLASSES_PER_DOUBLING = 4
# The weight of the ridge penalty, in runs. It stabilises estimates for rare types and sizes.
PRIOR_RUNS = 1.0


@dataclass(frozen=True)
class ForecastModel:
    """A fitted model, or a constant fallback if the training labels were absent or all equal."""

    model: GeneralizedLinearRegressionModel | None
    constant: float = 0.0

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows that have the :func:`build_document_features` columns."""
        if self.model is None:
            return runs.withColumn("prediction", F.lit(self.constant))
        return self.model.transform(
            runs.withColumn("features", _build_feature_vector())
        ).drop("features")


def build_document_features(docs: DataFrame, files: DataFrame) -> DataFrame:
    """Return one ``file_type`` and ``size_class`` per document, with nulls where unknown."""
    doc_paths = docs.select(
        "document_id", "file_type", plain_path("volume_path").alias("volume_path")
    )
    docs_with_size = join_skewed_lookup(
        doc_paths, files.select("volume_path", "size_bytes"), "volume_path"
    )
    known_type = F.when(
        F.col("file_type").isin(*rules.DOCUMENT_TYPES), F.col("file_type")
    )
    log2_size = F.log2(F.col("size_bytes") + 1.0)
    size_class = (
        F.rint(log2_size * SIZE_CLASSES_PER_DOUBLING) / SIZE_CLASSES_PER_DOUBLING
    )
    return docs_with_size.groupBy("document_id").agg(
        F.max(known_type).alias("file_type"), F.max(size_class).alias("size_class")
    )


def fit_forecast(history: DataFrame, label: Column, family: str) -> ForecastModel:
    """Fit ``label`` on the :func:`build_document_features` columns, ignoring null labels."""
    group_stats = (
        history.filter(label.isNotNull())
        .groupBy("file_type", "size_class")
        .agg(F.avg(label).alias("label"), F.count("*").alias("runs"))
    )
    with temporary_workspace(history.sparkSession) as workspace:
        group_stats = stage(group_stats, workspace)
        run_count, min_label, max_label = group_stats.agg(
            F.sum("runs"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            return ForecastModel(None, min_label or 0.0)
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="runs", regParam=PRIOR_RUNS / run_count, tol=1e-3
        )
        return ForecastModel(
            estimator.fit(group_stats.withColumn("features", _build_feature_vector()))
        )


def forecast_seconds(
    runs: DataFrame, events: DataFrame, features: DataFrame, train_cutoff: datetime
) -> DataFrame:
    """Train on runs before ``train_cutoff``; return actual and predicted seconds for the rest."""
    seconds = seconds_between("submitted_at", "ended_at")
    actual = F.when(F.col("state") == rules.SUCCEEDED, seconds).alias("actual_seconds")
    run_features = join_skewed_lookup(
        join_first_terminal_event(runs, events), features, "document_id"
    )
    train_runs, test_runs = _split_by_time(run_features, actual, train_cutoff)
    model = fit_forecast(train_runs, F.log1p("actual_seconds"), "gaussian")
    predicted = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_seconds")
    return model.predict(test_runs).select("run_id", "actual_seconds", predicted)


def forecast_failures(
    runs: DataFrame,
    events: DataFrame,
    features: DataFrame,
    train_cutoff: datetime,
    now: datetime,
    deadline: timedelta = rules.PARSE_TIMEOUT,
) -> DataFrame:
    """Train on runs before ``train_cutoff``; return the outcome and failure risk for the rest.

    Runs that have not reached their deadline are excluded.
    """
    failed = (~F.col("state").eqNullSafe(rules.SUCCEEDED)).alias("failed")
    due_runs = runs.filter(F.col("submitted_at") <= now - deadline)
    run_features = join_skewed_lookup(
        join_first_terminal_event(due_runs, events, deadline=deadline),
        features,
        "document_id",
    )
    train_runs, test_runs = _split_by_time(run_features, failed, train_cutoff)
    model = fit_forecast(train_runs, F.col("failed").cast("double"), "binomial")
    risk = F.col("prediction").alias("failure_risk")
    return model.predict(test_runs).select("run_id", "failed", risk)


def _split_by_time(
    runs: DataFrame, label: Column, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    examples = checkpoint_rows(
        runs.select("run_id", "submitted_at", "file_type", "size_class", label)
    )
    is_before_cutoff = F.col("submitted_at") < cutoff
    return examples.filter(is_before_cutoff), examples.filter(~is_before_cutoff)


def _build_feature_vector() -> Column:
    size_missing = F.isnull("size_class")
    type_flags = [
        F.col("file_type").eqNullSafe(file_type) for file_type in rules.DOCUMENT_TYPES
    ]
    flags = F.array(
        size_missing, *type_flags, *(is_type & size_missing for is_type in type_flags)
    )
    hinge_terms = F.array(
        *(F.greatest(F.col("size_class") - knot, F.lit(0.0)) for knot in SIZE_KNOTS)
    )
    return array_to_vector(F.concat(flags.cast("array<double>"), hinge_terms))
