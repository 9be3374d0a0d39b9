"""Inference jobs on stored files that do not modify the document table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.ids import derived_uuid
from textmill.models import Models
from textmill.operators.backlog import filter_candidate_files
from textmill.operators.estimates import sample_by_route
from textmill.operators.extraction import Extractor, extract_audio, extract_text
from textmill.sources import hadoop
from textmill.sources.folder import to_task_location, write_files
from textmill.sources.scratch import checkpoint_rows, stage, temporary_workspace
from textmill.sources.store import DocumentStore

SAMPLE_SIZE = 1000


def save_texts(
    files: DataFrame,
    models: Models,
    output_path: str,
    extractor: Extractor = extract_text,
) -> DataFrame:
    """Extract text into a new Parquet table so that downstream actions do not rerun inference."""
    texts = extractor(files, models)
    texts.write.parquet(output_path)
    return files.sparkSession.read.schema(texts.schema).parquet(
        hadoop.escape_glob(output_path)
    )


def save_audio_tracks(files: DataFrame, models: Models, output_dir: str) -> DataFrame:
    """Write each video's audio track to ``output_dir`` and add ``track_path`` and ``track_bytes``.

    Videos that fail get an ``error_message`` instead. Track names are derived from the video's
    ``volume_path``, so reruns create no duplicate files.
    """
    hadoop.make_folder(files.sparkSession, output_dir)
    output_dir = to_task_location(files.sparkSession, output_dir)
    track_path = F.concat(
        F.lit(f"{output_dir}/"),
        derived_uuid("volume_path"),
        F.lit(rules.RECORDING_TYPE),
    )
    tracks = extract_audio(files, models).withColumns(
        {
            "location": F.when(F.isnotnull("content"), track_path),
            "track_bytes": F.length("content"),
        }
    )
    error = F.coalesce("error_message", "store_error")
    outcome_columns = {
        "track_path": F.when(error.isNull(), F.col("location")),
        "track_bytes": F.when(error.isNull(), F.col("track_bytes").cast("long")),
        "error_message": error,
    }
    return checkpoint_rows(
        write_files(tracks, output_dir)
        .withColumns(outcome_columns)
        .drop("location", "store_error")
    )


def estimate_failures(
    store: DocumentStore,
    models: Models,
    *,
    files: DataFrame | None = None,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Run the models on a sample of each route's files and return ``failure_share`` per route."""
    with temporary_workspace(store.spark) as scratch_dir:
        listing = store.files(scratch_dir) if files is None else files
        candidates = filter_candidate_files(listing, store.mount, rules.SUPPORTED_TYPES)
        sample = sample_by_route(
            candidates.select("volume_path", "file_type"), sample_size, seed
        )
        model_inputs = store.attach_content(stage(sample, scratch_dir), files)
        results = extract_text(model_inputs, models, store.folder)
        failure_rates = results.groupBy("route", "files").agg(
            F.count("*").alias("sampled_files"),
            (F.count("error_message") / F.count("*")).alias("failure_share"),
        )
        return checkpoint_rows(failure_rates)
