"""Queries that run model inference on the stored files.

They use the models set in the session configuration (see :class:`textmill.models.Models`). If no
model is configured, they warn and fall back to the stub models.
"""

from pyspark.sql import DataFrame, SparkSession

from textmill import rules
from textmill.functions.paths import plain_path
from textmill.models.stand_ins import get_configured_models_or_stubs
from textmill.operators import extraction
from textmill.operators.backlog import filter_candidate_files
from textmill.operators.replies import speech_payloads
from textmill.plans.media import estimate_failures, save_audio_tracks, save_texts
from textmill.queries.sql_parts import MEDIA_FILES
from textmill.sources.export import ExportReader, create_scratch_store
from textmill.sources.media_column import ADDRESS_COLUMN
from textmill.sources.scratch import new_scratch_path


def _load_media_files(spark: SparkSession, data_dir: str) -> DataFrame:
    export = ExportReader(spark, data_dir)
    return filter_candidate_files(export.files(), export.mount, rules.SUPPORTED_TYPES)


def _extract_and_save_texts(
    spark: SparkSession, data_dir: str, extractor: extraction.Extractor
) -> DataFrame:
    files = _load_media_files(spark, data_dir).select(
        "path", "file_type", ADDRESS_COLUMN
    )
    models = get_configured_models_or_stubs(spark)
    texts = save_texts(files, models, new_scratch_path(spark, "texts"), extractor)
    return texts.select("path", "route", "extracted_text", "error_message")


def extract_store_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-extract every supported file, e.g. after a model change; return its text or error."""
    return _extract_and_save_texts(spark, data_dir, extraction.extract_text)


STORE_TEXT_SQL = f"""
SELECT path, route, text AS extracted_text,
       CASE WHEN text IS NULL THEN 'corrupt payload' END AS error_message
FROM {MEDIA_FILES}
"""


def parse_documents_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured document parser on every PDF and image; return its text or error."""
    return _extract_and_save_texts(spark, data_dir, extraction.parse_documents)


DOCUMENT_TEXT_SQL = f"{STORE_TEXT_SQL} WHERE route = 'document'"


def transcribe_audio_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured speech model on every recording; return its transcript or error."""
    return _extract_and_save_texts(spark, data_dir, extraction.transcribe_audio)


AUDIO_TEXT_SQL = f"{STORE_TEXT_SQL} WHERE route = 'audio'"


def transcribe_video_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's transcript, or the error from the audio extractor or speech model."""
    return _extract_and_save_texts(spark, data_dir, extraction.transcribe_video)


VIDEO_TEXT_SQL = f"{STORE_TEXT_SQL} WHERE route = 'video'"


def extract_audio_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each video's audio track to an MP3 file; return its path and size, or an error."""
    files = _load_media_files(spark, data_dir).select(
        "path", "volume_path", "file_type", ADDRESS_COLUMN
    )
    models = get_configured_models_or_stubs(spark)
    tracks = save_audio_tracks(files, models, new_scratch_path(spark, "tracks"))
    return tracks.select("path", "track_path", "track_bytes", "error_message")


def encode_speech_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored recording as a base64 payload for a remote speech model."""
    export = ExportReader(spark, data_dir)
    files = export.media("volume_files").withColumn("volume_path", plain_path("path"))
    return speech_payloads(
        filter_candidate_files(files, export.mount).select("path", "content")
    )


SPEECH_PAYLOADS_SQL = f"""
SELECT path, base64(content) AS payload, length(payload)::INT AS payload_length
FROM {MEDIA_FILES} WHERE route = 'audio'
"""


def estimate_unreadable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's failure rate from at most 1,000 files, ahead of a costly full run."""
    export = ExportReader(spark, data_dir)
    store = create_scratch_store(spark, export.mount)
    return estimate_failures(
        store, get_configured_models_or_stubs(spark), files=export.files()
    )
