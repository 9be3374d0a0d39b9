"""Stub models that read every file as UTF-8 text, for dry runs of the jobs.

They perform no recognition, so their output does not reflect the quality of a real model.
"""

import json
import logging

from pyspark.sql import SparkSession

from textmill.models import Model, Models

logger = logging.getLogger(__name__)

ALLOW_STUBS_SETTING = "spark.textmill.export.standIns"
CORRUPT_MESSAGE = "corrupt payload"


def text_parser() -> Model:
    """Create a stub parser that emits one element per line."""

    def parse(content: bytes, file_type: str | None) -> str:
        elements = [
            {"type": "text", "content": line} for line in _decode(content).split("\n")
        ]
        return json.dumps({"document": {"elements": elements}}, ensure_ascii=False)

    return parse


def unchanged_audio() -> Model:
    """Create a stub audio extractor that returns the video bytes unchanged."""
    return lambda content, file_type: content


def text_speech() -> Model:
    """Create a stub speech model that returns the decoded file content as the transcript."""
    return lambda content, file_type: _decode(content)


def numbering_service() -> Model:
    """Create a stub parsing service that derives each run ID from the upload ID."""

    def submit(content: bytes, file_type: str | None, upload_id: int) -> str:
        _decode(content)
        return f"run-{upload_id}"

    return submit


def _decode(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        raise ValueError(CORRUPT_MESSAGE) from None


STUB_MODELS = Models(
    parser=text_parser, audio_extractor=unchanged_audio, speech=text_speech
)


def get_configured_models_or_stubs(spark: SparkSession) -> Models:
    """Return the models from the session config, falling back to stubs only if none are set.

    The CLI disables the fallback unless ``--stand-ins`` is passed, so a job without models fails.
    """
    models = Models().with_settings(spark)
    stubs_disabled = spark.conf.get(ALLOW_STUBS_SETTING, "true") == "false"
    if stubs_disabled or models.parser or models.audio_extractor or models.speech:
        return models
    logger.warning("the session names no model, so stand-ins read the files as text")
    return STUB_MODELS
