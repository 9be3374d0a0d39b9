"""Model inference over files, with one whole file per call and per-row error handling.

Input rows have a ``file_type`` and a ``location`` or a ``content_address``. They are repartitioned
evenly and each task reads its own files. Rows with inline ``content`` are processed without a
shuffle. The input bytes are dropped from the output; other columns are passed through.
"""

import base64
import math
import threading
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from textmill import rules
from textmill.functions.paths import route_of
from textmill.functions.replies import (
    concat_element_text,
    first_prediction,
    parse_reply,
    extract_elements,
)
from textmill.models import Loader, Model, Models
from textmill.schemas import BINARY, BOOLEAN, STRING, build_schema
from textmill.session import get_target_parallelism
from textmill.sources.file_access import is_folder, read_bytes
from textmill.sources.media_column import ADDRESS_COLUMN, CellReader, in_storage_order
from textmill.sources.per_file import CONTENT_COLUMN, Handler, for_each_file, spread

# Roughly the number of model calls that are repeated when a task is retried.
FILES_PER_TASK = 1000

IS_MISSING_COLUMN = "is_gone"
FILE_MISSING_MESSAGE = "stored file is gone"
INVALID_RESPONSE_MESSAGE = "model reply is not valid JSON"

Extractor = Callable[[DataFrame, Models], DataFrame]


class ModelUnavailableError(RuntimeError):
    """A model could not be loaded. Fails the job because the error is not specific to a file."""


class FolderUnavailableError(RuntimeError):
    """An entire folder is missing, for example because it is not mounted. Fails the job."""


def run_inference(
    files: DataFrame,
    loader: Loader,
    result_type: DataType = STRING,
    *,
    folder: str | None = None,
    arguments: Sequence[str] = ("file_type",),
    tasks: int | None = None,
    calls_per_task: int = 1,
    fail_on_error: bool = False,
) -> DataFrame:
    """Call a model with each file's bytes and ``arguments``; add ``result`` or ``error_message``.

    ``is_gone`` flags files that no longer exist. If ``folder`` is also missing, the job fails.
    """
    source_column = next(
        name
        for name in (CONTENT_COLUMN, ADDRESS_COLUMN, "location")
        if name in files.columns
    )
    if source_column != CONTENT_COLUMN:
        repartition = in_storage_order if source_column == ADDRESS_COLUMN else spread
        files = repartition(files, tasks or _get_task_count(files))
    elif tasks:
        files = files.coalesce(tasks)
    # Convert row by row so that a result of the wrong type does not fail its whole batch.
    to_bytes = (
        str.encode
        if result_type == STRING
        else lambda result: memoryview(result).tobytes()
    )

    def create_handler() -> Handler:
        model = _lazy_load_model(loader, "model")

        def process_file(source: bytes | str | None, *model_args: object) -> tuple:
            is_missing = False
            try:
                content = (
                    _read_if_present(source, folder)
                    if source_column == "location"
                    else source
                )
                if is_missing := content is None:
                    raise FileNotFoundError(FILE_MISSING_MESSAGE)
                result = model(content, *model_args)
                return None if result is None else to_bytes(result), None, False
            except Exception as error:
                if fail_on_error or isinstance(
                    error, ModelUnavailableError | FolderUnavailableError
                ):
                    raise
                return (
                    None,
                    (str(error) or type(error).__name__).encode(errors="replace"),
                    is_missing,
                )

        return process_file

    output_schema = build_schema(
        result=result_type, error_message=STRING, is_gone=BOOLEAN
    )
    prepare = _read_cells if source_column == ADDRESS_COLUMN else iter
    results = for_each_file(
        files,
        [source_column, *arguments],
        output_schema,
        create_handler,
        calls_per_task,
        prepare,
    )
    return results.drop(ADDRESS_COLUMN)


def extract_text(
    files: DataFrame, models: Models, folder: str | None = None
) -> DataFrame:
    """Dispatch each file by its ``route`` and add ``extracted_text`` or ``error_message``.

    All routes share one pass over the files. Audio extracted from a video is passed directly to
    the speech model within the same task. JSON responses are parsed in Spark rather than Python.
    See :func:`run_inference` for ``folder`` and ``is_gone``.
    """
    results = run_inference(
        files,
        lambda: _create_routing_model(models),
        folder=folder,
        tasks=models.tasks,
        calls_per_task=models.calls_per_task,
    )
    is_document = F.col("route") == rules.DOCUMENT
    is_json = is_document | F.lit(models.wire_format)
    is_malformed = is_json & F.isnotnull("result") & F.isnull("reply")
    text = (
        F.when(is_document, concat_element_text(extract_elements("reply")))
        .when(is_json, first_prediction("reply"))
        .otherwise(F.coalesce("result", F.lit("")))
    )
    error = F.coalesce("error_message", F.when(is_malformed, INVALID_RESPONSE_MESSAGE))
    return (
        results.withColumn("route", route_of("file_type"))
        .withColumn("reply", F.when(is_json, parse_reply("result")))
        .withColumns(
            {"extracted_text": F.when(error.isNull(), text), "error_message": error}
        )
        .drop("result", "reply")
    )


def parse_documents(files: DataFrame, models: Models) -> DataFrame:
    """Run :func:`extract_text` on PDFs and images only."""
    return extract_text(
        files.filter(F.col("file_type").isin(*rules.DOCUMENT_TYPES)), models
    )


def transcribe_audio(files: DataFrame, models: Models) -> DataFrame:
    """Run :func:`extract_text` on audio files only."""
    return extract_text(
        files.filter(F.col("file_type").isin(*rules.AUDIO_TYPES)), models
    )


def transcribe_video(files: DataFrame, models: Models) -> DataFrame:
    """Run :func:`extract_text` on video files only. The extracted audio is discarded."""
    return extract_text(
        files.filter(F.col("file_type").isin(*rules.VIDEO_TYPES)), models
    )


def extract_audio(files: DataFrame, models: Models) -> DataFrame:
    """Return each video file with its MP3 audio as ``content``, or with an ``error_message``."""
    audio_tracks = run_inference(
        files.filter(F.col("file_type").isin(*rules.VIDEO_TYPES)),
        lambda: _lazy_load_model(models.audio_extractor, "audio extractor"),
        BINARY,
        tasks=models.tasks,
        calls_per_task=models.calls_per_task,
    )
    return audio_tracks.withColumnRenamed("result", CONTENT_COLUMN)


def _get_task_count(files: DataFrame) -> int:
    return max(
        get_target_parallelism(files.sparkSession),
        math.ceil(files.count() / FILES_PER_TASK),
    )


def _create_routing_model(models: Models) -> Model:
    parser = _lazy_load_model(models.parser, "document parser")
    audio_extractor = _lazy_load_model(models.audio_extractor, "audio extractor")
    speech_model = _lazy_load_model(models.speech, "speech model")

    def dispatch(content: bytes, file_type: str | None) -> str | None:
        if file_type not in rules.AUDIO_TYPES + rules.VIDEO_TYPES:
            return parser(content, file_type)
        audio = (
            audio_extractor(content, file_type)
            if file_type in rules.VIDEO_TYPES
            else content
        )
        payload = base64.b64encode(audio).decode() if models.wire_format else audio
        return speech_model(payload, rules.RECORDING_TYPE)

    return dispatch


def _lazy_load_model(loader: Loader | None, model_name: str) -> Model:
    lock, model = threading.Lock(), None

    def call_model(*args: object) -> bytes | str | None:
        nonlocal model
        if loader is None:
            raise ModelUnavailableError(f"no {model_name} was given")
        with lock:
            if model is None:
                try:
                    model = loader()
                except Exception as error:
                    raise ModelUnavailableError(
                        f"the {model_name} could not be loaded: {error}"
                    ) from error
        return model(*args)

    return call_model


def _read_cells(rows: Iterator[tuple]) -> Iterator[tuple]:
    reader = CellReader()
    return ((reader.read(address), *model_args) for address, *model_args in rows)


def _read_if_present(location: str | None, folder: str | None) -> bytes | None:
    try:
        return None if location is None else read_bytes(location)
    except (FileNotFoundError, NotADirectoryError, IsADirectoryError):
        if folder is not None and not is_folder(folder):
            raise FolderUnavailableError(
                f"this executor cannot see the folder {folder}"
            ) from None
        return None
