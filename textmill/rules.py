"""Constants for the document service: file types, limits, statuses and messages."""

from datetime import timedelta

# Supported file types.
PDF_TYPES = (".pdf",)
IMAGE_TYPES = (".png", ".jpg", ".jpeg", ".tiff", ".bmp")
RECORDING_TYPE = ".mp3"
AUDIO_TYPES = (RECORDING_TYPE,)
VIDEO_TYPES = (".mp4", ".mov", ".avi", ".webm")
DOCUMENT_TYPES = PDF_TYPES + IMAGE_TYPES
SUPPORTED_TYPES = DOCUMENT_TYPES + AUDIO_TYPES + VIDEO_TYPES

# Default limits.
MAX_UPLOAD_BYTES = 209_715_200
PAGE_SIZE = 50
PARSE_TIMEOUT = timedelta(minutes=5)
ORPHAN_GRACE_PERIOD = timedelta(days=1)

# Routes: each identifies the model pipeline that extracts text from a file.
DOCUMENT = "document"
AUDIO = "audio"
VIDEO = "video"

# Document statuses. A failure is ERROR after an upload and FAILED after a backfill.
PROCESSING = "processing"
COMPLETED = "completed"
ERROR = "error"
FAILED = "failed"
FAILURE_STATUSES = (ERROR, FAILED)
KNOWN_STATUSES = (PROCESSING, COMPLETED, ERROR, FAILED)

# Terminal states of a remote parse run.
SUCCEEDED = "SUCCEEDED"
TERMINAL_STATES = (SUCCEEDED, "FAILED", "CANCELED", "CLOSED")

# Messages stored in parse_metadata or returned to clients.
BACKFILL_MARKER = "batch_transcribe"
RUN_FAILED_MESSAGE = "Query failed"
RUN_TIMEOUT_MESSAGE = "Parsing timed out after {minutes:g} minutes"
UNSUPPORTED_TYPE_MESSAGE = "File type %s not supported. Allowed: %s"
TOO_LARGE_MESSAGE = "File exceeds {megabytes:g}MB limit"

# Row-level write actions, recorded in ACTION_COLUMN.
ACTION_COLUMN = "action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
SKIPPED = "skipped"
UNTOUCHED = "untouched"
