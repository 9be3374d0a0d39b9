"""Schemas of the document table and its source logs. Every column is nullable."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DOCUMENTS = build_schema(
    document_id=STRING,
    filename=STRING,
    file_type=STRING,
    upload_timestamp=TIMESTAMP,
    volume_path=STRING,
    parsed_content=STRING,
    parse_status=STRING,
    parse_metadata=STRING,
)
DOCUMENT_COLUMNS = tuple(DOCUMENTS.names)

# Document columns that extraction overwrites.
OUTCOME_COLUMNS = ("parsed_content", "parse_status", "parse_metadata")

UPLOADS = build_schema(
    upload_id=LONG,
    received_at=TIMESTAMP,
    filename=STRING,
    size_bytes=LONG,
    content=BINARY,
)
VOLUME_FILES = build_schema(
    path=STRING, modified_at=TIMESTAMP, size_bytes=LONG, content=BINARY
)
PARSE_RUNS = build_schema(run_id=STRING, document_id=STRING, submitted_at=TIMESTAMP)
RUN_EVENTS = build_schema(
    event_id=LONG,
    run_id=STRING,
    ts=TIMESTAMP,
    state=STRING,
    content=STRING,
    error=STRING,
)
STATUS_CHANGES = build_schema(
    change_id=LONG,
    document_id=STRING,
    changed_at=TIMESTAMP,
    parse_status=STRING,
    parsed_content=STRING,
    parse_metadata=STRING,
)
PARSER_REPLIES = build_schema(
    reply_id=LONG, document_id=STRING, replied_at=TIMESTAMP, tree=STRING
)
SPEECH_REPLIES = build_schema(
    reply_id=LONG,
    document_id=STRING,
    replied_at=TIMESTAMP,
    response=STRING,
    error=STRING,
)
BATCH_RESULTS = build_schema(
    result_id=LONG,
    run_at=TIMESTAMP,
    volume_path=STRING,
    transcription=build_schema(result=STRING, error_message=STRING),
)
DOC_REQUESTS = build_schema(
    request_id=LONG, requested_at=TIMESTAMP, verb=STRING, document_id=STRING
)
