"""Test that large text and media values are processed without truncation."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_export import write_export
from tests.support import NOW, collect_multiset, make_document_row, make_upload_row
from textmill.queries import extraction, intake, replies
from textmill.session import using_settings
from textmill.sources.export import ExportReader

LARGE_VALUE_LENGTH = 21_000_000


def measuring_speech():
    return lambda content, file_type: str(len(content))


@pytest.fixture(scope="module")
def long_text_dir(tmp_path_factory):
    text = "x" * LARGE_VALUE_LENGTH
    tree = json.dumps(
        {"document": {"elements": [{"content": text}, {"content": "end"}]}}
    )
    tables = {
        "parsed_docs": [
            make_document_row("a", "/vol/a.pdf"),
            make_document_row("b", "/vol/b.mp3"),
        ],
        "parser_replies": [(1, "a", NOW, tree)],
        "speech_replies": [(1, "b", NOW, json.dumps({"predictions": [text]}), None)],
        "volume_files": [("file:/vol/a.pdf", NOW, LARGE_VALUE_LENGTH, text.encode())],
        "uploads": [make_upload_row(1, "a.pdf", text.encode())],
    }
    return write_export(tmp_path_factory.mktemp("long"), tables)


@pytest.mark.parametrize(
    ("query", "column", "lengths"),
    [
        (replies.parse_tree_text, "parsed_content", [LARGE_VALUE_LENGTH + 5]),
        (replies.parse_tree_elements, "element_text", [LARGE_VALUE_LENGTH, 3]),
        (replies.speech_reply_text, "parsed_content", [LARGE_VALUE_LENGTH]),
        (
            replies.record_model_replies,
            "parsed_content",
            [LARGE_VALUE_LENGTH + 5, LARGE_VALUE_LENGTH],
        ),
        (extraction.extract_store_text, "extracted_text", [LARGE_VALUE_LENGTH]),
        (intake.ingest_uploads, "parsed_content", [LARGE_VALUE_LENGTH]),
    ],
)
def test_large_string_is_not_dropped_or_truncated(
    spark, long_text_dir, query, column, lengths
):
    lengths_df = query(spark, long_text_dir).selectExpr(f"length({column})")
    assert collect_multiset(lengths_df) == {(length,): 1 for length in lengths}


def test_reads_media_row_group_exceeding_max_buffer_size(spark, tmp_path):
    num_files, file_size = 110, 20_000_001
    recordings = {
        "path": [f"file:/vol/{i}.mp3" for i in range(num_files)],
        "content": pa.DictionaryArray.from_arrays([0] * num_files, [bytes(file_size)]),
    }
    pq.write_table(
        pa.table(recordings), tmp_path / "volume_files.parquet", store_schema=False
    )
    with using_settings(
        spark, {"spark.textmill.speech": f"{__name__}:measuring_speech"}
    ):
        texts_df = extraction.extract_store_text(spark, str(tmp_path))
    assert collect_multiset(texts_df, "extracted_text") == {
        (str(file_size),): num_files
    }
    sizes_df = (
        ExportReader(spark, str(tmp_path))
        .media("volume_files")
        .selectExpr("length(content)")
    )
    assert collect_multiset(sizes_df) == {(file_size,): num_files}
