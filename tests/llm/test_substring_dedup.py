"""Tests for substring deduplication against a brute-force index of all windows."""

import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.llm.corpus import to_row_multiset, create_documents_df, generate_text
from textmill.llm import substring_dedup
from textmill.llm.rows import FILTER_SLOTS
from textmill.llm.segments import COUNT, DOC_ID, START, Segments, unpack_facts
from textmill.llm.substring_dedup import Buckets, remove_duplicate_substrings
from textmill.llm.suffix_array import group_equal_substrings, suffix_array
from textmill.session import using_settings


def expected(rows, window_size=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - window_size + 1):
            first_doc_ids.setdefault(text[offset : offset + window_size], doc_id)
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for offset in range(0 if doc_id is None else len(text) - window_size + 1):
            if first_doc_ids[text[offset : offset + window_size]] < doc_id:
                mask[offset : offset + window_size] = b"\1" * window_size
        removed_spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        yield doc_id, removed_spans, bytes(
            byte for byte, removed in zip(text, mask) if not removed
        )


def assert_matches_reference(spark, rows, window_size=50):
    result = remove_duplicate_substrings(create_documents_df(spark, rows), window_size)
    assert to_row_multiset(result, "doc_id", "removed", "kept") == Counter(
        expected(rows, window_size)
    )


def test_edge_case_rows_match_reference(spark, rows):
    assert_matches_reference(spark, rows)


def test_multi_stage_shuffle_matches_reference(spark, rows, monkeypatch):
    monkeypatch.setattr(substring_dedup, "FAN_OUT", 3)
    with using_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert_matches_reference(spark, rows)


@pytest.mark.parametrize("size", [13, 50, 51])
def test_overlapping_periodic_and_boundary_length_duplicates(spark, size):
    text = generate_text(1, 3000).encode("ascii", "replace").decode()
    rows = [
        (0, text),
        (1, "xyz" * 30),
        (2, "q" + "xyz" * 50_000 + "q"),
        (3, text[:500] * 3),
    ]
    rows += [
        (10 + n, f"<{text[n * 70 : n * 70 + size - 1 + n % 3]}>") for n in range(200)
    ]
    rows += [
        (300, text[900 : 900 + size // 2]),
        (301, text[900 + size // 2 : 900 + size]),
    ]
    assert_matches_reference(spark, rows, size)


def test_skewed_phrase_is_detected_and_result_matches_reference(spark):
    phrase = "a phrase that is just too short to repeat by"
    rows = [
        (n, f"{generate_text(n, 8)} {phrase} {generate_text(n + 9000, 8)}")
        for n in range(3000)
    ]
    texts_df = create_documents_df(spark, rows).selectExpr(
        "doc_id", "0L AS text_hash", "binary(text) AS text"
    )
    assert len(Buckets.for_texts(texts_df, 50).hot_slots)
    assert_matches_reference(spark, rows)


def build_shuffle_payload(batch, hot_anchors, monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    return pa.Table.from_batches(
        Buckets(50, 8, [1], hot_anchors % FILTER_SLOTS).send(1, [batch])
    )


@pytest.mark.parametrize("n_hot", [0, 5])
def test_passage_shared_by_all_documents_is_shuffled_once(monkeypatch, n_hot):
    texts = [generate_text(1, 200).encode()] * 1000
    batch = pa.record_batch(
        {"doc_id": range(1000), "text_hash": [0] * 1000, "text": texts}
    )
    payload = build_shuffle_payload(
        batch, next(Segments.cut(batch, 50)).anchors()[:n_hot], monkeypatch
    )
    assert payload["content"].nbytes < len(b"".join(texts)) / 100


def test_window_partitioning_is_deterministic_across_task_retries(monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_SEGMENTS", 1000)
    texts = [generate_text(n % 7, 200).encode() for n in range(150)]
    batch = pa.record_batch(
        {"doc_id": range(150), "text_hash": [0] * 150, "text": texts}
    )
    hot_anchors = next(Segments.cut(batch, 50)).anchors()[:5]

    def get_partition_assignments(input_batch):
        return {
            (record["task"], metadata[DOC_ID], metadata[START] + offset)
            for record in build_shuffle_payload(
                input_batch, hot_anchors, monkeypatch
            ).to_pylist()
            for column in ("facts", "repeats")
            for metadata in unpack_facts(record[column]).tolist()
            for offset in range(metadata[COUNT])
        }

    assert get_partition_assignments(batch) == get_partition_assignments(batch[::-1])


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"a" * 20, b"abc" * 9]), min_size=1).map(
        b"".join
    )
)
def test_suffix_array_is_sorted(text):
    order = suffix_array(
        np.frombuffer(text, np.uint8), len(text), np.ones(len(text), bool)
    )
    assert order.tolist() == sorted(range(len(text)), key=lambda offset: text[offset:])


@pytest.mark.parametrize("pointer_bits", [14, 28, 49])
def test_groups_equal_substrings_when_buckets_are_refined_in_batches(
    monkeypatch, pointer_bits
):
    monkeypatch.setattr("textmill.llm.suffix_array.SUFFIXES_AT_ONCE", 8)
    monkeypatch.setattr("textmill.llm.suffix_array.POINTER_BITS", pointer_bits)
    rng = np.random.default_rng(0)
    data = np.tile(rng.integers(97, 123, 150, np.uint8), 60)
    data[rng.integers(len(data), size=90)] = rng.integers(97, 123, 90)
    start_mask = (rng.random(len(data)) < 0.5) & (
        np.arange(len(data)) <= len(data) - 50
    )
    offsets, group_starts = group_equal_substrings(data, start_mask, 50)
    substrings = [data[offset : offset + 50].tobytes() for offset in offsets]
    assert len(group_starts) == len(set(substrings))
    assert substrings == sorted(
        data[offset : offset + 50].tobytes() for offset in np.flatnonzero(start_mask)
    )
