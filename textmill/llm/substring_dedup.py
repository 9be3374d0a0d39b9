"""Exact substring deduplication across documents using suffix arrays.

A corpus-wide suffix array does not fit on one machine, and shuffling every suffix would move fifty
times the corpus size. Instead, suffixes are shuffled as compressed segments
(:mod:`textmill.llm.segments`) into bounded-size buckets that co-locate equal substrings, and each
bucket builds its own suffix arrays (:mod:`textmill.llm.suffix_array`).

Two techniques limit skew. Equal segments are combined map-side, so even a very common passage is sent
only once per block. Windows with a hot anchor, detected by sampling, are partitioned by their full
content instead. The sample affects only partitioning, never the result.

Segments compress well only in batches, so each task writes to at most ``FAN_OUT`` partitions. With
more buckets than that, the shuffle takes several rounds, as in a radix sort. A window's route
depends only on its bytes and the task that read it, so task retries are deterministic.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    split_batches,
    chunk_by_size,
)
from textmill.llm.rows import (
    FILTER_SLOTS,
    ROW_KEY,
    temp_column_name,
    text_or_empty,
    left_join_as_struct,
)
from textmill.llm.segments import (
    ANCHOR_BYTES,
    BUCKET,
    COUNT,
    DOC_ID,
    REACH,
    START,
    TEXT_HASH,
    Segments,
    is_later_document,
    compress_metadata,
    unpack_facts,
)
from textmill.llm.suffix_array import group_equal_substrings
from textmill.session import get_shuffle_partitions, using_settings
from textmill.sources.scratch import checkpoint_rows, stage, temporary_workspace

MIN_BYTES = 50
BLOCK_SEGMENTS = 200_000
SORTED_SEGMENTS = 2_000
SAMPLES_PER_BUCKET = 400
FAN_OUT = 512
UNPACK_BATCH_SIZE = 4 << 20
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_PAYLOAD_SCHEMA = "task int, facts binary, content binary, repeats binary"
_PAYLOAD_TYPE = pa.struct(
    {"task": pa.int32()} | dict.fromkeys(["facts", "content", "repeats"], pa.binary())
)
_RUNS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DEDUP_RESULT_TYPE = pa.struct({"removed": _RUNS_TYPE, "kept": pa.binary()})


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Matching uses the original UTF-8 bytes. Adds ``removed``, the maximal removed byte ranges
    (``start``, exclusive ``end``), and ``kept``, the remaining bytes; a range may split a character.
    Nothing is removed from null, empty or short texts. Rows with the same id are not deduplicated
    against each other, and rows with a null id are excluded from matching.
    """
    match_col = temp_column_name()
    result_col = temp_column_name()
    joined = left_join_as_struct(
        docs, find_duplicate_spans(docs, min_bytes), match_col, _document_key()
    )
    spans = F.col(match_col)["spans"]
    schema = "removed array<struct<start:long,end:long>>, kept binary"
    joined = joined.withColumn(
        result_col,
        F.arrow_udf(_remove_spans, schema)(
            F.when(spans.isNotNull(), _text_bytes()), spans
        ),
    )
    removed = F.col(result_col)["removed"]
    kept = F.col(result_col)["kept"]
    output_cols = {
        "removed": F.coalesce(removed, F.array()),
        "kept": F.coalesce(kept, _text_bytes()),
    }
    return joined.withColumns(output_cols).drop(match_col, result_col)


def find_duplicate_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``row_key`` and ``spans`` for each text that contains a duplicate substring.

    A span marks the duplicate at ``start`` and any recurrence of it up to ``reach`` bytes later.
    """
    if min_bytes <= ANCHOR_BYTES:
        raise ValueError(f"min_bytes must exceed {ANCHOR_BYTES}")
    spark = docs.sparkSession
    texts = docs.select(
        _document_key().alias(ROW_KEY), _text_bytes().alias("text")
    ).select(f"{ROW_KEY}.*", "text")
    texts = texts.filter(F.col("doc_id").isNotNull())
    buckets = Buckets.for_texts(texts, min_bytes)
    shuffled = texts
    for round_idx, spread in enumerate(buckets.spreads):
        payloads = shuffled.mapInArrow(
            partial(buckets.relay if round_idx else buckets.send, spread),
            _PAYLOAD_SCHEMA,
        )
        shuffled = payloads.repartitionById(buckets.count, "task")
    spans = shuffled.mapInArrow(
        buckets.search, "doc_id long, text_hash long, start long, end long, reach long"
    )
    with temporary_workspace(spark) as temp_dir:
        with using_settings(spark, SHUFFLE_CLEANUP_CONF):
            spans = stage(spans, temp_dir)
        spans_by_doc = spans.groupBy(F.struct("doc_id", "text_hash").alias(ROW_KEY))
        return checkpoint_rows(
            spans_by_doc.agg(
                F.collect_set(F.struct("start", "end", "reach")).alias("spans")
            )
        )


@dataclass(frozen=True)
class Buckets:
    """The segment partitioning plan and the functions run before, between and after its shuffles.

    ``spreads`` gives the width of the bucket range a segment is routed to in each round, ending at 1.
    """

    window: int
    count: int
    spreads: list[int]
    hot_slots: np.ndarray

    @classmethod
    def for_texts(cls, texts: DataFrame, window: int) -> "Buckets":
        """Choose the bucket count and detect hot anchors, which would each fill over half a bucket."""
        # A segment starts at a text's first window and at every later window where the anchor changes.
        extra_windows = F.octet_length("text") - window
        expected_segments = F.when(
            extra_windows >= 0, 1 + extra_windows * (2 / (window - ANCHOR_BYTES + 2))
        )
        n_segments = 1 + int(texts.agg(F.sum(expected_segments)).first()[0] or 0)
        n_buckets = max(
            get_shuffle_partitions(texts.sparkSession), n_segments // BLOCK_SEGMENTS
        )
        spreads = [1]
        while spreads[0] * FAN_OUT < n_buckets:
            spreads.insert(0, spreads[0] * FAN_OUT)

        def count_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_segment_blocks(batches, window):
                anchor_counts = np.unique(
                    block.combined()[0].anchors(), return_counts=True
                )
                yield pa.record_batch(list(anchor_counts), ["anchor", "n"])

        sample = texts.sample(
            min(1.0, SAMPLES_PER_BUCKET * n_buckets / n_segments), seed=0
        )
        counts = (
            sample.mapInArrow(count_anchors, "anchor long, n long")
            .groupBy("anchor")
            .sum("n")
        )
        hot_anchors = counts.filter(F.col("sum(n)") > SAMPLES_PER_BUCKET / 2)
        hot_slots = hot_anchors.select(F.col("anchor") % FILTER_SLOTS).distinct()
        return cls(window, n_buckets, spreads, hot_slots.toArrow().column(0).to_numpy())

    def send(
        self, spread: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Segment texts into shuffle payloads. Known duplicates are sent as metadata only."""
        for segments in (
            part
            for block in _iter_segment_blocks(batches, self.window)
            for part in self._split_hot(block)
        ):
            segments.facts[:, BUCKET] = self._routes(segments) % self.count
            yield self._parcels(*segments.combined(), spread)

    def relay(
        self, spread: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Combine a partition's payloads and repack them for the next shuffle round."""
        for payloads in split_batches(batches, UNPACK_BATCH_SIZE, "content", "repeats"):
            segments, duplicates = self._unpacked(payloads)
            segments, new_duplicates = segments.combined()
            yield self._parcels(
                segments, np.concatenate([duplicates, new_duplicates]), spread
            )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the duplicate spans in one bucket's payloads."""
        parts = [Segments.none(self.window)]
        for payloads in split_batches(batches, UNPACK_BATCH_SIZE, "content", "repeats"):
            segments, duplicates = self._unpacked(payloads)
            parts.append(segments)
            yield _build_span_batch(duplicates, self.window)
        segments = Segments.join(parts).with_partners()
        parts.clear()
        for part in self._whole_routes(segments):
            yield _build_span_batch(_find_duplicates_by_suffix_array(part), self.window)

    def _split_hot(self, block: Segments) -> Iterator[Segments]:
        is_hot = self._is_hot(block.anchors())
        hot_segments = block[is_hot]
        yield block[~is_hot] if len(hot_segments) else block
        for start, end in chunk_by_size(hot_segments.facts[:, COUNT], BLOCK_SEGMENTS):
            yield hot_segments[np.arange(start, end)].single_windows()

    def _parcels(
        self, segments: Segments, duplicates: np.ndarray, spread: int
    ) -> pa.RecordBatch:
        base_buckets = (
            np.concatenate([segments.facts[:, BUCKET], duplicates[:, BUCKET]])
            // spread
            * spread
        )
        partition_ids = base_buckets + TaskContext.get().partitionId() % np.minimum(
            spread, self.count - base_buckets
        )
        order = np.argsort(partition_ids, kind="stable")
        payloads = []
        for rows in np.split(order, find_run_starts(partition_ids[order]))[1:]:
            is_duplicate = rows >= len(segments)
            part = segments[rows[~is_duplicate]]
            part_dups = duplicates[rows[is_duplicate] - len(segments)]
            payloads.append(
                (
                    partition_ids[rows[0]],
                    compress_metadata(part.facts),
                    part.pack_content(),
                    compress_metadata(part_dups),
                )
            )
        return pa.RecordBatch.from_struct_array(pa.array(payloads, _PAYLOAD_TYPE))

    def _unpacked(self, payloads: pa.RecordBatch) -> tuple[Segments, np.ndarray]:
        packed_parts = zip(payloads["facts"], payloads["content"])
        parts = [
            Segments.unpack(metadata.as_py(), content.as_py(), self.window)
            for metadata, content in packed_parts
        ]
        return Segments.join(parts), np.concatenate(
            list(map(unpack_facts, payloads["repeats"].to_pylist()))
        )

    def _is_hot(self, anchors: np.ndarray) -> np.ndarray:
        return np.isin(anchors % FILTER_SLOTS, self.hot_slots)

    def _routes(self, segments: Segments) -> np.ndarray:
        """Return each segment's partition key. Segments that share a window get the same key."""
        partition_keys = segments.anchors()
        is_hot = self._is_hot(partition_keys)
        partition_keys[is_hot] = segments[is_hot].hashes()
        return partition_keys

    def _whole_routes(self, segments: Segments) -> Iterator[Segments]:
        """Split segments by partition key into chunks that share no windows and fit in the CPU cache."""
        partition_keys = self._routes(segments)
        order = np.argsort(partition_keys)
        bounds = np.append(find_run_starts(partition_keys[order]), len(order))
        for start, end in chunk_by_size(np.diff(bounds), SORTED_SEGMENTS):
            yield segments[order[bounds[start] : bounds[end]]]


def _find_duplicates_by_suffix_array(segments: Segments) -> np.ndarray:
    """Return metadata for each run of windows that also occur under a smaller ``doc_id``."""
    data = segments.content()
    counts = segments.facts[:, COUNT]
    sizes = counts + segments.window - 1
    segment_offsets = sizes_to_offsets(sizes)[:-1]
    byte_to_segment = np.repeat(np.arange(len(segments)), sizes)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(segment_offsets, counts)] = True
    starts, group_starts = group_equal_substrings(
        data, is_window_start, segments.window
    )
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[starts] = is_later_document(
        segments.facts[byte_to_segment[starts], DOC_ID], group_starts
    )
    run_starts, run_ends = _find_true_runs(is_duplicate)
    metadata = segments.facts[byte_to_segment[run_starts]]
    metadata[:, START] += run_starts - segment_offsets[byte_to_segment[run_starts]]
    metadata[:, COUNT] = run_ends - run_starts
    return metadata


def _iter_segment_blocks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[Segments]:
    buffer: list[Segments] = []
    for part in (
        part for batch in filter(len, batches) for part in Segments.cut(batch, window)
    ):
        buffer.append(part)
        if sum(map(len, buffer)) >= BLOCK_SEGMENTS:
            buffer = [Segments.join(buffer)]
            yield buffer.pop()
    if buffer:
        yield Segments.join(buffer)


def _build_span_batch(metadata: np.ndarray, window: int) -> pa.RecordBatch:
    ends = metadata[:, START] + metadata[:, COUNT] + window - 1
    columns = [
        metadata[:, DOC_ID],
        metadata[:, TEXT_HASH],
        metadata[:, START],
        ends,
        metadata[:, REACH],
    ]
    return pa.record_batch(columns, ["doc_id", "text_hash", "start", "end", "reach"])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts, spans)
    return pa.array(
        [
            _remove_spans_from_text(t.as_py(), s.values) if s.is_valid else None
            for t, s in pairs
        ],
        _DEDUP_RESULT_TYPE,
    )


def _remove_spans_from_text(text: bytes, spans: pa.StructArray) -> dict:
    starts, ends, reaches = (field.to_numpy() for field in spans.flatten())
    end_by_start = np.zeros(len(text) + 1, np.int32)
    np.maximum.at(end_by_start, starts, ends.astype(np.int32))
    for start, end, reach in np.stack([starts, ends, reaches], axis=1)[
        reaches > 0
    ].tolist():
        substring, pos = text[start:end], start
        while (pos := text.find(substring, pos + 1, end + reach)) >= 0:
            end_by_start[pos] = max(end_by_start[pos], pos + len(substring))
    is_removed = np.maximum.accumulate(end_by_start) > np.arange(
        len(end_by_start), dtype=np.int32
    )
    run_starts, run_ends = _find_true_runs(is_removed)
    kept = np.frombuffer(text, np.uint8)[~is_removed[:-1]].tobytes()
    return {"removed": list(zip(run_starts.tolist(), run_ends.tolist())), "kept": kept}


def _find_true_runs(flags: np.ndarray) -> np.ndarray:
    """Return the starts and exclusive ends of runs of True. The last flag must be False."""
    return np.flatnonzero(np.diff(flags, prepend=False)).reshape(-1, 2).T


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _document_key() -> Column:
    # Every segment stores this key. A 32-bit hash is enough to distinguish texts with the same id.
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.crc32(_text_bytes()).alias("text_hash"),
    )
