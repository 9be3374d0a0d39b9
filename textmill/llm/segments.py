"""Split texts into short segments so that equal substrings can be shuffled to the same partition.

A *window* is a substring of the match length. Its *anchor* (minimizer) is its 12-byte substring with
the smallest hash, so equal windows have equal anchors. A *segment* is a run of consecutive windows
that share an anchor; it stores about twenty windows in little more space than one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from textmill.llm.batches import (
    HASH_MULTIPLIER,
    sliding_uint64,
    to_byte_buffer,
    mix64,
    concat_ranges,
    find_run_starts,
)

ANCHOR_BYTES = 12
STEP = 1 << 16
MAX_REACH = 1 << 16
METADATA_FIELDS = DOC_ID, TEXT_HASH, START, FIRST, COUNT, REACH, BUCKET = range(7)


@dataclass(frozen=True)
class Segments:
    """A batch of segments, stored as zero-padded rows of ``cells`` aligned on their anchors.

    ``facts`` holds each segment's metadata: its source text (``DOC_ID``, ``TEXT_HASH``), its offset in
    that text (``START``) and in its row (``FIRST``), its window count (``COUNT``), the distance in
    bytes to the last occurrence in the same text that was merged into it (``REACH``), and its
    destination bucket (``BUCKET``).
    """

    window: int
    facts: np.ndarray
    cells: np.ndarray

    def __len__(self) -> int:
        return len(self.facts)

    def __getitem__(self, rows: np.ndarray) -> "Segments":
        rows = np.flatnonzero(rows) if rows.dtype == bool else rows
        return Segments(
            self.window, self.facts.take(rows, axis=0), self.cells.take(rows, axis=0)
        )

    @classmethod
    def cut(cls, batch: pa.RecordBatch, window: int) -> Iterator["Segments"]:
        """Segment a batch of ``doc_id``, ``text_hash`` and ``text``, ``STEP`` windows at a time."""
        data, offsets = to_byte_buffer(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        hashes = batch["text_hash"].to_numpy()
        anchor_offset = window - ANCHOR_BYTES
        for chunk_start in range(0, len(data) - window + 1, STEP):
            chunk = data[chunk_start : chunk_start + STEP + window - 1]
            anchors = _compute_window_anchors(chunk, window)
            ends = (
                offsets[
                    slice(
                        *np.searchsorted(
                            offsets, [chunk_start + 1, chunk_start + len(chunk)]
                        )
                    )
                ]
                - chunk_start
            )
            cross_doc_starts = (ends[:, None] - np.arange(1, window)).ravel()
            anchors[
                cross_doc_starts[
                    (cross_doc_starts >= 0) & (cross_doc_starts < len(anchors))
                ]
            ] = -1
            starts = find_run_starts(anchors)
            counts = np.diff(starts, append=len(anchors))[anchors[starts] >= 0]
            starts = starts[anchors[starts] >= 0]
            doc_idx = np.searchsorted(offsets, chunk_start + starts, side="right") - 1
            row_offsets = starts - anchors[starts] + anchor_offset
            metadata = [
                doc_ids[doc_idx],
                hashes[doc_idx],
                chunk_start + starts - offsets[doc_idx],
                row_offsets,
                counts,
            ]
            metadata = np.pad(
                np.stack(metadata, axis=1),
                [(0, 0), (0, len(METADATA_FIELDS) - len(metadata))],
            )
            content_mask = _hash_segment_interiors(metadata, window)
            rows = sliding_window_view(
                np.pad(chunk, (anchor_offset, content_mask.shape[1])),
                content_mask.shape[1],
            )
            yield cls(window, metadata, rows[anchors[starts]] * content_mask)

    @classmethod
    def none(cls, window: int) -> "Segments":
        """Create an empty batch of segments."""
        metadata = np.empty((0, len(METADATA_FIELDS)), np.int64)
        return cls(
            window, metadata, _hash_segment_interiors(metadata, window).view(np.uint8)
        )

    @classmethod
    def join(cls, parts: Sequence["Segments"]) -> "Segments":
        """Concatenate batches of segments."""
        metadata, cells = zip(*((part.facts, part.cells) for part in parts))
        return cls(parts[0].window, np.concatenate(metadata), np.concatenate(cells))

    @classmethod
    def unpack(
        cls, packed_metadata: bytes, packed_content: bytes, window: int
    ) -> "Segments":
        """Deserialize segments from the output of :func:`compress_metadata` and :meth:`pack_content`."""
        metadata = unpack_facts(packed_metadata)
        content_mask = _hash_segment_interiors(metadata, window)
        cells = np.zeros(content_mask.shape, np.uint8)
        cells[content_mask] = np.frombuffer(
            zstandard.decompress(packed_content), np.uint8
        )
        return cls(window, metadata, cells)

    def content(self) -> np.ndarray:
        """Return the concatenated bytes of all segments, without padding."""
        return self.cells[_hash_segment_interiors(self.facts, self.window)]

    def pack_content(self) -> bytes:
        """Compress :meth:`content` with Zstandard."""
        return zstandard.compress(self.content(), 2)

    def hashes(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Hash columns ``start:end`` of each row of ``cells``."""
        end = end or self.cells.shape[1]
        hashes = np.zeros(len(self), np.uint64)
        for offset in (*range(start, end - 8, 8), end - 8):
            hashes = mix64(
                hashes ^ self.cells[:, offset : offset + 8].view("<u8")[:, 0]
            )
        return (hashes >> np.uint64(1)).view(np.int64)

    def anchors(self) -> np.ndarray:
        """Hash each segment's anchor."""
        return self.hashes(self.window - ANCHOR_BYTES, self.window)

    def single_windows(self) -> "Segments":
        """Explode the batch into one segment per window."""
        counts = self.facts[:, COUNT]
        exploded = self[np.repeat(np.arange(len(self)), counts)]
        exploded.facts[:, [START, FIRST]] += concat_ranges(0 * counts, counts)[:, None]
        exploded.facts[:, COUNT] = 1
        exploded.cells[~_hash_segment_interiors(exploded.facts, self.window)] = 0
        return exploded

    def combined(self) -> tuple["Segments", np.ndarray]:
        """Pre-aggregate equal segments; return unresolved segments and the metadata of known duplicates.

        Among equal segments, only the smallest ``doc_id`` can be the original. Nearby occurrences
        in the same text are merged into one segment whose ``REACH`` covers the others.
        """
        hashes = self.hashes()
        rows = _find_duplicate_key_indices(hashes)
        rows = rows[
            np.lexsort(
                (*self.facts[rows][:, [START, TEXT_HASH, DOC_ID]].T, hashes[rows])
            )
        ]
        metadata = self.facts[rows]
        cells = self.cells[rows].view(np.uint64)
        content_ids = np.cumsum((cells != np.roll(cells, 1, axis=0)).any(axis=1))
        group_keys = np.column_stack(
            [content_ids, metadata[:, :START], metadata[:, START] // MAX_REACH]
        )
        group_starts = find_run_starts(
            np.cumsum((group_keys != np.roll(group_keys, 1, axis=0)).any(axis=1))
        )
        last_offsets = np.maximum.reduceat(
            metadata[:, START] + metadata[:, REACH], group_starts
        )
        merged = metadata[group_starts]
        first_rows = rows[group_starts]
        merged[:, REACH] = last_offsets - merged[:, START]
        is_duplicate = is_later_document(
            merged[:, DOC_ID], find_run_starts(content_ids[group_starts])
        )
        keep_mask = np.ones(len(self), bool)
        updated_metadata = self.facts.copy()
        keep_mask[rows] = False
        keep_mask[first_rows], updated_metadata[first_rows] = ~is_duplicate, merged
        return (
            Segments(self.window, updated_metadata, self.cells)[keep_mask],
            merged[is_duplicate],
        )

    def with_partners(self) -> "Segments":
        """Filter out segments that cannot share a window with another document.

        Each window contains its anchor plus at least half of its other bytes on one side of it.
        """
        anchor_offset = self.window - ANCHOR_BYTES
        midpoint = anchor_offset // 2
        row_offsets = self.facts[:, FIRST]
        halves = [
            (row_offsets <= midpoint, self.hashes(midpoint, self.window)),
            (
                row_offsets + self.facts[:, COUNT] - 1 > midpoint,
                self.hashes(anchor_offset, midpoint + self.window),
            ),
        ]
        keep_mask = np.zeros(len(self), bool)
        for has_half, hashes in halves:
            rows = np.flatnonzero(has_half)[
                _find_duplicate_key_indices(hashes[has_half])
            ]
            group_starts = find_run_starts(hashes[rows])
            is_shared = np.logical_or.reduceat(
                is_later_document(self.facts[rows, DOC_ID], group_starts), group_starts
            )
            keep_mask[rows] |= np.repeat(
                is_shared, np.diff(group_starts, append=len(rows))
            )
        return self[keep_mask]


def is_later_document(doc_ids: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Return whether each id exceeds its group's minimum, given the start index of each group."""
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_starts),
        np.diff(group_starts, append=len(doc_ids)),
    )


def compress_metadata(metadata: np.ndarray) -> bytes:
    """Compress segment metadata in byte-plane order, since most planes are constant."""
    return zstandard.compress(metadata.view(np.uint8).T.ravel(), 1)


def unpack_facts(packed: bytes) -> np.ndarray:
    """Decompress segment metadata produced by :func:`compress_metadata`."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        8 * len(METADATA_FIELDS), -1
    )
    return planes.T.copy().view(np.int64)


def _compute_window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    ngrams = sliding_uint64(data)[: len(data) - 7]
    keys = ngrams[: 8 - ANCHOR_BYTES] * HASH_MULTIPLIER
    keys += ngrams[ANCHOR_BYTES - 8 :] + np.uint64(1)
    keys *= HASH_MULTIPLIER
    keys &= np.uint64(0xFFFFFFFF00000000)
    keys |= np.arange(len(keys), dtype=np.uint64)
    n_covered = 1
    n_candidates = window - ANCHOR_BYTES + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        keys = np.minimum(keys[:-step], keys[step:])
        n_covered += step
    return keys.astype(np.uint32).astype(np.int64)


def _hash_segment_interiors(metadata: np.ndarray, window: int) -> np.ndarray:
    width = -(-(2 * window - ANCHOR_BYTES) // 8) * 8
    prefix_masks = np.tri(width + 1, width, -1, bool)
    ends = metadata[:, FIRST] + metadata[:, COUNT] + window - 1
    return prefix_masks.take(ends, axis=0) ^ prefix_masks.take(
        metadata[:, FIRST], axis=0
    )


def _find_duplicate_key_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of keys that occur more than once, sorted by key."""
    order = np.argsort(keys)
    counts = np.diff(find_run_starts(keys[order]), append=len(keys))
    return order[np.repeat(counts > 1, counts)]
