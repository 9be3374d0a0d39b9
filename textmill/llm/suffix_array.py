"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from textmill.llm.batches import sliding_uint64, find_run_starts, chunk_by_size

GRAM_BYTES = 8
SUFFIXES_AT_ONCE = 1 << 14
# Sort key bits left for pointers after storing the bucket's index within its batch.
POINTER_BITS = 49


def suffix_array(data: np.ndarray, depth: int, start_mask: np.ndarray) -> np.ndarray:
    """Return the suffix offsets selected by ``start_mask``, sorted by at least the first ``depth`` bytes.

    Suffixes are first bucketed by their 8-byte prefix, and each has a pointer holding its bucket's
    rank. A bucket with a common prefix of ``offset`` bytes is sorted by the pointers of the
    suffixes ``offset``, ``2 * offset``, ... bytes later, as many as fit in one sort key. Pointers are
    updated immediately, so later buckets and deeper recursion levels reuse the refined order.
    """
    ngrams = sliding_uint64(data, ">")[:-1].astype(np.uint64)
    order = np.argsort(ngrams)
    pointers = np.zeros(len(data) + depth, np.int32)
    bits_per_pointer = max(len(data).bit_length(), 1)

    def split_buckets(
        ranks: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Assign a bucket to each run of equal keys; return the ranks in non-singleton buckets."""
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        pointers[suffixes] = np.maximum.accumulate((ranks + 1) * is_boundary[:-1])
        return ranks[~(is_boundary[:-1] & is_boundary[1:])]

    def refine_buckets(ranks: np.ndarray, offset: int) -> None:
        key_offsets = range(offset, depth, offset)[: POINTER_BITS // bits_per_pointer]
        if not key_offsets:
            return
        if is_last_level := key_offsets[-1] + offset >= depth:
            ranks = ranks[start_mask.take(order.take(ranks))]
        bounds = np.append(
            find_run_starts(pointers.take(order.take(ranks))), len(ranks)
        )
        sizes, tied_ranks = np.diff(bounds), [ranks[:0]]
        for start, end in chunk_by_size(sizes, SUFFIXES_AT_ONCE):
            batch_ranks = ranks[bounds[start] : bounds[end]]
            suffixes = order.take(batch_ranks)
            keys = np.repeat(np.arange(end - start), sizes[start:end])
            for key_offset in key_offsets:
                keys <<= bits_per_pointer
                keys |= pointers[key_offset:].take(suffixes)
            key_order = np.argsort(keys, kind="stable")
            order[batch_ranks] = suffixes = suffixes.take(key_order)
            # The last level sorts only part of a bucket, so updating pointers would misorder the rest.
            if not is_last_level:
                tied_ranks.append(
                    split_buckets(batch_ranks, suffixes, keys.take(key_order))
                )
        refine_buckets(np.concatenate(tied_ranks), key_offsets[-1] + offset)

    refine_buckets(
        split_buckets(np.arange(len(data)), order, ngrams.take(order)), GRAM_BYTES
    )
    return order[start_mask.take(order)]


def group_equal_substrings(
    data: np.ndarray, start_mask: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group selected suffixes by ``length``-byte prefix; return offsets in suffix order and group starts."""
    starts = suffix_array(data, length, start_mask)
    ngrams = sliding_uint64(data).copy()
    is_group_start = np.arange(len(starts)) == 0
    for offset in (*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES):
        suffix_ngrams = ngrams[offset:].take(starts)
        is_group_start[1:] |= suffix_ngrams[1:] != suffix_ngrams[:-1]
    return starts, np.flatnonzero(is_group_start)
