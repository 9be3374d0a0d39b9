"""Word-level token cache that avoids re-tokenising repeated words within a task."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textmill.llm.batches import from_byte_buffer

TOKEN_LISTS = pa.list_(pa.int32())
CACHE_BYTES = 48 << 20


class WordTokenCache:
    """FIFO cache of ``encode`` results, keyed by word and limited to ``max_bytes``.

    ``encode`` maps a binary array of distinct words to their lists of token IDs.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._known: deque[pa.RecordBatch] = deque()

    def encode_texts(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.Array:
        """Return token IDs for the texts delimited by ``offsets``, given a mask of word starts."""
        is_word_start = np.append(is_word_start, True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        ids = self._lookup(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )

    def _lookup(self, words: pa.Array) -> pa.Array:
        word_indices, token_lists = [], []
        is_miss = np.ones(len(words), bool)
        if self._known:
            cached = pa.Table.from_batches(self._known)
            hit_indices = pc.index_in(cached["word"], value_set=words)
            word_indices.append(hit_indices.drop_null().to_numpy())
            token_lists += cached["ids"].filter(hit_indices.is_valid()).chunks
            is_miss[word_indices[0]] = False
        uncached_words = words.filter(is_miss)
        word_indices.append(np.flatnonzero(is_miss))
        token_lists.append(
            self._encode(uncached_words)
            if len(uncached_words)
            else pa.array([], TOKEN_LISTS)
        )
        if len(uncached_words):
            self._known.append(
                pa.record_batch({"word": uncached_words, "ids": token_lists[-1]})
            )
        while sum(batch.nbytes for batch in self._known) > self._max_bytes:
            self._known.popleft()
        return pa.concat_arrays(token_lists).take(
            np.argsort(np.concatenate(word_indices))
        )
