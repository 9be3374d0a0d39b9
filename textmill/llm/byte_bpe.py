"""Tokenize text using a Hugging Face ``tokenizers`` file."""

import json
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from textmill.llm.batches import (
    to_byte_buffer,
    sizes_to_offsets,
    cache_per_worker,
    chunk_by_size,
)
from textmill.llm.word_cache import TOKEN_LISTS, WordTokenCache

JOINED_BYTES = 2048
# UTF-8 lead bytes of non-ASCII whitespace characters.
WHITE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def make_eos_encoder(
    spark: SparkSession, tokenizer_file: str, eos_id: int
) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side encoder that appends ``eos_id`` to each text and no other special tokens."""
    get_encoder = cache_per_worker(
        spark, partial(Encoder, Path(tokenizer_file).read_text("utf-8"))
    )

    def encode(texts: pa.Array) -> pa.Array:
        token_lists = get_encoder().encode(texts)
        offsets = token_lists.offsets.to_numpy()
        ids_with_eos = np.insert(token_lists.values.to_numpy(), offsets[1:], eos_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), ids_with_eos
        )

    return encode


class Encoder:
    """Tokenizer wrapper that caches ids per distinct word, with the same output as whole-text encoding.

    A plain byte-level tokenizer never merges across a space followed by non-whitespace, or between
    a letter and a following comma or period, so texts are split at those boundaries. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._cuts_at_spaces = _cuts_at_spaces(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordTokenCache(self._encode_words)
        self._begins_word = np.arange(256) > 0x20
        self._begins_word[list(WHITE_SPACE_LEADS)] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            content_bytes = token.content.encode()
            self._token_bytes[token_id] = len(content_bytes)
            self._begins_word[content_bytes[0]] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        if not self._cuts_at_spaces:
            return pa.array(self._ids(texts.to_pylist()), TOKEN_LISTS)
        data, offsets = to_byte_buffer(texts)
        is_boundary = self._word_starts(data, offsets)
        is_punct = (data[1:-1] == ord(",")) | (data[1:-1] == ord("."))
        before_punct = np.flatnonzero(is_punct & is_boundary[2:])
        is_boundary[before_punct[_IS_LETTER[data[before_punct]]] + 1] = True
        return self._cache.encode_texts(data, offsets, is_boundary)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_start = data == 0x20
        is_start[:-1] &= self._begins_word[data[1:]]
        is_start[offsets[offsets > 0] - 1] = False
        return is_start

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Tokens never span a split boundary, so concatenate words that start at one to save tokenizer calls.
        data, offsets = to_byte_buffer(words)
        is_chunk_start = ~self._word_starts(data, offsets)[offsets[:-1]]
        is_chunk_start[
            [start for start, _ in chunk_by_size(np.diff(offsets), JOINED_BYTES)]
        ] = True
        chunk_offsets = [*offsets[:-1][is_chunk_start].tolist(), len(data)]
        chunks = [
            str(data[start:end], "utf-8")
            for start, end in zip(chunk_offsets, chunk_offsets[1:])
        ]
        ids = np.fromiter(chain.from_iterable(self._ids(chunks)), np.int32)
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        # Encode one text per call so the tokenizer uses only the task's own core.
        for text in texts:
            yield self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids


def _cuts_at_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config.get("added_tokens", [])
        )
    )
