"""SentencePiece vocabulary and Viterbi segmentation that reuses results for common word prefixes."""

import io
from array import array
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from textmill.llm.batches import from_byte_buffer, to_byte_buffer
from textmill.llm.word_cache import WordTokenCache

WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
MAX_CACHE_ENTRIES = 1 << 19
# Protobuf field numbers and enum values used in the model file.
TRAINER_SPEC = 2
MODEL_TYPE = 3
UNIGRAM = 1
BPE = 2


class Lattice:
    """Finds the optimal segmentation of words into subword pieces.

    Visiting words in sorted order is a depth-first traversal of their trie. The forward pass keeps
    one stack entry per character, so each word reuses its common prefix with the previous word
    and computes only the remaining suffix.

    For unigram models, a path's score is the sum of its piece scores. BPE scores are merge ranks
    and cannot be summed, so a transition is valid only if running BPE on the two concatenated
    pieces reproduces them. This leaves a single path, identical to running BPE on the whole word.
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._best_step = self._merge_step if by_merges else self._unigram_step
        self._stems = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._moves: dict[str, tuple[str, list[tuple[str, int, dict[str, bool]]]]] = {}
        self._may_follow: dict[str, dict[str, bool]] = {}
        self._memo_entries = 0

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. Sorting the input is optional but maximizes prefix reuse."""
        # One entry per prefix: (matcher state, last piece of the best path, path score).
        path = [("", "", 0.0)]
        previous_word = ""
        for word in words:
            prefix_length = 0
            for char, previous_char in zip(word, previous_word):
                if char != previous_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            for next_char in word[prefix_length:]:
                tail = path[-1][0] + next_char
                state, candidates = self._moves.get(tail) or self._move(tail)
                path.append(self._best_step(path, state, candidates))
            pieces, end = [], len(word)
            while end:
                pieces.append(path[end][1])
                end -= len(pieces[-1])
            yield pieces[::-1]
            previous_word = word

    def _unigram_step(
        self, path: list, state: str, candidates: list
    ) -> tuple[str, str, float]:
        steps = (
            (
                state,
                piece,
                path[-length][2] + self._scores.get(piece, self._unknown_score),
            )
            for piece, length, _ in candidates
        )
        return max(steps, key=lambda step: step[2])

    def _merge_step(
        self, path: list, state: str, candidates: list
    ) -> tuple[str, str, float]:
        for piece, length, validity_cache in candidates:
            if length == 1:
                break
            previous_piece = path[-length][1]
            is_valid = validity_cache.get(previous_piece)
            if is_valid is None:
                self._count_memo_entry()
                is_valid = validity_cache[previous_piece] = (
                    self._merged(previous_piece + piece)[-1] == piece
                )
            if is_valid:
                break
        return state, piece, 0.0

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while True:
            scores = [
                self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])
            ]
            best_score = max(scores, default=-np.inf)
            if best_score == -np.inf:
                return parts
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _move(self, tail: str) -> tuple[str, list]:
        """Return the longest suffix of ``tail`` that is a piece prefix, and the pieces ``tail`` ends with."""
        self._count_memo_entry()
        suffixes = [tail[start:] for start in range(len(tail))]
        state = next((suffix for suffix in suffixes if suffix in self._stems), "")
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        candidates = [
            (piece, len(piece), self._may_follow.setdefault(piece, {}))
            for piece in pieces
        ]
        self._moves[tail] = state, candidates
        return state, candidates

    def _count_memo_entry(self) -> None:
        self._memo_entries += 1
        if self._memo_entries > MAX_CACHE_ENTRIES:
            self._moves.clear()
            self._may_follow.clear()
            self._memo_entries = 0


class PieceModel:
    """Encodes and decodes text arrays, using ``sentencepiece`` only for loading and normalization."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        vocab = [
            processor.id_to_piece(token_id)
            for token_id in range(processor.get_piece_size())
        ]
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_to_id = {
            token: i
            for i, token in enumerate(vocab)
            if not any(check(i) for check in special_token_checks)
        }
        model_type = _read_protobuf_field(
            _read_protobuf_field(model_proto, TRAINER_SPEC, b""), MODEL_TYPE, UNIGRAM
        )
        if model_type not in (UNIGRAM, BPE) or any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in piece_to_id
        ):
            raise ValueError(
                "only unigram and BPE models whose pieces stay inside a word will do"
            )

        self._ids = piece_to_id
        self._byte_ids = {
            int(token[3:5], 16): i
            for i, token in enumerate(vocab)
            if processor.is_byte(i)
        }
        self._lattice = Lattice(
            {token: processor.get_score(i) for token, i in piece_to_id.items()},
            model_type == BPE,
        )
        self._cache = WordTokenCache(self._encode_words)

        id_to_bytes = {
            token_id: piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            for piece, token_id in piece_to_id.items()
        }
        id_to_bytes |= {
            token_id: bytes([byte]) for byte, token_id in self._byte_ids.items()
        }
        id_to_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._surfaces = pa.array(
            [id_to_bytes.get(i, b"") for i in range(len(vocab))], pa.binary()
        )
        adds_dummy_prefix = processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)
        self._has_added_mark = np.array(
            [
                adds_dummy_prefix and token.startswith(WORD_BOUNDARY_MARKER)
                for token in vocab
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        normalized = pa.array(
            map(self._library.normalize, texts.to_pylist()), pa.string()
        )
        data, offsets = to_byte_buffer(normalized)
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        is_word_start = np.zeros(len(data), bool)
        is_word_start[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_word_start[3:] &= ~is_word_start[:-3]
        return self._cache.encode_texts(data, offsets, is_word_start)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text.

        Null and out-of-range IDs decode as the unknown token. Invalid UTF-8 is replaced with U+FFFD.
        """
        unk_id = self._library.unk_id()
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, unk_id)
        data, token_offsets = to_byte_buffer(self._surfaces.take(ids))
        list_offsets = id_lists.offsets.to_numpy()
        text_offsets = token_offsets[list_offsets - list_offsets[0]]
        first_nonempty = (
            np.searchsorted(token_offsets, text_offsets[:-1], side="right") - 1
        )
        has_dummy_prefix = self._has_added_mark[
            np.append(ids, unk_id)[first_nonempty]
        ].tolist()
        texts = zip(from_byte_buffer(data, text_offsets).to_pylist(), has_dummy_prefix)
        return pa.array(
            [text[skip:].decode(errors="replace") for text, skip in texts], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words)
        segmented = self._lattice.segment(
            words.take(order).cast(pa.string()).to_pylist()
        )
        ids, offsets = array("i"), array("i", [0])
        for pieces in segmented:
            for piece in pieces:
                if piece in self._ids:
                    ids.append(self._ids[piece])
                elif self._byte_ids:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
                elif len(ids) == offsets[-1] or ids[-1] != self._library.unk_id():
                    ids.append(self._library.unk_id())
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)).take(
            np.argsort(order)
        )


def _read_protobuf_field(
    message: bytes, field_number: int, default: bytes | int
) -> bytes | int:
    """Return the last value of a field in a protobuf message, or ``default`` if it is absent."""
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        field, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            value = _read_varint(stream)
        else:
            value = stream.read(
                _read_varint(stream) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
        if field == field_number:
            default = value
    return default


def _read_varint(stream: io.BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte - 0x80 + (_read_varint(stream) << 7)
