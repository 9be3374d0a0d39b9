"""Tests for tokenisation against the reference libraries and for token file round trips."""

import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import to_row_multiset, create_documents_df, generate_text
from textmill.llm.batches import to_byte_buffer
from textmill.llm.byte_bpe import Encoder
from textmill.llm.piece_model import Lattice, PieceModel
from textmill.llm.pieces import decode_pieces, encode_pieces
from textmill.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path
from textmill.llm.token_files import StorageLayout, with_checksums, write_token_files
from textmill.llm.word_cache import TOKEN_LISTS, WordTokenCache

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    " ",
    "　",
    "\x1f",
    "the",
    "'s",
    "é",
    "▁",
    "<|endoftext|>",
    "1",
]
TEXT_FRAGMENTS += [",", ". a"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def pieces():
    path = tokenizer_path(PIECE_MODEL)
    return PieceModel(Path(path).read_bytes()), SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return Encoder(Path(path).read_text()), Tokenizer.from_file(path)


@settings(deadline=None)
@given(TEXTS)
def test_piece_model_matches_sentencepiece(pieces, texts):
    model, reference = pieces
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@settings(deadline=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("ab", max_size=9)),
)
def test_unigram_lattice_finds_highest_scoring_segmentation(scores, words):
    scores |= {"a": -3, "b": -4}

    def best_score(word):
        return max(
            (
                s + best_score(word[len(p) :])
                for p, s in scores.items()
                if word.startswith(p)
            ),
            default=0,
        )

    for word, tokens in zip(
        sorted(words), Lattice(scores, by_merges=False).segment(sorted(words))
    ):
        assert "".join(tokens) == word and sum(map(scores.get, tokens)) == best_score(
            word
        )


def build_unigram_model(scores):
    """Return a serialised SentencePiece unigram model with synthetic pieces and scores."""

    def encode_field(field_number, content):
        return bytes([8 * field_number + 2, len(content)]) + content

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal, unknown = 1, 2
    vocab = [
        encode_piece("<unk>", 0, unknown),
        *(encode_piece(*entry, normal) for entry in scores.items()),
    ]
    return (
        b"".join(vocab)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.from_regex("▁?[ab]{1,3}", fullmatch=True), st.integers(-9, -1)),
    st.lists(st.text("aab  é", max_size=20), min_size=1),
)
def test_unigram_model_matches_sentencepiece(scores, texts):
    model_bytes = build_unigram_model({"▁": -2, "a": -3, "b": -4} | scores)
    model = PieceModel(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize(("max_bytes", "asked_for"), [(1 << 20, 3), (1, 6)])
def test_cached_words_are_encoded_once_until_evicted(max_bytes, asked_for):
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return pa.array(map(list, words.to_pylist()), TOKEN_LISTS)

    cache, (data, offsets) = WordTokenCache(encode, max_bytes), to_byte_buffer(
        pa.array(["a b b", "", "c b"])
    )
    for _ in range(2):
        token_lists = cache.encode_texts(data, offsets, data == 32).to_pylist()
        assert list(map(bytes, token_lists)) == [b"a b b", b"", b"c b"]
    assert len(cache_misses) == asked_for


def test_edge_case_rows_round_trip(pieces, rows, docs):
    encoded_df = encode_pieces(docs, tokenizer_path(PIECE_MODEL)).drop("text")
    decoded_df = decode_pieces(encoded_df, tokenizer_path(PIECE_MODEL))
    assert to_row_multiset(
        decoded_df, "doc_id", "text", "ids", "round_trip"
    ) == Counter(
        (doc_id, text or "", tuple(pieces[1].encode(text or "")), True)
        for doc_id, text in rows
    )


def test_decodes_null_special_and_invalid_ids(spark):
    rows = [(None,), ([1, 264, 2],), ([264, None, 10**12, -1],), ([264, 258],)]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "ids array<long>"), tokenizer_path(PIECE_MODEL)
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "a",
        "a" + " ⁇ " * 3,
        "a�",
    ]


def test_token_files_store_all_rows_in_doc_id_order(rows, docs, tmp_path):
    path = tokenizer_path(BYTE_TOKENIZER)
    files = write_token_files(docs, str(tmp_path), path, end_id=2)
    stored_rows = with_checksums(files.documents()).orderBy("start").collect()
    reference = Tokenizer.from_file(path)
    expected = [
        (n, [*reference.encode(text or "", add_special_tokens=False).ids, 2])
        for n, text in rows
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in stored_rows
    ) == Counter(
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))) for doc_id, ids in expected
    )
    ids = [-np.inf if row.doc_id is None else row.doc_id for row in stored_rows]
    assert ids == sorted(ids)
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_storage_layout_is_applied_and_supports_pushdown(
    spark, tmp_path, capsys, encoding, stored_as
):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 100)) for n in range(300)]
    )
    layout = StorageLayout(encoding, row_group_bytes=20_000, page_rows=8)
    files = write_token_files(
        docs_df, str(tmp_path), tokenizer_path(BYTE_TOKENIZER), 2, layout, shards=2
    )
    footer = pq.read_metadata(next((tmp_path / "tokens").glob("*.parquet")))
    column = footer.row_group(0).column(4)
    assert footer.num_row_groups > 1 and stored_as in column.encodings
    assert column.has_offset_index and footer.row_group(0).column(0).has_column_index

    all_tokens = [
        token
        for row in files.documents().orderBy("start").collect()
        for token in row.ids
    ]
    for start, end in (
        (5, 9),
        (100, len(all_tokens) - 100),
        (len(all_tokens), len(all_tokens) + 5),
    ):
        chunks = sorted(files.token_range(start, end).select("start", "ids").collect())
        assert [token for chunk in chunks for token in chunk.ids] == all_tokens[
            start:end
        ]
    files.documents().filter("doc_id = 7").select("start", "n_tokens").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan
