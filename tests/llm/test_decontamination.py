"""Test the positional index and contamination detection against brute-force scans."""

import re
from collections import Counter

from tests.llm.corpus import (
    to_row_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from textmill.llm.decontamination import compute_contamination
from textmill.llm.positional_index import read_index, write_index

BENCHMARK_ITEMS = [
    (10, generate_text(2, 60).replace("ka", "KA").replace(" ", ", ")),
    (9, generate_text(2, 20)),
    (9, generate_text(2, 20)),
    (3, "two words"),
    (4, "ONE"),
    (5, "ab " * 20),
    (6, "İé it s"),
    (7, "?!"),
    (8, None),
    (None, "other same"),
    (11, generate_text(1, 12) + " unheard"),
]


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected(doc_id, text):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(text))
        for item_id, text in BENCHMARK_ITEMS
        if split_words(text)
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        doc_id,
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_contamination_matches_brute_force(spark, rows, docs):
    benchmark = spark.createDataFrame(
        BENCHMARK_ITEMS if rows else [], "item_id long, text string"
    )
    actual = compute_contamination(docs, benchmark)
    columns = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]
    assert to_row_multiset(actual, *columns) == Counter(expected(*row) for row in rows)


def test_proximity_search_on_stored_index_matches_brute_force(spark, tmp_path):
    rows, window_size = make_edge_case_rows(), 6
    query_rows = [
        (1, ["ka", "to"]),
        (2, ["line", "other", "same", "line"]),
        (3, ["one", "?"]),
        (4, []),
    ]
    write_index(create_documents_df(spark, rows), f"{tmp_path}/index")
    queries = spark.createDataFrame(query_rows, "query_id long, terms array<string>")
    actual = read_index(spark, f"{tmp_path}/index").proximity_matches(
        queries, window_size
    )
    expected_matches = Counter(
        (query_id, doc_id, start)
        for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in set(rows))
        for query_id, terms in query_rows
        for start, word in enumerate(words)
        if word in terms and set(terms) <= set(words[start : start + window_size])
    )
    assert len(expected_matches) > 20
    assert (
        to_row_multiset(actual, "query_id", "row_key.doc_id", "start")
        == expected_matches
    )
