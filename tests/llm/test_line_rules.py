"""Tests for text statistics (against a Python reference) and per-host boilerplate removal."""

import re
from collections import Counter

from tests.llm.corpus import to_row_multiset, generate_text
from textmill.llm.line_rules import WORD_PATTERN, apply_quality_rules

COLUMNS = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()


def expected(doc_id, text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    counts = len(words), len("".join(words)), sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        *counts,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_statistics_match_reference_implementation(rows, docs):
    actual = apply_quality_rules(docs)
    expected_rows = [expected(doc_id, text or "") for doc_id, text in rows]
    assert to_row_multiset(actual, *COLUMNS) == Counter(expected_rows)
    assert actual.filter("kept AND words = 'extra'").count() == sum(
        row[-1] for row in expected_rows
    )


def test_removes_host_boilerplate_and_rejects_mostly_boilerplate_texts(spark):
    def make_line(seed, n_words=60):
        return generate_text(seed, n_words).replace("\n", " ")

    boilerplate = make_line(-1)
    rows = [
        (n, "shop", f"Page {n}, ALL rights kept!\n{make_line(n + 10)}\n\n{boilerplate}")
        for n in range(6)
    ]
    rows += [(6, "shop", f"page 77 all rights kept\n{boilerplate}\nhello")] * 2
    rows += [(7, "blog", rows[0][2]), (8, None, rows[0][2])]
    rows += [(100 + n, "shop", make_line(99)) for n in range(20)]
    actual = apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, source string, text string")
    )
    assert to_row_multiset(
        actual, "doc_id", "clean_text", "n_removed_lines", "kept"
    ) == Counter(
        [(n, f"{make_line(n + 10)}\n", 2, True) for n in range(6)]
        + [(6, "hello", 2, False)] * 2
        + [(doc_id, text, 0, True) for doc_id, _, text in rows[8:]]
    )
