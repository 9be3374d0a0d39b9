"""Helpers for building small test corpora of ``(doc_id, text)`` rows. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = "ka to ri mu sen lo é ß ção ni va Qu ZE 7 ph".split()
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "row_key score fingerprint words n_words kept ids position term group secrets".split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice("         \n") for word in words).strip()


def make_edge_case_rows():
    duplicate_text = generate_text(1, 900)
    passage = generate_text(2, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "one"),
        (5, "Two  Words"),
        (40, duplicate_text),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, duplicate_text + " more"),
        (9, generate_text(3, 200) + " " + passage),
        (9, passage + "\r\n" + generate_text(4, 200)),
        (-(2**62), generate_text(5, 30) + " " + passage[:200]),
        (
            2**62,
            generate_text(6, 70)
            + " "
            + passage
            + " #1 <b> 😀 \x00 İÉ it's  <|endoftext|> x  y",
        ),
        (None, duplicate_text),
        (None, generate_text(7, 80)),
        (None, None),
        (10, "z" * 300),
        (11, "ab " * 150 + "z" * 60),
        (12, "same line\nsame line\n\n\nother\nsame line"),
        (13, generate_text(8, 40_000) + " " + passage),
    ]


def create_documents_df(spark, rows, partitions=3):
    """Build a documents DataFrame with extra columns that expose name collisions and quoting bugs."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = [row[1] for row in rows]
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], F.lit("extra"))
    docs = spark.createDataFrame(table).repartition(partitions)
    return docs.withColumns({"source": F.lit(None).cast("string"), **extra_columns})


def to_row_multiset(df, *columns):
    """Collect the given columns into a multiset of row tuples, converting lists to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )
