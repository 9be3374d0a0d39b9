"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are read once. The search then runs on distinct fingerprints, so exact duplicates do not
increase its cost.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from textmill.llm.batches import map_texts
from textmill.llm.hamming_groups import hamming_groups
from textmill.llm.rows import ROW_KEY, row_key, temp_column_name, text_or_empty
from textmill.sources.scratch import checkpoint_rows, stage, temporary_workspace

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SHINGLES_PER_BATCH = (1 << 16) - 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return map_texts(text.cast("binary"), fingerprint_batch, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Find connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns only ``row_key``, ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in the
    component) and ``is_first`` (whether the row has that id, with ties broken by text hash). Rows
    with null or empty text or a null id are grouped like any other. ``component_id`` is null only
    if every id in the component is null.
    """
    fingerprints = docs.select(row_key().alias(ROW_KEY), "text")
    fingerprints = fingerprints.select(
        ROW_KEY, simhash(text_or_empty(), shingle_words).alias("fingerprint")
    )
    with temporary_workspace(docs.sparkSession) as temp_dir:
        fingerprints = stage(fingerprints, temp_dir)
        groups = hamming_groups(fingerprints, max_distance, temp_dir)
        members = fingerprints.join(groups, "fingerprint", "left")
        members = stage(
            members.withColumn("group", F.coalesce("group", "fingerprint")), temp_dir
        )
        nulls_last_key = F.struct(F.isnull(f"{ROW_KEY}.doc_id"), ROW_KEY)
        first_keys = members.groupBy("group").agg(
            F.min(nulls_last_key)[ROW_KEY].alias("first")
        )
        return checkpoint_rows(
            members.join(stage(first_keys, temp_dir), "group").select(
                ROW_KEY,
                f"{ROW_KEY}.doc_id",
                "fingerprint",
                F.col("first.doc_id").alias("component_id"),
                (F.col(ROW_KEY) == F.col("first")).alias("is_first"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the first row of each near-duplicate group unchanged, deduplicated by id and text."""
    key_col = temp_column_name()
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    first_keys = (
        groups.filter("is_first").select(F.col(ROW_KEY).alias(key_col)).distinct()
    )
    # Matching key types let the join reuse the deduplication shuffle, so texts are shuffled only once.
    deduped = docs.withColumn(
        key_col, row_key().cast(first_keys.schema[key_col].dataType)
    ).dropDuplicates([key_col])
    return deduped.join(first_keys, key_col, "left_semi").drop(key_col)


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
