"""Test the queries against their reference SQL and a worked example."""

from hashlib import sha256
from zlib import crc32

import duckdb
import pytest
from xxhash import xxh64_hexdigest

from textmill.llm import queries

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries.CONTAMINATION_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = (
            connection.sql(SQL_BY_QUERY[query]).to_arrow_table().sort_by("doc_id")
        )
    actual = query(spark, sample_dir).toArrow().sort_by("doc_id")
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()


def test_digest_columns_match_worked_example(spark, tmp_path):
    # Fake API key for testing only.
    rows = [(2, f"é api_key: {'0f' * 12}", "a"), (1, None, "a"), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def run_query(query):
        return sorted(map(tuple, query(spark, str(tmp_path)).collect()))

    spans = "assign:2:35,hex:11:35"
    assert run_query(queries.secret_spans)[1] == (
        2,
        1,
        0,
        1,
        sha256(spans.encode()).hexdigest(),
        spans,
    )
    assert run_query(queries.quality_verdicts)[1] == (
        2,
        3,
        33,
        0,
        0,
        0,
        True,
        False,
        0,
        False,
    )
    assert run_query(queries.piece_ids)[0] == (1, [], 0, True)
    assert run_query(queries.stored_token_digests)[0] == (1, 0, 1, crc32(b"\2\0\0\0"))
    singleton_row = (2, xxh64_hexdigest(rows[0][1].encode(), seed=42), 2)
    assert run_query(queries.simhash_components) == [
        (1, "0" * 16, 1),
        singleton_row,
        (3, "0" * 16, 1),
    ]
