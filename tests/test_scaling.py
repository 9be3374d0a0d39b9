"""Test query plans for skew handling, column pruning and predicate pushdown."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.awkward_export import write_export
from tests.support import (
    NOW,
    simulate_cluster,
    collect_multiset,
    make_document_row,
    get_explain_output,
    populate_store,
    create_df,
    get_executed_plan,
    collect_rows,
    make_uuid,
)
from textmill import schemas
from textmill.functions.status import FINISHED_FLAG
from textmill.models.stand_ins import STUB_MODELS
from textmill.operators.backlog import filter_candidate_files, find_pending
from textmill.operators.extraction import extract_text
from textmill.operators.keyed import join_skewed_lookup
from textmill.operators.ordered import order_rows, add_row_numbers
from textmill.operators.updates import apply_results
from textmill.queries import backfill, browsing, intake, replies, runs, upkeep
from textmill.session import using_settings
from textmill.sources.export import ExportReader

NUM_ROWS = 600_000
NUM_TASKS = 32
# AQE skewed partition thresholds, scaled down for the test inputs.
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def cluster(spark):
    with simulate_cluster(spark, NUM_TASKS), using_settings(
        spark, SMALL_PARTITION_CONF
    ):
        yield spark


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.001")


def create_skewed_df(spark, num_rows, hot_key=0):
    """Create a DataFrame in which a third of the rows share the hot key."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 5000 + 1)
    return spark.range(0, num_rows, 1, NUM_TASKS).withColumn("key", key)


def get_max_partition_fraction(df):
    sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def fingerprint(df):
    return df.agg(F.count("*"), F.sum(F.hash(*df.columns))).first()


def columns_read(result):
    read_schemas = re.findall(r"ReadSchema: (.*)", get_explain_output(result))
    return set(re.findall(r"(\w+):", " ".join(read_schemas)))


@pytest.mark.parametrize("hot_key", [0, None])
def test_skew_join_spreads_hot_key_across_partitions(cluster, hot_key):
    df = create_skewed_df(cluster, NUM_ROWS, hot_key)
    lookup_df = df.groupBy("key").count()
    plain_join_df = df.join(lookup_df, "key", "left")
    skew_join_df = join_skewed_lookup(df, lookup_df, "key")
    force_join_filter = F.hash("count", "id") != 1
    assert get_max_partition_fraction(plain_join_df.filter(force_join_filter)) > 0.33
    assert get_max_partition_fraction(skew_join_df.filter(force_join_filter)) < 0.12


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    with simulate_cluster(spark), using_settings(spark, SMALL_PARTITION_CONF):
        df = create_skewed_df(spark, NUM_ROWS)
        lookup_df = spark.range(0, 5000, 2).selectExpr("id AS key", "id * 7 AS value")
        plain_join_df = df.join(lookup_df, "key", how)
        assert fingerprint(
            join_skewed_lookup(df, lookup_df, "key", how)
        ) == fingerprint(plain_join_df)


def test_small_lookup_is_broadcast(spark):
    plan = get_executed_plan(
        join_skewed_lookup(
            create_skewed_df(spark, NUM_ROWS),
            spark.range(10).toDF("key"),
            "key",
            "inner",
        )
    )
    assert "BroadcastHashJoin" in plan


def test_large_file_listing_is_not_broadcast(spark, store):
    populate_store(store, files={f"{make_uuid(i)}.pdf": b"" for i in range(3000)})
    paths_df = spark.range(NUM_ROWS).selectExpr("string(id) AS volume_path")
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5000"}):
        assert "Broadcast" not in get_executed_plan(
            paths_df.join(store.files(), "volume_path", "left")
        )


def test_extraction_balances_partitions_without_shuffling_media_bytes(
    spark, store, sample_dir
):
    with simulate_cluster(spark):
        files_df = ExportReader(spark, sample_dir).files()
        pending_df = files_df.selectExpr("volume_path", "'.mp3' AS file_type")
        texts_df = extract_text(store.attach_content(pending_df, files_df), STUB_MODELS)
        assert "SortMergeJoin" in get_executed_plan(
            texts_df
        ) and "content" not in columns_read(texts_df)
        assert get_max_partition_fraction(texts_df) < 0.2


def test_skew_join_splits_all_300_hot_keys(cluster):
    df = cluster.range(0, NUM_ROWS, 1, 3).selectExpr("id", "id % 300 AS key")
    lookup_df = cluster.range(0, 300, 1, 1).selectExpr("id AS key", "id AS value")
    with using_settings(cluster, {"spark.sql.shuffle.partitions": "600"}):
        joined_df = join_skewed_lookup(df, lookup_df, "key").filter(
            F.hash("id", "value") != 1
        )
        key_partitions = joined_df.select(
            "key", F.spark_partition_id().alias("task")
        ).toArrow()
    partition_counts = key_partitions.group_by("key").aggregate(
        [("task", "count_distinct")]
    )
    assert partition_counts["task_count_distinct"].to_pylist() == [3] * 300


def test_get_documents_uses_skew_join_for_hot_document(cluster, tmp_path):
    write_export(
        tmp_path, {"parsed_docs": [make_document_row(make_uuid(1), "/vol/a.pdf")]}
    )
    requested_id = F.when(F.col("key") == 0, make_uuid(1)).otherwise(
        F.col("key").cast("string")
    )
    requests_df = create_skewed_df(cluster, 30_000).select(
        "id", F.lit(NOW), F.lit("get"), requested_id
    )
    requests_df = requests_df.toDF(*schemas.DOC_REQUESTS.names)
    requests_df.write.mode("overwrite").parquet(f"{tmp_path}/doc_requests.parquet")
    results_df = browsing.get_documents(cluster, str(tmp_path))
    assert sum(row.lookup_status == "found" for row in results_df.collect()) == 10_000
    assert "skew=true" in get_executed_plan(results_df)


def test_running_aggregates_match_window_without_partition_skew(cluster):
    df = create_skewed_df(cluster, 30_000).withColumn(
        "rare", F.when(F.col("id") % 4001 == 0, F.col("id"))
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "id",
        F.zeroifnull(F.sum("id").over(preceding_window)),
        F.last("rare", True).over(preceding_window),
    )
    ordered = order_rows(df, ["id"], "key")
    actual_df = (
        ordered.with_sum_before("total", "id").with_last_before("seen", "rare").rows()
    )
    assert collect_multiset(actual_df, "id", "total", "seen") == collect_multiset(
        expected_df
    )
    assert get_max_partition_fraction(actual_df.filter("total >= 0")) < 0.08


def test_global_running_sum(cluster):
    df = (
        order_rows(cluster.range(1000), [F.desc("id")])
        .with_sum_before("total", "id")
        .rows()
    )
    descending_ids = range(999, -1, -1)
    expected = dict(zip(descending_ids, accumulate(descending_ids, initial=0)))
    assert dict(collect_rows(df, "id", "total")) == expected


def test_row_numbering_splits_ties_across_partitions(cluster):
    numbered_df = add_row_numbers(
        create_skewed_df(cluster, 30_000).drop("id"), ["key"], "position"
    )
    positions, keys = zip(*sorted(collect_rows(numbered_df)))
    assert list(positions) == list(range(1, 30_001))
    assert list(keys) == sorted(keys)
    assert get_max_partition_fraction(numbered_df) < 0.08


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (intake.validate_uploads, {"content"}),
        (backfill.find_pending_recordings, {"content"}),
        (upkeep.reconcile_store, {"content", "parsed_content"}),
        (upkeep.preview_purge, {"content", "parsed_content"}),
        (upkeep.returning_recordings, {"content", "parsed_content"}),
        (runs.stuck_documents, {"content", "parsed_content"}),
        (browsing.dashboard_counts, {"parsed_content"}),
    ],
)
def test_wide_columns_are_pruned(spark, sample_dir, query, unread):
    scanned_columns = columns_read(query(spark, sample_dir))
    assert scanned_columns and not scanned_columns & unread


def test_backlog_and_update_prune_parsed_content(spark, store):
    rows = [make_document_row("a", "/vol/a.mp3")]
    populate_store(store, rows)
    documents_df = store.documents.read(FINISHED_FLAG)
    pending_df = find_pending(
        filter_candidate_files(store.files(), store.mount), documents_df
    )
    updated_df = apply_results(documents_df, create_df(spark, schemas.DOCUMENTS, rows))
    for scanned_columns in map(columns_read, (pending_df, updated_df)):
        assert (
            "volume_path" in scanned_columns and "parsed_content" not in scanned_columns
        )


def test_model_reply_is_parsed_once(spark):
    files_df = create_df(spark, "file_type string, content binary", [(".pdf", b"x")])
    assert (
        get_executed_plan(extract_text(files_df, STUB_MODELS)).count("parseJson") == 1
    )


def test_list_documents_uses_top_k_with_timestamp_pushdown(spark, sample_dir):
    page_df = browsing.list_documents(spark, sample_dir, limit=5)
    assert "TakeOrderedAndProject(limit=5" in get_executed_plan(page_df)
    assert "GreaterThanOrEqual(upload_timestamp" in get_executed_plan(page_df)
    assert sorted(collect_rows(page_df, "list_position", "total")) == [
        (n, 5) for n in range(1, 6)
    ]


@pytest.mark.parametrize(
    "query",
    [replies.parse_tree_text, replies.parse_tree_elements, replies.speech_reply_text],
)
def test_replies_are_parsed_once_and_not_shuffled(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan


def test_open_document_pushes_down_id_and_skips_scan_for_invalid_id(spark, sample_dir):
    latest_df = browsing.first_row_per_document(spark, sample_dir).drop("rows_with_id")
    [record] = collect_rows(
        latest_df.filter("length(document_id) = 36").orderBy("document_id").limit(1)
    )
    found_df = browsing.open_document(spark, sample_dir, record[0])
    assert f"EqualTo(document_id,{record[0]})" in get_explain_output(found_df)
    assert collect_rows(found_df) == [("found", *record)]
    invalid_df = browsing.open_document(spark, sample_dir, "junk")
    assert not columns_read(invalid_df)
    assert collect_rows(invalid_df) == [("invalid", "junk", *[None] * 7)]
