"""Tests for table storage: partition-level writes, crash recovery and the SQL view."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    collect_multiset,
    collect_by_key,
    make_document_row,
    populate_store,
    create_df,
    list_file_names,
    list_partition_dirs,
    get_executed_plan,
    collect_rows,
    unreadable,
    write_files,
)
from textmill import open_store, schemas
from textmill.schemas import LONG, STRING, build_schema
from textmill.session import using_settings
from textmill.sources import hadoop
from textmill.sources import table as table_module
from textmill.sources.table import OVERWRITE_SETTING, Table, labelled_rows

KEY_VALUE_SCHEMA = build_schema(name=STRING, value=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "pairs[1]"),
        KEY_VALUE_SCHEMA,
        F.zeroifnull(F.length("name")).cast("long"),
    )


def upsert_values(table, **values):
    return table.upsert(
        create_df(table.spark, KEY_VALUE_SCHEMA, values.items()), "name"
    )


def read_values(table):
    return collect_by_key(table.read(), "name", "value")


def increment(name):
    updates = {"value": F.col("value") + 1, "action": F.lit("updated")}
    return lambda df: df.filter(F.col("name") == name).withColumns(updates)


def delete(*names):
    return lambda df: df.filter(F.col("name").isin(*names)).withColumn(
        "action", F.lit("deleted")
    )


def read_names_from_disk(table):
    files = Path(table.location).rglob("*.parquet")
    return sorted(
        name
        for path in files
        for name in pq.ParquetFile(path).read()["name"].to_pylist()
    )


def simulate_new_run(monkeypatch):
    monkeypatch.setattr(table_module, "_made_in_this_run", {})


def test_new_table_is_empty_with_expected_schema(store):
    df = store.documents.read()
    assert df.schema == schemas.DOCUMENTS
    assert df.count() == 0


def test_duplicate_rows_are_updated_independently(spark, table):
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 1), (None, None)]))
    table.apply(lambda df: increment("a")(df).limit(1))
    assert collect_multiset(table.read()) == {("a", 1): 1, ("a", 2): 1, (None, None): 1}


def test_read_scans_parquet_without_join_or_shuffle(table):
    upsert_values(table, a=1, bb=1)
    upsert_values(table, a=2)
    plan = get_executed_plan(table.read())
    assert "Scan parquet" in plan and "Join" not in plan and "Exchange" not in plan


def test_write_reports_action_for_each_row(table):
    upsert_values(table, updated=1, deleted=1, skipped=1, untouched=1)
    updates = {"action": F.col("name"), "value": F.lit(2)}
    result = table.apply(
        lambda df: df.filter("name <> 'untouched'").withColumns(updates),
        report=labelled_rows,
    )
    assert read_values(table) == {"updated": 2, "skipped": 1, "untouched": 1}
    assert result.counts == {"updated": 1, "deleted": 1, "skipped": 1}
    assert collect_by_key(result.rows, "action", "value") == read_values(table)


def test_upsert_touches_only_affected_partitions_and_rerun_is_noop(table):
    upsert_values(table, a=1, bb=1, ccc=1)
    with unreadable(*list_partition_dirs(table, but=[1])):
        upsert_values(table, a=2, d=3)
    files = table.files()
    upsert_values(table, a=2, bb=1)
    assert table.files() == files
    assert read_values(table) == {"a": 2, "bb": 1, "ccc": 1, "d": 3}


def test_deleted_and_moved_rows_leave_no_stale_copies_on_disk(table):
    upsert_values(table, a=1, b=1, cc=1, ddd=1)
    table.apply(delete("a", "cc"))
    updates = {"name": F.lit("dddd"), "action": F.lit("updated")}
    table.apply(lambda df: df.filter("name = 'ddd'").withColumns(updates))
    assert read_names_from_disk(table) == sorted(read_values(table)) == ["b", "dddd"]


def test_bulk_update_rewrites_only_changed_partitions(spark, table, monkeypatch):
    name_expr = "element_at(array('a', 'bb', 'ccc'), int(id % 3) + 1) AS name"
    table.append(spark.range(0, 12_000, 1, 1).selectExpr(name_expr, "id AS value"))
    unchanged_files = {path for path in table.files() if "/part=3/" in path}
    original_differing_parts = Table._differing_parts
    known_partitions_per_call = []

    def spy_differing_parts(self, stored, changes, moves, known):
        known_partitions_per_call.append(set(known))
        return original_differing_parts(self, stored, changes, moves, known)

    monkeypatch.setattr(Table, "_differing_parts", spy_differing_parts)
    updates = {
        "name": F.expr("if(value = 3, 'dddd', name)"),
        "value": F.expr("if(name = 'a' OR value = 4, -1 - value, value)"),
    }
    expected = collect_multiset(table.read().withColumns(updates))
    table.apply(lambda df: df.withColumns(updates | {"action": F.lit("updated")}))
    assert collect_multiset(table.read()) == expected
    assert unchanged_files and unchanged_files <= table.files()
    assert known_partitions_per_call == [set(), {1}]


def test_excluding_rows_by_location_avoids_shuffle(spark, tmp_path):
    location_expr = "named_struct('part', id % 2, 'file_name', string(id % 3), 'row_index', id div 6) AS place"
    df = spark.range(60_000).selectExpr("id", location_expr)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        remaining_df = table_module._exclude_rows_by_location(
            df, df.filter("id % 7 > 0").select("place"), str(tmp_path)
        )
        assert "Exchange hashpartitioning" not in get_executed_plan(remaining_df)
        assert collect_multiset(remaining_df, "id") == collect_multiset(
            df.filter("id % 7 = 0"), "id"
        )


def test_failed_write_raises_and_leaves_table_unchanged(spark, table):
    upsert_values(table, a=1)
    value = F.when(F.col("id") == 99, F.raise_error("power cut")).otherwise(F.col("id"))
    failing_df = spark.range(0, 100, 1, 4).select(
        F.lit("a").alias("name"), value.alias("value")
    )
    with pytest.raises(SparkRuntimeException, match="power cut"):
        table.upsert(failing_df, "name")
    assert read_values(table) == {"a": 1}


@pytest.mark.parametrize("in_a_new_run", [False, True])
def test_interrupted_overwrite_loses_no_rows(spark, table, monkeypatch, in_a_new_run):
    def clear_partition_and_fail(self, staged, overwrite):
        overwrite(
            create_df(spark, KEY_VALUE_SCHEMA, []).write, f"{table.location}/part=1"
        )
        raise InterruptedError

    upsert_values(table, a=1, b=1, cc=1, ddd=1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_install", clear_partition_and_fail)
        table.apply(delete("a", "cc"))
    assert read_values(table) == {"b": 1, "ddd": 1}
    if in_a_new_run:
        simulate_new_run(monkeypatch)
    with using_settings(
        spark, {OVERWRITE_SETTING: "tests.support:overwrite"} if in_a_new_run else {}
    ):
        upsert_values(table, b=2)
    assert read_values(table) == {"b": 2, "ddd": 1}
    assert read_names_from_disk(table) == ["b", "ddd"]


def test_replacing_files_from_previous_run_requires_overwrite_setting(
    spark, table, monkeypatch
):
    upsert_values(table, a=1)
    simulate_new_run(monkeypatch)
    upsert_values(table, b=1)
    with pytest.raises(PermissionError, match=OVERWRITE_SETTING):
        upsert_values(table, a=2)
    assert read_values(table) == {"a": 1, "b": 1}
    with using_settings(spark, {OVERWRITE_SETTING: "tests.support:overwrite"}):
        upsert_values(table, a=2)
    assert read_values(table) == {"a": 2, "b": 1}


def test_concurrent_increments_lose_no_updates(table):
    upsert_values(table, a=0)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(table.apply, [increment("a")] * 4))
    assert read_values(table) == {"a": 4}


@pytest.mark.parametrize("at_the_last_moment", [False, True])
def test_publish_conflict_leaves_both_directories_intact(
    spark, tmp_path, monkeypatch, at_the_last_moment
):
    def create_conflicting_dir(*_):
        write_files(tmp_path, {"taken/first": b"1"})

    if at_the_last_moment:
        monkeypatch.setattr(hadoop, "make_folder", create_conflicting_dir)
    else:
        create_conflicting_dir()
    with hadoop.own_folder(spark, str(tmp_path)) as staging_dir:
        write_files(staging_dir, {"second": b"2"})
        assert not hadoop.publish(spark, staging_dir, str(tmp_path / "taken"))
        assert list_file_names(staging_dir) == ["second"]
    assert (list_file_names(tmp_path), list_file_names(tmp_path / "taken")) == (
        ["taken"],
        ["first"],
    )


def test_view_reflects_subsequent_writes(spark, table):
    table.create_view("pairs_view")
    assert spark.table("pairs_view").count() == 0
    upsert_values(table, a=1, b=1)
    upsert_values(table, a=2)
    assert collect_by_key(spark.table("pairs_view"), "name", "value") == {
        "a": 2,
        "b": 1,
    }
    upsert_values(table, cc=3)
    assert collect_by_key(spark.table("pairs_view"), "name", "value") == {
        "a": 2,
        "b": 1,
        "cc": 3,
    }


def test_corrupt_table_raises_instead_of_reading_as_empty(spark, table):
    upsert_values(table, a=1)
    for part_file in Path(table.location).rglob("*.parquet"):
        # Simulate corruption by overwriting the file with non-Parquet bytes.
        part_file.write_bytes(b"not a table")
    with using_settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            table.read().collect()


def test_reopening_store_preserves_rows_and_files(spark, tmp_path):
    root = str(tmp_path / "it's a store")
    store = open_store(spark, root, namespace="started_twice")
    populate_store(store, [make_document_row("a", "/vol/a.pdf")], {"a.pdf": b"bytes"})
    reopened = open_store(spark, root, namespace="started_twice")
    assert spark.table("started_twice.documents").schema == schemas.DOCUMENTS
    assert collect_rows(spark.table("started_twice.documents"), "document_id") == [
        ("a",)
    ]
    assert list_file_names(reopened.folder) == ["a.pdf"]


def test_store_persists_folder_and_mount_path(spark, tmp_path):
    root, original_dir, new_dir = (
        str(tmp_path / name) for name in ("store", "first", "moved")
    )
    assert open_store(spark, root, original_dir) == open_store(spark, root)
    reopened = open_store(spark, root, new_dir)
    assert (reopened.folder, reopened.mount) == (new_dir, original_dir)
    with pytest.raises(ValueError, match="call their folder"):
        open_store(spark, root, mount="/other")
