"""Test folder I/O, scratch storage and the export reader."""

import hashlib
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.support import (
    NOW,
    collect_by_key,
    create_df,
    list_file_names,
    collect_rows,
    write_files,
)
from textmill.session import using_settings
from textmill.sources import folder, scratch
from textmill.sources.export import CLOCK_SETTING, ExportReader

VISIBLE_FILES = {
    "a.mp3": b"1",
    "B.MP3": b"22",
    "c d#.mp3": b"333",
    "p%20q.mp3": b"4",
    "é.gz": b"5",
}
IGNORED_FILES = {"empty.mp3": b"", "_u.mp3": b"6", ".h.mp3": b"7"}


@pytest.fixture
def media(tmp_path):
    write_files(
        tmp_path,
        VISIBLE_FILES
        | IGNORED_FILES
        | {"sub.mp3/n.mp3": b"8", "year=2023/old.mp3": b"9"},
    )
    return str(tmp_path)


def test_listing_returns_all_top_level_files_with_exact_names(spark, media):
    os.utime(f"{media}/a.mp3", (NOW.timestamp(),) * 2)
    listing_df = folder.list_files(spark, media)
    assert collect_by_key(listing_df, "filename", "size_bytes", "location") == {
        name: (len(content), f"{media}/{name}")
        for name, content in (VISIBLE_FILES | IGNORED_FILES).items()
    }
    assert collect_by_key(listing_df, "filename", "modified_at")["a.mp3"] == NOW


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_listing_filters_by_extension(spark, media, scheme):
    sizes = collect_by_key(
        folder.list_files(spark, scheme + media, endings=[".mp3"]),
        "filename",
        "size_bytes",
    )
    assert sizes == {
        name: len(content)
        for name, content in (VISIBLE_FILES | IGNORED_FILES).items()
        if name != "é.gz"
    }
    assert folder.list_files(spark, scheme + media, endings=[]).count() == 0


def test_listing_returns_no_rows_for_empty_folder_and_raises_for_missing_folder(
    spark, tmp_path
):
    assert collect_rows(folder.list_files(spark, str(tmp_path))) == []
    with pytest.raises(PythonException, match="No such file"):
        folder.list_files(spark, str(tmp_path / "missing")).collect()


def test_scan_reads_all_top_level_files_matching_glob(spark, media):
    scanned = collect_by_key(
        folder.scan_files(spark, media, "*.[mM][pP]3"), "filename", "content"
    )
    assert (
        scanned | {"é.gz": b"5"} == VISIBLE_FILES | IGNORED_FILES
        and "é.gz" not in scanned
    )
    assert folder.scan_files(spark, media, "*.avi").count() == 0


def test_written_files_match_source_checksums(spark, tmp_path):
    contents = {
        f"{tmp_path}/new/{name}": content
        for name, content in (VISIBLE_FILES | IGNORED_FILES).items()
    }
    files_df = create_df(spark, "location string, content binary", contents.items())
    assert set(
        collect_rows(folder.write_files(files_df, str(tmp_path)), "store_error")
    ) == {(None,)}
    assert list_file_names(tmp_path / "new") == sorted(VISIBLE_FILES | IGNORED_FILES)
    assert collect_by_key(
        folder.add_file_checksums(files_df.drop("content")), "location", "stored_sha256"
    ) == {
        location: hashlib.sha256(content).hexdigest()
        for location, content in contents.items()
    }


@pytest.mark.parametrize(("overwrite", "expected"), [(True, b"new"), (False, b"1")])
def test_write_respects_overwrite_flag(spark, media, overwrite, expected):
    files_df = create_df(
        spark, "location string, content binary", [(f"{media}/a.mp3", b"new")]
    )
    folder.write_files(files_df, media, overwrite).collect()
    assert Path(media, "a.mp3").read_bytes() == expected


@pytest.fixture
def copy_in_task(spark, media, monkeypatch):
    """Return a wrapper around the per-file copy function that tasks run with overwrite disabled."""
    monkeypatch.setattr(
        folder,
        "for_each_file",
        lambda files, inputs, outputs, make_handler: make_handler(),
    )
    copy_file = folder.write_files(
        create_df(spark, "location string, source string", []), media, overwrite=False
    )
    return lambda source, target: copy_file(f"{media}/{target}", f"{media}/{source}")[0]


def test_repeated_copy_reads_at_most_one_source_and_preserves_targets(
    copy_in_task, media, monkeypatch
):
    sources_read = []
    monkeypatch.setattr(
        folder, "read_bytes", lambda source: sources_read.append(source) or b"other"
    )
    for name, content in VISIBLE_FILES.items():
        assert copy_in_task("_u.mp3", name) is None
        assert Path(media, name).read_bytes() == content
    assert len(sources_read) <= 1


def test_missing_source_fails_only_if_target_does_not_exist(copy_in_task):
    assert copy_in_task("gone.mp3", "a.mp3") is None
    assert "No such file" in copy_in_task("gone.mp3", "new.mp3")


def test_failed_write_is_reported_and_leaves_no_partial_file(spark, media):
    files_before = list_file_names(media)
    files_df = create_df(
        spark, "location string, content binary", [(f"{media}/sub.mp3", b"x")]
    )
    [(error,)] = collect_rows(folder.write_files(files_df, media), "store_error")
    assert "directory" in error
    assert list_file_names(media) == files_before


@pytest.mark.parametrize("operation", [folder.write_files, folder.probe_files])
def test_job_fails_when_executors_cannot_access_folder(spark, tmp_path, operation):
    unmounted_dir = str(tmp_path / "unmounted")
    files_df = create_df(
        spark, "location string, content binary", [(f"{unmounted_dir}/a.mp3", b"x")]
    )
    with pytest.raises(PythonException, match="cannot see the folder"):
        operation(files_df, unmounted_dir).collect()


def test_remote_folder_listing_is_paginated(spark, media, monkeypatch):
    monkeypatch.setattr(folder, "_ENTRIES_PER_PAGE", 3)
    sizes = collect_by_key(
        folder.list_files(spark, f"file://{media}"), "filename", "size_bytes"
    )
    assert sizes == {
        name: len(content) for name, content in (VISIBLE_FILES | IGNORED_FILES).items()
    }


def test_workspace_stages_rows_in_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch.temporary_workspace(spark) as workspace_dir:
        assert workspace_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert scratch.stage(spark.range(5), workspace_dir).count() == 5
        assert os.path.isdir(workspace_dir)
    assert not os.path.exists(workspace_dir)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_saved_step_is_not_recomputed(spark, tmp_path):
    location = str(tmp_path / "steps" / "one")
    assert scratch.load_or_compute(spark, location, lambda: spark.range(3)).count() == 3
    assert (
        scratch.load_or_compute(
            spark, location, lambda: pytest.fail("ran twice")
        ).count()
        == 3
    )


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ExportReader(spark, str(tmp_path)).stream("uploads")


def test_export_clock_is_configurable(spark):
    assert ExportReader(spark, "").clock == NOW
    with using_settings(spark, {CLOCK_SETTING: "2024-02-03T01:00:00+01:00"}):
        assert ExportReader(spark, "").clock == NOW.replace(day=3)
