"""Test document purges and orphan file cleanup against a real directory."""

import os
from pathlib import Path

import pytest

from tests.support import (
    NOW,
    at,
    collect_multiset,
    collect_by_key,
    make_document_row,
    populate_store,
    ids,
    list_file_names,
    remove_files,
    collect_rows,
    make_uuid,
    write_files,
)
from textmill.operators.lookups import resolve_lookups
from textmill.plans.removal import purge, sweep_orphans


def get_remaining_ids(store):
    return sorted(
        document_id
        for (document_id,) in collect_rows(store.documents.read(), "document_id")
    )


def test_purge_removes_all_rows_and_files_for_id(spark, store):
    paths = [
        "/vol/a.pdf",
        "/vol/a.pdf",
        "file:/vol/sub/b%20c.mp3",
        "/vol/gone.pdf",
        None,
    ]
    rows = [
        *(make_document_row(make_uuid(1), path) for path in paths),
        make_document_row(make_uuid(2), "/vol/kept.pdf"),
    ]
    populate_store(
        store, rows, {"a.pdf": b"1", "sub/b%20c.mp3": b"2", "kept.pdf": b"3"}
    )
    requests_df = ids(
        spark,
        make_uuid(1),
        make_uuid(1),
        f"{{{make_uuid(2)}}}",
        make_uuid(3),
        "junk",
        None,
    )

    report = purge(store, requests_df, remove_files)
    assert collect_multiset(report.invalid_ids) == {("junk", 1): 1, (None, 1): 1}
    assert collect_multiset(report.paths, "outcome") == {("deleted",): 3}
    assert report.rows_removed == 5
    assert get_remaining_ids(store) == [make_uuid(2)]
    assert (list_file_names(store.folder), list_file_names(f"{store.folder}/sub")) == (
        ["kept.pdf", "sub"],
        [],
    )
    assert purge(store, requests_df, remove_files).rows_removed == 0


def test_purge_rejects_paths_outside_store_folder(spark, store, tmp_path):
    write_files(tmp_path, {"elsewhere/a.pdf": b"1"})
    os.symlink(tmp_path / "elsewhere", f"{store.folder}/link")
    outside_paths = [
        "/vol/../a.pdf",
        "/vol_old/a.pdf",
        "/vol/link/a.pdf",
        f"{tmp_path}/elsewhere/a.pdf",
    ]
    rows = [
        make_document_row(make_uuid(1), path) for path in [*outside_paths, "/vol/sub"]
    ]
    populate_store(store, rows, {"../a.pdf": b"1", "sub/b.pdf": b"2"})

    files_to_delete = []
    report = purge(
        store,
        ids(spark, make_uuid(1)),
        lambda files_df: files_to_delete.extend(files_df.collect()),
    )
    assert files_to_delete == []
    expected = dict.fromkeys(outside_paths, "refused") | {"/vol/sub": "deleted"}
    assert collect_by_key(report.paths, "volume_path", "outcome") == expected
    assert sorted(
        collect_by_key(store.documents.read(), "volume_path", "filename")
    ) == sorted(outside_paths)


def test_purge_retains_row_when_file_is_not_deleted(spark, store):
    rows = [
        make_document_row(make_uuid(1), "/vol/locked.mp3"),
        make_document_row(make_uuid(2), "/vol/free.mp3"),
    ]
    populate_store(store, rows, {"locked.mp3": b"1", "free.mp3": b"2"})

    def remove_unlocked(files_df):
        remove_files(files_df.filter("location LIKE '%/free.mp3'"))

    report = purge(store, ids(spark, make_uuid(1), make_uuid(2)), remove_unlocked)
    expected = {"/vol/locked.mp3": "not_deleted", "/vol/free.mp3": "deleted"}
    assert collect_by_key(report.paths, "volume_path", "outcome") == expected
    assert get_remaining_ids(store) == [make_uuid(1)]


def test_restart_completes_purge_interrupted_after_file_deletion(spark, store):
    populate_store(
        store, [make_document_row(make_uuid(1), "/vol/a.mp3")], {"a.mp3": b"1"}
    )

    def remove_then_interrupt(files_df):
        remove_files(files_df)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        purge(store, ids(spark, make_uuid(1)), remove_then_interrupt)
    assert (get_remaining_ids(store), list_file_names(store.folder)) == (
        [make_uuid(1)],
        [],
    )
    purge(store, ids(spark, make_uuid(1)), remove_files)
    assert get_remaining_ids(store) == []


def test_lookup_and_purge_match_backfilled_rows_only_without_uuid_validation(
    spark, store
):
    populate_store(
        store, [make_document_row("meeting", "/vol/meeting.mp3")], {"meeting.mp3": b"1"}
    )
    documents_df = store.documents.read()
    requests_df = ids(spark, "meeting")
    assert collect_rows(
        resolve_lookups(documents_df, requests_df), "lookup_status"
    ) == [("invalid",)]
    assert collect_rows(
        resolve_lookups(documents_df, requests_df, False), "lookup_status"
    ) == [("found",)]
    purge(store, requests_df, remove_files)
    assert get_remaining_ids(store) == ["meeting"]
    purge(store, requests_df, remove_files, require_uuid=False)
    assert (get_remaining_ids(store), list_file_names(store.folder)) == ([], [])


def test_sweep_removes_only_old_orphans_ineligible_for_backfill(store):
    names = [
        "owned.pdf",
        "_old.pdf",
        "stubborn.pdf",
        "take.MP3",
        "recent.pdf",
        "sub/deep.pdf",
    ]
    populate_store(
        store,
        [make_document_row("a", "file:/vol/owned.pdf")],
        dict.fromkeys(names, b""),
    )
    for name in names:
        modified_at = at(-86399 if name == "recent.pdf" else -86400)
        os.utime(Path(store.folder, name), (modified_at.timestamp(),) * 2)

    def remove_with_partial_failure(files_df):
        remove_files(files_df.filter("location NOT LIKE '%/stubborn.pdf'"))

    table_files = store.documents.files()
    report_df = sweep_orphans(store, remove_with_partial_failure, now=NOW)
    assert collect_by_key(report_df, "volume_path", "outcome", "still_exists") == {
        "/vol/_old.pdf": ("deleted", False),
        "/vol/stubborn.pdf": ("not_deleted", True),
        "/vol/take.MP3": ("kept_for_backfill", True),
        "/vol/recent.pdf": ("kept_recent", True),
    }
    assert [name for name in names if not Path(store.folder, name).exists()] == [
        "_old.pdf"
    ]
    assert store.documents.files() == table_files
