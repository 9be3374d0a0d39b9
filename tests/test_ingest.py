"""Test ingestion into a real directory and recovery after an interruption."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.support import (
    BROKEN_MODELS,
    CORRUPT_CONTENT,
    NOW,
    CallCountingModels,
    at,
    collect_multiset,
    collect_by_key,
    make_document_row,
    populate_store,
    create_df,
    list_file_names,
    outcomes,
    collect_rows,
    unloadable,
    make_upload_row,
    write_files,
)
from textmill import schemas
from textmill.models.stand_ins import STUB_MODELS, numbering_service
from textmill.operators.intake import (
    assign_document_id_and_path,
    check_uploads,
    uploads_from_files,
)
from textmill.plans.backfill import backfill
from textmill.plans.ingest import (
    ingest,
    register,
    submit,
    get_submitted_runs_table,
    upload_log,
)
from textmill.plans.repair import resume_stranded
from textmill.sources.folder import list_files

UPLOADS = [
    make_upload_row(1, "../it's\\é.PDF", b"a\nb"),
    make_upload_row(1, "../it's\\é.PDF", b"a\nb"),
    make_upload_row(2, "talk.mp3", b"a\nb", size=209_715_200),
    make_upload_row(3, "talk.mp3", b"a\nb", size=209_715_200),
    make_upload_row(4, "film.webm", CORRUPT_CONTENT),
    make_upload_row(5, "empty.png", b""),
    make_upload_row(6, "big.pdf", size=209_715_201),
    make_upload_row(7, "big.txt", size=209_715_201),
]
EXPECTED = {
    1: ("completed", "a\n\nb", ""),
    2: ("completed", "a\nb", ""),
    3: ("completed", "a\nb", ""),
    4: ("error", "", "corrupt payload"),
    5: ("completed", "", ""),
}


@pytest.fixture
def uploads(spark):
    return create_df(spark, schemas.UPLOADS, UPLOADS)


def get_stored_filename(uploads, upload_id):
    with_paths_df = assign_document_id_and_path(check_uploads(uploads), "").distinct()
    return collect_by_key(with_paths_df, "upload_id", "volume_path")[upload_id].lstrip(
        "/"
    )


def test_ingest_writes_file_row_and_outcome_for_accepted_uploads(uploads, store):
    documents_df = ingest(uploads, store, STUB_MODELS).documents(store)
    assert outcomes(documents_df, "upload_id") == EXPECTED
    rows = collect_by_key(
        documents_df, "upload_id", "filename", "document_id", "file_type", "volume_path"
    )
    for upload_id, _, original_filename, _, content in UPLOADS[:6]:
        filename, document_id, file_type, path = rows[upload_id]
        assert (filename, path) == (original_filename, f"/vol/{document_id}{file_type}")
        assert Path(store.folder, document_id + file_type).read_bytes() == content
    assert len(list_file_names(store.folder)) == 5


def test_rejections_are_logged_with_type_checked_before_size(uploads, store):
    rejected = collect_by_key(
        register(uploads, store).rejected(), "upload_id", "reject_reason"
    )
    assert rejected == {
        6: "File exceeds 200MB limit",
        7: "File type .txt not supported. Allowed: "
        ".avi, .bmp, .jpeg, .jpg, .mov, .mp3, .mp4, .pdf, .png, .tiff, .webm",
    }
    logged = collect_by_key(upload_log(store).read(), "upload_id", "reject_reason")
    assert logged == dict.fromkeys(EXPECTED) | rejected


def test_ingest_restart_completes_without_duplicate_rows_or_files(
    spark, uploads, store
):
    with pytest.raises(PythonException, match="no weights"):
        ingest(uploads, store, BROKEN_MODELS)
    assert (
        list(outcomes(store.documents.read()).values()) == [("processing", "", "")] * 5
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(store.folder).iterdir()
    }

    model_spy = CallCountingModels(spark)
    for _ in range(2):
        documents_df = ingest(uploads, store, model_spy.models).documents(store)
        assert outcomes(documents_df, "upload_id") == EXPECTED
        assert model_spy.calls == {"parser": 2, "extractor": 1, "speech": 3}
    assert store.documents.read().count() == 5
    assert {
        path: path.stat().st_mtime_ns for path in Path(store.folder).iterdir()
    } == mtimes_before


def test_restart_does_not_resubmit_documents(uploads, store):
    with pytest.raises(PythonException, match="no weights"):
        submit(uploads, store, numbering_service, BROKEN_MODELS, now=NOW)
    submitted_outcomes = {
        upload_id: ("processing", "", f"run-{upload_id}") for upload_id in (1, 5)
    }
    for _ in range(2):
        documents_df = submit(uploads, store, unloadable, STUB_MODELS).documents(store)
        assert outcomes(documents_df, "upload_id") == EXPECTED | submitted_outcomes
    assert collect_by_key(
        get_submitted_runs_table(store).read(), "run_id", "submitted_at"
    ) == {"run-1": NOW, "run-5": NOW}


def test_upload_is_registered_only_after_file_write_succeeds(uploads, store):
    conflicting_dir = Path(store.folder, get_stored_filename(uploads, 2))
    conflicting_dir.mkdir()
    result = register(uploads, store)
    assert collect_rows(result.unstored(), "upload_id") == [(2,)]
    assert sorted(collect_by_key(result.receipts(), "upload_id", "parse_status")) == [
        1,
        3,
        4,
        5,
    ]
    assert store.documents.read().count() == 4

    conflicting_dir.rmdir()
    assert register(uploads, store).unstored().count() == 0
    assert store.documents.read().count() == 5


def test_register_updates_row_created_by_earlier_backfill(uploads, store):
    populate_store(store, files={get_stored_filename(uploads, 2): b"a\nb"})
    backfill(store, STUB_MODELS, now=NOW)
    register(uploads.filter("upload_id = 2"), store)
    rows = collect_rows(
        store.documents.read(), "filename", "upload_timestamp", "parsed_content"
    )
    assert rows == [("talk.mp3", at(-60), "a\nb")]


def test_folder_ingestion_does_not_read_rejected_files(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    write_files(inbox, {"a.mp3": b"one", "_empty.pdf": b""})
    with open(inbox / "huge.mp4", "wb") as sparse_file:
        sparse_file.truncate(2**32)
    result = ingest(
        uploads_from_files(list_files(spark, str(inbox))), store, STUB_MODELS
    )
    assert collect_rows(result.rejected(), "filename") == [("huge.mp4",)]
    texts = collect_by_key(store.documents.read(), "filename", "parsed_content")
    assert texts == {"a.mp3": "one", "_empty.pdf": ""}
    assert len(list_file_names(inbox)) == 3


def test_resume_updates_only_stalled_rows_with_existing_files(spark, store):
    processing_fields = {"status": "processing", "text": ""}
    rows = [
        make_document_row(
            "old", "/vol/a.pdf", **processing_fields, upload_timestamp=at(-300)
        ),
        make_document_row(
            "undated",
            "file:/vol/a.pdf",
            **processing_fields,
            upload_timestamp=None,
            file_type=None,
        ),
        make_document_row(
            "as audio", "/vol/a.pdf", **processing_fields, file_type=".mp3"
        ),
        make_document_row(
            "fresh", "/vol/a.pdf", **processing_fields, upload_timestamp=at(-299)
        ),
        make_document_row("failed", "/vol/a.pdf", "error", ""),
        make_document_row("gone", "/vol/gone.pdf", **processing_fields),
        make_document_row("outside", "/vol/../secret.pdf", **processing_fields),
    ]
    populate_store(store, rows, {"a.pdf": b"x\ny", "../secret.pdf": b"private"})
    outcomes_before = outcomes(store.documents.read())
    model_spy = CallCountingModels(spark)

    result = resume_stranded(store, model_spy.models, now=NOW)
    assert outcomes(store.documents.read()) == outcomes_before | {
        "old": ("completed", "x\n\ny", ""),
        "undated": ("completed", "x\n\ny", ""),
        "as audio": ("completed", "x\ny", ""),
    }
    assert collect_multiset(result.without_file, "document_id") == {
        ("gone",): 1,
        ("outside",): 1,
    }
    assert resume_stranded(store, model_spy.models, now=NOW).finished.count() == 0
    assert model_spy.calls == {"parser": 1, "speech": 1}
