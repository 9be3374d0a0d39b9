"""Test run outcome tracking and running all jobs against a shared store."""

from datetime import timedelta

import pytest

from tests.support import (
    NOW,
    CallCountingModels,
    at,
    collect_multiset,
    collect_by_key,
    make_document_row,
    populate_store,
    create_df,
    ids,
    list_file_names,
    outcomes,
    remove_files,
    collect_rows,
    make_uuid,
    make_upload_row,
)
from textmill import schemas
from textmill.models.stand_ins import STUB_MODELS
from textmill.plans.outcomes import track_runs
from textmill.plans.service import (
    CycleInputs,
    ingest_and_backfill_concurrently,
    run_cycle,
)


def test_run_tracking_respects_current_time_and_deadline(spark, store):
    populate_store(
        store,
        [
            make_document_row(name, f"/vol/{name}.pdf", "processing", "old")
            for name in "abc"
        ],
    )
    runs_df = create_df(
        spark, schemas.PARSE_RUNS, [(f"run {name}", name, at(0)) for name in "abc"]
    )
    event_rows = [
        (1, "run a", at(10), "CLOSED", None, None),
        (2, "run b", at(10), "RUNNING", None, None),
        (3, "run c", at(400), "SUCCEEDED", "late", None),
    ]
    events_df = create_df(spark, schemas.RUN_EVENTS, event_rows)

    def track_runs_at(seconds, minutes=5):
        track_runs(
            store,
            runs_df,
            events_df,
            now=at(seconds),
            deadline=timedelta(minutes=minutes),
        )
        return outcomes(store.documents.read())

    assert track_runs_at(60) == {
        "a": ("error", "", "Query failed"),
        "b": ("processing", "old", "run b"),
        "c": ("processing", "old", "run c"),
    }
    timeout_outcomes = track_runs_at(300)
    assert (
        timeout_outcomes["b"]
        == timeout_outcomes["c"]
        == ("error", "", "Parsing timed out after 5 minutes")
    )
    assert track_runs_at(300) == timeout_outcomes
    extended_deadline_outcomes = track_runs_at(600, minutes=10)
    assert extended_deadline_outcomes["b"] == (
        "error",
        "",
        "Parsing timed out after 10 minutes",
    )
    assert extended_deadline_outcomes["c"] == ("completed", "late", "")


def test_interrupted_cycle_resumes_from_unfinished_step(spark, store):
    rows = [
        make_document_row(make_uuid(1), "/vol/scan.pdf", "processing", ""),
        make_document_row(make_uuid(2), "/vol/unwanted.mp3"),
    ]
    populate_store(
        store,
        rows,
        {"scan.pdf": b"1", "unwanted.mp3": b"2", "dropped.mp3": b"dropped in"},
    )
    inputs = CycleInputs(
        uploads=create_df(
            spark,
            schemas.UPLOADS,
            [make_upload_row(1, "sent.mp3", b"sent"), make_upload_row(2, "a.txt")],
        ),
        runs=create_df(spark, schemas.PARSE_RUNS, [("run", make_uuid(1), at(-90))]),
        events=create_df(
            spark, schemas.RUN_EVENTS, [(1, "run", at(-80), "SUCCEEDED", "read", None)]
        ),
        delete_requests=ids(spark, make_uuid(2), "junk"),
    )

    def interrupt_removal(files_df):
        raise InterruptedError

    model_spy = CallCountingModels(spark)
    with pytest.raises(InterruptedError):
        run_cycle(store, inputs, model_spy.models, interrupt_removal, "monday", NOW)
    files_before = store.documents.files()
    metrics_df = run_cycle(store, inputs, model_spy.models, remove_files, "monday", NOW)

    assert len(files_before - store.documents.files()) == 1
    assert model_spy.calls == {"speech": 2}
    assert collect_by_key(store.documents.read(), "filename", "parsed_content") == {
        "sent.mp3": "sent",
        "scan.pdf": "read",
        "dropped.mp3": "dropped in",
    }
    assert set(collect_rows(metrics_df, "step", "measure", "value")) >= {
        ("ingest", "rejected", 1),
        ("track", "completed", 1),
        ("backfill", "inserted", 1),
        ("purge", "invalid_ids", 1),
        ("purge", "rows_removed", 1),
        ("dashboard", "total", 3),
    }


def test_concurrent_ingest_and_backfill_write_one_row_per_file(spark, store):
    existing_files = {f"dropped {i}.mp3": f"old {i}" for i in range(30)}
    uploaded_files = {f"sent {i}.mp3": f"new {i}" for i in range(30)}
    populate_store(
        store, files={name: text.encode() for name, text in existing_files.items()}
    )
    uploads = [
        make_upload_row(i, name, uploaded_files[name].encode())
        for i, name in enumerate(uploaded_files)
    ]

    ingest_and_backfill_concurrently(
        create_df(spark, schemas.UPLOADS, uploads), store, STUB_MODELS, NOW
    )
    documents_df = store.documents.read()
    assert (
        collect_by_key(documents_df, "filename", "parsed_content")
        == existing_files | uploaded_files
    )
    assert collect_multiset(documents_df, "volume_path") == {
        (f"/vol/{name}",): 1 for name in list_file_names(store.folder)
    }
