"""Tests for backfills of a real folder: file selection, written output and processing cost."""

from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from tests.awkward_export import generate_edge_case_tables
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
)
from textmill import open_store, schemas
from textmill.models.stand_ins import STUB_MODELS, text_speech
from textmill.operators.merge import merge_results
from textmill.operators.updates import apply_results
from textmill.plans.backfill import (
    ALL_MEDIA_SCOPE,
    BackfillReport,
    BackfillScope,
    backfill,
    backfill_waves,
    import_folder,
    merge_logged_results,
    replay_logged_runs,
)
from textmill.plans.repair import resume_stranded
from textmill.session import using_settings
from textmill.sources import folder
from textmill.sources.scratch import checkpoint_rows, stage
from textmill.sources.table import Table

TRANSCRIBED = ("completed", "new", "batch_transcribe")
STATES = {
    "finished": ("completed", "old"),
    "blank": ("completed", " "),
    "empty": ("completed", ""),
    "null text": ("completed", None),
    "no status": (None, None),
    "processing": ("processing", ""),
    "error": ("error", ""),
    "failed": ("failed", None),
}


@pytest.fixture
def stocked(store):
    rows = [
        make_document_row(name, f"file:/vol/{name}.mp3", *state)
        for name, state in STATES.items()
    ]
    files = {f"{name}.mp3": b"new" for name in STATES}
    untracked_files = {
        "unknown.MP3": b"new",
        "sub/deep.mp3": b"new",
        "slides.pdf": b"new",
    }
    populate_store(
        store,
        [*rows, make_document_row("gone", "/vol/gone.mp3", "error", "")],
        files | untracked_files,
    )
    return store


@pytest.mark.parametrize(
    ("scope", "also_filled", "report"),
    [
        (
            BackfillScope(),
            [],
            BackfillReport(pending=7, inserted=1, updated=3, skipped=3),
        ),
        (
            BackfillScope(repair=True),
            ["empty", "null text", "no status"],
            BackfillReport(7, 1, 6, 0),
        ),
    ],
)
def test_upserts_transcripts_for_eligible_rows(
    spark, stocked, scope, also_filled, report
):
    before_df = checkpoint_rows(stocked.documents.read())
    call_counter = CallCountingModels(spark)
    assert backfill(stocked, call_counter.models, scope=scope, now=NOW) == report
    assert call_counter.calls == {"speech": 7}

    after_df = stocked.documents.read()
    backfilled_ids = ["unknown", "processing", "error", "failed", *also_filled]
    assert outcomes(after_df) == outcomes(before_df) | dict.fromkeys(
        backfilled_ids, TRANSCRIBED
    )
    identity_cols = schemas.DOCUMENT_COLUMNS[:5]
    new_row = ("unknown", "unknown.MP3", ".mp3", NOW, "/vol/unknown.MP3")
    assert collect_multiset(after_df, *identity_cols) == {
        **collect_multiset(before_df, *identity_cols),
        new_row: 1,
    }

    data_files = stocked.documents.files()
    assert (
        backfill(stocked, STUB_MODELS, scope=scope, now=at(60)).pending
        == report.skipped
    )
    assert stocked.documents.files() == data_files


def test_empty_backlog_skips_model_loading_and_writes(store):
    assert backfill(store, BROKEN_MODELS) == BackfillReport()
    assert not store.documents.files()


def test_corrupt_file_fails_in_isolation_and_is_retried(store):
    populate_store(
        store,
        [make_document_row("a", "/vol/a.mp3", "error", "")],
        {"a.mp3": CORRUPT_CONTENT, "b.mp3": b"new"},
    )
    backfill(store, STUB_MODELS)
    expected = {"a": ("failed", None, "corrupt payload"), "b": TRANSCRIBED}
    assert outcomes(store.documents.read()) == expected
    populate_store(store, files={"a.mp3": b"new"})
    assert backfill(store, STUB_MODELS) == BackfillReport(pending=1, updated=1)


def test_file_deleted_after_listing_is_not_inserted(spark, store):
    schema = "volume_path string, modified_at timestamp, size_bytes long"
    inventory_df = create_df(spark, schema, [("/vol/vanished.mp3", NOW, 1)])
    assert backfill(store, STUB_MODELS, files=inventory_df) == BackfillReport(
        pending=1, gone=1
    )
    assert store.documents.read().count() == 0


@pytest.mark.parametrize("job", [backfill, resume_stranded])
def test_unmounted_folder_fails_job(store, tmp_path, job):
    populate_store(
        store,
        [make_document_row("a", "/vol/a.mp3", "processing", "")],
        {"a.mp3": b"new"},
    )
    unmounted_store = replace(store, folder=str(tmp_path / "unmounted"))
    with pytest.raises(PythonException, match="cannot see the folder"):
        job(unmounted_store, STUB_MODELS, files=store.files())


def test_backfill_cleans_up_temporary_files(spark, stocked, tmp_path):
    with using_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with using_settings(spark, {"spark.checkpoint.dir": str(tmp_path / "scratch")}):
            assert backfill(stocked, STUB_MODELS).updated
    assert list_file_names(tmp_path / "scratch/textmill") == []
    assert (
        list_file_names(f"{stocked.documents.location.removeprefix('file:')}/_staging")
        == []
    )


def test_skips_in_flight_uploads(store):
    rows = [
        make_document_row(
            "fresh", "/vol/fresh.pdf", "processing", "", upload_timestamp=at(-299)
        ),
        make_document_row(
            "stale", "/vol/stale.mov", "processing", "", upload_timestamp=at(-300)
        ),
    ]
    populate_store(store, rows, {"fresh.pdf": b"new", "stale.mov": b"new"})
    backfill(store, STUB_MODELS, scope=ALL_MEDIA_SCOPE, now=NOW)
    expected = {"fresh": ("processing", "", ""), "stale": TRANSCRIBED}
    assert outcomes(store.documents.read()) == expected


def test_import_skips_empty_and_hidden_files(store):
    populate_store(
        store,
        files={"a.mp3": b"new", "empty.mp3": b"", "._a.mp3": b"x", "_b.mp3": b"x"},
    )
    import_folder(store, STUB_MODELS)
    assert outcomes(store.documents.read()) == {"a": TRANSCRIBED}


def test_task_retries_do_not_drop_or_duplicate_rows(store):
    def load_flaky_model():
        model, calls = text_speech(), []

        def call_model(content, file_type):
            calls.append(content)
            if len(calls) == 3 and TaskContext.get().attemptNumber() == 0:
                raise SystemExit("executor lost")
            return model(content, file_type)

        return call_model

    populate_store(store, files={f"{i}.mp3": b"new" for i in range(40)})
    assert backfill(store, replace(STUB_MODELS, speech=load_flaky_model)).inserted == 40
    assert outcomes(store.documents.read()) == {str(i): TRANSCRIBED for i in range(40)}


@pytest.mark.parametrize("change", [merge_results, apply_results])
def test_rejects_duplicate_source_keys(spark, change):
    docs_df = create_df(
        spark, schemas.DOCUMENTS, [make_document_row("a", "/vol/a.mp3", "error")]
    )
    with pytest.raises(SparkRuntimeException, match="several source rows"):
        change(docs_df, docs_df.union(docs_df)).collect()


def test_waves_resume_without_repeating_model_calls(spark, store, monkeypatch):
    populate_store(
        store,
        files={
            "a.mp3": b"new",
            "b.mp3": b"new",
            "c.mp3": b"new",
            "d.mp3": CORRUPT_CONTENT[:3],
        },
    )
    call_counter = CallCountingModels(spark)
    first_wave_df = backfill_waves(
        store, call_counter.models, "spring", waves=2, stop_after=1
    )
    assert collect_rows(first_wave_df) == [(1, 2, 6, 2, 0, 2)]
    assert outcomes(store.documents.read()) == {"a": TRANSCRIBED, "b": TRANSCRIBED}

    def simulate_crash(table, plan, report):
        raise InterruptedError

    populate_store(store, files={"later.mp3": b"new"})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "apply", simulate_crash)
        backfill_waves(store, call_counter.models, "spring", waves=2)
    metrics_df = backfill_waves(store, call_counter.models, "spring", waves=2)
    assert sorted(collect_rows(metrics_df)) == [(1, 2, 6, 2, 0, 2), (2, 2, 6, 1, 1, 0)]
    assert sorted(outcomes(store.documents.read())) == ["a", "b", "c", "d"]
    assert call_counter.calls == {"speech": 4}


def test_replay_matches_sequential_merges(spark, store, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    results_df = create_df(spark, schemas.BATCH_RESULTS, tables["batch_results"])
    sequential_store = open_store(spark, str(tmp_path / "stepwise"))
    populate_store(store, tables["parsed_docs"])
    populate_store(sequential_store, tables["parsed_docs"])

    expected = {}
    for run_at in sorted({row[1] for row in tables["batch_results"]}):
        counts = merge_logged_results(
            sequential_store, results_df.filter(F.col("run_at") == run_at)
        ).counts
        expected[run_at] = (counts["inserted"], counts["updated"], counts["skipped"])
    metrics_df = replay_logged_runs(store, results_df)
    assert (
        collect_by_key(metrics_df, "run_at", "inserted", "updated", "skipped")
        == expected
    )
    assert collect_multiset(store.documents.read()) == collect_multiset(
        sequential_store.documents.read()
    )


def test_fetches_sizes_only_for_files_in_scope(store, monkeypatch):
    # The last filename is synthetic: it contains a byte that is not valid UTF-8.
    populate_store(
        store,
        files=dict.fromkeys(
            ["a.MP3", "b.pdf", "mp3", "c.mp3.png", "d\udce9.mp3"], b"new"
        ),
    )
    staged_files = []

    def stage_spy(listing, scratch):
        staged_files.extend(collect_rows(listing, "filename"))
        return stage(listing, scratch)

    monkeypatch.setattr(folder, "stage", stage_spy)
    assert backfill(store, STUB_MODELS, now=NOW) == BackfillReport(
        pending=2, inserted=1, gone=1
    )
    assert sorted(staged_files) == [("a.MP3",), ("d\ufffd.mp3",)]
