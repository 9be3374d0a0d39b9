"""Multi-batch streaming tests covering restarts, replays, late data and duplicate delivery."""

import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_export import generate_edge_case_tables, write_export
from tests.support import (
    BROKEN_MODELS,
    NOW,
    CallCountingModels,
    ParquetStreamSource,
    assert_matches_sql,
    at,
    collect_multiset,
    collect_by_key,
    make_document_row,
    populate_store,
    create_df,
    ids,
    list_file_names,
    outcomes,
    list_partition_dirs,
    collect_rows,
    collect_sql_rows,
    unreadable,
    make_upload_row,
    write_files,
)
from textmill.models.stand_ins import STUB_MODELS
from textmill.plans.ingest import IngestResult, upload_log
from textmill.plans.removal import delete_rows
from textmill.queries.changes import (
    CHANGED_AND_DELETED_SQL,
    FAILURE_RATES_SQL,
    LIVE_COUNTS_SQL,
)
from textmill.queries.intake import INGESTED_TEXTS_SQL, UPLOAD_WINDOWS_SQL
from textmill.queries.runs import RUN_OUTCOMES_SQL, TRACKED_RUNS_SQL
from textmill.queries.sql_parts import valid_id
from textmill.sources.export import TABLE_SCHEMAS
from textmill.streaming import arrivals, changes, monitors, runs, tracking

TABLE_ROWS = generate_edge_case_tables(seed=3)
TIMED_OUT = ("error", "", "Parsing timed out after 5 minutes")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("streamed"), TABLE_ROWS)


@pytest.fixture
def feeds(spark, tmp_path):
    return {
        name: ParquetStreamSource(spark, tmp_path / name, schema)
        for name, schema in TABLE_SCHEMAS.items()
    }


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def delete_last_commit(checkpoint):
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    Path(commits_dir, str(last_batch_id)).unlink()
    Path(commits_dir, f".{last_batch_id}.crc").unlink(missing_ok=True)


def feed_out_of_order_with_replay(start_query, checkpoint, feeds, *table_names):
    """Send each table in three out-of-order chunks, with a restart and a replayed batch."""
    for offsets in ([0, 1], [2]):
        for name in table_names:
            for offset in offsets:
                feeds[name].send(*TABLE_ROWS[name][offset::3])
        start_query().awaitTermination()
        delete_last_commit(checkpoint)


def wait_until(query, condition):
    deadline = time.monotonic() + 90
    while not condition():
        assert query.isActive, query.exception()
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_uploads(spark, store, feeds, checkpoint, data_dir):
    model_spy = CallCountingModels(spark)

    def start_query():
        return arrivals.start_ingest(
            feeds["uploads"].stream(), store, model_spy.models, checkpoint
        )

    feed_out_of_order_with_replay(start_query, checkpoint, feeds, "uploads")
    result = IngestResult(upload_log(store).read())
    ignored_columns = ("document_id", "volume_path")
    assert_matches_sql(
        result.documents(store), data_dir, INGESTED_TEXTS_SQL, ignored_columns
    )
    stored_count = store.documents.read().count()
    assert stored_count == len(list_file_names(store.folder))
    assert stored_count == model_spy.calls["parser"] + model_spy.calls["speech"]
    assert stored_count + result.rejected().count() == len(set(TABLE_ROWS["uploads"]))


def test_upload_windows(store, feeds, checkpoint, data_dir):
    def start_query():
        return monitors.start_upload_windows(
            feeds["uploads"].stream(), store, checkpoint
        )

    feed_out_of_order_with_replay(start_query, checkpoint, feeds, "uploads")
    assert_matches_sql(
        monitors.upload_windows(store).read(), data_dir, UPLOAD_WINDOWS_SQL
    )


def test_failure_rates(store, feeds, checkpoint, data_dir):
    def start_query():
        return monitors.start_failure_rates(
            feeds["status_changes"].stream(), store, checkpoint
        )

    feed_out_of_order_with_replay(start_query, checkpoint, feeds, "status_changes")
    assert_matches_sql(
        monitors.failure_rates(store).read(), data_dir, FAILURE_RATES_SQL
    )


def test_max_lateness_excludes_late_change_from_all_metrics(store, feeds, checkpoint):
    feed = feeds["status_changes"]
    feed.send((1, "a", at(0), "error", "", ""))
    feed.send((1, "a", at(0), "error", "", ""), (2, "a", at(60), "failed", "", ""))
    feed.send((3, "b", at(-3601), "error", "", ""))
    limit = timedelta(hours=1)
    query = monitors.start_failure_rates(
        feed.stream(), store, checkpoint, max_lateness=limit
    )
    query.awaitTermination()
    assert sorted(collect_rows(monitors.failure_rates(store).read())) == [
        (at(seconds), 2, 2, 1.0, 1) for seconds in (-2700, -1800, -900, 0)
    ]


def test_table_changes(store, feeds, checkpoint, data_dir):
    populate_store(store, TABLE_ROWS["parsed_docs"])

    def start_query():
        updates_df = feeds["status_changes"].stream()
        deletes_df = feeds["doc_requests"].stream().filter("verb = 'delete'")
        return changes.start_table_changes(updates_df, deletes_df, store, checkpoint)

    feed_out_of_order_with_replay(
        start_query, checkpoint, feeds, "status_changes", "doc_requests"
    )
    assert_matches_sql(store.documents.read(), data_dir, CHANGED_AND_DELETED_SQL)
    invalid_sql = f"""SELECT request_id, document_id FROM doc_requests
                  WHERE verb = 'delete' AND NOT {valid_id("document_id")}"""
    assert_matches_sql(changes.invalid_requests(store).read(), data_dir, invalid_sql)


def test_live_counts(store, feeds, checkpoint, data_dir):
    populate_store(store, TABLE_ROWS["parsed_docs"])

    def start_query():
        return changes.start_live_counts(
            feeds["status_changes"].stream(), store, checkpoint, None
        )

    feed_out_of_order_with_replay(start_query, checkpoint, feeds, "status_changes")
    assert_matches_sql(changes.live_counts(store).read(), data_dir, LIVE_COUNTS_SQL)


def test_live_counts_reflect_external_writes(store, feeds, checkpoint):
    def read_totals():
        with changes.live_counts(store).turn():
            return collect_by_key(changes.live_counts(store).read(), "scope", "total")

    stream = feeds["status_changes"].stream()
    interval = timedelta(seconds=0.3)
    query = changes.start_live_counts(stream, store, checkpoint, interval, page_size=1)
    try:
        wait_until(query, lambda: read_totals() == {"page": 0, "table": 0})
        populate_store(
            store,
            [
                make_document_row("a", "/vol/a.pdf"),
                make_document_row("b", "/vol/b.pdf"),
            ],
        )
        wait_until(query, lambda: read_totals() == {"page": 1, "table": 2})
        with unreadable(*list_partition_dirs(store.documents)):
            populate_store(
                store, [make_document_row("c", "/vol/c.pdf", upload_timestamp=NOW)]
            )
            wait_until(query, lambda: read_totals() == {"page": 1, "table": 3})
    finally:
        query.stop()


def test_run_outcomes(store, feeds, checkpoint, data_dir):
    def start_query():
        streams = feeds["parse_runs"].stream(), feeds["run_events"].stream()
        return runs.start_run_outcomes(*streams, store, checkpoint, clock=lambda: NOW)

    feed_out_of_order_with_replay(
        start_query, checkpoint, feeds, "parse_runs", "run_events"
    )
    ignored_columns = ("submitted_at", "event_id")
    assert_matches_sql(
        runs.run_outcomes(store).read(), data_dir, RUN_OUTCOMES_SQL, ignored_columns
    )
    unmatched_sql = (
        "SELECT event_id FROM run_events ANTI JOIN parse_runs USING (run_id)"
    )
    buffered_events = collect_rows(runs.early_events(store).read(), "event_id")
    assert set(buffered_events) <= set(collect_sql_rows(data_dir, unmatched_sql))


def test_run_without_events_times_out_and_late_event_overrides_timeout(
    store, feeds, checkpoint
):
    now = at(299)

    def start_query(interval):
        streams = feeds["parse_runs"].stream(), feeds["run_events"].stream()
        return runs.start_run_outcomes(
            *streams, store, checkpoint, interval, clock=lambda: now
        )

    def read_outcome():
        with runs.run_outcomes(store).turn():
            return outcomes(runs.run_outcomes(store).read())["a"]

    feeds["parse_runs"].send(("run", "a", at(0)))
    start_query(None).awaitTermination()
    assert read_outcome() == ("processing", "", "run")
    query = start_query(timedelta(seconds=0.3))
    try:
        now = at(300)
        wait_until(query, lambda: read_outcome() == TIMED_OUT)
        feeds["run_events"].send((1, "run", at(300), "SUCCEEDED", "in time", None))
        wait_until(query, lambda: read_outcome() == ("completed", "in time", ""))
    finally:
        query.stop()
    assert runs.open_runs(store).read().count() == 0


def test_scheduled_query_applies_timeouts_without_new_rows(store, feeds, checkpoint):
    def process_available(now):
        streams = feeds["parse_runs"].stream(), feeds["run_events"].stream()
        runs.start_run_outcomes(
            *streams, store, checkpoint, clock=lambda: now
        ).awaitTermination()
        return outcomes(runs.run_outcomes(store).read())

    feeds["parse_runs"].send(("run", "a", at(0)))
    pending_outcomes = process_available(at(1))
    delete_last_commit(checkpoint)
    assert process_available(at(2)) == pending_outcomes
    assert process_available(at(300)) == {"a": TIMED_OUT}


def test_tracked_runs_update_document_table(store, feeds, checkpoint, data_dir):
    populate_store(store, TABLE_ROWS["parsed_docs"])

    def start_query():
        streams = feeds["parse_runs"].stream(), feeds["run_events"].stream()
        return tracking.start_tracking(*streams, store, checkpoint, clock=lambda: NOW)

    feed_out_of_order_with_replay(
        start_query, checkpoint, feeds, "parse_runs", "run_events"
    )
    assert_matches_sql(store.documents.read(), data_dir, TRACKED_RUNS_SQL)


def test_newer_open_run_restores_original_content_but_not_deleted_rows(
    spark, store, feeds, checkpoint
):
    def process_available():
        streams = feeds["parse_runs"].stream(), feeds["run_events"].stream()
        tracking.start_tracking(
            *streams, store, checkpoint, clock=lambda: NOW
        ).awaitTermination()
        return collect_multiset(
            store.documents.read(), "document_id", "parsed_content", "parse_metadata"
        )

    populate_store(
        store,
        [
            *(make_document_row("a", "/vol/a.pdf", text=text) for text in "xxy"),
            make_document_row("b", "/vol/b.pdf"),
        ],
    )
    feeds["parse_runs"].send(("a1", "a", at(-100)), ("b1", "b", at(-900)))
    feeds["run_events"].send((1, "a1", at(-90), "SUCCEEDED", "new", None))
    assert process_available() == {("a", "new", ""): 3, ("b", *TIMED_OUT[1:]): 1}
    delete_rows(store, ids(spark, "b"))
    feeds["parse_runs"].send(("a2", "a", at(-10)), ("b2", "b", at(-10)))
    assert process_available() == {("a", "x", "a2"): 2, ("a", "y", "a2"): 1}


def test_small_batch_reads_only_affected_partition_and_empty_batch_reads_none(
    spark, store, feeds, checkpoint
):
    def process_available():
        streams = feeds["parse_runs"].stream(), feeds["run_events"].stream()
        runs.start_run_outcomes(
            *streams, store, checkpoint, clock=lambda: NOW
        ).awaitTermination()

    def list_all_partition_dirs(exclude=()):
        return [
            folder for table in tables for folder in list_partition_dirs(table, exclude)
        ]

    tables = runs.run_outcomes(store), runs.early_events(store)
    feeds["parse_runs"].send(*((f"run {n}", str(n), at(-60 * n)) for n in range(9)))
    feeds["run_events"].send(
        *((n, f"unknown {n}", NOW, "FAILED", None, None) for n in range(9))
    )
    process_available()
    with unreadable(*list_all_partition_dirs()):
        process_available()
    feeds["run_events"].send((9, "run 1", NOW, "SUCCEEDED", "read", None))
    with unreadable(
        *list_all_partition_dirs(
            exclude=tables[0].parts_for(create_df(spark, "run_id string", [("run 1",)]))
        )
    ):
        process_available()
    assert outcomes(tables[0].read())["1"] == ("completed", "read", "")


def test_upload_batch_skips_older_partitions(store, feeds, checkpoint):
    populate_store(
        store,
        [make_document_row("old", "/vol/old.pdf", upload_timestamp=at(-9 * 86400))],
    )
    feeds["uploads"].send(make_upload_row(1, "new.mp3"))
    with unreadable(*list_partition_dirs(store.documents)):
        arrivals.start_ingest(
            feeds["uploads"].stream(), store, STUB_MODELS, checkpoint
        ).awaitTermination()
    assert collect_multiset(store.documents.read(), "parsed_content") == {
        ("text",): 1,
        ("words",): 1,
    }


def test_inbox_files_are_processed_exactly_once_across_failures(
    spark, store, checkpoint, tmp_path
):
    inbox = str(tmp_path / "in box")
    model_spy = CallCountingModels(spark)
    first_batch = {
        "a b%20c.mp3": b"one",
        "notes.txt": b"no",
        "year=2023/old.mp3": b"no",
        "nil.mp3": b"",
    }
    for files in (first_batch, {"é.pdf": b"two", "_a.mp3": b"3", ".b.mp3": b"4"}):
        write_files(inbox, files)
        with pytest.raises(StreamingQueryException, match="no weights"):
            arrivals.watch_inbox(
                inbox, store, BROKEN_MODELS, checkpoint
            ).awaitTermination()
        arrivals.watch_inbox(
            inbox, store, model_spy.models, checkpoint
        ).awaitTermination()
    texts = collect_by_key(store.documents.read(), "filename", "parsed_content")
    assert texts == {
        "a b%20c.mp3": "one",
        "nil.mp3": "",
        "é.pdf": "two",
        "_a.mp3": "3",
        ".b.mp3": "4",
    }
    assert model_spy.calls == {"speech": 4, "parser": 1}


def test_recordings_are_transcribed_incrementally(spark, store, checkpoint):
    def process_available(models):
        arrivals.watch_folder(store, models, checkpoint).awaitTermination()

    populate_store(
        store,
        [make_document_row("done", "/vol/done.mp3")],
        {"done.mp3": b"again", "a.mp3": b"one"},
    )
    process_available(STUB_MODELS)
    delete_last_commit(checkpoint)
    populate_store(store, files={"b.mp3": b"two"})
    model_spy = CallCountingModels(spark)
    process_available(model_spy.models)
    texts = collect_by_key(store.documents.read(), "volume_path", "parsed_content")
    assert texts == {"/vol/done.mp3": "text", "/vol/a.mp3": "one", "/vol/b.mp3": "two"}
    assert model_spy.calls == {"speech": 1}
