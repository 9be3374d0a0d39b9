"""Compare each query with its reference SQL on sample data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_export import generate_edge_case_tables, write_export
from tests.support import simulate_cluster, assert_matches_sql
from textmill.queries import (
    backfill,
    browsing,
    changes,
    extraction,
    intake,
    replies,
    reports,
    results,
    runs,
    upkeep,
)

SQL_BY_QUERY = {
    intake.validate_uploads: intake.VALIDATE_UPLOADS_SQL,
    intake.upload_queue_labels: intake.UPLOAD_QUEUE_LABELS_SQL,
    intake.register_uploads: intake.UPLOAD_DIGESTS_SQL,
    intake.ingest_uploads: intake.INGESTED_TEXTS_SQL,
    intake.stream_ingest_uploads: intake.INGESTED_TEXTS_SQL,
    intake.ingest_submit_parses: intake.SUBMITTED_UPLOADS_SQL,
    intake.stream_upload_windows: intake.UPLOAD_WINDOWS_SQL,
    backfill.find_pending_recordings: backfill.PENDING_RECORDINGS_SQL,
    backfill.backfill_transcripts: backfill.BACKFILLED_TRANSCRIPTS_SQL,
    backfill.stream_backfill_arrivals: backfill.BACKFILLED_TRANSCRIPTS_SQL,
    backfill.backfill_all_media: backfill.BACKFILLED_MEDIA_SQL,
    backfill.backfill_run_metrics: backfill.BACKFILL_RUN_METRICS_SQL,
    backfill.backfill_in_waves: backfill.BACKFILL_WAVES_SQL,
    backfill.resume_stranded_uploads: backfill.RESUMED_UPLOADS_SQL,
    results.build_result_records: results.RESULT_RECORDS_SQL,
    results.merge_batch_results: results.MERGED_RESULTS_SQL,
    results.merge_source_conflicts: results.SOURCE_CONFLICTS_SQL,
    results.failing_recordings: results.FAILING_RECORDINGS_SQL,
    results.replay_backfill_runs: results.REPLAYED_RUNS_SQL,
    extraction.extract_store_text: extraction.STORE_TEXT_SQL,
    extraction.parse_documents_with_model: extraction.DOCUMENT_TEXT_SQL,
    extraction.transcribe_audio_with_model: extraction.AUDIO_TEXT_SQL,
    extraction.transcribe_video_with_model: extraction.VIDEO_TEXT_SQL,
    extraction.encode_speech_payloads: extraction.SPEECH_PAYLOADS_SQL,
    replies.parse_tree_text: replies.TREE_TEXT_SQL,
    replies.parse_tree_elements: replies.TREE_ELEMENTS_SQL,
    replies.speech_reply_text: replies.SPEECH_TEXT_SQL,
    replies.record_model_replies: replies.RECORDED_REPLIES_SQL,
    changes.apply_status_changes: changes.APPLIED_CHANGES_SQL,
    changes.apply_changes_keep_completed: changes.PROTECTED_CHANGES_SQL,
    changes.recover_overwritten_texts: changes.OVERWRITTEN_TEXTS_SQL,
    changes.status_history: changes.STATUS_HISTORY_SQL,
    changes.status_at_lookup: changes.STATUS_AT_LOOKUP_SQL,
    changes.stream_table_changes: changes.CHANGED_AND_DELETED_SQL,
    changes.stream_live_counts: changes.LIVE_COUNTS_SQL,
    changes.stream_failure_rates: changes.FAILURE_RATES_SQL,
    runs.tag_parse_runs: runs.TAGGED_RUNS_SQL,
    runs.track_parse_runs: runs.TRACKED_RUNS_SQL,
    runs.stream_track_parse_runs: runs.TRACKED_RUNS_SQL,
    runs.stream_run_outcomes: runs.RUN_OUTCOMES_SQL,
    runs.salvage_late_results: runs.LATE_RESULTS_SQL,
    runs.stuck_documents: runs.STUCK_DOCUMENTS_SQL,
    runs.parse_latency_by_day: runs.DAILY_LATENCY_SQL,
    runs.peak_open_runs: runs.DAILY_PEAKS_SQL,
    browsing.list_documents: browsing.NEWEST_PAGE_SQL,
    browsing.page_all_documents: browsing.ALL_PAGES_SQL,
    browsing.listing_labels: browsing.LISTING_LABELS_SQL,
    browsing.dashboard_counts: browsing.DASHBOARD_COUNTS_SQL,
    browsing.describe_documents: browsing.DETAIL_VIEWS_SQL,
    browsing.first_row_per_document: browsing.LATEST_PER_DOCUMENT_SQL,
    browsing.get_documents: browsing.LOOKUP_ANSWERS_SQL,
    browsing.open_document: browsing.OPENED_DOCUMENT_SQL,
    reports.library_summary: reports.LIBRARY_SUMMARY_SQL,
    reports.daily_intake_report: reports.DAILY_INTAKE_SQL,
    reports.failure_reasons: reports.FAILURE_REASONS_SQL,
    upkeep.init_document_store: upkeep.LOADED_DOCUMENTS_SQL,
    upkeep.audit_document_rows: upkeep.INCONSISTENT_ROWS_SQL,
    upkeep.reconcile_store: upkeep.RECONCILED_PATHS_SQL,
    upkeep.storage_usage: upkeep.STORAGE_USAGE_SQL,
    upkeep.returning_recordings: upkeep.UNDELETED_RECORDINGS_SQL,
    upkeep.preview_purge: upkeep.PURGE_PREVIEW_SQL,
    upkeep.delete_rows_by_any_id: upkeep.REMAINING_ROWS_SQL,
    upkeep.merge_path_aliases: upkeep.MERGED_ALIASES_SQL,
}
FILE_NAMING_QUERIES = (
    intake.register_uploads,
    intake.ingest_uploads,
    intake.stream_ingest_uploads,
    intake.ingest_submit_parses,
)


@pytest.fixture(scope="module")
def exports(spark, data_root, tmp_path_factory):
    """Map each export name to its Spark session and data directory."""
    edge_case_dir = write_export(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )
    cluster_session = spark.newSession()
    with simulate_cluster(cluster_session, partitions=4):
        yield {
            "sample": (spark, str(data_root / "sf0.01")),
            "awkward": (cluster_session, edge_case_dir),
            "empty": (spark, write_export(tmp_path_factory.mktemp("empty"), {})),
        }


@pytest.fixture(scope="module")
def comparisons(request, exports):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(query, export):
        session, data_dir = exports[export]
        ignored_columns = (
            ("document_id", "volume_path") if query in FILE_NAMING_QUERIES else ()
        )
        assert_matches_sql(
            query(session, data_dir), data_dir, SQL_BY_QUERY[query], ignored_columns
        )

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item: pool.submit(compare, **item.callspec.params)
            for item in selected_items
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(request, comparisons, query, export):
    comparisons[request.node].result()
