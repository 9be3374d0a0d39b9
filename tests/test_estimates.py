"""Tests for approximate queries against exact results and for predictions against held-out runs."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta
from statistics import fmean, median

import pytest

from tests.awkward_export import generate_edge_case_tables, write_export
from tests.support import (
    CORRUPT_CONTENT,
    CallCountingModels,
    collect_by_key,
    populate_store,
    collect_rows,
    collect_sql_rows,
)
from textmill.plans.media import estimate_failures
from textmill.queries import extraction, reports, runs
from textmill.queries.runs import TRAINING_CUTOFF, RUN_ENDS
from textmill.queries.sql_parts import REFERENCE_TIMESTAMP, MEDIA_FILES, utc_date_sql

IS_LATER = f"submitted_at >= TIMESTAMPTZ '{TRAINING_CUTOFF}'"


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    tables = generate_edge_case_tables(seed=4) if request.param == "awkward" else {}
    return write_export(tmp_path_factory.mktemp(request.param), tables)


def test_length_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = collect_sql_rows(
        data_dir,
        """SELECT file_type, list_sort(list(length(parsed_content))) FROM parsed_docs
           WHERE parse_status = 'completed' AND parsed_content IS NOT NULL GROUP BY 1""",
    )
    result = reports.approx_text_length_quantiles(spark, data_dir)
    estimates = collect_by_key(result, *result.columns)
    assert len(estimates) == len(exact)
    for file_type, lengths in exact:
        count, *quantiles = estimates[file_type]
        assert count == len(lengths) and quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(lengths, value) + 1, bisect_right(lengths, value) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_distinct_document_counts_are_within_five_percent(spark, data_dir):
    query = f"""SELECT {utc_date_sql("requested_at")}, list(document_id) FROM doc_requests
                WHERE verb = 'get' AND document_id IS NOT NULL GROUP BY 1"""
    ids_by_day = dict(collect_sql_rows(data_dir, query))
    result = reports.approx_documents_opened(spark, data_dir)
    estimates = collect_by_key(result, *result.columns)
    assert estimates.keys() == ids_by_day.keys()
    for day, (request_count, *distinct_counts) in estimates.items():
        weekly_ids = set().union(
            *(ids_by_day.get(day - timedelta(days_ago), ()) for days_ago in range(7))
        )
        assert request_count == len(ids_by_day[day])
        for estimate, exact in zip(
            distinct_counts, (len(set(ids_by_day[day])), len(weekly_ids))
        ):
            assert estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def test_runaway_runs_include_all_heavy_hitters_and_no_low_volume_runs(spark, data_dir):
    event_counts = dict(
        collect_sql_rows(data_dir, "SELECT run_id, count(*) FROM run_events GROUP BY 1")
    )
    total_events = sum(event_counts.values())
    result = runs.approx_runaway_runs(spark, data_dir)
    estimates = collect_by_key(result, *result.columns)
    assert {
        run_id for run_id, count in event_counts.items() if count >= 0.01 * total_events
    } <= estimates.keys()
    for run_id, (estimate, total_rows) in estimates.items():
        assert (
            total_rows == total_events and event_counts[run_id] >= 0.005 * total_events
        )
        assert abs(estimate - event_counts[run_id]) <= 0.0025 * total_events


def test_sampled_failure_rate_is_within_tolerance(spark, data_dir):
    counts_sql = (
        f"SELECT route, count(*), count(*) - count(text) FROM {MEDIA_FILES} GROUP BY 1"
    )
    result = extraction.estimate_unreadable_share(spark, data_dir)
    estimates = collect_by_key(result, *result.columns)
    exact = collect_sql_rows(data_dir, counts_sql)
    assert len(estimates) == len(exact)
    for route, file_count, failure_count in exact:
        failure_rate = pytest.approx(
            failure_count / file_count, abs=0.06 if file_count > 1000 else 0
        )
        assert estimates[route] == (file_count, min(file_count, 1000), failure_rate)


def test_inference_runs_only_on_deterministic_sample(spark, store):
    populate_store(
        store,
        files={f"{n}.mp3": CORRUPT_CONTENT if n % 2 else b"fine" for n in range(400)},
    )
    call_counter = CallCountingModels(spark)
    first_df, second_df = (
        estimate_failures(store, call_counter.models, sample_size=50) for _ in range(2)
    )
    assert (
        collect_rows(first_df)
        == collect_rows(second_df)
        == [("audio", 400, 50, pytest.approx(0.5, abs=0.2))]
    )
    assert call_counter.calls == {"speech": 100}


def test_predicted_durations_beat_median_baseline(spark, data_dir):
    durations_sql = (
        f"SELECT run_id, CASE WHEN state = 'SUCCEEDED' THEN seconds END FROM {RUN_ENDS}"
    )
    result = runs.predict_parse_seconds(spark, data_dir)
    predictions = collect_by_key(result, *result.columns)
    actual_durations = {run_id: pair[0] for run_id, pair in predictions.items()}
    assert actual_durations == dict(
        collect_sql_rows(data_dir, f"{durations_sql} WHERE {IS_LATER}")
    )
    assert all(0 <= predicted < math.inf for _, predicted in predictions.values())

    held_out = [pair for pair in predictions.values() if pair[0] is not None]
    if len(held_out) >= 150:
        train_rows = collect_sql_rows(
            data_dir, f"{durations_sql} WHERE NOT {IS_LATER} AND state = 'SUCCEEDED'"
        )
        train_median = median(duration for _, duration in train_rows)
        model_error = fmean(
            abs(math.log1p(actual) - math.log1p(estimate))
            for actual, estimate in held_out
        )
        baseline_error = fmean(
            abs(math.log1p(actual) - math.log1p(train_median)) for actual, _ in held_out
        )
        assert model_error <= 0.5 * baseline_error


def test_failure_predictions_meet_auc_threshold(spark, data_dir):
    labels_sql = f"""SELECT run_id, NOT coalesce(state = 'SUCCEEDED' AND seconds <= 300, false)
                 FROM {RUN_ENDS} WHERE {IS_LATER} AND due_at <= {REFERENCE_TIMESTAMP}"""
    result = runs.predict_parse_failure(spark, data_dir)
    predictions = collect_by_key(result, *result.columns)
    assert {run_id: pair[0] for run_id, pair in predictions.items()} == dict(
        collect_sql_rows(data_dir, labels_sql)
    )
    assert all(0 <= score <= 1 for _, score in predictions.values())

    positive_scores = [score for failed, score in predictions.values() if failed]
    negative_scores = sorted(
        score for failed, score in predictions.values() if not failed
    )
    if len(positive_scores) >= 200:
        doubled_ranks = (
            bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
            for score in positive_scores
        )
        auc = fmean(doubled_ranks) / 2 / len(negative_scores)
        assert auc >= 0.7
