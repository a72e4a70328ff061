"""Test how often jobs shuffle full rows, measured using a long, incompressible text column."""

import random
import uuid
from base64 import b64encode

import pytest

from silverpay import audits, rehearsals
from silverpay.loads.facts import PAYROLL_DETAILS
from silverpay.model.tables import COMMENTS
from silverpay.operators.constraints import ConstraintViolation, assert_constraints
from silverpay.operators.joins import lookup, prefilter_by_keys
from tests.support import AT_SCALE_CONF, settings, collect_tuples

LINES, TEXT_LENGTH = 3000, 440
EARLY, LATE = "2024-01-01", "2025-01-15"


def sum_stage_metric(spark, metric, action):
    """Run ``action`` and return its result and the sum of ``metric`` across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    with settings(spark, AT_SCALE_CONF):
        result = action()
    sc.setJobGroup("", "")
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return result, sum(
        getattr(scala_sc.statusStore().lastStageAttempt(s), metric)() for s in stage_ids
    )


def measure_shuffle_ratio(spark, action):
    """Run ``action`` and return its result and the ratio of shuffle bytes to total text size."""
    result, shuffle_bytes = sum_stage_metric(spark, "shuffleWriteBytes", action)
    return result, shuffle_bytes / (LINES * TEXT_LENGTH)


def make_wide_lines(ids, version):
    # The usernames are synthetic test data made of random characters.
    rng = random.Random(version)
    common_fields = {
        "row_version": version,
        "amount": str(version),
        "created_at": EARLY,
    }
    usernames = (b64encode(rng.randbytes(TEXT_LENGTH * 3 // 4)).decode() for _ in ids)
    return [
        {**common_fields, "id": i, "timecard_id": i, "processed_by": n}
        for i, n in zip(ids, usernames)
    ]


@pytest.fixture
def measured(spark, landing):
    """Seed lines, update every tenth, and return a function giving a query's aggregates and shuffle ratio."""
    landing.add("payroll_details", *make_wide_lines(range(LINES), 1), at=EARLY)
    landing.add("payroll_details", *make_wide_lines(range(0, LINES, 10), 2), at=LATE)
    return lambda query, *agg_exprs: measure_shuffle_ratio(
        spark, lambda: collect_tuples(query(spark, landing.path), *agg_exprs)[0]
    )


def test_load_and_upsert_shuffle_rows_once_each(measured):
    query = rehearsals.payroll_details_upsert
    totals, shuffle_ratio = measured(
        query, "sum(amount)", "count_if(outcome = 'updated')"
    )
    assert totals == (3300, 300)
    assert shuffle_ratio < 3.5


def test_change_log_shuffles_versions_twice(measured):
    query = audits.payroll_change_log
    totals, shuffle_ratio = measured(query, "count(changed_at)", "max(changed_columns)")
    assert totals == (300, "amount,processed_by")
    assert shuffle_ratio < 3


def test_change_log_handles_large_version_gaps(spark, landing):
    rows = [
        (1, -5, "1"),
        (1, 2, "3"),
        (1, 2, "3"),
        (1, 7, "7"),
        (1, 10**9, "15"),
        (2, 10**9, "1"),
    ]
    landing.table("payroll_details", "id row_version amount", *rows)
    change_log_df = audits.payroll_change_log(spark, landing.path)
    actual = collect_tuples(
        change_log_df, "row_version", "previous_version", "amount_change"
    )
    assert actual == [(2, -5, 2), (7, 2, 4), (10**9, 7, 8)]


def test_large_batch_prefilter_sends_few_bytes_per_key_to_driver(spark):
    df = spark.range(2_000_000)
    keys_df = spark.range(0, 2_000_000, 5)
    row_count, result_bytes = sum_stage_metric(
        spark, "resultSize", lambda: prefilter_by_keys(df, keys_df, ["id"]).count()
    )
    assert 400_000 <= row_count < 425_000
    assert result_bytes < 6 * 400_000
    assert keys_df.exceptAll(prefilter_by_keys(df, keys_df, ["id"])).isEmpty()


def test_view_source_refreshes_shuffle_rows_once_each(landing, measured):
    landing.add(
        "payroll_details", *make_wide_lines(range(5, LINES, 10), 3), at="2024-10-15"
    )
    totals, shuffle_ratio = measured(
        rehearsals.silver_sql_views, "max(row_count)", "sum(amount)"
    )
    assert totals == (3000, 3900)
    assert shuffle_ratio < 4.3


def test_full_reloads_shuffle_rows_once_each(measured):
    totals, shuffle_ratio = measured(
        rehearsals.silver_full_reload, "count(first_id)", "sum(amount)"
    )
    assert totals == (3000, 3300)
    assert shuffle_ratio < 4


def test_load_and_rebuild_shuffle_rows_once_each(measured):
    totals, shuffle_ratio = measured(
        rehearsals.silver_drop_rebuild, "count_if(old_id = new_id)"
    )
    assert totals == (3000,)
    assert shuffle_ratio < 4.3


def test_loads_logging_length_violations_shuffle_rows_once_each(landing, measured):
    landing.add(
        "payroll_details",
        {"id": 7, "row_version": 3, "processed_by": "u" * 451},
        at=LATE,
    )
    totals, shuffle_ratio = measured(
        rehearsals.fact_load_findings, "count(*)", "max(stored_length)"
    )
    assert totals == (1, 451)
    assert shuffle_ratio < 3.5


def test_loads_maintaining_timecard_lookup_shuffle_rows_once_each(landing, measured):
    landing.add("timecards", {"id": 10}, {"id": 11}, at=LATE)
    totals, shuffle_ratio = measured(
        rehearsals.timecard_lines_lookup, "count(*)", "sum(amount)"
    )
    assert totals == (2, 3)
    assert shuffle_ratio < 3.7


def make_hashed_comments(spark, num_rows):
    df = spark.range(num_rows).selectExpr("id AS comment_id", "string(id) AS comments")
    return df.selectExpr("*", "unhex(sha2(comments, 256)) AS comment_hash")


def test_constraint_check_detects_duplicates_without_shuffling_full_hashes(spark):
    df = make_hashed_comments(spark, 50_000)
    _, shuffle_bytes = sum_stage_metric(
        spark, "shuffleWriteBytes", lambda: assert_constraints(df, COMMENTS)
    )
    assert shuffle_bytes < 24 * 50_000
    duplicate_df = df.filter("comment_id = 7").selectExpr(
        "-1L", "comments", "comment_hash"
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        assert_constraints(df.union(duplicate_df), COMMENTS)
    assert exc_info.value.broken == {"comment_hash is repeated": 1}


def test_lookup_by_hash_shuffles_each_side_once(spark):
    comments_df = make_hashed_comments(spark, 50_000)
    df = comments_df.drop("comment_id")
    dimension_df = comments_df.drop("comments")

    def count_matches():
        joined_df = lookup(df, dimension_df, "comment_hash", spread_by="comments")
        return collect_tuples(
            joined_df, "count(*)", "count_if(string(comment_id) = comments)"
        )

    totals, shuffle_bytes = sum_stage_metric(spark, "shuffleWriteBytes", count_matches)
    assert totals == [(50_000, 50_000)]
    assert shuffle_bytes < 110 * 50_000
