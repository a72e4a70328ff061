"""Test the physical plans that Spark generates for large tables."""

import re

import pytest

from silverpay import audits, quality, reports
from tests.support import AT_SCALE_CONF, get_physical_plan, settings

# These queries write intermediate tables, so their final plans omit most of the work.
QUERIES_WITH_WRITES = {
    "adjustment_chain_roots",
    "adjustment_family_totals",
    "payroll_export",
}
QUERIES = {
    name: getattr(package, name)
    for package in (quality, reports, audits)
    for name in package.__all__
    if name not in QUERIES_WITH_WRITES
}


@pytest.fixture
def plan(spark, data_dir):
    """Yield a function that returns a query's untruncated physical plan."""
    with settings(
        spark, {**AT_SCALE_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield lambda query: get_physical_plan(query(spark, str(data_dir / "sf0.001")))


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_cartesian_joins_and_python_udfs(plan, name):
    assert not re.search(
        "NestedLoopJoin|CartesianProduct|EvalPython|InPandas", plan(QUERIES[name])
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (audits.edits_after_processing, 1),
        (reports.timecard_totals, 4),
    ],
)
def test_shuffles_are_shared_between_steps(plan, query, shuffles):
    assert plan(query).count("Exchange hashpartitioning") == shuffles


def test_wide_entry_view_prunes_unused_columns(plan):
    scanned_columns = re.findall(
        r"FileScan parquet \[(.*?)\]", plan(quality.entry_lag_profile)
    )
    assert scanned_columns == [
        "payroll_detail_id,row_version,created_at,shift_date",
        "other_payment_id,row_version,created_at,shift_date,pay_amount,bill_amount",
    ]


def test_line_to_timecard_join_is_salted(plan):
    assert "SortMergeJoin [timecard_id, _slice]" in plan(reports.facility_week_margin)


@pytest.mark.parametrize(
    ("query", "split_key"),
    [
        (quality.key_violations, "hashpartitioning(source_id, table_name, wider,"),
        (audits.payroll_change_log, "hashpartitioning(payroll_detail_id, _block,"),
        (audits.timecard_status_history, "hashpartitioning(timecard_id, _block,"),
        (audits.duplicate_lines, "hashpartitioning(work, _slice,"),
    ],
)
def test_keys_are_split_across_partitions_without_eager_jobs(
    spark, plan, query, split_key
):
    spark.sparkContext.setJobGroup(query.__name__, "planning")
    assert split_key in plan(query)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(query.__name__) == []
