"""Dry runs that preview the output of the loads without modifying the production silver layer.

Each dry run takes a Spark session and a bronze path, runs the production jobs in a scratch
directory under ``spark.checkpoint.dir``, and reads back the result. Incremental loads are
simulated with two runs, the first of which reads bronze as of an earlier time.
"""

from silverpay.rehearsals.dimensions import (
    comments_refresh,
    comments_seed,
    facilities_add_flag,
    line_types_refresh,
    statuses_refresh,
    statuses_seed,
    work_weeks_refresh,
    work_weeks_seed,
)
from silverpay.rehearsals.facts import (
    created_date_backfill,
    fact_load_findings,
    late_dimension_repair,
    other_payments_bill_upsert,
    other_payments_pay_upsert,
    payroll_details_load,
    payroll_details_upsert,
    silver_source_reconciliation,
    timecard_lines_lookup,
    timecards_upsert,
)
from silverpay.rehearsals.layer import (
    silver_build_all,
    silver_build_resume,
    silver_drop_rebuild,
    silver_full_reload,
    silver_integrity_report,
    silver_refresh_all,
    silver_schema_catalog,
    silver_sql_views,
    silver_status_totals,
    strict_seed_verdict,
)
from silverpay.rehearsals.spine import (
    pay_details_load,
    pay_details_refresh,
    spine_load,
    spine_refresh,
)
from silverpay.rehearsals.streams import (
    stream_comments_dictionary,
    stream_landing_monitor,
    stream_lines_with_timecards,
    stream_other_payments_split,
    stream_payroll_upsert,
    stream_spine_append,
    stream_weekly_totals,
)

__all__ = [
    "comments_refresh",
    "comments_seed",
    "created_date_backfill",
    "facilities_add_flag",
    "fact_load_findings",
    "late_dimension_repair",
    "line_types_refresh",
    "other_payments_bill_upsert",
    "other_payments_pay_upsert",
    "pay_details_load",
    "pay_details_refresh",
    "payroll_details_load",
    "payroll_details_upsert",
    "silver_build_all",
    "silver_build_resume",
    "silver_drop_rebuild",
    "silver_full_reload",
    "silver_integrity_report",
    "silver_refresh_all",
    "silver_schema_catalog",
    "silver_source_reconciliation",
    "silver_sql_views",
    "silver_status_totals",
    "spine_load",
    "spine_refresh",
    "statuses_refresh",
    "statuses_seed",
    "stream_comments_dictionary",
    "stream_landing_monitor",
    "stream_lines_with_timecards",
    "stream_other_payments_split",
    "stream_payroll_upsert",
    "stream_spine_append",
    "stream_weekly_totals",
    "strict_seed_verdict",
    "timecard_lines_lookup",
    "timecards_upsert",
    "work_weeks_refresh",
    "work_weeks_seed",
]
