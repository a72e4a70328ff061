"""Data quality checks that validate source data against the silver layer's expectations."""

from silverpay.quality.calendar import (
    calendar_coverage_faults,
    timecard_week_mismatches,
)
from silverpay.quality.columns import (
    integer_range_report,
    length_violations,
    not_null_report,
)
from silverpay.quality.comments import (
    approx_dictionary_growth,
    comment_collation_variants,
    comment_hash_crosswalk,
    comment_usage,
)
from silverpay.quality.keys import key_violations, orphan_references
from silverpay.quality.profiles import entry_lag_profile, validity_flag_profile

__all__ = [
    "approx_dictionary_growth",
    "calendar_coverage_faults",
    "comment_collation_variants",
    "comment_hash_crosswalk",
    "comment_usage",
    "entry_lag_profile",
    "integer_range_report",
    "key_violations",
    "length_violations",
    "not_null_report",
    "orphan_references",
    "timecard_week_mismatches",
    "validity_flag_profile",
]
