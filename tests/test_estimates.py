"""Check results that have no exact SQL equivalent against brute-force Python."""

from collections import defaultdict
from hashlib import sha256
from decimal import Decimal

import pytest

from silverpay.quality import approx_dictionary_growth, comment_hash_crosswalk
from silverpay.reports import approx_rate_quantiles, approx_working_clinicians
from silverpay.reports.estimates import RATE_QUANTILES
from silverpay.statements import with_common_ctes
from tests.support import run_sql, collect_tuples


@pytest.fixture(params=["awkward", "sf0.1"])
def tables(request, awkward_dir, data_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / request.param)


def select(bronze_dir, sql):
    return [
        tuple(row.values())
        for row in run_sql(bronze_dir, with_common_ctes(sql)).to_pylist()
    ]


def close(estimate, values):
    return abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


def test_comment_hashes_and_lengths_match_reference(spark, tables):
    expected = []
    for (text,) in select(tables, "SELECT DISTINCT comments FROM usable_comments"):
        utf16_bytes = text.encode("utf-16-le")
        hashes = (sha256(text.encode()).hexdigest(), sha256(utf16_bytes).hexdigest())
        expected.append((*hashes, len(text), len(utf16_bytes) // 2, text.isascii()))
    assert collect_tuples(comment_hash_crosswalk(spark, tables)) == sorted(expected)


def test_dictionary_growth_is_within_five_percent(spark, tables):
    comments_by_month = defaultdict(list)
    for landed_at, text in select(
        tables, "SELECT landed_at, comments FROM usable_comments"
    ):
        comments_by_month[landed_at.date().replace(day=1)].append(text)
    actual = collect_tuples(approx_dictionary_growth(spark, tables))
    assert [row[:2] for row in actual] == [
        (month, len(comments_by_month[month])) for month in sorted(comments_by_month)
    ]
    seen = set()
    for month, _, monthly_estimate, cumulative_estimate in actual:
        seen.update(comments_by_month[month])
        assert close(monthly_estimate, comments_by_month[month]) and close(
            cumulative_estimate, seen
        )


def test_working_clinicians_are_within_five_percent_at_every_grain(spark, tables):
    groups = defaultdict(list)
    shifts_sql = """
        SELECT region_code, shift_date, clinician_id
        FROM live_lines l JOIN cards USING (timecard_id) JOIN facilities USING (facility_id)
        WHERE l.record_type IN (1, 2)"""
    for region, day, clinician in (
        row for row in select(tables, shifts_sql) if None not in row
    ):
        month = day.replace(day=1)
        groups["region_month", region, month].append(clinician)
        groups["region", region, None].append(clinician)
        groups["month", None, month].append(clinician)
        groups["all", None, None].append(clinician)
    actual = collect_tuples(approx_working_clinicians(spark, tables))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(ids) for key, ids in groups.items()
    }
    assert all(close(row[4], groups[row[:3]]) for row in actual)


def test_rate_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    rates_sql = """
        SELECT record_type, line_item_type_id, list(rate) FROM live_lines
        WHERE record_type IN (1, 2, 3) AND line_item_type_id NOTNULL AND rate NOTNULL
        GROUP BY ALL"""
    groups = {
        (record_type, type_id): rates
        for record_type, type_id, rates in select(tables, rates_sql)
    }
    actual = approx_rate_quantiles(spark, tables).collect()
    assert {row[:2]: row.line_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        rates = groups[row[:2]]
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile in RATE_QUANTILES.items():
            value = row[name]
            assert value in rates
            assert sum(rate < value for rate in rates) <= (quantile + 0.005) * len(
                rates
            )
            assert sum(rate <= value for rate in rates) >= (quantile - 0.005) * len(
                rates
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark, landing):
    min_rates = {1: Decimal("1234567890123.4501"), 2: Decimal("999999999999999.9001")}
    rates = {
        record_type: [low + Decimal(n) / 10_000 for n in range(100)]
        for record_type, low in min_rates.items()
    }
    landing.add(
        "payroll_details",
        *(
            {
                "id": 100 * record_type + n,
                "record_type": record_type,
                "line_item_type_id": 1,
                "rate": rate,
            }
            for record_type in rates
            for n, rate in enumerate(rates[record_type])
        ),
    )
    assert collect_tuples(approx_rate_quantiles(spark, landing.path)) == [
        (
            record_type,
            1,
            100,
            *(rates[record_type][rank - 1] for rank in (10, 50, 90, 99)),
        )
        for record_type in rates
    ]
