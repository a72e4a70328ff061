"""Generate a small bronze layer of dirty data and edge cases. All content is synthetic.

Only IDs, versions, ``changed_at`` and ``landed_at`` are always populated. Any other value may be
null, change between versions, or be an orphaned foreign key.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from silverpay.sources.schemas import (
    SOURCE_COLUMNS,
    STATUS_NAME_COLUMNS,
    content_columns,
    id_column,
)
from tests.support import write_rows

# Synthetic edge-case strings.
TEXTS = [
    *(
        "",
        " ",
        "   ",
        "\t",
        "\n",
        "\r",
        "\u00a0",
        "NULL",
        "null",
        "\\N",
        "n/a",
        '\0"\0',
    ),
    *(
        "abc",
        "Abc",
        "ABC ",
        "abc  ",
        " abc",
        "Étage",
        "étage",
        "e\u0301tage",
        "İ",
        "\u212a",
        "k",
    ),
    *(
        "夜勤",
        "ok 😀",
        "\uffee",
        'say "hi"',
        '"',
        "a,b",
        "back\\slash\\",
        "two\r\nlines",
        "#1",
    ),
    *(
        "x" * 888,
        "x" * 889,
        "x" * 888 + " ",
        "😀" * 888,
        "😀" * 889,
        " " * 900,
        "y" * 20_000,
    ),
]
LABELS = [
    "Regular",
    "Regular",
    "Overtime",
    "regular ",
    "",
    "L" * 21,
    "W" * 50 + " ",
    "D" * 101,
]

_BOUNDARY_IDS = [-(2**63) + 1, -(2**31) - 1, -5, 0, 2**31 - 1, 2**31, 2**63 - 1]
_TIMECARD_IDS = [*_BOUNDARY_IDS, *range(1, 34)]
_DAYS = [date(2024, 3, 3) + timedelta(days) for days in range(16)] + [
    *(
        date(1900, 1, 1),
        date(2023, 12, 31),
        date(2024, 7, 31),
        date(2024, 8, 1),
        date(2024, 9, 30),
    ),
    *(date(2024, 10, 1), date(2024, 10, 31), date(2024, 11, 1), date(2024, 11, 3)),
    *(date(2024, 12, 8), date(2025, 3, 9)),
]
# DST in the test time zone: 02:30 does not exist on 2024-03-10; 01:30 occurs twice on 2024-11-03.
_TIMES_OF_DAY = [
    "00:00:00",
    "01:30:00.5",
    "02:30:00",
    "07:00:00.499999",
    "19:00:00",
    "23:59:59.997",
]
_AMOUNTS = [
    "0",
    "0.005",
    "-0.005",
    "0.0049",
    "12.345",
    "-12.345",
    "480",
    "480",
    "9" * 15 + ".99",
]
_HOURS = ["0", "0.004", "-8", "0.5", "7.995", "12", "12", "39.995"]


def write_edge_case_tables(output_dir, seed=7):
    """Write all bronze tables under ``output_dir`` and return its path."""
    rng = random.Random(seed)
    for source, ids in {
        "payroll_details": [*_BOUNDARY_IDS, *range(1, 500)],
        "other_payments": [*_BOUNDARY_IDS, *range(400, 600)],
        "timecards": _TIMECARD_IDS[:-3],
    }.items():
        rows = _random_versions(rng, source, ids)
        rng.shuffle(rows)
        write_rows(output_dir, source, rows[::2])
        write_rows(output_dir, source, rows[1::2])
    for source in (
        "facilities",
        "line_item_types",
        "payment_types",
        *STATUS_NAME_COLUMNS,
    ):
        write_rows(
            output_dir,
            source,
            [_random_lookup_row(rng, source, id_) for id_ in range(-1, 7)],
        )
    write_rows(output_dir, "work_week_dates", _random_calendar(rng))
    return str(output_dir)


def _random_versions(rng, source, ids):
    """Generate a few versions per record, including duplicate rows.

    Some records start from the previous record's content, creating duplicates across IDs.
    """
    columns = content_columns(source)
    rows = []
    state = {}
    for id_ in ids:
        if not state or rng.random() > 0.1:
            state = {name: _random_value(rng, source, name) for name in columns}
        for version in sorted(rng.sample([-3, 0, 1, 2, 5, 2**40], rng.randint(1, 4))):
            changed_columns = rng.sample(columns, rng.choice([0, 0, 1, 1, 2, 8]))
            state = state | {
                name: _random_value(rng, source, name) for name in changed_columns
            }
            changed_at = _random_timestamp(rng)
            delay = timedelta(
                hours=rng.choice([0, 24, 24, 900]), microseconds=rng.randint(0, 1)
            )
            metadata = {"row_version": version, "changed_at": changed_at}
            row = {
                id_column(source): id_,
                **metadata,
                "landed_at": changed_at + delay,
                **state,
            }
            rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    return rows


def _random_lookup_row(rng, source, id_):
    row = {name: _random_value(rng, source, name) for name in content_columns(source)}
    metadata = (
        {"landed_at": _random_timestamp(rng)}
        if "landed_at" in SOURCE_COLUMNS[source]
        else {}
    )
    return {id_column(source): id_, **row, **metadata}


def _random_calendar(rng):
    """Generate variable-length weeks with overlaps, duplicates, gaps, inverted ranges and nulls."""
    spans = [(date(2024, 3, 3), 6), (date(2024, 3, 10), 6), (date(2024, 3, 10), 6)]
    spans += [
        (rng.choice(_DAYS[17:]), rng.choice([-3, 0, 6, 6, 40])) for _ in range(14)
    ]
    rows = []
    for week_id, (start, days) in enumerate(spans):
        row = _random_lookup_row(rng, "work_week_dates", week_id)
        end = start + timedelta(days)
        rows.append(
            row
            | {
                "from_ts": _random_timestamp(rng, start),
                "to_ts": _random_timestamp(rng, end),
            }
        )
    return rows


def _random_timestamp(rng, day=None):
    return datetime.fromisoformat(
        f"{day or rng.choice(_DAYS)} {rng.choice(_TIMES_OF_DAY)}"
    )


def _random_value(rng, source, column):
    data_type = SOURCE_COLUMNS[source][column]
    if rng.random() < {"adjusted_timecard_id": 0.93, "bill_amount": 0.4}.get(
        column, 0.1
    ):
        return None
    if column.endswith("timecard_id"):
        return 1 if rng.random() < 0.3 else rng.choice(_TIMECARD_IDS)
    if column == "record_type":
        valid_types = [4, 5, 6] if source == "timecards" else [1, 2, 3]
        return rng.choice([*valid_types * 6, -1, 0, 255, 256])
    if column == "is_deleted":
        return rng.random() < 0.15
    if column in ("week_start", "week_end"):
        start = rng.choice(
            [date(2024, 3, 3), date(2024, 3, 10), date(2024, 3, 11), *_DAYS[-2:]]
        )
        return start + timedelta(6 * (column == "week_end"))
    if data_type == "timestamp_ntz":
        return _random_timestamp(rng)
    return rng.choice(
        {
            "bigint": (
                range(3) if column in ("contract_id", "week_id") else range(-1, 9)
            ),
            "int": range(5),
            "boolean": [True, False],
            "date": _DAYS,
            "string": TEXTS if column in ("comments", "processed_by") else LABELS,
            "decimal(9,4)": list(map(Decimal, _HOURS)),
            "decimal(19,4)": list(map(Decimal, _AMOUNTS)),
        }[data_type]
    )
