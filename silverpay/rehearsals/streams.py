"""Dry runs of the streaming jobs, replaying bronze tables out of order with a restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from silverpay.conform.calendar import calendar_weeks
from silverpay.functions.text import to_hex
from silverpay.loads.spine import ENTRY_KEY
from silverpay.model import tables
from silverpay.plans.build import create_facts_by_month
from silverpay.rehearsals.runs import DEFAULT_LOAD_TIMES
from silverpay.session import run_concurrently
from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import FACT_SOURCES
from silverpay.storage.scratch import create_scratch_folder
from silverpay.storage.store import TableStore
from silverpay.streaming import headers, loads, totals
from silverpay.streaming.feeds import read_source_stream


def replay(
    bronze: Bronze,
    sources: Sequence[str],
    make_writer: Callable[..., DataStreamWriter],
    num_batches: int = 3,
) -> TableStore:
    """Replay full bronze tables through a streaming job and return the scratch store it wrote to.

    Rows are hashed into input batches regardless of id, version or time, and each becomes roughly
    one micro-batch. The job stops before the last batch lands and restarts from its checkpoint.
    ``make_writer`` receives the store and one stream per source.
    """
    spark = bronze.spark
    scratch_dir = create_scratch_folder(bronze.spark)
    batch_expr = F.expr(f"pmod(xxhash64(monotonically_increasing_id()), {num_batches})")

    def stage_batches(source: str) -> int:
        df = bronze.table(source).withColumn("delivery", batch_expr)
        df.write.partitionBy("delivery").parquet(scratch_dir.url(f"waiting/{source}"))
        scratch_dir.make(f"landed/{source}")
        return max(len(scratch_dir.names(f"waiting/{source}/delivery=0")), 1)

    batch_sizes = run_concurrently(
        spark, *(partial(stage_batches, source) for source in sources)
    )
    create_facts_by_month(TableStore(spark, scratch_dir.url("tables")))
    for batch_ids in (range(num_batches - 1), [num_batches - 1]):
        for batch_path in (
            f"{source}/delivery={batch_id}"
            for source in sources
            for batch_id in batch_ids
        ):
            if scratch_dir.exists(f"waiting/{batch_path}"):
                scratch_dir.move(f"waiting/{batch_path}", f"landed/{batch_path}")
        store = TableStore(spark, scratch_dir.url("tables"))
        streams = (
            read_source_stream(
                spark, scratch_dir.url(f"landed/{source}"), source, files_per_trigger
            )
            for source, files_per_trigger in zip(sources, batch_sizes)
        )
        writer = make_writer(store, *streams).option(
            "checkpointLocation", scratch_dir.url("checkpoint")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    return store


def stream_comments_dictionary(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Populate the comment dictionary from the streams of both fact sources."""
    store = replay(Bronze(spark, bronze_path), FACT_SOURCES, loads.comment_writer)
    return store.read(tables.COMMENTS.name).select(
        to_hex("comment_hash").alias("comment_hash"), "comments", "comment_id"
    )


def stream_spine_append(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Assign spine ids to entries from the streams of both fact sources."""
    store = replay(Bronze(spark, bronze_path), FACT_SOURCES, loads.spine_writer)
    return store.read(tables.SPINE.name).select(*ENTRY_KEY, "pay_bill_id")


def stream_payroll_upsert(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Upsert the payroll fact from a stream with duplicate and out-of-order versions."""
    bronze = Bronze(spark, bronze_path).only("payroll_details")
    make_writer = partial(
        loads.payroll_writer, lists=bronze, clock=lambda: DEFAULT_LOAD_TIMES.second
    )
    store = replay(bronze, ["payroll_details"], make_writer)
    return store.read(tables.PAYROLL_DETAILS.name).select(
        "payroll_detail_id",
        "row_version",
        "timecard_id",
        "record_type",
        "shift_date",
        "bronze_created_date",
        "quantity",
        "amount",
        "processed_at",
        "is_deleted",
    )


def stream_other_payments_split(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Load the pay and bill facts from one stream and return their union."""
    bronze = Bronze(spark, bronze_path).only("other_payments")
    make_writer = partial(
        loads.payment_writer, lists=bronze, clock=lambda: DEFAULT_LOAD_TIMES.second
    )
    store = replay(bronze, ["other_payments"], make_writer)
    pay_df = store.read(tables.OTHER_PAYMENTS_PAY.name)
    bill_df = store.read(tables.OTHER_PAYMENTS_BILL.name)
    return pay_df.unionByName(bill_df).select(
        "pay_bill_type",
        "other_payment_id",
        "row_version",
        "timecard_id",
        "amount",
        "processed_at",
        "is_deleted",
    )


def stream_weekly_totals(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Aggregate hours and amounts per work week, retracting values from superseded versions."""
    bronze = Bronze(spark, bronze_path)
    make_writer = partial(totals.weekly_totals_writer, weeks=calendar_weeks(bronze))
    return replay(bronze, ["payroll_details"], make_writer).read(totals.WEEKLY_TOTALS)


def stream_landing_monitor(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Count the deliveries, duplicates and late-arriving versions in the payroll stream."""
    store = replay(
        Bronze(spark, bronze_path), ["payroll_details"], totals.landing_monitor_writer
    )
    return store.read(totals.LANDING_COUNTS)


def stream_lines_with_timecards(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Join the payroll line and timecard streams, applying later updates from either side."""
    sources = ["payroll_details", "timecards"]
    store = replay(Bronze(spark, bronze_path), sources, headers.header_join_writer)
    joined_table = headers.LINES_WITH_HEADERS
    return store.read(joined_table.name).drop(*joined_table.bookkeeping)
