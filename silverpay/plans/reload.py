"""Full reload, which preserves spine ids, and full rebuild, which regenerates them."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from silverpay.loads.dimensions import (
    CODE_LISTS,
    REFRESH_JOBS,
    hash_encoding,
    seed_code_list,
)
from silverpay.loads.facts import ENTRY_FACTS, reloaded_fact
from silverpay.loads.spine import (
    ENTRY_KEY,
    STALE_SPINE,
    refresh_spine,
    stage_spine_reload,
    remap_pay_details,
    require_finished_rebuild,
    stored_entries,
)
from silverpay.model.tables import (
    ALL_TABLES,
    COMMENTS,
    LINE_TYPES,
    PAY_DETAILS,
    SPINE,
    STATUSES,
)
from silverpay.operators.inserts import get_or_create_table
from silverpay.plans.refresh import refresh_dimensions, refresh_facts
from silverpay.session import run_concurrently
from silverpay.sources.bronze import Bronze
from silverpay.storage.store import TableStore

# Mapping table where a rebuild writes each entry's ``old_id`` and ``new_id``.
ID_MAP = "spine_id_map"


def full_reload(bronze: Bronze, silver: TableStore, load_time: datetime) -> None:
    """Overwrite the three fact tables and the spine from the current bronze data.

    Entries no longer in the source are deleted and their pay details quarantined; all others keep
    their ids. The five tables are written and audited first, then published together.
    """
    require_finished_rebuild(silver)
    refresh_dimensions(bronze, silver, [STATUSES, LINE_TYPES, COMMENTS])
    reload_jobs = (
        partial(reloaded_fact, bronze, silver, fact, load_time) for fact in ENTRY_FACTS
    )
    staged_facts = run_concurrently(silver.spark, *reload_jobs)
    staged_spine = stage_spine_reload(silver, stored_entries(staged_facts))
    identity_map_df = staged_spine.rows().selectExpr(
        "pay_bill_id AS old_id", "pay_bill_id AS new_id"
    )
    staged_pay_details = remap_pay_details(
        silver, identity_map_df, staged_spine.version + 1
    )
    silver.publish_together([*staged_facts, staged_spine, staged_pay_details])


def drop_layer(silver: TableStore) -> list[str]:
    """Drop all existing tables except facilities and pay details, and return their names.

    The current spine version is first recorded on the pay details table, so a rebuild can remap
    its ids even after being interrupted and restarted.
    """
    pay_details = get_or_create_table(silver, PAY_DETAILS)
    if silver.exists(SPINE.name) and not pay_details.properties.get(STALE_SPINE):
        silver.publish(
            pay_details, **{STALE_SPINE: silver.snapshot(SPINE.name).version}
        )
    return [
        table.name
        for table in ALL_TABLES
        if table != PAY_DETAILS and silver.drop(table.name)
    ]


def drop_and_rebuild(bronze: Bronze, silver: TableStore, load_time: datetime) -> None:
    """Drop and reload the layer, then remap the remaining pay details to the new spine ids.

    Ids are assigned from 1 in natural key order, so they are deterministic for a given bronze.
    Tables use their declared schema but keep their partition column and hash encoding.
    """
    partition_columns = {
        table: get_or_create_table(silver, table).partition_by for table in ALL_TABLES
    }
    encoding = hash_encoding(silver)
    drop_layer(silver)
    for table, partition_by in partition_columns.items():
        silver.create(table.name, table.columns, partition_by, table.cluster_by)
    silver.publish(silver.snapshot(COMMENTS.name), hash_encoding=encoding)
    run_concurrently(
        silver.spark,
        *(partial(job, bronze, silver) for job in REFRESH_JOBS.values()),
        *(partial(seed_code_list, silver, table, load_time) for table in CODE_LISTS),
    )
    refresh_facts(bronze, silver, load_time)
    refresh_spine(silver)

    old_spine = silver.snapshot(
        SPINE.name, silver.snapshot(PAY_DETAILS.name).properties[STALE_SPINE]
    )
    old_ids_df = old_spine.rows().withColumnRenamed(SPINE.key, "old_id")
    new_ids_df = silver.read(SPINE.name).withColumnRenamed(SPINE.key, "new_id")
    id_map_df = silver.save(
        ID_MAP, old_ids_df.join(new_ids_df, ENTRY_KEY, "full")
    ).rows()
    silver.publish(
        remap_pay_details(silver, id_map_df, silver.snapshot(SPINE.name).version)
    )
