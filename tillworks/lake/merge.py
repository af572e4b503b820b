"""Upsert incoming sales into an existing lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from tillworks.lake.rules import (
    DATE_PARTITION_FIELDS,
    SALE_DATE_COLUMN,
    DEDUP_ORDER,
    deduplicate_sales,
    with_date_partitions,
)
from tillworks.lake.zones import Lake
from tillworks.plans.execution import materialize, materialized
from tillworks.sources.journal import KeySearch
from tillworks.sources.parquet_table import Partition

_MERGE_KEY = "transaction_id"


def merge_sales(lake: Lake, sales_df: DataFrame) -> set[Partition]:
    """Upsert ``sales_df`` by transaction ID, update the totals and return the affected partitions.

    An existing sale is replaced by a duplicate that sorts earlier in ``DEDUP_ORDER``, which may
    change its region or date. Only partitions that lose a row are rewritten; others are appended to.
    Only partitions containing an incoming ID are read, and sales with a new, unique ID are appended
    directly. ``sales_df`` is evaluated several times, so cache it if it is expensive to compute.
    """
    lake.admit()
    with (
        lake.journal.split_contested(sales_df) as (
            conflicting_df,
            unique_df,
            key_search,
        ),
        materialized(
            with_date_partitions(deduplicate_sales(conflicting_df))
        ) as deduplicated_df,
    ):
        unique_df = with_date_partitions(unique_df)
        if not lake.processed.exists():
            return lake.journal.commit(
                deduplicated_df.unionByName(unique_df), at_hand=True
            )

        with materialized(
            _find_upserts(lake, deduplicated_df, key_search)
        ) as changes_df:
            superseded_df = changes_df.filter("rival_day IS NOT NULL").select(
                _MERGE_KEY, "rival.*", "rival_day.*"
            )
            upserts_df = changes_df.drop("rival", "rival_day").unionByName(unique_df)
            return lake.journal.upsert(upserts_df, superseded_df, _MERGE_KEY)


def _find_upserts(
    lake: Lake, incoming_df: DataFrame, key_search: KeySearch | None
) -> DataFrame:
    """Return sales that are new or supersede an existing row (``rival``, dated ``rival_day``)."""
    existing_df = lake.journal.rows_with_keys(incoming_df, key_search).select(
        _MERGE_KEY,
        struct(*DEDUP_ORDER).alias("rival"),
        struct(*DATE_PARTITION_FIELDS).alias("rival_day"),
    )
    should_upsert = isnull("rival") | (struct(*DEDUP_ORDER) < col("rival"))
    return incoming_df.join(existing_df, _MERGE_KEY, "left").filter(should_upsert)


def merge_and_list_changes(lake: Lake, sales_df: DataFrame) -> DataFrame:
    """Run ``merge_sales`` and return the curated totals it inserted, updated or deleted."""
    lake.recover()
    curated = lake.curated
    snapshot_df = materialize(curated.read_or_empty())
    with materialized(sales_df) as incoming_df:
        partitions = merge_sales(lake, incoming_df)
    return diff_daily_totals(
        snapshot_df.filter(curated.is_in(partitions)),
        curated.read_partitions(partitions),
    )


def diff_daily_totals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the daily region totals that differ between two snapshots, with old and new values."""
    join_keys = ["region_id", SALE_DATE_COLUMN]
    measures = {
        "count": "transaction_count",
        "quantity": "total_quantity",
        "sales": "total_sales",
    }
    measures_struct = struct(*measures.values())
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    comparison_columns = (
        col(f"{version}.{column}").alias(f"{version}_{measure}")
        for measure, column in measures.items()
        for version in ("old", "new")
    )
    return (
        old_df.select(*join_keys, measures_struct.alias("old"))
        .join(
            new_df.select(*join_keys, measures_struct.alias("new")), join_keys, "full"
        )
        .filter("old IS DISTINCT FROM new")
        .select(*join_keys, change_type.alias("change_type"), *comparison_columns)
    )
