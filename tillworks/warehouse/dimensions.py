"""Build and incrementally load dimension tables.

Members are extracted from all staging rows, including invalid ones, so a customer whose only sale
was rejected still appears in the dimension and is reported as inactive.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.functions.dates import date_parts, date_key, to_day
from tillworks.operators.numbering import number_rows
from tillworks.plans.execution import materialize, run_for_each, with_pushdown_barrier
from tillworks.warehouse.model import DIMENSIONS, SCHEMAS
from tillworks.warehouse.rules import usable_id
from tillworks.warehouse.store import Warehouse, get_max_key


def build_dimensions(
    staging: DataFrame, names: Collection[str] = tuple(DIMENSIONS)
) -> dict[str, DataFrame]:
    """Build dimensions by table name, with keys from 1 in ID byte order, or yyyyMMdd for dates."""

    def build_dimension(name: str) -> DataFrame:
        members = _extract_members(staging, name)
        return (
            _with_date_keys(members)
            if name == "date"
            else _with_surrogate_keys(members, name, 0)
        )

    dimensions = run_for_each(staging.sparkSession, names, build_dimension)
    return {DIMENSIONS[name].table: df for name, df in dimensions.items()}


def merge_dimensions(
    warehouse: Warehouse, staging: DataFrame, names: Collection[str] = tuple(DIMENSIONS)
) -> dict[str, DataFrame]:
    """Insert new members into the stored dimensions and return them by dimension name.

    Existing members keep their surrogate keys. New IDs are numbered in byte order, continuing from
    the maximum key. The same applies to new dates, unless all existing date keys are yyyyMMdd.
    """

    def merge_dimension(name: str) -> DataFrame:
        table, key, natural_key = DIMENSIONS[name]
        journal = warehouse.journal(table)
        journal.recover()
        existing = journal.table.read_or_empty()
        new_members = _extract_members(staging, name).join(
            existing, natural_key, "left_anti"
        )
        if (
            name == "date"
            and existing.filter(col(key) != date_key(col(natural_key))).isEmpty()
        ):
            inserts = _with_date_keys(new_members)
        else:
            inserts = _with_surrogate_keys(
                new_members, name, get_max_key(existing, key)
            )
        journal.commit(inserts)
        return inserts

    return run_for_each(warehouse.spark, names, merge_dimension)


def _extract_members(staging: DataFrame, name: str) -> DataFrame:
    natural_key = DIMENSIONS[name].member
    if name != "date":
        return (
            staging.select(natural_key)
            .filter(usable_id(col(natural_key)).isNotNull())
            .distinct()
        )
    date_strings = staging.select("transaction_date").distinct()
    dates = with_pushdown_barrier(
        date_strings, natural_key, to_day(col("transaction_date"))
    ).select(natural_key)
    return dates.dropna().withColumns(date_parts(col(natural_key)))


def _with_date_keys(dates: DataFrame) -> DataFrame:
    keyed = dates.withColumn("date_key", date_key(col("full_date")).cast("long"))
    return materialize(keyed.select(*SCHEMAS["dim_date"].names))


def _with_surrogate_keys(members: DataFrame, name: str, key_offset: int) -> DataFrame:
    table, key, natural_key = DIMENSIONS[name]
    return number_rows(members, [natural_key], key, key_offset).select(
        *SCHEMAS[table].names
    )
