"""Full refresh: stage the source data, then rebuild, audit and publish the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup_all
from tillworks.operators.numbering import number_rows
from tillworks.plans.execution import run_concurrently
from tillworks.warehouse.audit import enforce_constraints
from tillworks.warehouse.dimensions import build_dimensions
from tillworks.warehouse.model import (
    DAILY_FACT_TABLE,
    DIMENSIONS,
    FACT_TABLE,
    SCHEMAS,
    Star,
    aggregate_daily_facts,
)
from tillworks.warehouse.rules import winning_rows
from tillworks.warehouse.staging import StagingLoader
from tillworks.warehouse.store import STAGING_TABLE, Warehouse

# Metric label for each table's row count.
COUNT_LABELS = {
    STAGING_TABLE: "STAGING_ROWS",
    FACT_TABLE: "FACT_ROWS",
    "dim_customer": "CUSTOMERS",
    "dim_product": "PRODUCTS",
    "dim_region": "REGIONS",
    "dim_date": "DATES",
    DAILY_FACT_TABLE: "DAILY_REGION_ROWS",
}


def full_refresh(
    warehouse: Warehouse, source_path: str, loader: StagingLoader = StagingLoader()
) -> DataFrame:
    """Reload the warehouse from the CSV files at ``source_path`` and return its ``row_counts``."""
    refresh(warehouse, loader.rows_of_files(warehouse, source_path))
    return row_counts(warehouse)


def refresh(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Overwrite staging with the string rows in ``raw_df`` and rebuild the star schema from it.

    Follows write-audit-publish: tables are written to a draft, audited as stored, then published
    atomically. A failure or constraint violation leaves the existing tables unchanged. Surrogate
    keys are regenerated.
    """
    draft = warehouse.draft()
    draft.replace({STAGING_TABLE: raw_df})
    draft.replace(build_star(draft.read(STAGING_TABLE)))
    draft_tables = {name: draft.read(name) for name in Star._fields}

    def audit_star_schema() -> None:
        enforce_constraints(draft_tables, Star._fields)

    def build_and_audit_daily_facts() -> None:
        draft.replace(
            {DAILY_FACT_TABLE: aggregate_daily_facts(draft_tables[FACT_TABLE])}
        )
        enforce_constraints(
            draft_tables | {DAILY_FACT_TABLE: draft.read(DAILY_FACT_TABLE)},
            [DAILY_FACT_TABLE],
        )

    run_concurrently(
        warehouse.spark,
        audit_star_schema,
        build_and_audit_daily_facts,
        lambda: draft.index_facts(draft_tables[FACT_TABLE]),
    )
    warehouse.publish(draft)
    warehouse.register_views()


def build_star(staging: DataFrame) -> dict[str, DataFrame]:
    """Build the four dimensions and the transaction fact from ``staging``, keyed by table name."""
    dimensions, transactions = run_concurrently(
        staging.sparkSession,
        lambda: build_dimensions(staging),
        lambda: number_rows(
            winning_rows(staging), ["transaction_id"], "transaction_key"
        ),
    )
    key_lookups = {
        natural_key: dimensions[table].select(key, natural_key)
        for table, key, natural_key in DIMENSIONS.values()
    }
    return dimensions | {FACT_TABLE: as_facts(transactions, key_lookups)}


def as_facts(
    transactions: DataFrame, key_lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Build fact rows by replacing natural keys with dimension surrogate keys.

    ``transactions`` must already be deduplicated and have a ``transaction_key``.
    """
    facts = lookup_all(transactions, key_lookups).withColumn(
        "transaction_count", lit(1)
    )
    return facts.select(*SCHEMAS[FACT_TABLE].names)


def row_counts(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's row count as ``metric`` and ``value`` columns."""
    counts = (
        warehouse.read(name).agg(lit(label).alias("metric"), count("*").alias("value"))
        for name, label in COUNT_LABELS.items()
    )
    return union_all(counts).orderBy("metric")
