"""Predefined warehouse loads and audits for a sales dataset.

Each load writes to a warehouse in a work folder and returns the data it stored.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillworks import storage
from tillworks.operators import constraints
from tillworks.operators.expectations import MetricValue, run_suite, sql_check
from tillworks.operators.frames import union_all
from tillworks.plans.execution import run_concurrently
from tillworks.schemas import MONEY
from tillworks.sources.dataset import (
    REPORTING_DAY,
    read_delivered_lines,
    read_deliveries,
    read_table,
    register_tables,
)
from tillworks.warehouse import acceptance, load, merge, tracing
from tillworks.warehouse.audit import find_constraint_violations
from tillworks.warehouse.dimensions import build_dimensions, merge_dimensions
from tillworks.warehouse.model import (
    DAILY_FACT_TABLE,
    DIMENSIONS,
    FACT_TABLE,
    ID_DIMENSIONS,
    SCHEMAS,
    UNIQUE_KEYS,
    aggregate_daily_facts,
    read_star_schema,
)
from tillworks.warehouse.rules import WAREHOUSE_RULES, staging_bounds
from tillworks.warehouse.staging import StagingLoader, find_malformed_lines
from tillworks.warehouse.store import STAGING_TABLE, Warehouse

# The sentinel value that tills send when the transaction id is missing.
PLACEHOLDER_ID = "S000000000000"

# Data quality checks for a sales dataset, as (name, query, expected value).
DATASET_CHECKS = (
    (
        "staged_id_rows",
        f"SELECT count(*) FROM raw_transactions WHERE transaction_id = '{PLACEHOLDER_ID}'",
        2,
    ),
    (
        "staged_null_ids",
        "SELECT count_if(nvl(transaction_id, '') = '') FROM raw_transactions",
        0,
    ),
    ("negative_facts", "SELECT count(*) FROM wh_fact WHERE transaction_amount < 0", 0),
    ("payment_methods", "SELECT count(DISTINCT payment_method) FROM wh_fact", 4),
    (
        "closed_month_sales",
        "SELECT sum(transaction_amount) FROM wh_fact JOIN wh_date USING (date_key)"
        " WHERE year = 2024 AND month = 12",
        None,
    ),
    ("pending_sales", "SELECT sum(transaction_amount) FROM wh_fact_pending", None),
)


def csv_stage_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the source files as strings, including invalid values and duplicates."""
    warehouse = _create_warehouse(spark)
    lines = read_delivered_lines(spark, data_dir)
    warehouse.replace({STAGING_TABLE: StagingLoader().rows_of_lines(warehouse, lines)})
    return warehouse.read(STAGING_TABLE)


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that staging quarantines for their field count, with file and line number."""
    return find_malformed_lines(read_delivered_lines(spark, data_dir))


def warehouse_file_load(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the warehouse from the source files and return the outcome of each line."""
    warehouse = _create_warehouse(spark)
    lines = read_delivered_lines(spark, data_dir)
    load.refresh(warehouse, StagingLoader(strict).rows_of_lines(warehouse, lines))
    return tracing.classify_line_outcomes(warehouse, lines)


def transaction_trace(
    spark: SparkSession, data_dir: str, transaction_id: str = PLACEHOLDER_ID
) -> DataFrame:
    """Return each version of a transaction with its row count, ingestion dates and load outcome."""
    return tracing.trace_transaction(read_deliveries(spark, data_dir), transaction_id)


def expectation_suite(
    spark: SparkSession,
    data_dir: str,
    checks: Iterable[tuple[str, str, MetricValue]] = DATASET_CHECKS,
) -> DataFrame:
    """Run SQL checks on the dataset's tables and compare each result with its expected value."""
    register_tables(spark, data_dir)
    return run_suite(spark, (sql_check(spark, *check) for check in checks)).results


def warehouse_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed source rows that pass warehouse validation, before deduplication."""
    return WAREHOUSE_RULES.valid_rows(read_deliveries(spark, data_dir))


def id_dimensions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer, product and region dimensions from the source and return their union."""
    warehouse = _create_warehouse(spark)
    warehouse.replace(build_dimensions(read_deliveries(spark, data_dir), ID_DIMENSIONS))
    return union_all(_read_dimension_members(warehouse, name) for name in ID_DIMENSIONS)


def date_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension with only the dates present in the source."""
    warehouse = _create_warehouse(spark)
    warehouse.replace(build_dimensions(read_deliveries(spark, data_dir), ["date"]))
    return warehouse.read("dim_date").withColumn(
        "date_key", col("date_key").cast("int")
    )


def fact_transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction fact table, keyed by dimensions built from the same source rows."""
    warehouse = _create_warehouse(spark)
    warehouse.replace(load.build_star(read_deliveries(spark, data_dir)))
    return warehouse.read(FACT_TABLE).withColumn(
        "date_key", col("date_key").cast("int")
    )


def fact_region_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the region-day fact table from the existing transaction facts."""
    warehouse = _create_warehouse(spark)
    warehouse.replace(
        {
            DAILY_FACT_TABLE: aggregate_daily_facts(
                read_star_schema(spark, data_dir).fact_transactions
            )
        }
    )
    return warehouse.read(DAILY_FACT_TABLE).withColumn(
        "total_sales", col("total_sales").cast(MONEY)
    )


def warehouse_acceptance_checks(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Load the warehouse, then reconcile the stored tables against source metrics."""
    warehouse = _create_warehouse(spark)
    source_df = read_deliveries(spark, data_dir)
    _, expected = run_concurrently(
        spark,
        lambda: load.refresh(warehouse, source_df),
        lambda: acceptance.compute_source_metrics(source_df, as_of),
    )
    return acceptance.run_checks(warehouse, expected, as_of).results


def dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge source members into the existing id dimensions and return all, flagging new ones."""
    warehouse = _create_warehouse(spark)
    star = read_star_schema(spark, data_dir)
    warehouse.replace(
        {ID_DIMENSIONS[name].table: star.dimension(name) for name in ID_DIMENSIONS}
    )
    new_members = merge_dimensions(
        warehouse, read_deliveries(spark, data_dir), ID_DIMENSIONS
    )

    def flag_new_members(name: str) -> DataFrame:
        first_new_key = new_members[name].agg(F.min(ID_DIMENSIONS[name].key)).scalar()
        is_new = coalesce(col("member_key") >= first_new_key, lit(False))
        return _read_dimension_members(warehouse, name).withColumn("is_new", is_new)

    return union_all(map(flag_new_members, ID_DIMENSIONS))


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source rows and return all facts with their natural keys and merge action."""
    warehouse = _copy_existing_warehouse(spark, data_dir)
    actions = merge.merge_facts(warehouse, read_deliveries(spark, data_dir))
    star = warehouse.star()
    facts = merge.with_natural_keys(
        star, merge.with_merge_actions(star.fact_transactions, actions)
    )
    return facts.select(
        "transaction_id", "transaction_key", *merge.SALE_VALUES, "merge_action"
    )


def constrained_fact_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the valid pending facts and return each pending row's violation, if any."""
    validated = merge.insert_facts(
        _copy_existing_warehouse(spark, data_dir), _read_pending_facts(spark, data_dir)
    )
    return validated.select("transaction_key", "transaction_id", "violation")


def check_unique(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Find the keys and ids that would be duplicated if the pending facts were inserted."""
    stored = read_star_schema(spark, data_dir).fact_transactions
    tables = {"stored": stored, "pending": _read_pending_facts(spark, data_dir)}
    return constraints.find_duplicate_keys(tables, UNIQUE_KEYS[FACT_TABLE], strict)


def check_not_null(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the nulls in every column of the existing warehouse and the pending facts."""
    star = read_star_schema(spark, data_dir)
    dimensions = {
        f"wh_{name}": getattr(star, DIMENSIONS[name].table) for name in DIMENSIONS
    }
    facts = {
        "wh_fact": star.fact_transactions,
        "wh_fact_pending": _read_pending_facts(spark, data_dir),
    }
    return constraints.count_nulls(dimensions | facts, strict)


def check_foreign_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find foreign keys in the existing and pending facts with no matching dimension row."""
    star = read_star_schema(spark, data_dir)
    facts = {
        "wh_fact": star.fact_transactions,
        "wh_fact_pending": _read_pending_facts(spark, data_dir),
    }
    return constraints.find_orphan_keys(facts, star.members_by_key(*DIMENSIONS), strict)


def check_type_bounds(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the source values that are too long or too large for the warehouse's column types."""
    return constraints.count_bound_violations(
        read_deliveries(spark, data_dir), staging_bounds(), strict
    )


def star_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the constraints that would be violated if the pending facts were inserted unvalidated."""
    star = read_star_schema(spark, data_dir)
    facts = star.fact_transactions.unionByName(_read_pending_facts(spark, data_dir))
    return find_constraint_violations(
        star._asdict()
        | {FACT_TABLE: facts, DAILY_FACT_TABLE: aggregate_daily_facts(facts)}
    )


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, storage.create_work_folder(spark, "warehouse"))


def _copy_existing_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_warehouse(spark)
    warehouse.adopt(read_star_schema(spark, data_dir))
    return warehouse


def _read_pending_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wh_fact_pending", SCHEMAS[FACT_TABLE])


def _read_dimension_members(warehouse: Warehouse, name: str) -> DataFrame:
    table, key, natural_key = ID_DIMENSIONS[name]
    return warehouse.read(table).selectExpr(
        f"'{name}' AS dimension", f"{natural_key} AS member_id", f"{key} AS member_key"
    )
