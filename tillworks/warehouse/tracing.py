"""Trace individual lines and transactions through a warehouse load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, min_by, struct, when

from tillworks.functions.text import filled
from tillworks.operators.dedup import group_by_text
from tillworks.operators.joins import lookup
from tillworks.plans.execution import materialize
from tillworks.schemas import TRANSACTION_COLUMNS
from tillworks.sources.csv_files import split_lines
from tillworks.warehouse.model import FACT_TABLE
from tillworks.warehouse.rules import WAREHOUSE_RULES, DEDUP_ORDER
from tillworks.warehouse.store import Warehouse

_LINE_LOCATION_COLUMNS = ("source_file", "line_no")


def classify_line_outcomes(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Return the ``outcome`` and transaction key of each data line in a completed load.

    The outcome is ``too_few_fields``, ``too_many_fields``, ``invalid``, ``loaded`` or
    ``duplicate``. Among lines with equal values, the first by file and line number counts as loaded.
    """
    field_count = col("field_count")
    expected_count = len(TRANSACTION_COLUMNS)
    reject_reason = (
        when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
        .when(col("failed_columns") != "", "invalid")
    )
    validated = materialize(
        WAREHOUSE_RULES.judge(split_lines(lines)).select(
            *_LINE_LOCATION_COLUMNS,
            "field_count",
            reject_reason.alias("fault"),
            when(reject_reason.isNull(), col("transaction_id")).alias("transaction_id"),
            _dedup_sort_key().alias("rank"),
        )
    )
    loaded_line = min_by(
        struct(*_LINE_LOCATION_COLUMNS), struct("rank", *_LINE_LOCATION_COLUMNS)
    ).alias("loaded_at")
    facts = (
        group_by_text(validated.filter("fault IS NULL"), "transaction_id")
        .agg(loaded_line)
        .join(
            warehouse.read(FACT_TABLE).select("transaction_id", "transaction_key"),
            "transaction_id",
        )
    )
    outcome = coalesce(
        "fault", _dedup_outcome(col("loaded_at") == struct(*_LINE_LOCATION_COLUMNS))
    )
    return lookup(validated.drop("rank"), materialize(facts), "transaction_id").select(
        *_LINE_LOCATION_COLUMNS,
        "field_count",
        outcome.alias("outcome"),
        "transaction_key",
    )


def trace_transaction(staging: DataFrame, transaction_id: str) -> DataFrame:
    """Return each distinct staged version of a transaction with its row count and ``outcome``.

    The outcome is ``invalid``, ``loaded`` if the values match the fact, or otherwise ``duplicate``.
    Empty strings are treated as null. If the input has an ``ingestion_date`` column, the first and
    last ingestion dates are included.
    """
    aggregations = [count("*").alias("staged_rows")]
    if "ingestion_date" in staging.columns:
        aggregations.append(F.min("ingestion_date").alias("first_ingestion_date"))
        aggregations.append(F.max("ingestion_date").alias("last_ingestion_date"))
    versions = (
        staging.filter(col("transaction_id") == transaction_id)
        .groupBy(*(filled(col(name)).alias(name) for name in TRANSACTION_COLUMNS))
        .agg(*aggregations)
    )
    sort_key = when(col("failed_columns") == "", _dedup_sort_key()).alias("rank")
    ranked = materialize(
        WAREHOUSE_RULES.judge(versions).select(*versions.columns, sort_key)
    )
    is_loaded = col("rank") == ranked.agg(F.min("rank")).scalar()
    outcome = when(isnull("rank"), "invalid").otherwise(_dedup_outcome(is_loaded))
    return ranked.select(*versions.columns, outcome.alias("outcome"))


def _dedup_sort_key() -> Column:
    return struct(*(f"typed_{name}" for name in DEDUP_ORDER))


def _dedup_outcome(is_loaded: Column) -> Column:
    return when(is_loaded, "loaded").otherwise("duplicate")
