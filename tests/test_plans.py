"""Tests for the physical plan properties that determine whether queries scale to large inputs."""

import re

import pytest

from tests.support.plans import plan_of
from tillworks.catalogue import discover_queries

# Maximum number of shuffles allowed on a large input for each query that runs as a single plan.
SHUFFLE_COUNTS = {
    "lake_valid_rows": 0,
    "warehouse_valid_rows": 0,
    "null_rows": 0,
    "csv_scan_typed": 0,
    "rule_profile_disagreements": 0,
    "jsonl_event_scan": 0,
    "event_time_normalize": 0,
    "check_type_bounds": 1,
    "check_unique": 1,
    "delivery_quality": 1,
    "dlq_unresolved": 1,
    "event_schema_drift": 1,
    "approx_active_customers": 2,
    "approx_hot_keys": 2,
    "approx_staging_cardinality": 2,
    "duplicate_transactions": 2,
    "top_customers": 2,
    "etl_summary": 3,
    "region_daily_sales": 3,
    "top_customers_by_region_month": 3,
    "sales_subtotals": 4,
}


@pytest.fixture
def plan(spark, sample_dir, configure):
    """Get a catalogue query's plan, treating the input as too large for explicit repartitioning."""
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    return lambda query: plan_of(discover_queries()[query](spark, sample_dir))


@pytest.mark.parametrize("query", SHUFFLE_COUNTS)
def test_plan_is_jvm_only_and_within_shuffle_limit(plan, query):
    operators = re.findall(r"^\(\d+\) (\w+)", plan(query), re.MULTILINE)
    assert "Scan" in operators
    assert operators.count("Exchange") <= SHUFFLE_COUNTS[query]
    assert not [
        name
        for name in operators
        if re.search("Python|Pandas|Cartesian|NestedLoop", name)
    ]


def test_deduplication_uses_partial_aggregation_before_shuffle(plan):
    before_first_shuffle, _ = re.split(
        r"\(\d+\) Exchange", plan("region_daily_sales"), maxsplit=1
    )
    assert "partial_min(struct(" in before_first_shuffle


def test_validation_evaluates_each_regex_once(plan):
    assert plan("lake_valid_rows").count("RLIKE") == 3


@pytest.mark.parametrize(
    "query", ["jsonl_event_scan", "event_time_normalize", "dlq_unresolved"]
)
def test_each_json_line_is_parsed_once(plan, query):
    assert plan(query).count("parseJson") == 1


def test_scan_uses_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("duplicate_transactions")
    assert "ReadSchema: struct<transaction_id:string>" in plan_text
    assert "PushedFilters: [IsNotNull(transaction_id)" in plan_text


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("top_customers")
    assert "row_number(), 10, Partial" in plan("top_customers_by_region_month")
