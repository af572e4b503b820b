"""The warehouse's loads. The corrupted records are made up for the tests."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support.builders import (
    HEADER,
    to_csv_line,
    list_data_files,
    create_df,
    make_sale,
    create_raw_sales_df,
    write_csv,
    write_lines,
)
from tests.support.compare import collect_column, collect_rows
from tests.support.failures import failing, corrupt_parquet_files
from tests.support.plans import capture_input_row_counts, plan_of
from tillworks.operators.constraints import ConstraintError
from tillworks.reports.standard import period_total
from tillworks.sources import parquet_table
from tillworks.sources.parquet_table import ParquetTable
from tillworks.warehouse import acceptance, load, merge
from tillworks.warehouse.audit import find_constraint_violations
from tillworks.warehouse.dimensions import build_dimensions
from tillworks.warehouse.merge import insert_facts, merge_facts, with_natural_keys
from tillworks.warehouse.model import (
    DAILY_FACT_TABLE,
    FACT_TABLE,
    SCHEMAS,
    aggregate_daily_facts,
)
from tillworks.warehouse.reporting import write_reports, summarize_reports
from tillworks.warehouse.rules import WAREHOUSE_RULES
from tillworks.warehouse.staging import StagingLoader
from tillworks.warehouse.store import STAGING_TABLE, Warehouse
from tillworks.warehouse.tracing import trace_transaction

AS_OF = date(2026, 10, 3)
SHOP_METRICS = {
    "fact_rows": 30,
    "fact_duplicate_ids": 0,
    "staged_duplicate_ids": 1,
    "daily_rows": 30,
    "month_sales": Decimal("3442.50"),
    "top_customers": 10,
    "recent_regions": 4,
    "months": 1,
    "inactive_customers": 10,
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def shop(spark, shop_csv, tmp_path_factory):
    """Return a loaded warehouse shared across tests. Tests must not modify it."""
    loaded = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    load.full_refresh(loaded, shop_csv)
    return loaded


def assert_daily_facts_are_current(warehouse):
    assert collect_rows(warehouse.read(DAILY_FACT_TABLE)) == collect_rows(
        aggregate_daily_facts(warehouse.read(FACT_TABLE))
    )


def test_amounts_must_be_plain_non_negative_decimals_and_round_half_up(spark):
    amounts = ["0", "-0.00", "1.005", "-0.003", "1e3", "+5", ".5", " 5", "1" + "0" * 16]
    raw_df = create_raw_sales_df(
        spark, [make_sale(amount, transaction_amount=amount) for amount in amounts]
    )
    valid_df = WAREHOUSE_RULES.valid_rows(raw_df).select(
        "transaction_id", "transaction_amount"
    )
    assert dict(valid_df.collect()) == {"0": 0, "-0.00": 0, "1.005": Decimal("1.01")}


def test_dimension_keys_follow_byte_order_and_include_ids_from_invalid_rows(spark):
    ids = ["\t", "B", "a", "a ", "\uff5e", "\U0001f600"]
    raw_df = create_raw_sales_df(
        spark,
        [
            make_sale(None, customer_id=customer_id)
            for customer_id in [*ids, *ids, " ", "x" * 51]
        ],
    )
    (customers_df,) = build_dimensions(raw_df, ["customer"]).values()
    assert collect_rows(customers_df) == list(enumerate(ids, 1))


class TestLoadedWarehouse:
    def test_row_counts(self, shop):
        assert list(map(tuple, load.row_counts(shop).collect())) == [
            ("CUSTOMERS", 40),
            ("DAILY_REGION_ROWS", 30),
            ("DATES", 16),
            ("FACT_ROWS", 30),
            ("PRODUCTS", 7),
            ("REGIONS", 4),
            ("STAGING_ROWS", 42),
        ]

    def test_tables_are_queryable_as_sql_views(self, spark, shop):
        shop.register_views()
        first_day_df = spark.sql("""
            SELECT region_id, total_sales
            FROM fact_region_daily_sales NATURAL JOIN dim_region NATURAL JOIN dim_date
            WHERE day = 1
            """)
        assert collect_rows(first_day_df) == [
            ("R0", Decimal("100.25")),
            ("R1", Decimal("101.25")),
        ]

    def test_period_filter_prunes_fact_partitions(self, shop):
        plan = plan_of(period_total(shop.star(), 2026, 9))
        (partition_filters,) = (
            line for line in plan.splitlines() if "PartitionFilters" in line
        )
        assert ">= 202609)" in partition_filters and ">= 20260901)" in partition_filters

    def test_writes_all_five_reports(self, shop):
        reports = write_reports(shop, AS_OF)
        assert tuple(reports["top_customers"].first()) == ("C29", Decimal("129.25"))
        assert collect_rows(reports["duplicate_transactions"]) == [("T04", 2)]
        assert dict(summarize_reports(reports).groupBy("report").count().collect()) == {
            "top_customers": 10,
            "region_sales_last_days": 4,
            "month_over_month": 1,
            "duplicate_transactions": 1,
            "inactive_customers": 10,
        }

    def test_source_metrics_match_expected_values(self, shop):
        assert (
            acceptance.compute_source_metrics(shop.read(STAGING_TABLE), AS_OF)
            == SHOP_METRICS
        )

    def test_all_checks_run_when_one_fails(self, shop):
        run = acceptance.run_checks(shop, SHOP_METRICS | {"daily_rows": None}, AS_OF)
        assert (run.passed, run.failed) == (8, 1)
        assert collect_rows(run.results.filter("NOT passed")) == [
            ("daily_rows", 30, None, False)
        ]

    def test_unknown_check_raises_value_error(self, shop):
        with pytest.raises(ValueError, match="Unknown checks: fact_row"):
            acceptance.run_checks(shop, {"fact_row": 30}, AS_OF)

    def test_audit_reports_all_constraint_violations(self, spark, shop):
        invalid_rows = [(1, "x" * 51, 20260901, -1, 1, 1, None, 1, "Cash", 1)]
        tables = {name: shop.read(name) for name in SCHEMAS}
        tables[FACT_TABLE] = tables[FACT_TABLE].union(
            create_df(spark, invalid_rows, SCHEMAS[FACT_TABLE])
        )
        tables[DAILY_FACT_TABLE] = tables[DAILY_FACT_TABLE].withColumn(
            "region_key", lit(1).cast("long")
        )
        assert collect_rows(find_constraint_violations(tables)) == [
            (DAILY_FACT_TABLE, "date_key, region_key", "unique", 30),
            (FACT_TABLE, "customer_key", "foreign key", 1),
            (FACT_TABLE, "transaction_amount", "not null", 1),
            (FACT_TABLE, "transaction_id", "varchar(50)", 1),
            (FACT_TABLE, "transaction_key", "unique", 2),
        ]


def test_metric_error_fails_only_its_own_check(spark, warehouse):
    warehouse.replace({STAGING_TABLE: create_raw_sales_df(spark, [make_sale("T1")])})
    run = acceptance.run_checks(
        warehouse, {"fact_rows": 1, "staged_duplicate_ids": 0}, AS_OF
    )
    assert (run.passed, run.failed) == (1, 1)


def test_full_refresh_is_atomic(warehouse, tmp_path, monkeypatch):
    load.full_refresh(warehouse, write_csv(tmp_path / "old.csv", [make_sale("old")]))
    new_csv = write_csv(
        tmp_path / "new.csv", [make_sale("T1", customer_id="C2"), make_sale("T2")]
    )
    with monkeypatch.context() as patch, pytest.raises(ConstraintError, match="unique"):
        patch.setattr(
            load, "number_rows", lambda df, _, key: df.withColumn(key, lit(1))
        )
        load.full_refresh(warehouse, new_csv)
    assert collect_column(warehouse.read(FACT_TABLE), "transaction_id") == ["old"]
    assert collect_column(warehouse.read("dim_customer"), "customer_id") == ["C1"]

    load.full_refresh(warehouse, new_csv)
    assert collect_column(warehouse.read(FACT_TABLE), "transaction_id") == ["T1", "T2"]


def test_merge_preserves_keys_recovers_from_failure_and_is_idempotent(spark, warehouse):
    july, august = ({"transaction_date": f"2026-0{month}-01"} for month in (7, 8))
    initial_sales = [
        make_sale("T5", **july),
        make_sale("T6", **august),
        make_sale("T7"),
    ]
    merge_facts(warehouse, create_raw_sales_df(spark, initial_sales))
    july_files = list_data_files(
        Path(warehouse.table(FACT_TABLE).path, "month_key=202607")
    )

    updates_df = create_raw_sales_df(
        spark,
        [
            initial_sales[0],
            make_sale("T6"),
            make_sale("T1", customer_id="C0"),
            make_sale("T9"),
        ],
    )
    with failing(
        ParquetTable,
        "take_files",
        lambda target, _: target.path.endswith(FACT_TABLE),
        after=True,
    ):
        merge_facts(warehouse, updates_df)
    assert merge_facts(warehouse, updates_df).isEmpty()

    star = warehouse.star()
    facts_df = with_natural_keys(star, star.fact_transactions)
    assert collect_rows(
        facts_df, "transaction_key", "transaction_id", "date_key", "customer_key"
    ) == [
        (1, "T5", 20260701, 1),
        (2, "T6", 20260901, 1),
        (3, "T7", 20260901, 1),
        (4, "T1", 20260901, 2),
        (5, "T9", 20260901, 1),
    ]
    assert (
        list_data_files(Path(warehouse.table(FACT_TABLE).path, "month_key=202607"))
        == july_files
    )
    assert_daily_facts_are_current(warehouse)


def test_small_merge_reads_only_partitions_with_matching_ids(spark, shop, warehouse):
    warehouse.adopt(shop.star())
    for day in range(2, 16):
        corrupt_parquet_files(
            f"{warehouse.table(FACT_TABLE).path}/month_key=202609/date_key=202609{day:02}"
        )
    actions_df = merge_facts(
        warehouse, create_raw_sales_df(spark, [make_sale("T00"), make_sale("new")])
    )
    assert collect_rows(actions_df) == [(1, "updated"), (31, "inserted")]


def test_large_merge_shuffles_few_rows_when_matching_and_writing(
    spark, warehouse, as_if_large, monkeypatch
):
    sales = [
        make_sale(f"T{n:03}", transaction_date=f"2026-09-{n // 50 + 1:02}")
        for n in range(600)
    ]
    merge_facts(warehouse, create_raw_sales_df(spark, sales[:300]))
    match_row_counts = capture_input_row_counts(monkeypatch, merge, "winning_rows")
    repartition_row_counts = capture_input_row_counts(
        monkeypatch, parquet_table, "gather_partitions"
    )

    resent_sales = [
        sales[7] | {"quantity": "2"},
        sales[8],
        sales[400] | {"quantity": "3"},
    ]
    actions_df = merge_facts(
        warehouse, create_raw_sales_df(spark, sales[300:] + resent_sales)
    )
    assert sum(match_row_counts) < 30
    assert sum(repartition_row_counts) < 30

    facts_df = merge.with_merge_actions(warehouse.read(FACT_TABLE), actions_df)
    expected = [
        (n + 1, f"T{n:03}", 1, "kept" if n < 300 else "inserted") for n in range(600)
    ]
    expected[7] = (8, "T007", 2, "updated")
    columns = ("transaction_key", "transaction_id", "quantity", "merge_action")
    assert collect_rows(facts_df, *columns) == expected
    assert_daily_facts_are_current(warehouse)


def test_insert_facts_is_idempotent_and_stores_rejected_rows_per_load(
    spark, shop, warehouse, as_if_large
):
    warehouse.adopt(shop.star())
    values = (20260901, 1, 1, 1, Decimal(5), 1, "Cash", 1)
    rows = [(40, "new", *values), (32, "T00", *values), (None, "keyless", *values)]
    first_df, second_df = (
        create_df(spark, batch, SCHEMAS[FACT_TABLE]) for batch in (rows[:2], rows[2:])
    )
    results = [
        collect_rows(insert_facts(warehouse, pending_df))
        for pending_df in (first_df, second_df, first_df)
    ]
    assert results[0] == results[2] == [(*rows[1], "unique"), (*rows[0], None)]
    rejected_df = spark.read.parquet(
        f"{warehouse.root}/refused_facts", recursiveFileLookup=True
    )
    assert collect_rows(rejected_df) == [(*rows[2], "not_null"), (*rows[1], "unique")]
    assert warehouse.read(FACT_TABLE).count() == 31
    assert_daily_facts_are_current(warehouse)
    assert collect_rows(
        merge_facts(warehouse, create_raw_sales_df(spark, [make_sale("next")]))
    ) == [(41, "inserted")]


@pytest.mark.parametrize("multi_line", [False, True])
def test_lines_with_wrong_field_count_are_reported_and_not_loaded(
    spark, warehouse, tmp_path, multi_line
):
    valid_line, short_line, first, second = (
        to_csv_line(make_sale(f"T{number}").values()) for number in range(4)
    )
    source = write_lines(
        tmp_path / "in.csv",
        [HEADER, valid_line, "", short_line[:-5], f"{first},{second}"],
    )
    with pytest.raises(ConstraintError, match="in.csv', 'line_no': 4"):
        load.full_refresh(
            warehouse, source, StagingLoader(strict=True, multi_line=multi_line)
        )
    assert not warehouse.table(FACT_TABLE).exists()

    load.full_refresh(warehouse, source, StagingLoader(multi_line=multi_line))
    assert collect_column(warehouse.read(FACT_TABLE), "transaction_id") == ["T0"]
    malformed_df = spark.read.parquet(f"{warehouse.root}/stg_misshapen_lines")
    assert collect_rows(malformed_df, "line_no", "field_count") == [(4, 7), (5, 16)]


def test_mid_file_header_is_staged_as_data(warehouse, tmp_path):
    valid_line = to_csv_line(make_sale("T1").values())
    write_lines(
        tmp_path / "in" / "a.csv",
        [f"\ufeff{HEADER}\r", valid_line, HEADER, " ", valid_line],
    )
    write_lines(tmp_path / "in" / "b.csv", [HEADER])
    staged_df = StagingLoader(strict=True).rows_of_files(
        warehouse, str(tmp_path / "in")
    )
    assert collect_column(staged_df, "transaction_id") == ["T1", "T1", "transaction_id"]


def test_trace_transaction_reports_outcome_per_version(spark):
    amounts = ["5", "5", "5.00", "6", "", None]
    staged_df = create_raw_sales_df(
        spark,
        [make_sale("t1"), *(make_sale("T1", transaction_amount=a) for a in amounts)],
    )
    versions_df = trace_transaction(staged_df, "T1")
    assert collect_rows(
        versions_df, "transaction_amount", "staged_rows", "outcome"
    ) == [
        (None, 2, "invalid"),
        ("5", 2, "loaded"),
        ("5.00", 1, "loaded"),
        ("6", 1, "duplicate"),
    ]
