"""The lake's batch jobs. The corrupted records are made up for the tests."""

import json
import random
from datetime import date

import pytest

from tests.support.builders import HEADER, make_sale, create_raw_sales_df, write_csv
from tests.support.compare import collect_column, collect_rows
from tillworks.lake.batch import run_batch_job
from tillworks.lake.rules import (
    compute_daily_totals,
    build_lake_rules,
    get_valid_sales,
    deduplicate_sales,
)
from tillworks.operators.constraints import ConstraintError
from tillworks.schemas import schema
from tillworks.sources.paged_api import PagedApi


def test_invalid_duplicate_never_replaces_valid_record(spark):
    duplicates = [
        make_sale("T1", transaction_amount=amount)
        for amount in ("10", "9.5", "-1", None)
    ]
    assert collect_column(
        deduplicate_sales(get_valid_sales(create_raw_sales_df(spark, duplicates))),
        "transaction_amount",
    ) == [9.5]


def test_sales_are_summed_exactly_and_rounded_once(spark):
    sales = [make_sale(f"T{i}", transaction_amount="0.335") for i in range(3)]
    assert collect_column(
        compute_daily_totals(get_valid_sales(create_raw_sales_df(spark, sales))),
        "total_sales",
    ) == [1.01]


def test_amount_upper_bound_is_checked_at_full_precision(spark):
    raw_df = create_raw_sales_df(
        spark,
        [make_sale(amount, transaction_amount=amount) for amount in ("9" * 22, "1e22")],
    )
    assert collect_column(get_valid_sales(raw_df), "transaction_id") == ["9" * 22]


def test_accepted_payment_methods_are_configurable(spark):
    raw_df = create_raw_sales_df(
        spark, [make_sale("T1"), make_sale("T2", payment_method="Voucher")]
    )
    assert collect_column(
        get_valid_sales(raw_df, rules=build_lake_rules(["Voucher"])), "transaction_id"
    ) == ["T2"]


class TestBatchJob:
    def test_computes_daily_totals_and_record_counts(self, spark, shop_csv, tmp_path):
        result = run_batch_job(spark, shop_csv, str(tmp_path / "out"))
        assert result.summary.first().asDict() == {
            "input_records": 42,
            "null_records": 6,
            "rejected_records": 11,
            "valid_records": 31,
            "duplicates_removed": 1,
            "final_records": 30,
            "aggregated_records": 30,
        }
        assert tuple(result.totals.first()) == (
            "R0",
            date(2026, 9, 1),
            2026,
            9,
            1,
            1,
            1,
            100.25,
        )
        assert len(list(tmp_path.glob("out/year=2026/month=9/day=*"))) == 15

    def test_rerun_overwrites_output_unless_header_is_invalid(self, spark, tmp_path):
        source = tmp_path / "in.csv"
        output = str(tmp_path / "out")
        for day in ("2026-08-01", "2026-09-02"):
            run_batch_job(
                spark,
                write_csv(source, [make_sale("T1", transaction_date=day)]),
                output,
            )
        write_csv(source, [make_sale("T1")], header=HEADER.replace("quantity", "units"))
        with pytest.raises(ConstraintError, match="'missing_columns': 'quantity'"):
            run_batch_job(spark, str(source), output)
        assert collect_rows(spark.read.parquet(output), "month", "day") == [(9, 2)]

    def test_header_validation_is_case_sensitive(self, spark, tmp_path):
        source = write_csv(
            tmp_path / "in.csv", [make_sale("T1")], header=HEADER.upper()
        )
        with pytest.raises(ConstraintError, match="Wrong CSV header"):
            run_batch_job(spark, source, str(tmp_path / "out"))

    def test_does_not_overwrite_directory_with_unrelated_files(self, spark, tmp_path):
        source = write_csv(tmp_path / "in.csv", [make_sale("T1")])
        with pytest.raises(FileExistsError, match="in.csv"):
            run_batch_job(spark, source, str(tmp_path))

    def test_reads_multiline_fields_when_enabled(self, spark, tmp_path):
        sales = [make_sale("T1", region_id="two\nlines")]
        source = write_csv(tmp_path / "in.csv", sales, header=f"\ufeff{HEADER}")
        result = run_batch_job(spark, source, str(tmp_path / "out"), multi_line=True)
        assert collect_column(result.totals, "region_id") == ["two\nlines"]
