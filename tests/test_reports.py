from datetime import date, timedelta
from decimal import Decimal

from tests.support.builders import Purchase, build_star_schema
from tests.support.compare import collect_column, collect_rows
from tillworks.reports import history, standard, tables

AS_OF = date(2026, 10, 3)


def days_ago(days):
    return AS_OF - timedelta(days=days)


def test_top_customers_breaks_ties_by_ascending_id(spark):
    purchases = [
        Purchase(customer_id, AS_OF) for customer_id in ("b", "a", "B", "best", "best")
    ]
    top_customers_df = standard.top_customers(
        build_star_schema(spark, purchases, idle_customers=["A"]), size=3
    )
    assert [row.customer_id for row in top_customers_df.collect()] == ["best", "B", "a"]


def test_lookback_window_includes_boundary_and_future_dates(spark):
    purchases = [
        Purchase("C1", days_ago(days), region=str(days)) for days in (31, 30, -5)
    ]
    recent_sales_df = standard.region_sales_last_days(
        build_star_schema(spark, purchases), AS_OF
    )
    assert collect_column(recent_sales_df, "region_id") == ["-5", "30"]


def test_as_of_date_defaults_to_today(spark):
    purchases = [Purchase("now", date.today()), Purchase("then", date(2020, 1, 1))]
    assert collect_rows(
        standard.inactive_customers(build_star_schema(spark, purchases))
    ) == [("then",)]


def test_customers_are_inactive_after_90_days_or_with_no_purchases(spark):
    purchases = [Purchase(str(days), days_ago(days), "0") for days in (91, 90, -1)]
    star_schema = build_star_schema(spark, purchases, idle_customers=["never"])
    assert collect_column(
        standard.inactive_customers(star_schema, AS_OF), "customer_id"
    ) == ["91", "never"]


def test_growth_is_rounded_once_skips_empty_months_and_is_null_after_zero(spark):
    sales_by_month = {
        1: "10000000.00",
        2: "10123499.96",
        5: "0",
        6: "200.00",
        7: "199.99",
    }
    purchases = [
        Purchase("C1", date(2026, month, 1), amount)
        for month, amount in sales_by_month.items()
    ]
    monthly_rows = standard.month_over_month(
        build_star_schema(spark, purchases)
    ).collect()
    expected_growth = [None, Decimal("1.23"), Decimal(-100), None, Decimal("-0.01")]
    assert [row.mom_growth_percentage for row in monthly_rows] == expected_growth


def test_period_total_is_null_for_month_without_fact_rows(spark):
    star_schema = build_star_schema(spark, [Purchase("C1", AS_OF)])
    assert collect_rows(standard.period_total(star_schema, 2026, 9)) == [(None,)]


def test_monthly_inactive_counts_reflect_churn_and_reactivation(spark):
    purchases = [Purchase("regular", date(2026, month, 1)) for month in (1, 4, 5, 6)]
    purchases += [
        Purchase("rare", date(2026, 1, 30)),
        Purchase("rare", date(2026, 6, 30)),
    ]
    purchases += [Purchase("new", date(2026, 5, 31))]
    monthly_rows = collect_rows(
        history.inactive_customers_by_month(build_star_schema(spark, purchases))
    )
    assert [counts for _, *counts in monthly_rows] == [
        [2, 0, 1],
        [2, 0, 1],
        [2, 1, 0],
        [3, 0, 0],
    ]


def test_subtotals_count_distinct_customers(spark):
    purchases = [
        Purchase("C1", day, region=region, method=method)
        for day in (AS_OF, days_ago(40))
        for region, method in (("NORTH", "Cash"), ("SOUTH", "Cash"), ("SOUTH", "UPI"))
    ]
    subtotals_df = tables.sales_subtotals(build_star_schema(spark, purchases))
    assert collect_column(subtotals_df, "customer_count") == [1] * 24


def test_sales_share_is_null_when_total_is_zero(spark):
    ranking_df = tables.product_sales_ranking(
        build_star_schema(spark, [Purchase("C1", AS_OF, "0")])
    )
    assert collect_rows(ranking_df) == [("P1", 1, 0, 1, None)]
