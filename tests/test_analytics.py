"""Tests that compare estimates with exact results and evaluate models on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support.builders import (
    Purchase,
    create_df,
    make_sale,
    build_star_schema,
    create_raw_sales_df,
)
from tests.support.compare import collect_column, collect_rows
from tillworks.analytics import (
    anomalies,
    forecast,
    identity,
    inactivity,
    queries,
    segments,
    sketches,
)

AS_OF = date(2026, 10, 3)


def days_ago(days):
    return AS_OF - timedelta(days=days)


class TestSketches:
    @pytest.fixture(scope="class")
    @classmethod
    def purchases(cls):
        """Generate enough sales to make every sketch lossy, plus one beyond double precision."""
        rng = random.Random(4)
        random_purchases = [
            Purchase(
                customer=rng.choice(["walk-in", f"C{i}", f"C{i // 7}"]),
                day=days_ago(rng.choice([0, 40])),
                amount=f"{max(rng.lognormvariate(3, 2) - 2, 0):.2f}",
                region=rng.choice(["NORTH"] * 9 + ["SOUTH"]),
            )
            for i in range(60_000)
        ]
        return [
            *random_purchases,
            Purchase("C1", AS_OF, "9999999999999999.99", region=""),
        ]

    @pytest.fixture(scope="class")
    @classmethod
    def ids(cls):
        frequent_id_counts = {
            None: 9_000,
            "": 9_000,
            " ": 600,
            "placeholder": 20_000,
            "nearly": 299,
        }
        return [
            *Counter(frequent_id_counts).elements(),
            *(f"T{i}" for i in range(21_101)),
        ]

    def test_active_customers(self, spark, purchases):
        customers_by_group = defaultdict(list)
        for purchase in purchases:
            for region in (purchase.region, None):
                customers_by_group[2026, purchase.day.month, region].append(
                    purchase.customer
                )
        estimates = sketches.estimate_active_customers(
            build_star_schema(spark, purchases)
        ).collect()
        assert len(estimates) == len(customers_by_group)
        for *group_key, fact_count, customer_count in estimates:
            assert fact_count == len(customers_by_group[tuple(group_key)])
            assert customer_count == pytest.approx(
                len(set(customers_by_group[tuple(group_key)])), rel=0.03
            )

    def test_quantiles_are_observed_amounts_within_rank_error(self, spark, purchases):
        estimates = sketches.estimate_amount_quantiles(
            build_star_schema(spark, purchases)
        ).collect()
        assert len(estimates) == 9
        for region, percentile, count, estimate in estimates:
            amounts = sorted(
                Decimal(purchase.amount)
                for purchase in purchases
                if purchase.region == region
            )
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            assert count == len(amounts)
            assert (
                min(abs(rank - count * percentile / 100) for rank in ranks)
                <= count / 1000 + 1
            )

    def test_cardinality(self, spark, ids):
        df = create_df(
            spark, [(value, None) for value in ids], "id string, blank string"
        )
        assert collect_rows(sketches.estimate_id_cardinality(df, ["id", "blank"])) == [
            ("blank", 0, 0),
            ("id", 42_000, pytest.approx(21_104, rel=0.03)),
        ]

    def test_heavy_hitters(self, spark, ids):
        df = create_df(
            spark, [(value, None) for value in ids], "id string, blank string"
        )
        assert collect_rows(
            sketches.find_heavy_hitters(df.repartition(3), ["id", "blank"])
        ) == [
            ("id", " ", pytest.approx(600, abs=100)),
            ("id", "placeholder", pytest.approx(20_000, abs=100)),
        ]


def test_identity_resolution_ignores_placeholder_and_walk_in_ids(spark):
    customers_by_txn = {
        "T1": ["B", "C", "C-WALKIN", " ", None],
        "T2": ["A", "B", "B"],
        "placeholder": ["A", "X", "Y"],
        " ": ["X", "Y"],
    }
    rows = [
        make_sale(txn_id, customer_id=customer)
        for txn_id, customers in customers_by_txn.items()
        for customer in customers
    ]
    identities_df = identity.resolve_customer_identities(
        create_raw_sales_df(spark, rows)
    )
    assert collect_rows(identities_df) == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3)]


def test_day_exactly_at_anomaly_threshold_is_not_flagged(spark):
    sales = ["0.20", "0.20", "0.30", "0.30", "0.40", "0.80", "0.81"]
    same_weekday_rows = [
        ("NORTH", days_ago(7 * week), Decimal(total))
        for week, total in enumerate(sales)
    ]
    daily_sales_df = create_df(
        spark,
        same_weekday_rows,
        "region_id string, sale_date date, total_sales decimal(28, 2)",
    )
    anomalies_df = anomalies.flag_daily_anomalies(daily_sales_df).filter("is_anomaly")
    assert collect_rows(anomalies_df, "total_sales", "typical_sales", "spread") == [
        (same_weekday_rows[6][2], 0.3, 0.1)
    ]


class TestSegments:
    def test_segments_are_compact_and_deterministic(
        self, spark, awkward_dir, configure
    ):
        rows = collect_rows(queries.customer_segments(spark, awkward_dir))
        configure(
            {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
        )
        assert collect_rows(queries.customer_segments(spark, awkward_dir)) == rows

        sorted_by_sales = sorted(rows, key=lambda row: (row[3], row[0]))
        recency, frequency, sales, labels = np.array(
            [row[1:] for row in sorted_by_sales], float
        ).T
        points = np.column_stack([recency, np.log(frequency), np.log1p(sales.clip(0))])
        points = (points - points.mean(0)) / points.std(0)
        clusters = [points[labels == label] for label in range(5)]
        distances = [((points - cluster.mean(0)) ** 2).sum(1) for cluster in clusters]

        def compute_inertia(groups):
            return sum(((group - group.mean(0)) ** 2).sum() for group in groups)

        assert set(labels) == set(range(5))
        assert np.mean(np.argmin(distances, axis=0) == labels) >= 0.98
        assert compute_inertia(clusters) <= compute_inertia(np.array_split(points, 5))

    @pytest.mark.parametrize("kinds", [1, 3, 5])
    def test_few_distinct_profiles_get_one_segment_each(self, spark, kinds):
        amounts = ["-5"] * 200 + [str(10**power) for power in range(1, kinds)]
        purchases = [
            Purchase(f"C{i}", AS_OF, amount) for i, amount in enumerate(amounts)
        ]
        star = build_star_schema(spark, [*purchases, Purchase("not yet", days_ago(-1))])
        segments_df = (
            segments.segment_customers(star, AS_OF)
            .select("total_sales", "segment")
            .distinct()
        )
        assert [segment for _, segment in collect_rows(segments_df)] == list(
            range(kinds)
        )


class TestForecast:
    def test_beats_baseline_on_held_out_weeks(self, spark, sample_dir):
        forecast_df = queries.region_sales_forecast(spark, sample_dir)
        actual, baseline, predicted = np.array(
            [row[2:] for row in forecast_df.collect()], float
        ).T
        rmses = [
            np.sqrt(np.mean((actual - estimate) ** 2))
            for estimate in (predicted, baseline)
        ]
        assert list(
            forecast.compute_forecast_rmse(forecast_df).values()
        ) == pytest.approx(rmses)
        assert rmses[0] < rmses[1]

    def test_extends_weekly_seasonality_without_future_leakage(self, spark):
        last_training_day = days_ago(28)
        days = [last_training_day - timedelta(days=offset) for offset in range(140)]
        purchases = [Purchase("C1", day, str(100 * day.weekday())) for day in days]
        purchases += [
            Purchase("C1", AS_OF, "1000000"),
            Purchase("C1", AS_OF, region="NEW"),
        ]
        forecast_df = forecast.backtest(
            build_star_schema(spark, purchases, idle_regions=["IDLE"]),
            last_training_day,
        )
        assert forecast_df.count() == 3 * 28
        assert collect_column(
            forecast_df.filter("actual_sales != 0"), "actual_sales"
        ) == [10, 1_000_000]
        for region, day, _, baseline, predicted in forecast_df.collect():
            assert (
                baseline
                == predicted
                == (100 * day.weekday() if region == "NORTH" else 0)
            )

    def test_trains_on_full_sales_history(self, spark):
        old_sale_date = AS_OF - timedelta(weeks=60, days=1)
        star = build_star_schema(
            spark, [Purchase("C1", AS_OF), Purchase("C1", old_sale_date)]
        )
        positive_forecast_df = forecast.backtest(star, AS_OF).filter(
            "forecast_sales > 0"
        )
        assert old_sale_date.weekday() in {
            day.weekday() for day in collect_column(positive_forecast_df, "sale_date")
        }

    def test_refunds_do_not_make_forecast_negative(self, spark):
        purchases = [
            Purchase("C1", AS_OF, "-5"),
            Purchase("C1", AS_OF, "50", region="SOUTH"),
        ]
        forecast_df = forecast.backtest(build_star_schema(spark, purchases), AS_OF)
        assert collect_column(forecast_df, "forecast_sales")[0] == 0


class TestInactivity:
    CUTOFF = days_ago(90)

    def test_risk_auc_beats_recency_on_held_out_outcomes(self, spark, sample_dir):
        scored_df = queries.customer_inactivity_model(spark, sample_dir)
        recency, inactive, risk = np.array(
            [row[1:] for row in scored_df.collect()], float
        ).T

        def compute_reference_auc(scores):
            pairwise_diffs = scores[inactive == 1][:, None] - scores[inactive == 0]
            return (np.mean(np.sign(pairwise_diffs)) + 1) / 2

        expected = {
            "risk": compute_reference_auc(risk),
            "recency_days": compute_reference_auc(recency),
        }
        assert inactivity.compute_auc(scored_df) == pytest.approx(expected)
        assert compute_reference_auc(risk) > compute_reference_auc(recency)
        assert 0 <= risk.min() < risk.max() <= 1

    def test_future_purchases_change_labels_but_not_risk_scores(self, spark):
        rng = random.Random(5)
        past_purchases = [
            Purchase(f"C{rng.randrange(80)}", days_ago(rng.randrange(91, 400)))
            for _ in range(300)
        ]
        future_purchases = [
            Purchase(customer, self.CUTOFF)
            for customer in (past_purchases[0].customer, "new")
        ]
        past_only_df, with_future_df = (
            inactivity.score_inactivity_risk(
                build_star_schema(spark, purchases), self.CUTOFF
            )
            for purchases in (past_purchases, past_purchases + future_purchases)
        )
        assert collect_rows(past_only_df, "customer_id", "risk") == collect_rows(
            with_future_df, "customer_id", "risk"
        )
        active_df = with_future_df.filter("NOT became_inactive")
        assert collect_column(active_df, "customer_id") == [past_purchases[0].customer]

    def test_risk_falls_back_to_recency_without_training_data(self, spark):
        star = build_star_schema(
            spark, [Purchase(str(days), days_ago(days)) for days in (91, 100, 150)]
        )
        scored_df = inactivity.score_inactivity_risk(star, self.CUTOFF).orderBy("risk")
        assert [row.recency_days for row in scored_df.collect()] == [1, 10, 60]


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_active_customers,
        queries.approx_amount_quantiles,
        queries.approx_hot_keys,
        queries.customer_segments,
        queries.region_sales_forecast,
        queries.customer_inactivity_model,
    ],
)
def test_empty_dataset_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_empty_dataset_has_zero_id_cardinality(spark, empty_dir):
    counts_df = queries.approx_staging_cardinality(spark, empty_dir)
    assert collect_rows(counts_df, "filled_rows", "approx_distinct") == [(0, 0)] * 4
