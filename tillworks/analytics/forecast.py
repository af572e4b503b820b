"""Forecast each region's daily sales with seasonal exponential smoothing.

A region's weekly level is an exponentially weighted mean of its past weeks. The level is split
across weekdays using chain-wide sales shares, since a single region is too noisy to estimate
weekly seasonality. The decay half-life is selected by rolling-origin validation.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from tillworks.plans.execution import materialize
from tillworks.reports.history import region_daily_sales
from tillworks.warehouse.model import Star

log = logging.getLogger(__name__)

HORIZON_WEEKS = 4
BASELINE_WEEKS = 8

# Candidate half-lives in weeks, and validation forecast origins in weeks before the cutoff.
_HALF_LIVES = (1, 2, 4, 8, 16)
_VALIDATION_ORIGINS = (HORIZON_WEEKS, 2 * HORIZON_WEEKS, 3 * HORIZON_WEEKS)


@dataclass(frozen=True)
class SalesModel:
    """Smoothing model with a decay half-life in weeks and weekday sales shares, Monday first."""

    half_life: int
    weekday_shares: tuple[float, ...]

    @classmethod
    def fit(cls, daily_df: DataFrame, last_day: date) -> "SalesModel":
        """Fit on ``total_sales`` per ``region_id`` and ``sale_date`` through ``last_day``."""
        history_df = _get_sales_history(daily_df, last_day)
        weekday_sales_df = history_df.groupBy("weekday").agg(
            F.sum("total_sales").cast("double")
        )
        errors = dict(_compute_validation_errors(history_df).collect())
        sales = dict(weekday_sales_df.collect())
        weights = [max(sales.get(weekday, 0), 0) for weekday in range(7)]
        shares = tuple(weight / (sum(weights) or 1) for weight in weights)
        return cls(
            min(_HALF_LIVES, key=lambda half_life: errors.get(half_life, 0)), shares
        )

    def predict(self, daily_df: DataFrame, last_day: date) -> DataFrame:
        """Predict ``forecast_sales`` per ``weekday`` after ``last_day`` for regions with sales."""
        by_region = _get_sales_history(daily_df, last_day).groupBy("region_id")
        shares = posexplode(lit(list(self.weekday_shares))).alias("weekday", "share")
        forecast = F.round(greatest(col("level") * col("share"), lit(0.0)), 2)
        return (
            by_region.agg(
                _weekly_level(lit(self.half_life), col("weeks_ago")).alias("level")
            )
            .select("region_id", "level", shares)
            .select("region_id", "weekday", forecast.alias("forecast_sales"))
        )


def backtest(star: Star, last_day: date) -> DataFrame:
    """Return actual, baseline and forecast sales per region for the four weeks after ``last_day``.

    The baseline is the mean of the same weekday over the last eight weeks. Both RMSEs are logged.
    """
    start_date = last_day + timedelta(days=1)
    end_date = last_day + timedelta(weeks=HORIZON_WEEKS)
    daily_df = materialize(
        region_daily_sales(star.during(col("full_date") <= end_date))
    )
    model = SalesModel.fit(daily_df, last_day)
    baseline_df = (
        _get_sales_history(daily_df, last_day)
        .filter(col("weeks_ago") < BASELINE_WEEKS)
        .groupBy("region_id", "weekday")
        .agg(
            (F.sum("total_sales").cast("double") / BASELINE_WEEKS).alias(
                "baseline_sales"
            )
        )
    )
    sales_cols = ("actual_sales", "baseline_sales", "forecast_sales")
    results_df = materialize(
        star.dim_region.select("region_id")
        .distinct()
        .withColumn("sale_date", explode(sequence(lit(start_date), lit(end_date))))
        .withColumn("weekday", F.weekday("sale_date"))
        .join(
            daily_df.withColumnRenamed("total_sales", sales_cols[0]),
            ["region_id", "sale_date"],
            "left",
        )
        .join(baseline_df, ["region_id", "weekday"], "left")
        .join(model.predict(daily_df, last_day), ["region_id", "weekday"], "left")
        .select(
            "region_id",
            "sale_date",
            *(zeroifnull(name).alias(name) for name in sales_cols),
        )
    )
    log.info(
        "%s has the root mean squared errors %s",
        model,
        compute_forecast_rmse(results_df),
    )
    return results_df


def compute_forecast_rmse(results_df: DataFrame) -> dict[str, float | None]:
    """Return the RMSE of the ``forecast`` and the ``baseline`` from ``backtest`` results."""
    rmse_exprs = (
        f"sqrt(avg(pow({name}_sales - actual_sales, 2))) AS {name}"
        for name in ("forecast", "baseline")
    )
    return results_df.selectExpr(*rmse_exprs).first().asDict()


def _get_sales_history(daily_df: DataFrame, last_day: date) -> DataFrame:
    weeks_ago = floor(date_diff(lit(last_day), "sale_date") / 7)
    enriched_df = daily_df.withColumns(
        {"weeks_ago": weeks_ago, "weekday": F.weekday("sale_date")}
    )
    return enriched_df.filter(weeks_ago >= 0)


def _weekly_level(half_life: Column, age_weeks: Column) -> Column:
    """Compute a region's exponentially weighted weekly sales over rows with ``age_weeks >= 0``.

    Weeks without sales count as zero, back to the region's first sale or ``BASELINE_WEEKS`` ago,
    whichever is earlier.
    """
    decay = F.pow(0.5, 1 / half_life)
    weighted_sales = F.sum(
        when(age_weeks >= 0, col("total_sales") * F.pow(decay, age_weeks)).otherwise(0)
    )
    num_weeks = greatest(F.max(age_weeks) + 1, lit(BASELINE_WEEKS))
    return weighted_sales * (1 - decay) / (1 - F.pow(decay, num_weeks))


def _compute_validation_errors(history_df: DataFrame) -> DataFrame:
    """Sum the squared errors of the weekly level across validation origins for each half-life."""
    age_weeks = col("weeks_ago") - col("origin")
    holdout_sales = F.sum(
        when(age_weeks.between(-HORIZON_WEEKS, -1), col("total_sales")).otherwise(0)
    )
    residual = (
        _weekly_level(col("half_life"), age_weeks) - holdout_sales / HORIZON_WEEKS
    )
    return (
        history_df.withColumn("half_life", explode(lit(list(_HALF_LIVES))))
        .withColumn("origin", explode(lit(list(_VALIDATION_ORIGINS))))
        .groupBy("half_life", "origin", "region_id")
        .agg((residual**2).alias("error"))
        .groupBy("half_life")
        .sum("error")
    )
