"""Detect anomalies in daily regional sales that suggest a partial or duplicate load."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, weekday, when


def flag_daily_anomalies(
    daily_df: DataFrame, threshold: Decimal | int = 5
) -> DataFrame:
    """Flag outliers per ``region_id`` and ``sale_date``, relative to the same region and weekday.

    A day is an anomaly if ``total_sales`` differs from the median by more than ``threshold`` times
    the median absolute deviation (``spread``). Unlike the mean, both are robust to outliers.
    """
    daily_df = _with_median(daily_df, "total_sales", "typical_sales")
    daily_df = daily_df.withColumn(
        "deviation", F.abs(col("total_sales") - col("typical_sales"))
    )
    mad = col("spread")
    return _with_median(daily_df, "deviation", "spread").select(
        "region_id",
        "sale_date",
        "total_sales",
        col("typical_sales").cast("double"),
        mad.cast("double"),
        ((mad > 0) & (col("deviation") > mad * threshold)).alias("is_anomaly"),
    )


def _with_median(daily_df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the exact median of ``input_col`` per region and weekday.

    Spark's built-in median converts to double. Each window partition holds one row per week.
    """
    window = Window.partitionBy("region_id", "weekday")
    row_number = F.row_number().over(window.orderBy(input_col))
    row_count = count("*").over(window)
    return (
        daily_df.withColumn("weekday", weekday("sale_date"))
        .withColumn(
            "middle", when(F.abs(2 * row_number - row_count - 1) <= 1, col(input_col))
        )
        .withColumn(output_col, avg("middle").over(window))
    )
