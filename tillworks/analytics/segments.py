"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_diff,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tillworks.plans.execution import materialize
from tillworks.reports.history import total_sales
from tillworks.warehouse.model import Star

SEGMENTS = 5

_CUSTOMERS_PER_TASK = 500_000
_MIN_TASKS = 8
_SEED = 20_261_003


def segment_customers(
    star: Star, as_of: date, num_segments: int = SEGMENTS
) -> DataFrame:
    """Assign a ``segment``, numbered by ascending spend, to each customer who bought by ``as_of``.

    Results are reproducible on any cluster: the input is partitioned and sorted deterministically
    so that the initial k-means centroids depend only on the customer data.
    """
    customers_df = materialize(compute_rfm_features(star, as_of))
    customer_count, feature_vector = _standardize_features(customers_df)
    if customer_count == 0:
        return customers_df.withColumn("segment", lit(0))

    features_df = customers_df.withColumn("features", feature_vector)
    num_partitions = max(_MIN_TASKS, customer_count // _CUSTOMERS_PER_TASK)
    train_df = features_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    model = KMeans(
        k=num_segments, seed=_SEED, initSteps=num_segments, maxIter=100, tol=0.01
    ).fit(train_df)

    sort_keys = [centroid[::-1].tolist() for centroid in model.clusterCenters()]
    segment = lit([sorted(sort_keys).index(key) for key in sort_keys])[
        col("prediction")
    ]
    return model.transform(features_df).select(
        *customers_df.columns, segment.alias("segment")
    )


def compute_rfm_features(star: Star, as_of: date) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value through ``as_of``."""
    star = star.one_key_per("customer")
    return (
        star.facts("date")
        .filter(col("full_date") <= as_of)
        .groupBy("customer_key")
        .agg(
            date_diff(lit(as_of), F.max("full_date")).alias("recency_days"),
            count("*").alias("transaction_count"),
            total_sales("transaction_amount"),
        )
        .join(star.dim_customer, "customer_key")
        .select("customer_id", "recency_days", "transaction_count", "total_sales")
    )


def _standardize_features(customers_df: DataFrame) -> tuple[int, Column]:
    """Return the customer count and a feature vector scaled to zero mean and unit variance."""
    features = (
        col("recency_days").cast("double"),
        log("transaction_count"),
        log1p(greatest("total_sales", lit(0))),
    )
    stddevs = (
        when(F.min(feature) < F.max(feature), stddev_pop(feature))
        for feature in features
    )
    stat_exprs = map(struct, map(avg, features), stddevs)
    customer_count, *stats = customers_df.agg(count("*"), *stat_exprs).first()
    scaled = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    )
    return customer_count, array_to_vector(array(*scaled))
