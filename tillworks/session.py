"""SparkSession setup for the CLI. Library functions accept any session."""

from pyspark.sql import SparkSession

# Applied only when not already set in the cluster configuration.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def get_session(app_name: str = "tillworks") -> SparkSession:
    """Get or create a session and apply the library's defaults to any unset config keys."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for name, value in unset_settings(
        spark, DEFAULT_SETTINGS | local_settings(spark)
    ).items():
        spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings: one shuffle partition per core and driver-side file listing."""
    if not is_local(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }


def unset_settings(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    """Return the entries of ``settings`` that are not already set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
