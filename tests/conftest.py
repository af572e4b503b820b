import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import datasets
from tests.support.builders import HEADER, ParquetFeedWriter, make_sale, write_csv
from tests.support.plans import LARGE_DATA_CONF
from tillworks.session import get_session

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parent.parent))
        # The suite has many small tests, so query planning and compilation dominate its runtime.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return get_session()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    """Force the large-dataset code paths on small test inputs."""
    configure(LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample datasets")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.create_edge_case_dataset(
        sample_dir, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.create_empty_dataset(sample_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def shop_csv(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic sales CSV: 30 valid rows over 15 days, 1 duplicate and 11 invalid rows."""
    valid_rows = [
        make_sale(
            f"T{i:02}",
            customer_id=f"C{i:02}",
            transaction_date=f"2026-09-{i // 2 + 1:02}",
            transaction_amount=f"{100 + i}.25",
            region_id=f"R{i % 4}",
            product_id=f"P{i % 7}",
        )
        for i in range(30)
    ]
    invalid_values = {
        "customer_id": [None],
        "region_id": [None],
        "product_id": [None],
        "transaction_date": [None, "some day"],
        "transaction_amount": [None, "free", "-1"],
        "quantity": ["0", "-3"],
        "payment_method": ["Barter"],
    }
    base_fields = {"transaction_date": "2026-09-20", "region_id": "R0"}
    invalid_rows = [
        make_sale(f"{column} {value}", customer_id=f"{column} {value}", **base_fields)
        | {column: value}
        for column, values in invalid_values.items()
        for value in values
    ]
    path = tmp_path_factory.mktemp("delivery") / "sales.csv"
    return write_csv(
        path, [*valid_rows, valid_rows[4], *invalid_rows], header=f"\ufeff{HEADER}"
    )


@pytest.fixture
def inbox(tmp_path: Path) -> ParquetFeedWriter:
    return ParquetFeedWriter(tmp_path / "inbox")
