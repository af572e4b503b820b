"""Checks that compare metrics with expected values. A failed check does not stop the others."""

import json
import logging
from collections.abc import Callable, Iterable
from decimal import Decimal, InvalidOperation
from functools import partial
from pathlib import Path
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.frames import small_frame
from tillworks.plans.execution import run_concurrently
from tillworks.schemas import BOOLEAN, MONEY_TOTAL, TEXT, schema

log = logging.getLogger(__name__)

MetricValue = Decimal | int | None

_RESULTS_SCHEMA = schema(
    check_name=TEXT, actual=MONEY_TOTAL, expected=MONEY_TOTAL, passed=BOOLEAN
)


class Check(NamedTuple):
    """A named check that ``measure()`` returns the ``expected`` value. Equality is null-safe."""

    name: str
    measure: Callable[[], MetricValue]
    expected: MetricValue


class CheckRun(NamedTuple):
    """Outcome of a suite: one ``results`` row per check, plus ``passed`` and ``failed`` counts."""

    results: DataFrame
    passed: int
    failed: int


def sql_check(spark: SparkSession, name: str, sql: str, expected: MetricValue) -> Check:
    """Build a check from a scalar query over the session's views.

    The query must return a single number, null or no rows.
    """

    def measure() -> MetricValue:
        query = sql.strip().removesuffix(";")
        (value,) = spark.sql(f"SELECT ({query}\n)").first()
        return None if value is None else Decimal(str(value))

    return Check(name, measure, expected)


def read_sql_checks(spark: SparkSession, path: Path) -> list[Check]:
    """Load checks from a local JSON array of objects with ``name``, ``sql`` and ``expected``."""
    specs = json.loads(path.read_text(encoding="utf-8-sig"), parse_float=Decimal)
    return [sql_check(spark, **spec) for spec in specs]


def run_suite(spark: SparkSession, checks: Iterable[Check]) -> CheckRun:
    """Run all checks using exact comparison. A check fails if its metric cannot be computed."""
    results = run_concurrently(spark, *(partial(_run_check, check) for check in checks))
    n_failed = sum(not passed for *_, passed in results)
    n_passed = len(results) - n_failed
    log.log(
        logging.ERROR if n_failed else logging.INFO,
        "%d passed, %d failed",
        n_passed,
        n_failed,
    )
    return CheckRun(small_frame(spark, results, _RESULTS_SCHEMA), n_passed, n_failed)


def _run_check(check: Check) -> tuple[str, MetricValue, MetricValue, bool]:
    try:
        actual = check.measure()
    except (Py4JJavaError, PySparkException, InvalidOperation):
        log.exception("The figure %s could not be measured", check.name)
        return check.name, None, check.expected, False
    return check.name, actual, check.expected, actual == check.expected
