"""Parsing of CSV lines into staging rows, shared by all warehouse loads."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillworks import storage
from tillworks.operators.constraints import ConstraintError, require_no_violations
from tillworks.plans.execution import run_concurrently, store
from tillworks.schemas import TRANSACTION_COLUMNS
from tillworks.sources.csv_files import (
    read_csv_lines,
    require_headers,
    find_suspect_csv_lines,
    split_lines,
)
from tillworks.warehouse.store import Warehouse

log = logging.getLogger(__name__)

HAS_ALL_FIELDS = f"field_count = {len(TRANSACTION_COLUMNS)}"


@dataclass(frozen=True)
class StagingLoader:
    """Parses CSV lines with exactly eight fields; other lines cannot be mapped to the schema.

    Malformed lines are logged and quarantined in ``stg_misshapen_lines``, and fail the load if
    ``strict`` is set. An invalid header always fails the load, unless ``any_header`` is set to skip
    the first line without validating it. ``multi_line`` allows line breaks in quoted fields.
    """

    strict: bool = False
    any_header: bool = False
    multi_line: bool = False

    def rows_of_files(self, warehouse: Warehouse, path: str) -> DataFrame:
        """Read a CSV file, or all files under a directory, into string columns."""
        spark = warehouse.spark

        def read_lines() -> tuple[DataFrame, DataFrame]:
            if not (self.any_header or self.multi_line):
                return find_suspect_csv_lines(spark, path)
            numbered_lines = read_csv_lines(spark, path, self.multi_line)
            return numbered_lines, numbered_lines

        checks = [] if self.any_header else [lambda: require_headers(spark, path)]
        (suspect_lines, lines), *_ = run_concurrently(spark, read_lines, *checks)
        self._set_aside(warehouse, suspect_lines)
        return _parse_well_formed_lines(lines)

    def rows_of_lines(self, warehouse: Warehouse, lines: DataFrame) -> DataFrame:
        """Parse numbered lines into string columns, without validating headers."""
        self._set_aside(warehouse, lines)
        return _parse_well_formed_lines(lines)

    def _set_aside(self, warehouse: Warehouse, lines: DataFrame) -> None:
        quarantine_path = storage.join(warehouse.root, "stg_misshapen_lines")
        malformed = store(find_malformed_lines(lines), quarantine_path).drop(
            "line_text"
        )
        try:
            require_no_violations(
                malformed,
                f"Lines with a wrong number of fields were set aside in {quarantine_path}",
            )
        except ConstraintError as error:
            if self.strict:
                raise
            log.warning("%s", error)


def _parse_well_formed_lines(lines: DataFrame) -> DataFrame:
    return split_lines(lines).filter(HAS_ALL_FIELDS).select(*TRANSACTION_COLUMNS)


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return data lines with too few or too many fields, with their file and line number."""
    malformed = split_lines(lines).filter(f"NOT {HAS_ALL_FIELDS}")
    return malformed.select("source_file", "line_no", "field_count", "line_text")
