"""Display results in the terminal."""

from pyspark.sql import DataFrame

from tillworks.operators.expectations import CheckRun

MAX_DISPLAY_ROWS = 100


def show(title: str, df: DataFrame, max_rows: int = MAX_DISPLAY_ROWS) -> None:
    """Print a title and the first ``max_rows`` rows without truncating values."""
    print(title)
    df.show(max_rows, truncate=False)


def show_checks(run: CheckRun) -> int:
    """Print all check results and return exit code 1 if any failed, otherwise 0."""
    show(
        f"{run.passed} checks passed, {run.failed} failed",
        run.results,
        run.passed + run.failed,
    )
    return 1 if run.failed else 0


def sort_by_write_order(df: DataFrame) -> DataFrame:
    """Sort rows read from Parquet files into the order in which they were written."""
    return df.orderBy("_metadata.file_name", "_metadata.row_index")
