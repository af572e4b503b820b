"""Validation of raw string columns against a profile of per-column rules."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from tillworks.functions.text import join_matching_names
from tillworks.plans.execution import with_pushdown_barrier

Rule = Callable[[Column], Column]


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise a ``ValueError`` listing any missing columns."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"Required columns are missing: {', '.join(missing_cols)}")
    return df


@dataclass(frozen=True)
class RuleProfile:
    """The validation rules for one consumer.

    A rule parses a string column into its typed value, or null if the string is invalid.
    Validation and casting therefore share one expression and cannot drift apart.
    """

    rules: Mapping[str, Rule]

    @cached_property
    def values(self) -> dict[str, Column]:
        """The typed value expression for each column."""
        return {name: rule(col(name)) for name, rule in self.rules.items()}

    def accepts(self) -> Column:
        """Return a predicate that is true if a row passes every rule. It is never null."""
        return reduce(and_, (value.isNotNull() for value in self.values.values()))

    def judge(self, df: DataFrame) -> DataFrame:
        """Validate ``df``, adding each parsed value as ``typed_<column>`` plus ``failed_columns``.

        ``failed_columns`` lists the invalid columns and is the empty string for a valid row.
        """
        typed_cols = {f"typed_{name}": value for name, value in self.values.items()}
        failed_cols = join_matching_names(
            {name: isnull(f"typed_{name}") for name in self.rules}
        )
        typed_df = require_columns(df, self.rules).withColumns(typed_cols)
        return with_pushdown_barrier(typed_df, "failed_columns", failed_cols)

    def valid_rows(self, df: DataFrame) -> DataFrame:
        """Return the typed values of the rows that pass every rule."""
        select_exprs = (f"typed_{name} AS {name}" for name in self.rules)
        return self.judge(df).filter("failed_columns = ''").selectExpr(*select_exprs)
