"""Data quality checks for database constraints, which Parquet does not enforce.

Each check returns a DataFrame. With ``strict=True`` it runs eagerly and raises ``ConstraintError``
on any violation, so a load fails before it writes.
"""

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, stack

from tillworks.operators.frames import union_all

_EXAMPLES_IN_ERROR = 10


class ConstraintError(ValueError):
    """Raised when data violates a constraint. The message lists the first few violations."""


class Bound(NamedTuple):
    """A named limit on a column. ``exceeded`` is true for rows that violate it."""

    column: str
    name: str
    exceeded: Column


def varchar(column: str, max_length: int) -> Bound:
    """Return a bound limiting ``column`` to ``max_length`` Unicode code points, including spaces."""
    return Bound(column, f"varchar({max_length})", length(column) > max_length)


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintError`` unless ``violations`` is empty."""
    # Without orderBy, Spark scans a few partitions at a time, which is slow when there are no violations.
    examples = (
        violations.orderBy(violations.columns[0]).limit(_EXAMPLES_IN_ERROR).collect()
    )
    if examples:
        raise ConstraintError(
            f"{message}: " + "; ".join(str(row.asDict()) for row in examples)
        )


def find_duplicate_keys(
    tables: Mapping[str, DataFrame],
    keys: Sequence[str | Sequence[str]],
    strict: bool = False,
) -> DataFrame:
    """Find duplicate values of single-column or composite ``keys`` across the union of ``tables``.

    Returns ``column_name``, ``key_value`` and a ``<table>_rows`` count for each table. As in SQL,
    a key containing a null is never a duplicate. Composite values are formatted as JSON.
    """
    keys = [[key] if isinstance(key, str) else key for key in keys]
    explode_expr = (
        f"posexplode(array({', '.join(map(_key_value_sql, keys))})) AS (key, key_value)"
    )
    all_keys = union_all(
        df.selectExpr(explode_expr, f"{i} AS part")
        for i, df in enumerate(tables.values())
    )
    count_exprs = {
        f"{name}_rows": f"count_if(part = {i})" for i, name in enumerate(tables)
    }
    column_name = lit([", ".join(key) for key in keys])[col("key")]
    duplicates = (
        all_keys.filter("key_value IS NOT NULL")
        .groupBy("key", "key_value")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
        .filter(f"{' + '.join(count_exprs)} > 1")
        .select(column_name.alias("column_name"), "key_value", *count_exprs)
    )
    if strict:
        require_no_violations(duplicates, "Keys are not unique")
    return duplicates


def _key_value_sql(columns: Sequence[str]) -> str:
    names = list(map(_quote_identifier, columns))
    if len(names) == 1:
        return f"string({names[0]})"
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in names)
    return f"CASE WHEN {all_not_null} THEN to_json(struct({', '.join(names)})) END"


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def count_nulls(tables: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """Count ``total_rows`` and null ``violations`` for every column, scanning each table once."""
    counts = union_all(_count_table_nulls(name, df) for name, df in tables.items())
    if strict:
        require_no_violations(counts.filter("violations > 0"), "Columns hold nulls")
    return counts


def _count_table_nulls(table_name: str, df: DataFrame) -> DataFrame:
    stack_args = [
        f"{name!r}, count(*), count_if({_quote_identifier(name)} IS NULL)"
        for name in df.columns
    ]
    counts = df.agg(
        lit(table_name), F.expr(f"stack({len(stack_args)}, {', '.join(stack_args)})")
    )
    return counts.toDF("table_name", "column_name", "total_rows", "violations")


def find_orphan_keys(
    children: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
    strict: bool = False,
) -> DataFrame:
    """Find non-null foreign keys missing from their parent table, with an ``orphan_rows`` count.

    ``parents`` maps each key column name to its parent table. All keys in one call must have the
    same type. Child rows are aggregated by key before the join, so hot keys do not cause skew.
    """
    child_keys = union_all(
        _unpivot_keys(df, list(parents)).withColumn("table_name", lit(name))
        for name, df in children.items()
    )
    parent_keys = union_all(_unpivot_keys(df, [key]) for key, df in parents.items())
    orphans = (
        child_keys.groupBy("table_name", "column_name", "missing_key")
        .agg(count("*").alias("orphan_rows"))
        .join(parent_keys, ["column_name", "missing_key"], "left_anti")
        .select("table_name", "column_name", "missing_key", "orphan_rows")
    )
    if strict:
        require_no_violations(orphans, "Keys have no parent row")
    return orphans


def _unpivot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.unpivot([], keys, "column_name", "missing_key").filter(
        "missing_key IS NOT NULL"
    )


def count_bound_violations(
    df: DataFrame, bounds: Sequence[Bound], strict: bool = False
) -> DataFrame:
    """Count the rows that violate each of ``bounds`` in a single scan."""
    stack_args = chain.from_iterable(
        (lit(bound.column), lit(bound.name), count_if(bound.exceeded))
        for bound in bounds
    )
    stacked = stack(lit(len(bounds)), *stack_args)
    counts = df.agg(stacked).toDF("column_name", "bound", "violations")
    if strict:
        require_no_violations(
            counts.filter("violations > 0"), "Values do not fit their columns"
        )
    return counts
