"""Report star schema constraint violations, or enforce the constraints before publishing."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from tillworks.operators.constraints import (
    Bound,
    count_bound_violations,
    find_duplicate_keys,
    require_no_violations,
    find_orphan_keys,
)
from tillworks.operators.frames import union_all
from tillworks.plans.execution import run_for_each
from tillworks.schemas import TEXT
from tillworks.warehouse.model import (
    DAILY_FACT_TABLE,
    DIMENSIONS,
    FACT_TABLE,
    SCHEMAS,
    UNIQUE_KEYS,
)
from tillworks.warehouse.rules import length_bound


def find_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per violated constraint in the six ``tables``, with a ``violations`` count.

    ``constraint_name`` is ``not null``, ``unique``, ``foreign key`` or a string column's type.
    """
    return (
        union_all(_table_violations(name, tables) for name in SCHEMAS)
        .groupBy("table_name", "column_name", "constraint_name")
        .agg(F.sum("violations").alias("violations"))
    )


def enforce_constraints(
    tables: Mapping[str, DataFrame], names: Collection[str]
) -> None:
    """Raise ``ConstraintError`` if any table listed in ``names`` violates a constraint."""

    def validate_table(name: str) -> None:
        require_no_violations(
            _table_violations(name, tables), "The load breaks constraints"
        )

    run_for_each(tables[FACT_TABLE].sparkSession, names, validate_table)


def _table_violations(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    df, schema = tables[name], SCHEMAS[name]
    bounds = [Bound(column, "not null", isnull(column)) for column in schema.names]
    bounds += [length_bound(field.name) for field in schema if field.dataType == TEXT]
    duplicate_keys = find_duplicate_keys({"table": df}, UNIQUE_KEYS[name])
    violations = [
        count_bound_violations(df, bounds).filter("violations > 0"),
        duplicate_keys.selectExpr("column_name", "'unique'", "table_rows"),
    ]
    if name in (FACT_TABLE, DAILY_FACT_TABLE):
        dimensions_by_key = {
            key: tables[table]
            for table, key, _ in DIMENSIONS.values()
            if key in schema.names
        }
        orphan_keys = find_orphan_keys({name: df}, dimensions_by_key)
        violations.append(
            orphan_keys.selectExpr("column_name", "'foreign key'", "orphan_rows")
        )
    renamed = (
        result.toDF("column_name", "constraint_name", "violations")
        for result in violations
    )
    return union_all(renamed).select(lit(name).alias("table_name"), "*")
