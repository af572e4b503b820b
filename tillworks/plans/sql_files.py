"""DuckDB reference SQL that defines the expected query results independently of Spark."""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent.parent


def duckdb_sql(name: str) -> str:
    """Load ``<name>.sql`` from any package's ``sql`` folder and expand its subqueries."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return expand_subqueries(path.read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Inline each ``$name`` statement as a subquery, so shared logic is defined only once."""
    template = Template(sql)
    subqueries = {
        name: f"(\n{duckdb_sql(name)})" for name in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
