"""Small inputs. All ids, amounts and events are made up for the tests."""

import csv
import io
import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.schemas import FEED_LINES, TRANSACTION_COLUMNS, TRANSACTION_TEXT
from tillworks.warehouse.model import FACT_TABLE, SCHEMAS, Star

HEADER = ",".join(TRANSACTION_COLUMNS)
FEED_START = datetime(2026, 10, 3, 10)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from row tuples and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_sale(transaction_id: Any, **changes: Any) -> dict[str, Any]:
    """Build a raw sales record from valid defaults, overridden by ``changes``."""
    defaults = (transaction_id, "C1", "2026-09-01", "10.00", "NORTH", "P1", "1", "Cash")
    return dict(zip(TRANSACTION_COLUMNS, defaults)) | changes


def create_raw_sales_df(
    spark: SparkSession, sales: Iterable[dict[str, Any]]
) -> DataFrame:
    """Create a DataFrame of raw sales records with the eight string columns."""
    return create_df(
        spark, (tuple(record.values()) for record in sales), TRANSACTION_TEXT
    )


def to_csv_line(fields: Iterable[str | None]) -> str:
    """Format fields as one line using the standard library CSV writer."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_csv(path: Path, sales: Iterable[dict[str, Any]], header: str = HEADER) -> str:
    """Write sales records to a CSV file and return its path."""
    return write_lines(
        path, [header, *(to_csv_line(record.values()) for record in sales)]
    )


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def event(transaction_id: Any, without: Sequence[str] = (), **changes: Any) -> str:
    """Build a JSON event from valid defaults and ``changes``, omitting fields in ``without``."""
    defaults = {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "region_id": "NORTH",
        "quantity": 1,
        "amount": 10.0,
        "event_time": f"{FEED_START.isoformat()}Z",
    }
    return json.dumps(
        {name: v for name, v in (defaults | changes).items() if name not in without}
    )


class ParquetFeedWriter:
    """Writes Parquet batches to a feed's source directory with consecutive sequence numbers."""

    def __init__(self, directory: Path) -> None:
        directory.mkdir(parents=True)
        self.path, self.last_seq = str(directory), 0

    def deliver(self, *payloads: str, hours: float = 0) -> None:
        """Append a batch of payloads with an arrival time ``hours`` after ``FEED_START``."""
        arrived_at = FEED_START + timedelta(hours=hours)
        first_seq = self.last_seq + 1
        rows = [
            (seq, arrived_at, payload)
            for seq, payload in enumerate(payloads, first_seq)
        ]
        pq.write_table(
            _to_arrow_table(rows, FEED_LINES), f"{self.path}/from-{first_seq}.parquet"
        )
        self.last_seq += len(rows)


class Purchase(NamedTuple):
    """A sales fact expressed with natural keys instead of surrogate keys."""

    customer: str
    day: date
    amount: str = "10.00"
    region: str = "NORTH"
    product: str = "P1"
    method: str = "Cash"


def build_star_schema(
    spark: SparkSession,
    purchases: Sequence[Purchase],
    idle_customers: Sequence[str] = (),
    idle_regions: Sequence[str] = (),
) -> Star:
    """Build a star schema. Dimension keys are reversed so tests cannot rely on their order."""

    def assign_keys(field: str, idle_members: Sequence[str] = ()) -> dict[Any, int]:
        members = {getattr(purchase, field) for purchase in purchases}.union(
            idle_members
        )
        return {
            member: key for key, member in enumerate(sorted(members, reverse=True), 1)
        }

    date_keys = assign_keys("day")
    product_keys = assign_keys("product")
    customer_keys = assign_keys("customer", idle_customers)
    region_keys = assign_keys("region", idle_regions)
    rows_by_table = {
        "dim_date": [
            (key, day, day.year, day.month, day.day) for day, key in date_keys.items()
        ],
        "dim_region": zip(region_keys.values(), region_keys),
        "dim_product": zip(product_keys.values(), product_keys),
        "dim_customer": zip(customer_keys.values(), customer_keys),
        FACT_TABLE: [
            (
                key,
                f"T{key}",
                date_keys[day],
                customer_keys[customer],
                product_keys[product],
                region_keys[region],
            )
            + (Decimal(amount), 1, method, 1)
            for key, (customer, day, amount, region, product, method) in enumerate(
                purchases, 1
            )
        ],
    }
    return Star(
        **{
            name: create_df(spark, rows_by_table[name], SCHEMAS[name])
            for name in rows_by_table
        }
    )


def list_data_files(directory: str | Path) -> set[str]:
    """Return the relative paths of data files under a directory. Spark never reuses a file name."""
    files = (path for path in Path(directory).rglob("*part-*") if path.suffix != ".crc")
    return {str(path.relative_to(directory)) for path in files}


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
