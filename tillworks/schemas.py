"""Schemas and data types for the library's input data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
INSTANT = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
EXACT_AMOUNT = DecimalType(28, 6)
EXACT_TOTAL = DecimalType(38, 6)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw transaction fields, in CSV column order.
TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_amount",
    "region_id",
    "product_id",
    "quantity",
    "payment_method",
)
ID_COLUMNS = ("transaction_id", "customer_id", "region_id", "product_id")

# The payment methods that the shops accept.
PAYMENT_METHODS = ("Credit Card", "Debit Card", "UPI", "Cash")

TEXT_FIELDS = dict.fromkeys(TRANSACTION_COLUMNS, TEXT)

TRANSACTION_TEXT = schema(**TEXT_FIELDS)
DELIVERED_ROWS = schema(**TEXT_FIELDS, ingestion_date=DATE)
FILE_LINES = schema(source_file=TEXT, line_no=LONG, line_text=TEXT)
FEED_LINES = schema(arrival_seq=LONG, arrived_at=INSTANT, payload=TEXT)
