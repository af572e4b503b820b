"""Validation rules: values must use plain formats and fit their column types. Zero amounts pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, when

from tillworks.functions.dates import to_day
from tillworks.functions.numbers import DIGITS, PLAIN_DECIMAL, POSITIVE_DIGITS, to_int
from tillworks.functions.text import has_non_space_chars, matches
from tillworks.operators.constraints import Bound, varchar
from tillworks.operators.dedup import deduplicate_by_key
from tillworks.operators.validation import RuleProfile
from tillworks.schemas import MONEY, PAYMENT_METHODS, TRANSACTION_COLUMNS

MAX_TEXT_LENGTH = 50
MAX_PAYMENT_METHOD_LENGTH = 30

# Deduplication keeps the first row per transaction, sorted ascending by these columns.
DEDUP_ORDER = (
    "transaction_date",
    "transaction_amount",
    "customer_id",
    "region_id",
    "product_id",
    "quantity",
    "payment_method",
)

# Check the sign on the raw string, since rounding would turn -0.003 into zero.
_NON_NEGATIVE_PATTERN = r"[0-9]+(?:\.[0-9]+)?|-0+(?:\.0+)?"


def usable_id(text: Column) -> Column:
    """Return the id unchanged, or null if it is only spaces or too long for its column."""
    return when(has_non_space_chars(text) & (length(text) <= MAX_TEXT_LENGTH), text)


def _parse_amount(text: Column) -> Column:
    return when(matches(text, _NON_NEGATIVE_PATTERN), text.try_cast(MONEY))


def build_warehouse_rules(
    payment_methods: Sequence[str] = PAYMENT_METHODS,
) -> RuleProfile:
    """Build the warehouse validation rules. Amounts are rounded half up to cents per row."""
    return RuleProfile(
        {
            "transaction_id": usable_id,
            "customer_id": usable_id,
            "transaction_date": to_day,
            "transaction_amount": _parse_amount,
            "region_id": usable_id,
            "product_id": usable_id,
            "quantity": lambda text: to_int(text, POSITIVE_DIGITS),
            "payment_method": lambda text: when(text.isin(*payment_methods), text),
        }
    )


WAREHOUSE_RULES = build_warehouse_rules()


def winning_rows(staging: DataFrame) -> DataFrame:
    """Return one valid, typed row per transaction, with its date renamed to ``full_date``."""
    deduplicated = deduplicate_by_key(
        WAREHOUSE_RULES.valid_rows(staging), "transaction_id", DEDUP_ORDER
    )
    return deduplicated.withColumnRenamed("transaction_date", "full_date")


def select_valid_rows_without_dedup(staging: DataFrame) -> DataFrame:
    """Return the same result as ``winning_rows``, assuming transaction ids are already unique."""
    return WAREHOUSE_RULES.valid_rows(staging).withColumnRenamed(
        "transaction_date", "full_date"
    )


def length_bound(column: str) -> Bound:
    """Return the maximum length constraint for a warehouse string column."""
    limit = MAX_PAYMENT_METHOD_LENGTH if column == "payment_method" else MAX_TEXT_LENGTH
    return varchar(column, limit)


def staging_bounds() -> list[Bound]:
    """Return the column type bounds for raw strings. Only well-formed numbers can overflow."""

    def overflow_bound(column: str, pattern: str, data_type: str) -> Bound:
        text = col(column)
        return Bound(
            column,
            data_type,
            matches(text, pattern) & text.try_cast(data_type).isNull(),
        )

    return [
        *map(length_bound, TRANSACTION_COLUMNS),
        overflow_bound("transaction_amount", PLAIN_DECIMAL, MONEY.simpleString()),
        overflow_bound("quantity", f"-?{DIGITS}", "integer"),
    ]
