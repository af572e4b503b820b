"""Synthetic corpus helpers and pure-Python reference implementations for operator tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ke li mo nu ra se".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key block bucket page link kept keep_id text_hash set_key component_id n_links label shard "
    "draw score size id kind given wanted lines chunk document number parent position length level"
).split()


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with ``rows`` spread across multiple partitions."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMN_NAMES`` that is missing from ``df``."""
    missing_columns = (
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    )
    return df.withColumns({name: lit("own") for name in missing_columns})


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate synthetic text averaging about eight words per sentence."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 1 / 8) for word in words)


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    """Tokenize text into words the same way as the n-gram operators."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
