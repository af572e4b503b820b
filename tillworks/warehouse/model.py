"""The star schema: four dimensions, a transaction fact and a region-day fact."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit

from tillworks.operators.joins import lookup, lookup_all
from tillworks.schemas import DATE, INT, LONG, MONEY, MONEY_TOTAL, TEXT, schema
from tillworks.sources.dataset import read_table


class Dimension(NamedTuple):
    """A dimension's ``table`` name, surrogate ``key`` column and natural key (``member``) column."""

    table: str
    key: str
    member: str


ID_DIMENSIONS = {
    name: Dimension(f"dim_{name}", f"{name}_key", f"{name}_id")
    for name in ("region", "product", "customer")
}
DIMENSIONS = {"date": Dimension("dim_date", "date_key", "full_date")} | ID_DIMENSIONS

FACT_TABLE = "fact_transactions"
DAILY_FACT_TABLE = "fact_region_daily_sales"
MONTH_KEY = "month_key"

SCHEMAS = {
    "dim_date": schema(date_key=LONG, full_date=DATE, year=INT, month=INT, day=INT),
    "dim_region": schema(region_key=LONG, region_id=TEXT),
    "dim_product": schema(product_key=LONG, product_id=TEXT),
    "dim_customer": schema(customer_key=LONG, customer_id=TEXT),
    FACT_TABLE: schema(
        transaction_key=LONG,
        transaction_id=TEXT,
        date_key=LONG,
        customer_key=LONG,
        product_key=LONG,
        region_key=LONG,
        transaction_amount=MONEY,
        quantity=INT,
        payment_method=TEXT,
        transaction_count=INT,
    ),
    DAILY_FACT_TABLE: schema(
        date_key=LONG,
        region_key=LONG,
        transaction_count=LONG,
        total_quantity=LONG,
        total_sales=MONEY_TOTAL,
    ),
}

# Primary keys and unique constraints. In addition, all columns are NOT NULL, and every dimension
# key in a fact table is a foreign key.
UNIQUE_KEYS = {
    **{table: (key, natural_key) for table, key, natural_key in DIMENSIONS.values()},
    FACT_TABLE: ("transaction_key", "transaction_id"),
    DAILY_FACT_TABLE: (("date_key", "region_key"),),
}


class Star(NamedTuple):
    """The dimension and transaction fact DataFrames, independent of their storage location."""

    dim_date: DataFrame
    dim_region: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_transactions: DataFrame

    def dimension(self, name: str) -> DataFrame:
        """Return the surrogate and natural key columns of one of ``DIMENSIONS``."""
        table, key, natural_key = DIMENSIONS[name]
        return getattr(self, table).select(key, natural_key)

    def members_by_key(self, *names: str) -> dict[str, DataFrame]:
        """Return lookup tables that map surrogate keys to natural keys."""
        return {DIMENSIONS[name].key: self.dimension(name) for name in names}

    def keys_by_member(self, *names: str) -> dict[str, DataFrame]:
        """Return lookup tables that map natural keys to surrogate keys.

        A duplicated natural key maps to its lowest surrogate key, to prevent join fan-out.
        """
        tables = {}
        for name in names:
            _, key, natural_key = DIMENSIONS[name]
            tables[natural_key] = (
                self.dimension(name).groupBy(natural_key).agg(F.min(key).alias(key))
            )
        return tables

    def one_key_per(self, name: str) -> "Star":
        """Deduplicate an id dimension by natural key and remap the facts' keys, if necessary.

        Facts can then be aggregated by surrogate key first, leaving fewer rows to join.
        """
        table, key, natural_key = ID_DIMENSIONS[name]
        dim_df = self.dimension(name)
        if dim_df.selectExpr(f"count(*) = count(DISTINCT {natural_key})").first()[0]:
            return self
        deduplicated = self.keys_by_member(name)[natural_key]
        key_mapping = dim_df.join(
            deduplicated.withColumnRenamed(key, "first_key"), natural_key
        ).drop(natural_key)
        facts = lookup(self.fact_transactions, key_mapping, key, "inner")
        facts = facts.withColumn(key, col("first_key")).drop("first_key")
        return self._replace(**{table: deduplicated, FACT_TABLE: facts})

    def facts(self, *names: str) -> DataFrame:
        """Inner join the facts with the named dimensions."""
        tables = {
            DIMENSIONS[name].key: getattr(self, DIMENSIONS[name].table)
            for name in names
        }
        return lookup_all(self.fact_transactions, tables, "inner")

    def during(self, date_filter: Column) -> "Star":
        """Filter the star schema by ``date_filter``, a predicate on the date dimension.

        Facts are filtered to the range of matching date keys. A join is still needed afterwards,
        but the range filter is pushed down to the scan, where it prunes partitions and row groups.
        """
        days = self.dim_date.filter(date_filter)
        min_key, max_key = map(
            lit, days.agg(F.min("date_key"), F.max("date_key")).first()
        )
        facts = self.fact_transactions.filter(col("date_key").between(min_key, max_key))
        if MONTH_KEY in facts.columns:
            facts = facts.filter(
                col(MONTH_KEY).between(_month_key(min_key), _month_key(max_key))
            )
        return self._replace(dim_date=days, fact_transactions=facts)


def with_month_key(facts: DataFrame) -> DataFrame:
    """Add the fact tables' month partition column: yyyyMM for a yyyyMMdd date key.

    It is only used for partitioning and never parsed as a date, so other date key formats work too.
    """
    return facts.withColumn(MONTH_KEY, _month_key(col("date_key")))


def _month_key(date_key: Column) -> Column:
    return call_function("div", date_key.cast(LONG), lit(100))


def read_star_schema(spark: SparkSession, data_dir: str) -> Star:
    """Read the existing warehouse tables of a sales dataset."""
    sources = {f"dim_{name}": f"wh_{name}" for name in DIMENSIONS} | {
        FACT_TABLE: "wh_fact"
    }
    return Star(
        **{
            name: read_table(spark, data_dir, sources[name], SCHEMAS[name])
            for name in Star._fields
        }
    )


def aggregate_daily_facts(facts: DataFrame) -> DataFrame:
    """Aggregate transaction count, quantity and sales by date and region."""
    return facts.groupBy("date_key", "region_key").agg(
        count("*").alias("transaction_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("transaction_amount").alias("total_sales"),
    )


def add_to_daily_facts(daily_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Aggregate ``new_facts`` and add them to the existing totals in ``daily_facts``."""
    columns = SCHEMAS[DAILY_FACT_TABLE].names
    keys, measures = columns[:2], columns[2:]
    combined = daily_facts.select(*columns).unionByName(
        aggregate_daily_facts(new_facts)
    )
    return combined.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))
