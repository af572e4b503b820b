"""Streaming leaderboard of the top customers by total sales.

Customer cardinality is too high to rewrite a totals table after every micro-batch. Instead, the
event job writes per-batch increments, and a second query aggregates them in the state store.
Totals never decrease, so only the previous top customers and those just updated need to be ranked.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, inline
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tillworks import storage
from tillworks.functions.numbers import round_to_cents
from tillworks.schemas import DOUBLE, EXACT_TOTAL, TEXT, schema
from tillworks.sources.text_lines import ALL_FILES_OPTIONS
from tillworks.streaming.outputs import Output, accepted
from tillworks.streaming.running import publish_once, start_foreach_batch

_LEADERBOARD_SCHEMA = schema(
    leaders=ArrayType(schema(customer_id=TEXT, total_sales=DOUBLE))
)


@dataclass(frozen=True)
class Leaderboard(Output):
    """Top ``size`` customers by sales. Add it to the event job's outputs, then call ``follow``."""

    size: int = 10

    name = "customer_sales"
    stored = schema(customer_id=TEXT, exact_sales=EXACT_TOTAL)

    def prepare(self) -> None:
        super().prepare()
        if not storage.exists(self.spark, self._list):
            storage.write_record(self.spark, self._list, {"leaders": []})

    def write(self, events: DataFrame, batch_id: int) -> None:
        by_customer = accepted(events).groupBy("customer_id")
        publish_once(
            by_customer.agg(F.sum("exact_amount").alias("exact_sales")),
            self.path,
            batch_id,
        )

    def follow(self, interval: str | None = None) -> StreamingQuery:
        """Start the query that updates the leaderboard from the event job's output batches."""
        sales = (
            self.spark.readStream.schema(self.stored)
            .options(**ALL_FILES_OPTIONS)
            .parquet(self.path)
        )
        total_sales = round_to_cents(F.sum("exact_sales")).alias("total_sales")
        totals = sales.groupBy("customer_id").agg(total_sales)
        checkpoint = storage.join(self.root, "_checkpoints", "leaderboard")
        return start_foreach_batch(
            totals, self._refresh, checkpoint, interval, output_mode="update"
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(_LEADERBOARD_SCHEMA)
            .json(self._list)
            .select(inline("leaders"))
        )

    @property
    def _list(self) -> str:
        return storage.join(self.root, "top_customers.json")

    def _refresh(self, updated_totals: DataFrame, _: int) -> None:
        candidates = (
            self._best(updated_totals).unionByName(self.read()).groupBy("customer_id")
        )
        leaders = self._best(
            candidates.agg(F.max("total_sales").alias("total_sales"))
        ).collect()
        storage.write_record(
            self.spark, self._list, {"leaders": [row.asDict() for row in leaders]}
        )

    def _best(self, totals: DataFrame) -> DataFrame:
        return totals.orderBy(desc("total_sales"), "customer_id").limit(self.size)
