"""Customer identity resolution: ids that share a re-sent transaction likely belong to one buyer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillworks.functions.text import has_non_space_chars
from tillworks.operators.components import connected_components
from tillworks.operators.dedup import group_by_text, repeated_rows
from tillworks.operators.joins import lookup

# Shared id that point-of-sale systems assign to all customers without an account.
WALK_IN_CUSTOMER_ID = "C-WALKIN"


def resolve_customer_identities(
    raw_df: DataFrame, shared_ids: Sequence[str] = (WALK_IN_CUSTOMER_ID,)
) -> DataFrame:
    """Return each linked customer id with the minimum id and size of its connected component."""
    components_df = connected_components(find_customer_links(raw_df, shared_ids))
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    joined_df = lookup(components_df, groups_df, "component")
    return joined_df.select(col("node").alias("customer_id"), "group_id", "group_size")


def find_customer_links(
    raw_df: DataFrame, shared_ids: Sequence[str] = (WALK_IN_CUSTOMER_ID,)
) -> DataFrame:
    """Return id pairs from transactions with exactly two customer ids, ignoring ``shared_ids``.

    A transaction id with three or more customer ids is treated as a placeholder and skipped.
    """
    transaction_id = col("transaction_id")
    customer_id = col("customer_id")
    has_ids = has_non_space_chars(transaction_id) & has_non_space_chars(customer_id)
    ids_df = raw_df.filter(has_ids & ~customer_id.isin(*shared_ids)).select(
        transaction_id, customer_id
    )
    resent_df = repeated_rows(ids_df, "transaction_id").distinct()
    transactions_df = group_by_text(resent_df, "transaction_id").agg(
        F.min(customer_id).alias("customer_id"),
        F.max(customer_id).alias("linked_id"),
        count("*").alias("customers"),
    )
    return (
        transactions_df.filter("customers = 2")
        .select("customer_id", "linked_id")
        .distinct()
    )
