"""Incremental loads into an existing warehouse, as an alternative to a full refresh."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillworks import storage
from tillworks.functions.dates import to_day
from tillworks.operators.joins import lookup_all, prefilter_by_keys
from tillworks.operators.numbering import number_rows
from tillworks.operators.sieve import Sieve, key_hashes
from tillworks.plans.execution import materialize, run_for_each, run_concurrently, store
from tillworks.warehouse.dimensions import merge_dimensions
from tillworks.warehouse.load import as_facts
from tillworks.warehouse.model import (
    DIMENSIONS,
    FACT_TABLE,
    MONTH_KEY,
    SCHEMAS,
    UNIQUE_KEYS,
    Star,
    with_month_key,
)
from tillworks.warehouse.rules import (
    length_bound,
    select_valid_rows_without_dedup,
    winning_rows,
)
from tillworks.warehouse.store import HIGHEST_KEY, Warehouse, get_max_key

# The columns of a fact that an upsert can update.
SALE_VALUES = (
    "full_date",
    "customer_id",
    "product_id",
    "region_id",
    "transaction_amount",
    "quantity",
    "payment_method",
)


def merge_facts(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Upsert the valid, deduplicated rows of ``staging`` by transaction id.

    Missing dimension members are added first. Updated facts keep their surrogate key; new facts are
    numbered after the maximum key, in id order. Only day partitions containing an incoming id are
    read, and only those with an updated fact are rewritten. Returns the ``transaction_key`` and
    ``merge_action`` (``inserted`` or ``updated``) of each fact written.
    """
    warehouse.create_missing()
    journal = warehouse.journal(FACT_TABLE)
    max_key = _recover_max_key(warehouse)

    def deduplicate_and_match(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        deduplicated = materialize(winning_rows(candidates))
        return deduplicated, materialize(journal.rows_with_keys(deduplicated))

    with journal.split_contested(staging) as (candidates, unique_rows, _):
        (incoming, matched_facts), _ = run_concurrently(
            warehouse.spark,
            lambda: deduplicate_and_match(candidates),
            lambda: merge_dimensions(warehouse, staging),
        )
        star = warehouse.star()
        new_rows = incoming.join(matched_facts, "transaction_id", "left_anti")
        inserts, updates = run_concurrently(
            warehouse.spark,
            lambda: _build_inserts(
                star,
                new_rows.unionByName(select_valid_rows_without_dedup(unique_rows)),
                staging,
                max_key,
            ),
            lambda: materialize(_build_updates(star, matched_facts, incoming)),
        )
    journal.upsert(
        with_month_key(as_facts(updates, star.keys_by_member(*DIMENSIONS))),
        displaced=updates.select("transaction_key", "stored_at.*"),
        by="transaction_key",
        marks={HIGHEST_KEY: max_key + inserts.count()},
        bulk=with_month_key(inserts),
    )
    inserted = inserts.select("transaction_key", lit("inserted").alias("merge_action"))
    return inserted.union(updates.select("transaction_key", lit("updated")))


def with_merge_actions(facts: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the last merge's ``merge_action`` to the stored ``facts``, defaulting to ``kept``.

    Inserted facts have keys at or above the first new key, so only updated facts need a join.
    """
    first_new_key = (
        actions.filter("merge_action = 'inserted'")
        .agg(F.min("transaction_key"))
        .first()
    )
    is_new = col("transaction_key") >= lit(first_new_key[0])
    updated = actions.filter("merge_action = 'updated'")
    candidates, unmatched = Sieve(key_hashes(updated, "transaction_key")).split(
        facts, "transaction_key"
    )
    action = coalesce("merge_action", when(is_new, "inserted").otherwise("kept"))
    return (
        candidates.join(updated, "transaction_key", "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .withColumn("merge_action", action)
    )


def _recover_max_key(warehouse: Warehouse) -> int:
    """Recover the fact table and return its maximum key, from the journal or else a table scan."""
    recorded_key = warehouse.journal(FACT_TABLE).recover().get(HIGHEST_KEY)
    return (
        get_max_key(warehouse.read(FACT_TABLE), "transaction_key")
        if recorded_key is None
        else recorded_key
    )


def _build_inserts(
    star: Star, new_rows: DataFrame, staging: DataFrame, max_key: int
) -> DataFrame:
    """Convert the deduplicated ``new_rows`` of ``staging`` to the fact table schema.

    Transaction keys are assigned last, so the sort handles surrogate keys rather than strings.
    When ids increase over time, this also keeps each day's facts together.
    """
    members = staging.withColumn("full_date", to_day(col("transaction_date")))
    key_lookups = star.keys_by_member(*DIMENSIONS)
    keyed = lookup_all(new_rows, key_lookups, drawn_from=members).drop(*key_lookups)
    numbered = number_rows(keyed, ["transaction_id"], "transaction_key", max_key)
    return numbered.withColumn("transaction_count", lit(1)).select(
        *SCHEMAS[FACT_TABLE].names
    )


def _build_updates(
    star: Star, matched_facts: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return changed incoming rows with the existing fact's key and partition (``stored_at``)."""
    existing = with_natural_keys(star, matched_facts).select(
        "transaction_id",
        "transaction_key",
        struct(MONTH_KEY, "date_key").alias("stored_at"),
        struct(*SALE_VALUES).alias("standing"),
    )
    has_changed = ~struct(*SALE_VALUES).eqNullSafe(col("standing"))
    return (
        incoming.join(existing, "transaction_id").filter(has_changed).drop("standing")
    )


def with_natural_keys(star: Star, facts: DataFrame) -> DataFrame:
    """Add each dimension's natural key to ``facts``, or null if the surrogate key has no match."""
    # Join the large dimensions first, so facts are still narrow if they have to be shuffled.
    return lookup_all(facts, star.members_by_key(*reversed(DIMENSIONS)))


def insert_facts(
    warehouse: Warehouse, pending: DataFrame, name: str = "load"
) -> DataFrame:
    """Append the valid keyed ``pending`` rows and return the ``flag_constraint_violations`` result.

    Rejected rows are written in full under ``refused_facts``, in a folder identified by the load's
    ``name`` and a hash of its rows. Loads are idempotent: rerunning a completed load changes
    nothing and returns the original result. Under a different name, the rows are validated again.
    """
    journal = warehouse.journal(FACT_TABLE)
    max_key = _recover_max_key(warehouse)
    pending = pending.select(*SCHEMAS[FACT_TABLE].names)
    load_id = f"{name}-{_digest(pending)}"
    rejected_path = storage.join(warehouse.root, "refused_facts", load_id)
    if load_id in journal.recover():
        rejected = warehouse.spark.read.parquet(rejected_path)
        inserted = pending.exceptAll(rejected.drop("violation"))
        return rejected.unionByName(inserted, allowMissingColumns=True)

    validated = materialize(flag_constraint_violations(warehouse.star(), pending))
    store(validated.filter("violation IS NOT NULL"), rejected_path)
    valid_rows = validated.filter("violation IS NULL")
    count, max_inserted_key = valid_rows.agg(
        F.count("*"), F.max("transaction_key")
    ).first()
    metadata = {load_id: count, HIGHEST_KEY: max(max_key, max_inserted_key or 0)}
    journal.commit(with_month_key(valid_rows), marks=metadata)
    return validated


def _digest(rows: DataFrame) -> str:
    """Return an order-independent hash of all rows."""
    hashes = xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")
    return f"{int(rows.agg(F.sum(hashes)).first()[0] or 0) % 2**64:016x}"


def flag_constraint_violations(star: Star, pending: DataFrame) -> DataFrame:
    """Add a ``violation`` column with the first constraint each pending row violates, or null.

    Rows are unordered, so when two pending rows share a key or an id, both are rejected.
    """
    columns = SCHEMAS[FACT_TABLE].names

    def find_duplicates(key: str) -> DataFrame:
        existing = prefilter_by_keys(star.fact_transactions.select(key), pending, key)
        key_counts = existing.union(pending.select(key)).groupBy(key).count()
        return materialize(key_counts.filter("count > 1").select(key))

    duplicates = run_for_each(
        pending.sparkSession, UNIQUE_KEYS[FACT_TABLE], find_duplicates
    )
    dimensions = star.members_by_key(*DIMENSIONS)
    flag_lookups = {
        key: table.select(key, lit(True).alias(f"{key}_found"))
        for key, table in (dimensions | duplicates).items()
    }
    too_long = (
        length_bound(name).exceeded for name in ("transaction_id", "payment_method")
    )
    violation = (
        when(_any_of(*map(isnull, columns)), "not_null")
        .when(_any_of(*too_long), "too_long")
        .when(_any_of(*(isnotnull(f"{key}_found") for key in duplicates)), "unique")
        .when(_any_of(*(isnull(f"{key}_found") for key in dimensions)), "foreign_key")
    )
    return lookup_all(pending, flag_lookups).select(
        *columns, violation.alias("violation")
    )


def _any_of(*conditions: Column) -> Column:
    return reduce(or_, conditions)
