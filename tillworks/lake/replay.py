"""Repair and reprocessing of quarantined records."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, trim, when

from tillworks.functions.text import ascii_lower
from tillworks.lake.rules import (
    LAKE_RULES,
    SALE_FIELDS,
    sale_columns,
    deduplicate_sales,
    with_date_partitions,
)
from tillworks.lake.screening import INVALID_VALUES
from tillworks.lake.zones import Lake
from tillworks.plans.execution import materialize
from tillworks.schemas import PAYMENT_METHODS
from tillworks.sources.journal import Journal

# A row-level transform of string columns that passes all other columns through unchanged.
Repair = Callable[[DataFrame], DataFrame]


def tidy_spelling(rows: DataFrame) -> DataFrame:
    """Trim the date, quantity and payment method, and normalize the payment method's case."""
    method = trim("payment_method")
    canonical_matches = (
        when(ascii_lower(method) == name.lower(), name) for name in PAYMENT_METHODS
    )
    return rows.withColumns(
        {
            "transaction_date": trim("transaction_date"),
            "quantity": trim("quantity"),
            "payment_method": coalesce(*canonical_matches, method),
        }
    )


def replay_quarantine(lake: Lake, repair: Repair = tidy_spelling) -> DataFrame:
    """Revalidate quarantined records after ``repair`` and return the recovered transactions.

    Recovered transactions are added to the processed zone and its totals; existing transactions
    are never overwritten. Records that still fail remain quarantined unchanged, as do records from
    rejected files, whose columns may be misaligned. The quarantine is updated last, so a failure
    causes no data loss.
    """
    quarantine_journal = Journal(lake.quarantine)
    replayed_ids_journal = Journal(lake.replayed_ids)
    for journal in (quarantine_journal, replayed_ids_journal, lake):
        journal.recover()

    quarantined_df = lake.quarantine.read().withColumn("held", struct("*"))
    validated_df = LAKE_RULES.judge(repair(quarantined_df))
    is_repaired = (col("failed_columns") == "") & (
        col("rejection_reason") == INVALID_VALUES
    )
    repaired_df = validated_df.filter(is_repaired)

    candidates_df = materialize(
        deduplicate_sales(repaired_df.select(*sale_columns(), "source_file"))
    )
    existing_df = lake.journal.rows_with_keys(candidates_df)
    recovered_df = materialize(
        candidates_df.join(existing_df, "transaction_id", "left_anti")
    )
    replayed_ids_journal.commit(recovered_df)
    lake.journal.commit(with_date_partitions(recovered_df))

    partitions = lake.quarantine.partitions_of(repaired_df)
    invalid_df = validated_df.filter(
        ~is_repaired & lake.quarantine.is_in(partitions)
    ).select("held.*")
    quarantine_journal.commit(invalid_df, replacing=partitions)
    return recovered_df.select(*SALE_FIELDS)
