"""Streaming detection of entries that are duplicated across uploads.

A duplicate can arrive arbitrarily late, so every entry must be retained indefinitely. This state
grows with the ledger, so it is kept in a warehouse table rather than the executors' state store.
Each micro-batch reads only the history for its own accounts and dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.arrivals import DEDUP_KEYS
from tallyloom.operators.cleaning import clean_ledger
from tallyloom.operators.skew import lookup_join
from tallyloom.schemas import AMOUNT, Table
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import WriteTransaction, Warehouse
from tallyloom.streaming.history import read_candidate_rows
from tallyloom.streaming.runner import start_stream

# A single struct key compares its fields null-safely, which separate join keys don't.
_OCCURRENCE_COLUMNS = {
    "entry": "struct<account_id: bigint, date: date, description: string, category: string, "
    f"amount: {AMOUNT}, type: string>",
    "first_line_id": "bigint",
    "last_line_id": "bigint",
    "line_count": "bigint",
}
ENTRY_SIGHTINGS = Table(
    "entry_sightings",
    {**_OCCURRENCE_COLUMNS, "upload_id": "bigint"},
    key=("entry", "first_line_id"),
    month_of="entry.date",
)
REPEATED_ENTRIES = Table(
    "repeated_entries", {**_OCCURRENCE_COLUMNS, "uploads": "bigint"}, key=("entry",)
)


def start_repeated_entries(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains one warning row per entry found in two or more uploads."""
    return start_stream(
        clean_ledger(lines),
        warehouse,
        REPEATED_ENTRIES.name,
        _record_entry_occurrences,
        every,
    )


def _record_entry_occurrences(draft: WriteTransaction, ledger: DataFrame) -> None:
    new_occurrences = materialize(
        ledger.groupBy(struct(*DEDUP_KEYS).alias("entry"), "upload_id").agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            count("*").alias("line_count"),
        )
    )
    occurrences = (
        new_occurrences.unionByName(_find_previous_occurrences(draft, new_occurrences))
        if draft.has(ENTRY_SIGHTINGS)
        else new_occurrences
    )
    entries = occurrences.groupBy("entry").agg(
        F.min("first_line_id").alias("first_line_id"),
        F.max("last_line_id").alias("last_line_id"),
        F.sum("line_count").alias("line_count"),
        count_distinct("upload_id").alias("uploads"),
    )
    draft.upsert(REPEATED_ENTRIES, entries.filter(col("uploads") > 1))
    draft.append(ENTRY_SIGHTINGS, new_occurrences)


def _find_previous_occurrences(
    draft: WriteTransaction, new_occurrences: DataFrame
) -> DataFrame:
    candidates = read_candidate_rows(
        draft, ENTRY_SIGHTINGS, new_occurrences, "entry.account_id", "entry.date"
    )
    entries = new_occurrences.select("entry").distinct()
    return lookup_join(
        candidates, entries, ["entry"], "left_semi", spread_by=["first_line_id"]
    )
