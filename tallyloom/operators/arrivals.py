"""Handling of duplicate and late-arriving ledger lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from tallyloom.functions.money import debited, safe_divide, total
from tallyloom.functions.months import month_key, month_index, month_start
from tallyloom.operators.skew import with_window_columns, row_number
from tallyloom.operators.star import map_to_fact_schema
from tallyloom.schemas import LEDGER_FIELDS, TOTAL_TYPE

# Lines represent the same entry if these columns match under null-safe equality.
DEDUP_KEYS = ["account_id", *LEDGER_FIELDS]


def deduplicate_overlapping_uploads(ledger: DataFrame) -> DataFrame:
    """Remove duplicates introduced by overlapping or repeated uploads.

    Identical lines within one upload are separate transactions, but their repeats in another upload
    are duplicates. Matching lines are therefore numbered within each upload, and the earliest line
    for each occurrence number is kept. The ledger is scanned several times, so pass one that is
    already parsed and materialized.
    """
    numbered = with_window_columns(
        ledger, [*DEDUP_KEYS, "upload_id"], ["line_id"], occurrence=row_number()
    )
    deduplicated = numbered.groupBy(
        *DEDUP_KEYS, col("occurrence").cast("int").alias("occurrence")
    ).agg(
        F.min("line_id").alias("line_id"),
        min_by("upload_id", "line_id").alias("upload_id"),
        count("*").alias("copies"),
    )
    return deduplicated.select(
        "line_id", "upload_id", *DEDUP_KEYS, "occurrence", "copies"
    )


def compute_late_arrival_restatement(validated_lines: DataFrame) -> DataFrame:
    """Compute each month's cumulative expenses by arrival delay in months."""
    months_late = month_index("received_at") - month_index("date_id")
    arrivals = (
        map_to_fact_schema(validated_lines.filter("is_good"))
        .groupBy(month_start().alias("month"), months_late.alias("months_late"))
        .agg(count("*").alias("line_count"), total(debited()).alias("expenses"))
    )
    month_window = Window.partitionBy("month")
    cumulative_expenses = (
        F.sum("expenses").over(month_window.orderBy("months_late")).cast(TOTAL_TYPE)
    )
    return arrivals.withColumns(
        {
            "month": month_key("month"),
            "expenses_so_far": cumulative_expenses,
            "share_known": safe_divide(
                cumulative_expenses, F.sum("expenses").over(month_window)
            ),
        }
    )
