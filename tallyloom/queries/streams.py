"""Streaming queries that process all available input files and return the sink table.

When rerun with the same `output`, a stream resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.edits import classify_edit_outcomes
from tallyloom.operators.star import with_category_columns
from tallyloom.queries import inputs
from tallyloom.schemas import (
    APPLIED_EDITS,
    DIM_CATEGORY,
    FACT_EDITS,
    FACTS,
    LEDGER_LINES,
)
from tallyloom.sources.tables import TableFolder
from tallyloom.streaming import loads, repeats, totals


def stream_warehouse_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ledger lines into a star schema and return the facts with their categories."""
    warehouse = inputs.get_output_warehouse(spark, output)
    master = inputs.master(spark, data_dir)
    loads.start_ingest(
        _read_line_stream(spark, data_dir), warehouse, master
    ).awaitTermination()
    facts = warehouse.read(FACTS).select(
        "line_id",
        "transaction_id",
        "account_id",
        "date_id",
        "category_id",
        "description",
        "amount",
        "transaction_type",
    )
    return with_category_columns(facts, warehouse.read(DIM_CATEGORY))


def stream_monthly_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return the monthly summary, including late-arriving lines."""
    warehouse = inputs.get_output_warehouse(spark, output)
    totals.start_monthly_summary(
        _read_line_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(totals.LIVE_MONTHLY_SUMMARY)


def stream_category_spending(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return spending by account, month and category."""
    warehouse = inputs.get_output_warehouse(spark, output)
    master = inputs.master(spark, data_dir)
    totals.start_category_spending(
        _read_line_stream(spark, data_dir), warehouse, master
    ).awaitTermination()
    return warehouse.read(totals.LIVE_CATEGORY_SPENDING)


def stream_account_balances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return each account's current balance and latest line."""
    warehouse = inputs.get_output_warehouse(spark, output)
    totals.start_account_balances(
        _read_line_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(totals.LIVE_ACCOUNT_BALANCES)


def stream_fault_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the volume and error rate of incoming lines over sliding seven-day windows."""
    warehouse = inputs.get_output_warehouse(spark, output)
    totals.start_fault_rates(
        _read_line_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(totals.LIVE_FAULT_RATES)


def stream_repeated_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find entries duplicated across uploads, which the reports would double-count."""
    warehouse = inputs.get_output_warehouse(spark, output)
    repeats.start_repeated_entries(
        _read_line_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(repeats.REPEATED_ENTRIES).select(
        "first_line_id",
        "last_line_id",
        "entry.account_id",
        "entry.date",
        "entry.amount",
        "line_count",
        "uploads",
    )


def stream_apply_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream edits into a copy of the fact table and return the outcome for each fact."""
    warehouse = inputs.get_or_create_working_copy(spark, data_dir, output, FACTS)
    loads.start_edits(
        TableFolder(spark, data_dir).stream(FACT_EDITS), warehouse
    ).awaitTermination()
    snapshot = warehouse.snapshot()
    return classify_edit_outcomes(
        snapshot.read(APPLIED_EDITS),
        inputs.facts(spark, data_dir),
        snapshot.read(FACTS),
    )


def _read_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).stream(LEDGER_LINES)
