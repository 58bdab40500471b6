"""Maintain running aggregates of incoming ledger lines in warehouse tables.

No watermark is used, because late-arriving lines must always be counted. Totals keyed only by time
period use stateful streaming aggregations and upsert the updated groups. The number of state stores
is fixed to the shuffle partition count when a stream first starts, so start these from a session
with few shuffle partitions. Per-account totals have an unbounded key space, so they use no
streaming state: each batch's sums are added to the stored rows with matching keys.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, window
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.money import (
    credited,
    debited,
    is_debit,
    safe_divide,
    signed_amount,
    total,
)
from tallyloom.functions.months import month_key, month_start
from tallyloom.operators.categories import category_name, with_category_type
from tallyloom.operators.cleaning import validate_lines, clean_ledger
from tallyloom.operators.star import map_to_fact_schema
from tallyloom.schemas import BALANCE_TYPE, TOTAL_TYPE, Table
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import WriteTransaction, Warehouse
from tallyloom.streaming.history import read_candidate_rows
from tallyloom.streaming.runner import start_stream

LIVE_MONTHLY_SUMMARY = Table(
    "live_monthly_summary",
    {
        "month": "string",
        "total_income": TOTAL_TYPE,
        "total_expenses": TOTAL_TYPE,
        "net_savings": BALANCE_TYPE,
        "transactions": "bigint",
    },
    key=("month",),
)
LIVE_CATEGORY_SPENDING = Table(
    "live_category_spending",
    {
        "account_id": "bigint",
        "month": "string",
        "category_name": "string",
        "category_type": "string",
        "debits": "bigint",
        "total_spent": TOTAL_TYPE,
    },
    key=("account_id", "month", "category_name"),
    month_of="to_date(month)",
)
LIVE_ACCOUNT_BALANCES = Table(
    "live_account_balances",
    {
        "account_id": "bigint",
        "transactions": "bigint",
        "balance": BALANCE_TYPE,
        "last_line_id": "bigint",
        "last_day": "date",
        "last_description": "string",
    },
    key=("account_id",),
)
LIVE_FAULT_RATES = Table(
    "live_fault_rates",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "line_count": "bigint",
        "faulty_lines": "bigint",
        "fault_rate": "double",
    },
    key=("window_start",),
)


def start_monthly_summary(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream monthly income and expense totals, based on transaction date, not arrival time."""
    monthly_df = (
        map_to_fact_schema(clean_ledger(lines))
        .groupBy(month_start().alias("month"))
        .agg(
            total(credited()).alias("total_income"),
            total(debited()).alias("total_expenses"),
            (total(credited()) - total(debited())).alias("net_savings"),
            count("*").alias("transactions"),
        )
        .withColumn("month", month_key("month"))
    )
    return _start_upsert_stream(LIVE_MONTHLY_SUMMARY, monthly_df, warehouse, every)


def start_category_spending(
    lines: DataFrame, warehouse: Warehouse, master: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream debit totals by account, month and category."""

    def aggregate_batch(ledger_df: DataFrame) -> DataFrame:
        spending_df = (
            ledger_df.filter(is_debit())
            .groupBy("account_id", month_start().alias("month"), category_name())
            .agg(count("*").alias("debits"), total("amount").alias("total_spent"))
            .withColumn("month", month_key("month"))
        )
        return with_category_type(spending_df, master, "account_id")

    agg_exprs = {
        "category_type": F.max("category_type"),
        "debits": F.sum("debits"),
        "total_spent": F.sum("total_spent"),
    }
    return _start_incremental_aggregation(
        LIVE_CATEGORY_SPENDING, lines, aggregate_batch, agg_exprs, warehouse, every
    )


def start_account_balances(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream each account's balance and its latest line by transaction date, not arrival time."""
    latest_line = F.max(struct("last_day", "last_line_id", "last_description"))
    agg_exprs = {
        "transactions": F.sum("transactions"),
        "balance": F.sum("balance"),
        **{
            name: latest_line[name]
            for name in ("last_line_id", "last_day", "last_description")
        },
    }

    def aggregate_batch(ledger_df: DataFrame) -> DataFrame:
        deltas_df = ledger_df.select(
            "account_id",
            lit(1).alias("transactions"),
            signed_amount().alias("balance"),
            col("line_id").alias("last_line_id"),
            col("date_id").alias("last_day"),
            col("description").alias("last_description"),
        )
        return _aggregate_by_key(LIVE_ACCOUNT_BALANCES, deltas_df, agg_exprs)

    return _start_incremental_aggregation(
        LIVE_ACCOUNT_BALANCES, lines, aggregate_batch, agg_exprs, warehouse, every
    )


def start_fault_rates(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream fault rates by arrival time, in seven-day windows that slide daily at midnight UTC."""
    fault_rates_df = (
        validate_lines(lines)
        .groupBy(window("received_at", "7 days", "1 day"))
        .agg(
            count("*").alias("line_count"),
            count_if(~col("is_good")).alias("faulty_lines"),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "window_end": col("window.end"),
                "fault_rate": safe_divide("faulty_lines", "line_count"),
            }
        )
    )
    return _start_upsert_stream(LIVE_FAULT_RATES, fault_rates_df, warehouse, every)


def _start_upsert_stream(
    table: Table, totals_df: DataFrame, warehouse: Warehouse, every: str | None
) -> StreamingQuery:
    return start_stream(
        totals_df,
        warehouse,
        table.name,
        lambda txn, batch_df: txn.upsert(table, batch_df),
        every,
    )


def _start_incremental_aggregation(
    table: Table,
    lines: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    agg_exprs: dict[str, Column],
    warehouse: Warehouse,
    every: str | None,
) -> StreamingQuery:
    """Aggregate each batch, merge it with the stored rows for its keys, and upsert the result."""

    def merge_batch(txn: WriteTransaction, ledger_df: DataFrame) -> None:
        updates_df = table.conform(aggregate_batch(ledger_df))
        if txn.has(table):
            new_df = materialize(updates_df)
            existing_df = read_candidate_rows(txn, table, new_df, "account_id")
            existing_df = existing_df.join(new_df, list(table.key), "left_semi")
            updates_df = _aggregate_by_key(
                table, new_df.unionByName(existing_df), agg_exprs
            )
        txn.upsert(table, updates_df)

    return start_stream(
        map_to_fact_schema(clean_ledger(lines)),
        warehouse,
        table.name,
        merge_batch,
        every,
    )


def _aggregate_by_key(
    table: Table, df: DataFrame, agg_exprs: dict[str, Column]
) -> DataFrame:
    return df.groupBy(*table.key).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
