"""Payee analysis from descriptions: top payees, recurring payments, duplicates and refunds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    lag,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tallyloom.functions.money import is_credit, is_debit, safe_divide, total
from tallyloom.functions.text import payee
from tallyloom.operators.categories import with_category
from tallyloom.operators.skew import (
    group_sum,
    last_non_null_before,
    with_window_columns,
    running_sum,
)
from tallyloom.sources.scratch import materialize

_CHARGE_KEYS = ["account_id", "payee", "amount"]
# Debits sort before credits within a day, so a refund can match a same-day purchase.
_CHRONOLOGICAL_ORDER = ["date_id", "is_credit", "transaction_id"]


def with_payee(facts: DataFrame) -> DataFrame:
    """Add a `payee` column and drop the facts that have no payee."""
    # explode() blocks predicate pushdown, which would evaluate the payee expression twice.
    return facts.withColumn("payee", explode(array(payee()))).filter(isnotnull("payee"))


def get_top_payees(
    facts: DataFrame, dim_category: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each category's top payees by spend, with their share of all its payees' total."""
    payee_totals = (
        with_category(with_payee(facts.filter(is_debit())), dim_category)
        .groupBy("category_name", "payee")
        .agg(
            total("amount").alias("total_spent"),
            count("*").alias("debits"),
            count_distinct("account_id").alias("accounts"),
        )
        .transform(materialize)
    )
    category_totals = payee_totals.groupBy("category_name").agg(
        total("total_spent").alias("whole")
    )
    # Spark applies the top-N limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("category_name").orderBy(
        desc("total_spent"), "payee"
    )
    ranked = payee_totals.withColumn("place", row_number().over(rank_window))
    return (
        ranked.filter(col("place") <= top_n)
        .join(category_totals, "category_name")
        .withColumn("share", safe_divide("total_spent", "whole"))
        .select(
            "category_name",
            "place",
            "payee",
            "total_spent",
            "debits",
            "accounts",
            "share",
        )
    )


def find_recurring_payments(
    facts: DataFrame, min_payments: int = 4, monthly_gap: tuple[int, int] = (26, 35)
) -> DataFrame:
    """Return payment series in which at least 75% of the intervals are about a month long."""
    series_keys = ["account_id", "payee", "transaction_type"]
    daily_payments = (
        with_payee(facts.filter(isnotnull("amount")))
        .groupBy(*series_keys, "date_id")
        .agg(min_by("amount", "transaction_id").alias("amount"))
    )
    series_window = Window.partitionBy(*series_keys).orderBy("date_id")
    gap_days = datediff("date_id", lag("date_id").over(series_window))
    payment_count = col("payments")
    return (
        daily_payments.withColumn("gap", gap_days)
        .groupBy(*series_keys)
        .agg(
            count("*").alias("payments"),
            F.min("date_id").alias("first_day"),
            F.max("date_id").alias("last_day"),
            min_by("amount", "date_id").alias("first_amount"),
            max_by("amount", "date_id").alias("last_amount"),
            count_if(col("gap").between(*monthly_gap)).alias("monthly_gaps"),
        )
        .filter(
            (payment_count >= min_payments)
            & (4 * col("monthly_gaps") >= 3 * (payment_count - 1))
        )
        .withColumn("next_due", add_months("last_day", 1))
        .drop("monthly_gaps")
    )


def double_charges(facts: DataFrame, within_days: int = 3) -> DataFrame:
    """Return debits at most `within_days` after another with the same account, payee and amount."""
    paired = _with_previous_debit(_moves(facts.filter(is_debit())))
    return paired.select(
        "transaction_id",
        col("previous.transaction_id").alias("previous_id"),
        "account_id",
        "payee",
        "date_id",
        "amount",
        datediff("date_id", "previous.date_id").alias("days_apart"),
    ).filter(col("days_apart") <= within_days)


def refund_matches(facts: DataFrame, within_days: int = 30) -> DataFrame:
    """Match each credit to the latest recent debit with the same account, payee and amount."""
    return (
        _with_previous_debit(_moves(facts))
        .filter("is_credit")
        .select(
            col("transaction_id").alias("credit_id"),
            col("previous.transaction_id").alias("debit_id"),
            *_CHARGE_KEYS,
            datediff("date_id", "previous.date_id").alias("days_after"),
        )
        .filter(col("days_after") <= within_days)
    )


def find_refunded_debits(facts: DataFrame, within_days: int = 30) -> DataFrame:
    """Return the `transaction_id`, `category_id` and `amount` of each refunded debit.

    Matching is one-to-one and LIFO: a credit matches the latest unmatched debit with the same
    account, payee and amount, at most `within_days` earlier. As in bracket matching, the two
    sides of a pair share a nesting level.
    """
    credit_flag = col("is_credit").cast("int")
    counts = {
        "depth": running_sum(1 - 2 * credit_flag),
        "credits": group_sum(credit_flag),
    }
    with_depth = with_window_columns(
        _moves(facts, "category_id"),
        _CHARGE_KEYS,
        _CHRONOLOGICAL_ORDER,
        debits=group_sum(1 - credit_flag),
        **counts,
    )
    with_level = with_depth.filter("credits > 0 AND debits > 0").withColumn(
        "level", with_depth.depth + credit_flag
    )
    paired = _with_previous_debit(materialize(with_level), ["level"], ["category_id"])
    is_recent = datediff("date_id", "previous.date_id") <= within_days
    refunds = paired.filter(col("is_credit") & is_recent)
    return refunds.select("previous.transaction_id", "previous.category_id", "amount")


def net_spending_by_category(facts: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Compute spending per category net of refunds; see `find_refunded_debits`."""
    debits = facts.filter(is_debit()).select("category_id", "amount")
    refunds = find_refunded_debits(facts).select(
        "category_id", col("amount").alias("refund")
    )
    category_totals = (
        debits.unionByName(refunds, allowMissingColumns=True)
        .groupBy("category_id")
        .agg(
            total("amount").alias("total_spent"),
            count("refund").alias("refunded_debits"),
            total("refund").alias("refunded"),
        )
    )
    spending = (
        with_category(
            materialize(category_totals), dim_category, spread_by="category_id"
        )
        .groupBy("category_name")
        .agg(
            total("total_spent").alias("total_spent"),
            F.sum("refunded_debits").alias("refunded_debits"),
            total("refunded").alias("refunded"),
        )
    )
    return spending.withColumn("net_spent", col("total_spent") - col("refunded"))


def _moves(facts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the facts that have a payee and a positive amount.

    A narrow projection is materialized so that payees are extracted only once.
    """
    payee_facts = with_payee(facts.filter(col("amount") > 0)).withColumn(
        "is_credit", is_credit()
    )
    return materialize(
        payee_facts.select(*_CHARGE_KEYS, *_CHRONOLOGICAL_ORDER, *extra_cols)
    )


def _with_previous_debit(
    transactions: DataFrame,
    extra_keys: Sequence[str] = (),
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a `previous` struct with the date, id and `value_cols` of the preceding debit.

    The window is partitioned by account, payee, amount and `extra_keys`.
    """
    debit = when(~col("is_credit"), struct("date_id", "transaction_id", *value_cols))
    return with_window_columns(
        transactions,
        [*_CHARGE_KEYS, *extra_keys],
        _CHRONOLOGICAL_ORDER,
        previous=last_non_null_before(debit),
    )
