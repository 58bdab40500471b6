"""Outlier detection for purchases, per account and category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, expr, struct, when

from tallyloom.functions.money import is_debit, safe_divide
from tallyloom.operators.skew import (
    group_sum,
    lookup_join,
    with_window_columns,
    running_sum,
)
from tallyloom.schemas import AMOUNT, TOTAL_TYPE
from tallyloom.sources.scratch import materialize

_GROUP_KEYS = ["account_id", "category_id"]


def unusual_expenses(
    facts: DataFrame, deviations: int = 10, min_debits: int = 10
) -> DataFrame:
    """Return debits more than `deviations` median absolute deviations above their group median."""
    purchases = _select_purchases(facts)
    amount_counts = _count_by_amount(purchases)
    medians = _compute_lower_medians(
        amount_counts, _GROUP_KEYS, "amount", "median_amount", min_debits
    )
    diff_from_median = col("amount") - col("median_amount")
    with_medians = lookup_join(
        amount_counts, medians, _GROUP_KEYS, spread_by=["amount"], read_often=True
    )
    abs_deviations = with_medians.withColumn(
        "distance", F.abs(diff_from_median).cast(AMOUNT)
    )
    group_stats = _compute_lower_medians(
        abs_deviations, medians.columns, "distance", "median_deviation", min_debits
    )
    group_stats = group_stats.filter(col("median_deviation") > 0)
    return (
        lookup_join(purchases, group_stats, _GROUP_KEYS, spread_by=["transaction_id"])
        .filter(diff_from_median > deviations * col("median_deviation"))
        .select(
            "transaction_id",
            *_GROUP_KEYS,
            "amount",
            "median_amount",
            "median_deviation",
        )
    )


def split_baseline_and_outlier_spend(
    facts: DataFrame, deviations: int = 3
) -> DataFrame:
    """Split each group's spending into baseline and outliers by one-sided sigma clipping.

    This is equivalent to repeatedly removing amounts more than `deviations` standard deviations
    above the mean until none remain, but needs no iteration. An amount within the limit for the
    sorted prefix ending at it stays within the limit when larger amounts are added. Clipping
    therefore stops exactly at the largest such amount, which running sums find in one pass.
    """
    amount_counts = _count_by_amount(_select_purchases(facts))
    amount_counts = amount_counts.withColumn(
        "cents", (col("amount") * 100).cast("decimal(12,0)")
    )
    frequency, cents = col("copies"), col("cents")
    prefix_sums = with_window_columns(
        amount_counts,
        _GROUP_KEYS,
        ["amount"],
        debits=running_sum(frequency),
        sum=running_sum(frequency * cents),
        squares=running_sum(frequency * cents * cents),
    )
    running_totals = struct(
        "debits", (col("sum") / 100).cast(TOTAL_TYPE).alias("total")
    )
    group_totals = prefix_sums.groupBy(*_GROUP_KEYS).agg(
        F.max(when(_is_within_sigma_limit(deviations), running_totals)).alias("usual"),
        F.max(running_totals).alias("all"),
    )
    return group_totals.select(
        *_GROUP_KEYS,
        col("usual.debits").alias("usual_debits"),
        col("usual.total").alias("usual_total"),
        safe_divide("usual.total", "usual.debits").alias("usual_mean"),
        (col("all.debits") - col("usual.debits")).alias("one_off_debits"),
        (col("all.total") - col("usual.total")).cast(TOTAL_TYPE).alias("one_off_total"),
    )


def _select_purchases(facts: DataFrame) -> DataFrame:
    debits = facts.filter(is_debit()).dropna(subset=["amount", "category_id"])
    return debits.select("transaction_id", *_GROUP_KEYS, "amount")


def _count_by_amount(purchases: DataFrame) -> DataFrame:
    return materialize(
        purchases.groupBy(*_GROUP_KEYS, "amount").agg(count("*").alias("copies"))
    )


def _compute_lower_medians(
    amount_counts: DataFrame,
    keep_cols: Sequence[str],
    value_col: str,
    output_col: str,
    min_rows: int,
) -> DataFrame:
    """Compute the exact lower median of each group with at least `min_rows` observations."""
    frequency = col("copies")
    order_cols = list(dict.fromkeys([value_col, "amount"]))
    counts = {"last": running_sum(frequency), "size": group_sum(frequency)}
    ranked = with_window_columns(amount_counts, _GROUP_KEYS, order_cols, **counts)
    contains_median = expr("(size + 1) div 2 BETWEEN last - copies + 1 AND last")
    median_rows = ranked.filter((col("size") >= min_rows) & contains_median)
    return materialize(median_rows.select(*keep_cols, col(value_col).alias(output_col)))


def _is_within_sigma_limit(deviations: int) -> Column:
    """Check whether a prefix's largest amount x is at most its mean plus k standard deviations.

    With d = x - amount over the prefix, the condition is (k^2 + 1) * sum(d)^2 <= k^2 * n * sum(d^2).
    Writing sum(d) as q * n + r and dividing by n keeps the comparison exact, using integer cents
    within the 38-digit decimal precision limit.
    """
    n = col("debits")
    x = col("cents")
    factor = deviations**2 + 1
    diff_sum = n * x - col("sum")
    squared_diff_sum = col("squares") + x * (diff_sum - col("sum"))
    quotient = call_function("div", diff_sum, n)
    remainder = diff_sum % n
    fraction_rounded_up = call_function(
        "div", factor * remainder * remainder + n - 1, n
    )
    return (
        factor * quotient * (diff_sum + remainder) + fraction_rounded_up
        <= deviations**2 * squared_diff_sum
    )
