"""Approximate aggregations using fixed-size sketches, and audit sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    year,
)

from tallyloom.functions.money import is_debit
from tallyloom.functions.months import month_key, month_start
from tallyloom.functions.text import payee
from tallyloom.operators.categories import with_category
from tallyloom.operators.payees import with_payee
from tallyloom.operators.skew import with_window_columns, running_sum
from tallyloom.schemas import TOTAL_TYPE

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 512


def approx_expense_quantiles(
    facts: DataFrame, dim_category: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile debit amount by category and year."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "amount", list(probabilities.values()), int(1 / rank_error)
    )
    return (
        with_category(facts.filter(is_debit() & isnotnull("amount")), dim_category)
        .groupBy("category_name", year("date_id").alias("year"))
        .agg(
            count("*").alias("debits"),
            *[quantiles[i].alias(name) for i, name in enumerate(probabilities)],
        )
    )


def approx_active_accounts(facts: DataFrame) -> DataFrame:
    """Estimate distinct account and payee counts by month, by year and overall.

    HyperLogLog sketches are built once per month, then unioned for longer periods.
    """
    monthly_sketches = facts.groupBy(month_start().alias("month"), _merge_group()).agg(
        count("*").alias("transactions"),
        hll_sketch_agg("account_id", _HLL_PRECISION).alias("accounts"),
        hll_sketch_agg(payee(), _HLL_PRECISION).alias("payees"),
    )
    periods = map_from_arrays(
        lit(["month", "year", "all"]),
        array(month_key("month"), date_format("month", "yyyy"), lit("all")),
    )
    return (
        monthly_sketches.select("*", explode(periods).alias("level", "period"))
        .groupBy("level", "period")
        .agg(
            F.sum("transactions").alias("transactions"),
            *[
                hll_sketch_estimate(hll_union_agg(c)).alias(c)
                for c in ("accounts", "payees")
            ],
        )
    )


def approx_frequent_payees(
    facts: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the most frequent payees (heavy hitters) by debit count.

    Includes every payee with at least `min_share` of all debits, and excludes any that fall short
    by `tolerance` or more.
    """
    # A frequent-items sketch with m counters has an error below 3.5 / m of the row count. Keep that
    # within half the tolerance and set the threshold at the midpoint of the tolerance band.
    num_counters = int(3.5 / (tolerance / 2)) + 1
    threshold = min_share - tolerance / 2
    max_items = int(1 / (min_share - tolerance)) + 1
    sketches = (
        with_payee(facts.filter(is_debit()))
        .groupBy(_merge_group())
        .agg(
            expr(f"approx_top_k_accumulate(payee, {num_counters})").alias("sketch"),
            count("*").alias("debits"),
        )
    )
    merge_expr = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        sketches.groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_estimate({merge_expr}, {max_items})").alias("leaders"),
            F.sum("debits").alias("total_debits"),
        )
        .select(inline("leaders").alias("payee", "debits"), "total_debits")
        .filter(col("debits") >= threshold * col("total_debits"))
    )


def draw_audit_sample(
    facts: DataFrame, interval: int = 100_000, first_point: int = 50_000
) -> DataFrame:
    """Draw a monetary-unit sample, selecting debits at fixed intervals of cumulative spending."""
    if not 0 < first_point <= interval:
        raise ValueError("The first sampling point must lie within the first interval.")

    def count_sampling_points(cumulative_amount: Column) -> Column:
        # Sampling points are integers, so cents can be truncated before dividing.
        return call_function(
            "div",
            cumulative_amount.cast("bigint") + interval - first_point,
            lit(interval),
        )

    amount = col("amount")
    cumulative_amount = col("cumulative_amount").cast(TOTAL_TYPE)
    debits = facts.filter(is_debit() & (amount > 0)).select(
        "transaction_id", "account_id", amount
    )
    running_totals = with_window_columns(
        debits, [], ["transaction_id"], cumulative_amount=running_sum(amount)
    )
    hits = count_sampling_points(cumulative_amount) - count_sampling_points(
        cumulative_amount - amount
    )
    return running_totals.withColumns(
        {"cumulative_amount": cumulative_amount, "hits": hits}
    ).filter(col("hits") > 0)


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
