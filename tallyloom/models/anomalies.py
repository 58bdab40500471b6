"""Anomaly scores for transactions, relative to each account's usual behaviour.

Account behaviour is modelled as a chain of distributions: the payee, then the amount and timing
given that payee. Each contributes a surprisal, the natural log of the likelihood ratio between a
typical transaction and this one, and the score is their sum. For example, 1,000 is anomalous for a
subscription that always costs 199, even if it is normal for the same account's groceries.

Transactions are scored against leave-one-out statistics. Payees with few other transactions fall
back on the statistics of their most frequent category. The statistics are plain sums, so Spark can
partially aggregate them before the shuffle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    cos,
    count,
    dayofmonth,
    greatest,
    hypot,
    last_day,
    lit,
    log,
    log1p,
    mode,
    rint,
    sin,
    struct,
    try_divide,
    weekday,
    when,
)

from tallyloom.functions.text import payee
from tallyloom.operators.categories import with_category
from tallyloom.operators.skew import lookup_join, with_window_columns, row_number
from tallyloom.sources.scratch import materialize

_ACCOUNT_KEYS = ["account_id", "transaction_type"]
_CATEGORY_KEYS = [*_ACCOUNT_KEYS, "category_key"]
_PAYEE_KEYS = [*_ACCOUNT_KEYS, "payee_key"]
_OUTPUT_COLUMNS = [
    "transaction_id",
    *_ACCOUNT_KEYS,
    "date_id",
    "payee",
    "category_name",
    "amount",
]
_CYCLES = ("month", "week")

# Prior and lower bound for the variance of log amounts.
_PRIOR_VARIANCE = 1.0
_MIN_VARIANCE = 0.01
# Clip amounts to at least a tenth of the typical amount, or every zero would top the ranking.
_MAX_LOG_DROP = math.log(10)
# Log amounts follow a Student's t-distribution, whose heavy tails allow occasional large values.
_DEGREES_OF_FREEDOM = 6
# Pseudo-count that shrinks a payee's timing distribution towards uniform.
_TIMING_SMOOTHING = 3


def score_anomalies(facts: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Return each transaction's `score`, three surprisals and rank (`place`) within its account."""
    features = _extract_features(with_category(facts, dim_category, "left"))
    surprisals = {
        "payee": greatest(
            F.col("usual_familiarity") - _payee_log_frequency(), lit(0.0)
        ),
        "amount": _amount_surprisal(),
        "timing": _timing_surprisal("month") + _timing_surprisal("week"),
    }
    surprisal_cols = [
        _round_score(col).alias(f"{name}_surprise") for name, col in surprisals.items()
    ]
    joined = lookup_join(
        features,
        _aggregate_payee_stats(features),
        _PAYEE_KEYS,
        spread_by=["transaction_id"],
    )
    scored = materialize(joined.select(*_OUTPUT_COLUMNS, *surprisal_cols))

    components = {name: F.col(f"{name}_surprise") for name in surprisals}
    largest = greatest(*components.values())
    main_reason = coalesce(
        *[when(col == largest, name) for name, col in components.items()]
    )
    scored = scored.withColumns(
        {"score": _round_score(sum(components.values())), "main_reason": main_reason}
    )
    ranked = with_window_columns(
        scored.withColumn("descending", -F.col("score")),
        ["account_id"],
        ["descending", "transaction_id"],
        place=row_number(),
    )
    return ranked.drop("descending")


def _round_score(value: Column) -> Column:
    """Round to four decimals so the ranking doesn't depend on floating-point summation order."""
    return rint(value * 1e4) / 1e4


def _extract_features(facts: DataFrame) -> DataFrame:
    """Add payee, log amount and day features. Days are encoded cyclically (31st next to 1st)."""
    days_in_month = dayofmonth(last_day("date_id"))
    # Transactions without a payee share one placeholder per category. No real payee starts with #.
    placeholder_payee = concat_ws("", lit("#"), "category_name")
    return facts.withColumn("payee", payee()).withColumns(
        {
            "payee_key": coalesce("payee", placeholder_payee),
            "size": log1p("amount"),
            "month_angle": math.tau * (dayofmonth("date_id") - 1) / days_in_month,
            "week_angle": math.tau * weekday("date_id") / 7,
        }
    )


def _aggregate_payee_stats(features: DataFrame) -> DataFrame:
    """Aggregate statistics for each account's payees and their most frequent categories.

    The statistics are combined after aggregation, so the fact table needs only one join.
    """
    log_amount = F.col("size")
    amount_aggs = {
        "n": count(log_amount),
        "sum": F.sum(log_amount),
        "squares": F.sum(log_amount * log_amount),
    }
    payee_aggs = {"visits": count("*"), **amount_aggs}
    for cycle in _CYCLES:
        payee_aggs[f"{cycle}_cos"] = F.sum(cos(f"{cycle}_angle"))
        payee_aggs[f"{cycle}_sin"] = F.sum(sin(f"{cycle}_angle"))
    top_category = coalesce(mode("category_name", deterministic=True), lit(""))
    payee_stats = materialize(
        features.groupBy(*_PAYEE_KEYS).agg(
            top_category.alias("category_key"),
            struct(*[agg.alias(name) for name, agg in payee_aggs.items()]).alias(
                "of_payee"
            ),
        )
    )
    category_stats = payee_stats.groupBy(*_CATEGORY_KEYS).agg(
        struct(*[F.sum(f"of_payee.{name}").alias(name) for name in amount_aggs]).alias(
            "of_category"
        ),
        F.sum("of_payee.visits").alias("visits"),
        F.sum(F.col("of_payee.visits") * _payee_log_frequency()).alias("familiarity"),
    )
    mean_log_frequency = (F.sum("familiarity") / F.sum("visits")).alias(
        "usual_familiarity"
    )
    account_stats = category_stats.groupBy(*_ACCOUNT_KEYS).agg(mean_log_frequency)
    baselines = materialize(
        lookup_join(
            category_stats, account_stats, _ACCOUNT_KEYS, spread_by=["category_key"]
        )
    )
    return lookup_join(payee_stats, baselines, _CATEGORY_KEYS, spread_by=["payee_key"])


def _payee_log_frequency() -> Column:
    """Return log(n + 0.5), where n counts the account's other transactions with the payee."""
    return log(F.col("of_payee.visits") - 0.5)


def _amount_surprisal() -> Column:
    log_amount = F.col("size")
    mean, variance = _leave_one_out_stats(
        "of_category", log_amount, lit(_PRIOR_VARIANCE)
    )
    mean, variance = _leave_one_out_stats("of_payee", mean, variance)
    residual = greatest(log_amount - mean, lit(-_MAX_LOG_DROP))
    z_squared = residual * residual / greatest(variance, lit(_MIN_VARIANCE))
    surprisal = (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(z_squared / _DEGREES_OF_FREEDOM)
    return when(log_amount.isNull(), 0.0).otherwise(surprisal)


def _leave_one_out_stats(
    stats_col: str, prior_mean: Column, prior_variance: Column
) -> tuple[Column, Column]:
    """Return the leave-one-out mean and variance of log amounts, with the prior as one sample."""
    log_amount = F.col("size")
    n = F.col(f"{stats_col}.n")
    total = F.col(f"{stats_col}.sum") - log_amount
    sum_squares = F.col(f"{stats_col}.squares") - log_amount * log_amount
    squared_deviations = when(n > 1, sum_squares - total * total / (n - 1)).otherwise(
        0.0
    )
    return try_divide(total + prior_mean, n), try_divide(
        squared_deviations + prior_variance, n
    )


def _timing_surprisal(cycle: str) -> Column:
    """Return the wrapped Cauchy surprisal, relative to the mode at the payee's typical day."""
    day_cos = cos(f"{cycle}_angle")
    day_sin = sin(f"{cycle}_angle")
    smoothed_count = F.col("of_payee.visits") - 1 + _TIMING_SMOOTHING
    x = (F.col(f"of_payee.{cycle}_cos") - day_cos) / smoothed_count
    y = (F.col(f"of_payee.{cycle}_sin") - day_sin) / smoothed_count
    return greatest(
        2 * log(hypot(day_cos - x, day_sin - y) / (1 - hypot(x, y))), lit(0.0)
    )
