"""Forecast each account's monthly expenses as its spending level times a seasonal factor.

Outlier months are clipped before estimating the level, and recent months are weighted more heavily.
An account has only a few observations of each calendar month, so seasonal factors are pooled across
all accounts, weighted equally regardless of account size.
"""

from datetime import date

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    month,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tallyloom.functions.months import month_key, month_index
from tallyloom.operators.accounts import aggregate_account_months
from tallyloom.sources.scratch import materialize

# Positive monthly expenses are clipped to [median / factor, median * factor] for each account.
_CLIP_FACTOR = 2.0
_HALF_LIFE_MONTHS = 12
# Weight, in account-months, of the prior that shrinks each seasonal factor towards 1.
_PRIOR_MONTHS = 10


def forecast_expenses(
    facts: DataFrame, first_month: date, horizon: int = 3, min_months: int = 6
) -> DataFrame:
    """Forecast from data before `first_month`, for accounts with at least `min_months` of activity.

    Each row has the `forecast`, the `actual` expenses if the account was active that month, and a
    `baseline` for comparison: the mean expenses of its earlier active months.
    """
    origin = lit(first_month.replace(day=1))
    account_months = materialize(
        aggregate_account_months(facts).select("account_id", "month", "expenses")
    )
    history = _clip_expenses(account_months.filter(col("month") < origin), min_months)
    seasonal_factor = coalesce(try_element_at("seasons", month("month")), lit(1.0))
    factors_by_month = _fit_seasonal_factors(history).scalar()

    age_months = month_index(origin) - month_index("month")
    weight = when(isnotnull("typical"), F.pow(lit(0.5), age_months / _HALF_LIFE_MONTHS))
    level = try_divide(F.sum(weight * col("typical")), F.sum(weight * seasonal_factor))
    levels = (
        history.withColumn("seasons", factors_by_month)
        .groupBy("account_id")
        .agg(
            coalesce(level, avg("spent")).alias("level"), avg("spent").alias("baseline")
        )
    )
    forecast_months = array(*[add_months(origin, step) for step in range(horizon)])
    return (
        levels.withColumn("month", explode(forecast_months))
        .withColumn("seasons", factors_by_month)
        .join(account_months, ["account_id", "month"], "left")
        .select(
            "account_id",
            month_key("month").alias("month"),
            (col("level") * seasonal_factor).alias("forecast"),
            col("expenses").alias("actual"),
            "baseline",
        )
    )


def mean_absolute_errors(forecasts: DataFrame) -> Row:
    """Return the mean absolute errors of `forecast` and `baseline` over months with actuals."""
    errors = [
        avg(F.abs(col(name) - col("actual"))).alias(name)
        for name in ("forecast", "baseline")
    ]
    return forecasts.agg(*errors).first()


def _clip_expenses(history: DataFrame, min_months: int) -> DataFrame:
    """Add clipped expenses as `typical`, null for an account's first month as it is partial."""
    account_window = Window.partitionBy("account_id")
    spent = col("spent")
    median = F.median(when(spent > 0, spent)).over(account_window)
    bounded = least(greatest(spent, median / _CLIP_FACTOR), median * _CLIP_FACTOR)
    clipped = when(spent > 0, bounded).otherwise(0.0)
    return (
        history.withColumn("spent", col("expenses").cast("double"))
        .withColumn(
            "typical", when(col("month") > F.min("month").over(account_window), clipped)
        )
        .withColumn("active_months", count("*").over(account_window))
        .filter(col("active_months") >= min_months)
    )


def _fit_seasonal_factors(history: DataFrame) -> DataFrame:
    """Return a single row with a map from month of year to seasonal factor."""
    relative_spend = try_divide(
        "typical", avg("typical").over(Window.partitionBy("account_id"))
    )
    relative_sum = coalesce(F.sum("relative"), lit(0))
    factor = (relative_sum + _PRIOR_MONTHS) / (count("relative") + _PRIOR_MONTHS)
    return (
        history.withColumn("relative", relative_spend)
        .groupBy(month("month").alias("month_of_year"))
        .agg(factor.alias("factor"))
        .agg(map_from_entries(collect_list(struct("month_of_year", "factor"))))
    )
