"""Seasonal factors per category, adjusted for changes in the mix of active accounts.

Raw monthly totals rise whenever a high-spending account joins. Monthly spending is therefore
modelled as a per-account level times a month-of-year factor, fitted by alternating updates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    arrays_zip,
    col,
    count,
    expr,
    isnotnull,
    lit,
    month,
    posexplode,
    size,
)

from tallyloom.functions.money import is_debit
from tallyloom.functions.months import month_start
from tallyloom.operators.skew import lookup_join
from tallyloom.sources.scratch import materialize

_MONTHS = range(12)


def fit_seasonal_factors(facts: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit a factor for each category and month of year. Each category's factors average 1."""
    account_groups = materialize(_aggregate_account_groups(facts))
    category_factors = materialize(
        _refit(account_groups.withColumn("factors", array_repeat(lit(1.0), 12)))
    )
    for _ in range(num_iterations - 1):
        joined = lookup_join(
            account_groups, category_factors, ["category_id"], spread_by=["seen"]
        )
        category_factors = materialize(_refit(joined))
    monthly_factors = category_factors.select(
        "category_id",
        posexplode(arrays_zip("observations", "factors")).alias("index", "month"),
    )
    return monthly_factors.filter(col("month.observations") > 0).select(
        "category_id",
        (col("index") + 1).alias("month_of_year"),
        "month.observations",
        col("month.factors").alias("factor"),
    )


def _aggregate_account_groups(facts: DataFrame) -> DataFrame:
    """Sum spending by month of year across accounts with the same observation counts (`seen`).

    The level is linear in spending, so these accounts can be summed and fitted as one group. Each
    iteration then processes far fewer rows than there are accounts.
    """
    monthly_spend = (
        facts.filter(is_debit() & (col("amount") > 0) & isnotnull("category_id"))
        .groupBy("category_id", "account_id", month_start().alias("month"))
        .agg(F.sum("amount").cast("double").alias("value"))
        .withColumn("index", month("month") - 1)
    )
    account_stats = monthly_spend.groupBy("category_id", "account_id").agg(
        _array_by_month("count_if(index = {m})").alias("seen"),
        _array_by_month("sum(if(index = {m}, value, 0))").alias("spent"),
    )
    return account_stats.groupBy("category_id", "seen").agg(
        count("*").alias("accounts"), _array_by_month("sum(spent[{m}])").alias("spent")
    )


def _refit(account_groups: DataFrame) -> DataFrame:
    """Estimate levels from the current factors, then update the factors and scale them to mean 1."""
    level = _sum_over_months("spent[{m}]") / _sum_over_months(
        "seen[{m}] * factors[{m}]"
    )
    observations = _array_by_month("sum(seen[{m}] * accounts)")
    unscaled = _array_by_month(
        "nvl(try_divide(sum(spent[{m}]), sum(seen[{m}] * level)), 0)"
    )
    mean = _sum_over_months("unscaled[{m}]") / size(array_remove("observations", 0))
    return (
        account_groups.withColumn("level", level)
        .groupBy("category_id")
        .agg(observations.alias("observations"), unscaled.alias("unscaled"))
        .withColumn("mean", mean)
        .select(
            "category_id",
            "observations",
            _array_by_month("unscaled[{m}] / mean").alias("factors"),
        )
    )


def _array_by_month(template: str) -> Column:
    """Build an array with one SQL expression per month, where `{m}` is the zero-based month."""
    return expr(f"array({', '.join(template.format(m=m) for m in _MONTHS)})")


def _sum_over_months(template: str) -> Column:
    return expr(" + ".join(template.format(m=m) for m in _MONTHS))
