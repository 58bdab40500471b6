"""Spending breakdowns by the date and category dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    format_string,
    isnotnull,
    lit,
    when,
    year,
)

from tallyloom.functions.money import credited, debited, is_debit, safe_divide, total
from tallyloom.functions.months import month_key, month_index, month_start
from tallyloom.operators.categories import with_category
from tallyloom.operators.skew import (
    group_size,
    lookup_join,
    with_window_columns,
    row_number,
)
from tallyloom.schemas import TOTAL_TYPE
from tallyloom.sources.scratch import materialize


def compute_calendar_rollup(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Roll up income, expenses and savings by month, quarter and year, with a grand total."""
    daily_totals = facts.groupBy("date_id").agg(
        total(credited()).alias("income"),
        total(debited()).alias("expenses"),
        count("*").alias("facts"),
    )
    # These columns are never null in the date dimension, so a null marks a rolled-up level.
    period_labels = {
        "month": format_string("%04d-%02d", "year", "month"),
        "quarter": format_string("%04d-Q%d", "year", "quarter"),
        "year": format_string("%04d", "year"),
    }
    level = coalesce(
        *[when(isnotnull(name), name) for name in period_labels], lit("all")
    )
    period = coalesce(
        *[when(isnotnull(name), label) for name, label in period_labels.items()],
        lit("all"),
    )
    return (
        daily_totals.join(dim_date, "date_id")
        .rollup("year", "quarter", "month")
        .agg(
            total("income").alias("total_income"),
            total("expenses").alias("total_expenses"),
            F.sum("facts").alias("transactions"),
        )
        .filter(col("transactions") > 0)
        .select(
            level.alias("level"),
            period.alias("period"),
            "total_income",
            "total_expenses",
            (col("total_income") - col("total_expenses")).alias("net_savings"),
            "transactions",
        )
    )


def compute_weekday_spending(
    facts: DataFrame, dim_category: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Sum debits by category and weekday, with the daily average and share of category spending."""
    weekdays = dim_date.select(
        "date_id",
        "weekday",
        count("*").over(Window.partitionBy("weekday")).alias("such_days"),
    )
    spending = (
        _aggregate_debits_by_period(facts, dim_category, "date_id")
        .transform(lookup_join, weekdays, ["date_id"], spread_by=["category_id"])
        .groupBy("category_name", "weekday", "such_days")
        .agg(F.sum("debits").alias("debits"), total("spent").alias("total_spent"))
    )
    category_total = F.sum("total_spent").over(Window.partitionBy("category_name"))
    daily_avg = safe_divide("total_spent", "such_days")
    share = safe_divide("total_spent", category_total)
    return spending.withColumns({"spent_per_day": daily_avg, "share": share}).drop(
        "such_days"
    )


def pivot_category_by_month(facts: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Pivot spending to one row per account, year and category, with month columns m01 to m12."""
    months = range(1, 13)
    pivoted = (
        _get_categorised_debits(facts, dim_category)
        .withColumn("month", F.month("date_id"))
        .groupBy("account_id", year("date_id").alias("year"), "category_name")
        .pivot("month", list(months))
        .sum("amount")
    )
    month_cols = {f"m{month:02d}": coalesce(str(month), lit(0)) for month in months}
    year_total = sum(month_cols.values()).cast(TOTAL_TYPE)
    return pivoted.withColumns({**month_cols, "year_total": year_total}).drop(
        *map(str, months)
    )


def compute_category_month_change(
    facts: DataFrame, dim_category: DataFrame
) -> DataFrame:
    """Compute month-over-month, year-over-year and year-to-date spending metrics by category."""
    monthly_totals = (
        _aggregate_debits_by_period(
            facts.withColumn("month", month_start()), dim_category, "month"
        )
        .groupBy("category_name", "month")
        .agg(total("spent").alias("spent"))
        .withColumn("number", month_index("month"))
    )
    # Use range frames over calendar months so a missing month yields null instead of an older row.
    category_window = Window.partitionBy("category_name").orderBy("number")
    ytd_window = Window.partitionBy("category_name", year("month")).orderBy("number")
    previous_month, previous_year = (
        first("spent").over(category_window.rangeBetween(-n, -n)) for n in (1, 12)
    )
    return monthly_totals.select(
        "category_name",
        month_key("month").alias("month"),
        "spent",
        previous_month.alias("previous_month"),
        previous_year.alias("previous_year"),
        _growth_rate(previous_month).alias("month_growth"),
        _growth_rate(previous_year).alias("year_growth"),
        F.sum("spent").over(ytd_window).cast(TOTAL_TYPE).alias("year_to_date"),
    )


def rank_peer_spending(facts: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Compute each account's spending percent rank and the peer median, by year and category."""
    group_keys = ["year", "category_name"]
    spending = materialize(
        _get_categorised_debits(facts, dim_category)
        .groupBy("account_id", year("date_id").alias("year"), "category_name")
        .agg(total("amount").alias("spent"))
    )
    ranked = materialize(
        with_window_columns(
            spending,
            group_keys,
            ["spent", "account_id"],
            place=row_number(),
            peers=group_size(),
        )
    )
    median_rows = ranked.filter("place = (peers + 1) div 2")
    medians = median_rows.select(*group_keys, col("spent").alias("peer_median"))
    min_ranks = ranked.groupBy(*group_keys, "spent").agg(
        (F.min("place") - 1).alias("below")
    )
    percent_rank = coalesce(safe_divide("below", col("peers") - 1), lit(0.0))
    return (
        ranked.transform(lookup_join, medians, group_keys, spread_by=["account_id"])
        .transform(
            lookup_join, min_ranks, [*group_keys, "spent"], spread_by=["account_id"]
        )
        .select(
            "account_id",
            *group_keys,
            "spent",
            "peers",
            "peer_median",
            percent_rank.alias("share_below"),
        )
    )


def _get_categorised_debits(facts: DataFrame, dim_category: DataFrame) -> DataFrame:
    return with_category(facts.filter(is_debit()), dim_category)


def _aggregate_debits_by_period(
    facts: DataFrame, dim_category: DataFrame, period_col: str
) -> DataFrame:
    """Aggregate debits by category ID and period before joining the category dimension."""
    return (
        facts.filter(is_debit())
        .groupBy("category_id", period_col)
        .agg(count("*").alias("debits"), total("amount").alias("spent"))
        .join(dim_category, "category_id")
    )


def _growth_rate(previous_spend: Column) -> Column:
    return safe_divide(col("spent") - previous_spend, previous_spend)
