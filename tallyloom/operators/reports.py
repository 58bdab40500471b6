"""Standard reports: KPIs, monthly summaries, spending by category and the transaction listing.

Income is the sum of credits and expenses the sum of debits. Null amounts are ignored, but a total
is null if there are no facts, or if every fact is of that total's type and has a null amount.

All reports but the listing accept either the facts or their `daily_totals`, with the same result.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_format,
    desc,
    desc_nulls_last,
    grouping,
    lit,
    month,
    when,
    year,
)

from tallyloom.functions.money import (
    credited,
    debited,
    format_amount,
    is_credit,
    is_debit,
    sum_known_amounts,
    safe_divide,
)
from tallyloom.functions.months import month_key, month_label, month_start
from tallyloom.operators.categories import EXPENSE, with_category
from tallyloom.operators.filters import (
    ALL,
    filter_listing,
    filter_by_categories,
    filter_by_date_range,
)
from tallyloom.sources.scratch import materialize

_FACT_COUNT_COLUMN = "fact_count"


def daily_totals(facts: DataFrame, category: str = "category_id") -> DataFrame:
    """Pre-aggregate facts by day, category and type so that several reports can share one scan."""
    grouped = facts.groupBy("date_id", category, "transaction_type")
    return grouped.agg(
        F.sum("amount").alias("amount"), count("*").alias(_FACT_COUNT_COLUMN)
    )


def compute_daily_and_grouped_totals(
    facts: DataFrame, group_col: str, *measures: Column, category: str = "category_id"
) -> tuple[DataFrame, DataFrame]:
    """Materialize the `daily_totals`, plus counts and `measures` by `group_col`, in one scan."""
    daily_keys = ["date_id", category, "transaction_type"]
    totals = facts.groupingSets([daily_keys, [group_col]], *daily_keys, group_col).agg(
        F.sum("amount").alias("amount"),
        count("*").alias(_FACT_COUNT_COLUMN),
        (grouping(group_col) == 1).alias("is_cell"),
        *measures,
    )
    totals = materialize(totals)
    return totals.filter("is_cell").select(
        *daily_keys, "amount", _FACT_COUNT_COLUMN
    ), totals.filter("NOT is_cell")


def fact_count(df: DataFrame) -> Column:
    """Return the number of facts each row represents, which is 1 unless pre-aggregated."""
    return col(_FACT_COUNT_COLUMN) if _FACT_COUNT_COLUMN in df.columns else lit(1)


def kpi_summary(facts: DataFrame) -> DataFrame:
    """Return a single row with income, expenses, savings and the transaction count."""
    transaction_count = coalesce(F.sum(fact_count(facts)), lit(0))
    return facts.agg(
        *_cash_flow_aggregates(), transaction_count.alias("total_transactions")
    )


def monthly_summary(facts: DataFrame) -> DataFrame:
    """Compute income, expenses and savings for each month with facts, in chronological order."""
    return (
        _aggregate_by_month(facts)
        .withColumn("month", month_key("month"))
        .orderBy("month")
    )


def spending_by_category(facts: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Sum debits per category name, largest first. Debits categorised as Income are included."""
    return _sort_by_spending_desc(_aggregate_spending(facts, dim_category))


def get_date_bounds(facts: DataFrame) -> DataFrame:
    """Return the min and max dates, and a default range from the first month's start to the max."""
    bounds = facts.agg(F.min("date_id").alias("mn"), F.max("date_id").alias("mx"))
    return bounds.withColumns(
        {"default_start": month_start("mn"), "default_end": col("mx")}
    )


def expense_categories(dim_category: DataFrame) -> DataFrame:
    """Return the expense category names for the category filter, all selected by default."""
    expense_categories = dim_category.filter(col("category_type") == EXPENSE)
    return expense_categories.select("category_name").orderBy("category_name")


def period_kpis(facts: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Compute the KPIs for a date range, with `is_empty`, `no_income` and `is_deficit` flags."""
    kpis = kpi_summary(filter_by_date_range(facts, start, end)).toDF(
        "income", "expenses", "savings", "txns"
    )
    return kpis.withColumns(
        {
            "is_empty": col("txns") == 0,
            "no_income": col("income").eqNullSafe(0),
            "is_deficit": coalesce(col("savings") < 0, lit(False)),
        }
    )


def period_monthly(facts: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Compute a date range's labelled monthly series. The first and last months may be partial."""
    series = _aggregate_by_month(filter_by_date_range(facts, start, end)).select(
        month_key("month").alias("ym"),
        year("month").alias("yr"),
        month("month").alias("mo"),
        col("total_income").alias("income"),
        col("total_expenses").alias("expenses"),
        month_label("month").alias("label"),
    )
    return series.orderBy("ym")


def monthly_long(monthly: DataFrame) -> DataFrame:
    """Unpivot `period_monthly` to one row per month and metric, Income first."""
    metrics = [col("income").alias("Income"), col("expenses").alias("Expenses")]
    unpivoted = monthly.unpivot(["ym", "label"], metrics, "metric", "amount")
    return unpivoted.orderBy(desc("metric"), "ym").drop("ym")


def period_spending(
    facts: DataFrame,
    dim_category: DataFrame,
    start: date | None,
    end: date | None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Compute spending per selected category in a date range, with its share and a chart label.

    Shares are relative to the selected categories' total. `categories=None` selects all expense
    categories. An empty list disables the filter, so Income may appear.
    """
    if categories is None:
        selected = dim_category.join(
            expense_categories(dim_category), "category_name", "left_semi"
        )
    else:
        selected = filter_by_categories(dim_category, categories)
    spending = _aggregate_spending(filter_by_date_range(facts, start, end), selected)
    display_cols = {
        "share": safe_divide(
            "total_spent", spending.agg(F.sum("total_spent")).scalar()
        ),
        "label": concat("category_name", lit("  "), format_amount("total_spent")),
    }
    return _sort_by_spending_desc(spending.withColumns(display_cols))


def transaction_listing(
    facts: DataFrame,
    dim_category: DataFrame,
    start: date | None,
    end: date | None,
    category: str = ALL,
    direction: str = ALL,
) -> DataFrame:
    """List a date range's categorised transactions, formatted, newest first and then by id."""
    transactions = with_category(filter_by_date_range(facts, start, end), dim_category)
    sign = when(is_credit(), "+").otherwise("-")
    return (
        filter_listing(transactions, category, direction)
        .orderBy(desc("date_id"), "transaction_id")
        .select(
            "transaction_id",
            date_format("date_id", "dd MMM yyyy").alias("date"),
            "description",
            col("category_name").alias("category"),
            concat(sign, format_amount("amount")).alias("amount"),
        )
    )


def _cash_flow_aggregates() -> list[Column]:
    income = sum_known_amounts(credited())
    expenses = sum_known_amounts(debited())
    return [
        income.alias("total_income"),
        expenses.alias("total_expenses"),
        (income - expenses).alias("net_savings"),
    ]


def _aggregate_by_month(facts: DataFrame) -> DataFrame:
    return facts.groupBy(month_start().alias("month")).agg(*_cash_flow_aggregates())


def _aggregate_spending(facts: DataFrame, dim_category: DataFrame) -> DataFrame:
    # Aggregating by id first leaves one row per category to join, however large either table is.
    spending_by_id = (
        facts.filter(is_debit())
        .groupBy("category_id")
        .agg(F.sum("amount").alias("spent"))
    )
    joined = spending_by_id.join(dim_category, "category_id")
    return joined.groupBy("category_name").agg(
        sum_known_amounts("spent").alias("total_spent")
    )


def _sort_by_spending_desc(spending: DataFrame) -> DataFrame:
    return spending.orderBy(desc_nulls_last("total_spent"), "category_name")
