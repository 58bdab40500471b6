"""Per-account metrics over time.

Facts are aggregated by account and day or month before applying window functions. This limits an
account's window partition to one row per day or month, regardless of its number of facts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lead,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    unix_date,
    when,
)

from tallyloom.functions.money import (
    credited,
    debited,
    is_credit,
    is_debit,
    safe_divide,
    signed_amount,
    total,
)
from tallyloom.functions.months import month_key, month_index, month_start
from tallyloom.operators.categories import INCOME, with_category
from tallyloom.operators.skew import with_window_columns, running_sum
from tallyloom.schemas import BALANCE_TYPE, TOTAL_TYPE


def aggregate_account_months(facts: DataFrame) -> DataFrame:
    """Aggregate facts by account and month. `month` is the first day of the month."""
    return facts.groupBy("account_id", month_start().alias("month")).agg(
        F.min("date_id").alias("first_day"),
        F.max("date_id").alias("last_day"),
        count("*").alias("transactions"),
        total(credited()).alias("income"),
        total(debited()).alias("expenses"),
    )


def compute_account_kpis(facts: DataFrame) -> DataFrame:
    """Compute each account's date range, totals and savings rate."""
    kpis = (
        aggregate_account_months(facts)
        .groupBy("account_id")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            count("*").alias("active_months"),
            F.sum("transactions").alias("transactions"),
            total("income").alias("total_income"),
            total("expenses").alias("total_expenses"),
        )
    )
    net_savings = col("total_income") - col("total_expenses")
    return kpis.withColumns(
        {
            "net_savings": net_savings,
            "savings_rate": safe_divide(net_savings, "total_income"),
        }
    )


def build_account_statements(facts: DataFrame) -> DataFrame:
    """Build monthly statements with opening and closing balances, including inactive months."""
    account_window = Window.partitionBy("account_id").orderBy("month")
    net = col("income") - col("expenses")
    months_to_next = month_index(lead("month").over(account_window)) - month_index(
        "month"
    )
    active_months = aggregate_account_months(facts).withColumns(
        {
            "closing_balance": F.sum(net).over(account_window).cast(BALANCE_TYPE),
            "quiet_months": coalesce(months_to_next - 1, lit(0)),
        }
    )
    # Generate rows for the gap after each active month, forward-filling its closing balance.
    filled = active_months.withColumn(
        "later", explode(sequence(lit(0), "quiet_months"))
    )
    activity_cols = ("transactions", "income", "expenses")
    filled = filled.withColumns(
        {c: when(col("later") == 0, col(c)).otherwise(0) for c in activity_cols}
    )
    return filled.select(
        "account_id",
        month_key(add_months("month", "later")).alias("month"),
        "transactions",
        (col("closing_balance") - net).cast(BALANCE_TYPE).alias("opening_balance"),
        "income",
        "expenses",
        "closing_balance",
    )


def compute_running_balance(facts: DataFrame) -> DataFrame:
    """Compute each account's running balance, ordered by date and transaction ID."""
    transactions = facts.select(
        "transaction_id",
        "account_id",
        "date_id",
        signed_amount().alias("signed_amount"),
    )
    order_cols = ["date_id", "transaction_id"]
    running_balance = running_sum(col("signed_amount"))
    balances = with_window_columns(
        transactions, ["account_id"], order_cols, balance=running_balance
    )
    return balances.withColumn("balance", col("balance").cast(BALANCE_TYPE))


def compute_rolling_spend(
    facts: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute daily debit totals and rolling sums over trailing calendar-day windows."""
    daily_totals = (
        facts.filter(is_debit())
        .groupBy("account_id", "date_id")
        .agg(total("amount").alias("spent"))
    )
    account_window = Window.partitionBy("account_id").orderBy("day")
    rolling_sums = {
        f"spent_{days}d": F.sum("spent")
        .over(account_window.rangeBetween(1 - days, 0))
        .cast(TOTAL_TYPE)
        for days in window_days
    }
    return (
        daily_totals.withColumn("day", unix_date("date_id"))
        .withColumns(rolling_sums)
        .drop("day")
    )


def find_deficit_streaks(facts: DataFrame) -> DataFrame:
    """Find runs of consecutive months in which an account's expenses exceeded its income."""
    account_window = Window.partitionBy("account_id").orderBy("month")
    # Gaps and islands: month index minus row number is constant across consecutive deficit months.
    streak_id = month_index("month") - row_number().over(account_window)
    return (
        aggregate_account_months(facts)
        .filter(col("expenses") > col("income"))
        .withColumn("streak", streak_id)
        .groupBy("account_id", "streak")
        .agg(
            month_key(F.min("month")).alias("first_month"),
            month_key(F.max("month")).alias("last_month"),
            count("*").cast("int").alias("months"),
            F.sum(col("expenses") - col("income"))
            .cast(BALANCE_TYPE)
            .alias("shortfall"),
        )
        .drop("streak")
    )


def compute_pay_cycle_spending(facts: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Compute spending per pay cycle and the first day cumulative spending exceeded the pay.

    A cycle runs from one payday up to the next. A payday is a day with a credit in an income
    category.
    """
    is_pay = is_credit() & (col("category_type") == INCOME)
    daily_totals = (
        with_category(facts, dim_category, "left")
        .filter(is_pay | is_debit())
        .groupBy("account_id", "date_id")
        .agg(
            F.max(when(is_pay, col("date_id"))).alias("paid_on"),
            total(credited()).alias("pay"),
            count_if(is_debit()).alias("debits"),
            total(debited()).alias("spent"),
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("date_id")
    cycle_window = Window.partitionBy("account_id", "payday").orderBy("date_id")
    cycles = (
        daily_totals.withColumn("payday", F.max("paid_on").over(account_window))
        .filter(isnotnull("payday"))
        .withColumn("left_over", F.sum(col("pay") - col("spent")).over(cycle_window))
        .groupBy("account_id", "payday")
        .agg(
            total("pay").alias("pay"),
            F.sum("debits").alias("debits"),
            total("spent").alias("spent"),
            F.min(when(col("left_over") < 0, col("date_id"))).alias("run_out_day"),
        )
    )
    next_payday = lead("payday").over(
        Window.partitionBy("account_id").orderBy("payday")
    )
    return cycles.withColumn("next_payday", next_payday).select(
        "account_id", "payday", "next_payday", "pay", "debits", "spent", "run_out_day"
    )


def compute_spending_trend(facts: DataFrame, min_months: int = 3) -> DataFrame:
    """Fit a least-squares line to each account's monthly expenses. Inactive months count as 0."""
    x = row_number().over(Window.partitionBy("account_id").orderBy("month")) - 1
    points = build_account_statements(facts).select(
        "account_id", x.alias("x"), col("expenses").cast("double").alias("y")
    )
    return (
        points.groupBy("account_id")
        .agg(
            count("*").cast("int").alias("months"),
            avg("y").alias("mean_expenses"),
            regr_slope("y", "x").alias("slope"),
            regr_intercept("y", "x").alias("intercept"),
            when(F.min("y") < F.max("y"), regr_r2("y", "x")).alias("r_squared"),
        )
        .filter(col("months") >= min_months)
    )
