"""Analytical queries over the fact table by account, calendar period, category and payee."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import (
    accounts,
    breakdowns,
    estimates,
    outliers,
    payees,
    spellings,
)
from tallyloom.queries import inputs
from tallyloom.schemas import DIM_DATE
from tallyloom.sources.scratch import materialize


def account_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs, savings rate and date bounds for each account."""
    return accounts.compute_account_kpis(inputs.facts(spark, data_dir))


def account_statements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export and return monthly statements for each account, overwriting any previous export."""
    statements = materialize(
        accounts.build_account_statements(inputs.facts(spark, data_dir))
    )
    inputs.export_report(statements, output, "account_statements")
    return statements


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's running balance after every transaction."""
    return accounts.compute_running_balance(inputs.facts(spark, data_dir))


def rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily spending with trailing 7-day and 30-day totals."""
    return accounts.compute_rolling_spend(inputs.facts(spark, data_dir))


def deficit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive months in which an account's expenses exceeded its income."""
    return accounts.find_deficit_streaks(inputs.facts(spark, data_dir))


def pay_cycle_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending per pay cycle and the date on which each cycle's pay was fully spent."""
    return accounts.compute_pay_cycle_spending(
        *inputs.read_facts_and_categories(spark, data_dir)
    )


def spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend line to each account's monthly expenses."""
    return accounts.compute_spending_trend(inputs.facts(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up income, expenses and savings by month, quarter and year, with a grand total."""
    return breakdowns.compute_calendar_rollup(
        inputs.facts(spark, data_dir), inputs.table(spark, data_dir, DIM_DATE)
    )


def weekday_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending by category and day of the week."""
    dim_date = inputs.table(spark, data_dir, DIM_DATE)
    return breakdowns.compute_weekday_spending(
        *inputs.read_facts_and_categories(spark, data_dir), dim_date
    )


def category_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot category totals by month for each account and year."""
    return breakdowns.pivot_category_by_month(
        *inputs.read_facts_and_categories(spark, data_dir)
    )


def category_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month and year-over-year change for each category."""
    return breakdowns.compute_category_month_change(
        *inputs.read_facts_and_categories(spark, data_dir)
    )


def peer_spending_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by spending within each category and year."""
    return breakdowns.rank_peer_spending(
        *inputs.read_facts_and_categories(spark, data_dir)
    )


def top_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten payees by spending in each category."""
    return payees.get_top_payees(*inputs.read_facts_and_categories(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly payments (wages, rent, subscriptions) with price change and next due date."""
    return payees.find_recurring_payments(inputs.facts(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits that duplicate an earlier debit within three days."""
    return payees.double_charges(inputs.facts(spark, data_dir))


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refund credits to their original purchases."""
    return payees.refund_matches(inputs.facts(spark, data_dir))


def net_spending_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending by category, net of refunds."""
    return payees.net_spending_by_category(
        *inputs.read_facts_and_categories(spark, data_dir)
    )


def payee_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each payee's spelling variants under a canonical name."""
    return spellings.cluster_payees(inputs.facts(spark, data_dir))


def merged_payee_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending per payee, aggregated across spelling variants."""
    return spellings.compute_merged_payee_spending(inputs.facts(spark, data_dir))


def unusual_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that are high outliers for their account and category."""
    return outliers.unusual_expenses(inputs.facts(spark, data_dir))


def usual_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split spending per account and category into baseline and outlier purchases."""
    return outliers.split_baseline_and_outlier_spend(inputs.facts(spark, data_dir))


def approx_expense_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile purchase amounts by category and year."""
    return estimates.approx_expense_quantiles(
        *inputs.read_facts_and_categories(spark, data_dir)
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active accounts and payees by month, by year and overall."""
    return estimates.approx_active_accounts(inputs.facts(spark, data_dir))


def approx_frequent_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payees that account for at least 0.5% of all purchases."""
    return estimates.approx_frequent_payees(inputs.facts(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible monetary-unit sample of expenses to check against receipts."""
    return estimates.draw_audit_sample(inputs.facts(spark, data_dir))
