"""Dashboard queries: standard reports, single-period reports and batched report requests."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom.operators import reports, requests
from tallyloom.operators.filters import ALL
from tallyloom.plans.dashboard import open_dashboard
from tallyloom.plans.views import run_sql
from tallyloom.queries import inputs
from tallyloom.schemas import REPORT_REQUESTS

# Default reporting period.
START, END = date(2023, 3, 15), date(2024, 2, 10)

# Default transaction listings, as (name, category, direction) tuples.
LISTING_FILTERS = (
    ("all", ALL, ALL),
    ("income", ALL, "Income"),
    ("food_expenses", "Food", "Expenses"),
)

CATEGORY_COMPARISON_SQL = """
WITH daily AS (
    SELECT category_id, date_id, sum(amount) AS amount
    FROM fact_transactions
    WHERE transaction_type = 'debit'
    GROUP BY category_id, date_id
), spending AS (
    SELECT date_format(date_id, 'yyyy-MM') AS month,
           coalesce(sum(amount), 0) AS spent,
           coalesce(sum(amount) FILTER (WHERE weekday IN ('Saturday', 'Sunday')), 0)
               AS weekend_spent
    FROM daily
    JOIN dim_category USING (category_id)
    LEFT JOIN dim_date USING (date_id)
    WHERE category_name = :category
    GROUP BY 1
)
SELECT month,
       CAST(spent AS DECIMAL(22, 2)) AS spent,
       CAST(weekend_spent AS DECIMAL(22, 2)) AS weekend_spent,
       coalesce(m.total_expenses, 0) AS month_expenses,
       coalesce((SELECT total_spent FROM vw_spending_by_category
                 WHERE category_name = :category), 0) AS category_total,
       coalesce((SELECT total_expenses FROM vw_kpi_summary), 0) AS ledger_expenses
FROM spending
JOIN vw_monthly_summary AS m USING (month)
"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total income, expenses, net savings and transaction count."""
    return reports.kpi_summary(inputs.facts(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income, expenses and net savings by month."""
    return reports.monthly_summary(inputs.facts(spark, data_dir))


def spending_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spending by category, in descending order."""
    return reports.spending_by_category(
        *inputs.read_facts_and_categories(spark, data_dir)
    )


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest transaction dates and the default report range."""
    return reports.get_date_bounds(inputs.facts(spark, data_dir))


def expense_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expense category names for the category filter."""
    return reports.expense_categories(inputs.dim_category(spark, data_dir))


def period_kpis(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Return the KPIs for a period."""
    return reports.period_kpis(inputs.facts(spark, data_dir), start, end)


def period_monthly(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Return the labelled monthly summary for a period."""
    return reports.period_monthly(inputs.facts(spark, data_dir), start, end)


def monthly_long(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Unpivot the monthly summary to one row per month and metric, for a grouped bar chart."""
    return reports.monthly_long(period_monthly(spark, data_dir, start, end))


def period_spending(
    spark: SparkSession,
    data_dir: str,
    start: date = START,
    end: date = END,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Return spending per selected category for a period, with shares and chart labels."""
    return reports.period_spending(
        *inputs.read_facts_and_categories(spark, data_dir), start, end, categories
    )


def transaction_listing(
    spark: SparkSession,
    data_dir: str,
    start: date = START,
    end: date = END,
    listings: Sequence[tuple[str, str, str]] = LISTING_FILTERS,
) -> DataFrame:
    """Union the formatted transaction listings for a period, tagged with a `listing` column."""
    facts, dim_category = inputs.read_facts_and_categories(spark, data_dir)
    listing_dfs = []
    for name, category, direction in listings:
        df = reports.transaction_listing(
            facts, dim_category, start, end, category, direction
        )
        listing_dfs.append(df.select(lit(name).alias("listing"), "*"))
    return reduce(DataFrame.unionByName, listing_dfs)


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all metrics in the dashboard's default view and export its transaction listing."""
    dashboard = open_dashboard(spark, data_dir)
    inputs.export_report(dashboard.listing, output, "transaction_listing")
    return dashboard.figures()


def warehouse_sql(
    spark: SparkSession, data_dir: str, category: str = "Kid's Things"
) -> DataFrame:
    """Compare a category's monthly spending to total expenses, using the SQL tables and views."""
    return run_sql(spark, data_dir, CATEGORY_COMPARISON_SQL, {"category": category})


def request_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each report request."""
    return requests.request_kpis(
        _read_requests(spark, data_dir), inputs.facts(spark, data_dir)
    )


def request_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data availability and payday hints for requests with no results or no income."""
    return requests.request_hints(
        _read_requests(spark, data_dir), inputs.facts(spark, data_dir)
    )


def request_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary for each report request."""
    return requests.compute_request_monthly_summary(
        _read_requests(spark, data_dir), inputs.facts(spark, data_dir)
    )


def request_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending in the selected categories for each report request."""
    return requests.compute_request_spending(
        _read_requests(spark, data_dir),
        *inputs.read_facts_and_categories(spark, data_dir)
    )


def request_listing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of transactions and the total match count for each report request."""
    return requests.request_listing_page(
        _read_requests(spark, data_dir),
        *inputs.read_facts_and_categories(spark, data_dir)
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, REPORT_REQUESTS)
