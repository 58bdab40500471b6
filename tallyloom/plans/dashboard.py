"""Build the datasets for a dashboard page from a single warehouse snapshot."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyloom.functions.money import format_amount
from tallyloom.operators import reports
from tallyloom.operators.filters import ALL, filter_by_date_range
from tallyloom.schemas import BALANCE_TYPE, DIM_CATEGORY, FACTS
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import open_tables

_COUNT_CARD = "TRANSACTIONS"
# Maps `period_kpis` columns to KPI card titles.
_CARDS = {
    "income": "TOTAL INCOME",
    "expenses": "TOTAL EXPENSES",
    "savings": "NET SAVINGS",
    "txns": _COUNT_CARD,
}


@dataclass(frozen=True)
class Dashboard:
    """The effective date range and a lazy DataFrame for each dashboard component."""

    start: date | None
    end: date | None
    category_choices: DataFrame
    kpis: DataFrame
    monthly: DataFrame
    spending: DataFrame
    listing: DataFrame

    def figures(self) -> DataFrame:
        """Return all card and chart values as `panel`, `item`, `value` and `display` columns.

        An empty dashboard returns no rows.
        """
        card_columns = [
            col(name).cast(BALANCE_TYPE).alias(title) for name, title in _CARDS.items()
        ]
        cards = self.kpis.filter(~col("is_empty")).unpivot(
            [], card_columns, "item", "value"
        )
        series = self.monthly.unpivot(
            col("label").alias("item"), ["income", "expenses"], "panel", "value"
        )
        spending = self.spending.selectExpr(
            "'spending' AS panel", "category_name AS item", "total_spent AS value"
        )
        metrics = (
            cards.withColumn("panel", lit("kpi"))
            .unionByName(series)
            .unionByName(spending)
        )
        is_count = (col("panel") == "kpi") & (col("item") == _COUNT_CARD)
        formatted_count = col("value").cast("bigint").cast("string")
        display = when(is_count, formatted_count).otherwise(format_amount("value"))
        return metrics.select("panel", "item", "value", display.alias("display"))


def open_dashboard(
    spark: SparkSession,
    root: str,
    start: date | None = None,
    end: date | None = None,
    categories: Sequence[str] | None = None,
    list_category: str = ALL,
    direction: str = ALL,
) -> Dashboard:
    """Build the dashboard, defaulting to the full date range and all expense categories.

    `categories` filters only the spending chart; `list_category` and `direction` only the listing.
    All cards and charts share one scan of the fact table. Nothing is written to the warehouse.
    """
    tables = open_tables(spark, root)
    facts = tables.read(FACTS, with_partition=True)
    dim_category = tables.read(DIM_CATEGORY)
    listing = reports.transaction_listing(
        facts, dim_category, start, end, list_category, direction
    )
    totals = materialize(reports.daily_totals(filter_by_date_range(facts, start, end)))
    bounds = reports.get_date_bounds(totals).first()
    return Dashboard(
        start=start or bounds.default_start,
        end=end or bounds.default_end,
        category_choices=reports.expense_categories(dim_category),
        kpis=reports.period_kpis(totals, start, end),
        monthly=reports.period_monthly(totals, start, end),
        spending=reports.period_spending(totals, dim_category, start, end, categories),
        listing=listing,
    )
