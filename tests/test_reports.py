from datetime import date

import pytest

from tallyloom.errors import WarehouseNotFoundError
from tallyloom.operators import reports
from tallyloom.operators.star import Star, date_dimension
from tallyloom.plans.dashboard import open_dashboard
from tallyloom.plans.staging import import_tables
from tallyloom.plans.views import run_sql
from tallyloom.schemas import FACT_COLUMNS, FACTS
from tests.support import categories, facts, collect_tuples, collect_sorted_tuples

JANUARY_15 = date(2024, 1, 15)


@pytest.fixture(scope="module")
def star(spark):
    facts_df = facts(
        spark,
        {"category_id": 3, "amount": "2.50"},
        {"category_id": 1, "amount": "2.50"},
        {"category_id": 2, "amount": "1234566.50", "date_id": "2024-03-31"},
        {
            "category_id": 1,
            "amount": "3.50",
            "transaction_type": "credit",
            "date_id": "2024-03-01",
        },
        {"category_id": None, "amount": None, "date_id": "2023-12-24"},
    )
    return Star(
        categories(spark, "Food", "Income", "Kid's"),
        date_dimension(facts_df, "date_id"),
        facts_df,
    )


def test_monthly_total_is_null_only_when_all_amounts_are_null(star):
    assert collect_tuples(reports.monthly_summary(star.facts))[:2] == [
        ("2023-12", 0, None, None),
        ("2024-01", 0, 5, -5),
    ]


def test_period_kpis_for_day_without_income_and_empty_period(star):
    single_day_df = reports.period_kpis(star.facts, JANUARY_15, JANUARY_15)
    assert collect_sorted_tuples(single_day_df) == [(0, 5, -5, 2, False, True, True)]
    february_df = reports.period_kpis(star.facts, date(2024, 2, 1), date(2024, 2, 29))
    assert collect_sorted_tuples(february_df) == [
        (None, None, None, 0, True, False, False)
    ]


def test_invalid_filters_raise_value_error(star):
    with pytest.raises(ValueError, match="after its end"):
        reports.period_monthly(star.facts, JANUARY_15, date(2024, 1, 14))
    with pytest.raises(ValueError, match="direction"):
        reports.transaction_listing(
            star.facts, star.dim_category, None, None, direction="income"
        )


@pytest.mark.parametrize(
    ("chosen", "shown"),
    [
        (None, ["Food", "Kid's"]),
        ([], ["Income", "Food", "Kid's"]),
        (["Kid's", "food"], ["Kid's"]),
    ],
)
def test_period_spending_filters_by_category(star, chosen, shown):
    spending = reports.period_spending(
        star.facts, star.dim_category, None, None, chosen
    ).collect()
    assert [row.category_name for row in spending] == shown
    assert sum(row.share for row in spending) == pytest.approx(1)
    assert spending[-1].label == "Kid's  ₹2"


def test_listing_sorts_by_date_descending_and_rounds_half_to_even(star):
    listing_df = reports.transaction_listing(star.facts, star.dim_category, None, None)
    assert collect_tuples(listing_df, "transaction_id", "date", "amount") == [
        (3, "31 Mar 2024", "-₹1,234,566"),
        (4, "01 Mar 2024", "+₹4"),
        (1, "15 Jan 2024", "-₹2"),
        (2, "15 Jan 2024", "-₹2"),
    ]


def test_dashboard_uses_consistent_snapshot_and_is_read_only(
    spark, warehouse, star, tmp_path
):
    import_tables(warehouse, star.tables())
    initial_files = set(tmp_path.rglob("*"))
    dashboard = open_dashboard(
        spark, warehouse.root, list_category="Food", direction="Expenses"
    )
    assert (dashboard.start, dashboard.end) == (date(2023, 12, 1), date(2024, 3, 31))
    metrics = collect_sorted_tuples(dashboard.figures(), "panel", "item", "display")
    assert {("kpi", "NET SAVINGS", "₹-1,234,568"), ("kpi", "TRANSACTIONS", "5")} < set(
        metrics
    )
    assert set(tmp_path.rglob("*")) == initial_files

    import_tables(warehouse, {FACTS: facts(spark)})
    assert collect_sorted_tuples(dashboard.listing, "transaction_id") == [(2,)]
    assert open_dashboard(spark, warehouse.root).figures().isEmpty()


def test_sql_parameters_are_bound_as_literals(spark, warehouse, star):
    import_tables(warehouse, star.tables())
    query = (
        "SELECT category_name FROM vw_spending_by_category WHERE category_name = :name"
    )
    assert collect_sorted_tuples(
        run_sql(spark, warehouse.root, query, {"name": "Kid's"})
    ) == [("Kid's",)]
    # Simulate a SQL injection attempt.
    assert run_sql(spark, warehouse.root, query, {"name": "x' OR '1' = '1"}).isEmpty()
    facts_df = run_sql(spark, warehouse.root, "SELECT * FROM fact_transactions")
    assert facts_df.columns == list(FACT_COLUMNS)


def test_missing_warehouse_raises_and_is_not_created(spark, tmp_path):
    with pytest.raises(WarehouseNotFoundError, match="nowhere"):
        open_dashboard(spark, tmp_path / "nowhere")
    with pytest.raises(WarehouseNotFoundError, match="nowhere"):
        run_sql(spark, tmp_path / "nowhere", "SELECT 1")
    assert not list(tmp_path.iterdir())
