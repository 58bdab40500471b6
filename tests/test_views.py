"""Tests for warehouse SQL views: freshness across sessions and partition pruning."""

from tallyloom.plans.corrections import merge_edits
from tallyloom.plans.incremental import load_lines
from tallyloom.plans.refresh import refresh
from tallyloom.plans.staging import append_batches, import_tables, replace_star
from tallyloom.plans.views import KPI_VIEW, SPENDING_VIEW, open_warehouse, run_sql
from tallyloom.schemas import FACTS
from tests.support import (
    edits,
    facts,
    lines,
    session_with_settings,
    collect_sorted_tuples,
)


def test_views_reflect_published_changes_across_sessions(spark, warehouse):
    initial_star = refresh(warehouse, lines(spark, {})).star
    reader_session = spark.newSession()
    open_warehouse(reader_session, f"file://{warehouse.root}/")
    query = f"""
        SELECT total_expenses, (SELECT count(*) FROM fact_transactions),
               (SELECT sum(total_spent) FROM {SPENDING_VIEW})
        FROM {KPI_VIEW}
    """

    def assert_view_totals(total_spent, row_count):
        for session in (spark, reader_session):
            assert collect_sorted_tuples(session.sql(query)) == [
                (total_spent, row_count, total_spent)
            ]

    assert_view_totals(10, 1)
    load_lines(warehouse, lines(spark, {"line_id": 2, "category": "Pets"}))
    assert_view_totals(20, 2)
    merge_edits(warehouse, edits(spark, {"amount": 5, "date_id": "2023-05-05"}))
    assert_view_totals(15, 2)
    null_date_df = facts(spark, {"transaction_id": 9, "date_id": None})
    append_batches(warehouse, null_date_df.selectExpr("*", "1L AS batch_id"))
    assert_view_totals(25, 3)
    warehouse.draft().replace(FACTS, facts(spark))
    assert_view_totals(25, 3)
    replace_star(warehouse, initial_star)
    assert_view_totals(10, 1)


def test_sql_date_filter_prunes_month_partitions(spark, warehouse):
    facts_df = facts(spark, *[{"date_id": f"2024-0{month}-15"} for month in (1, 2, 3)])
    import_tables(warehouse, {FACTS: facts_df})
    session = session_with_settings(spark, {"spark.sql.adaptive.enabled": False})
    query = "SELECT transaction_id FROM fact_transactions WHERE date_id BETWEEN :start AND :end"
    params = {"start": "2024-02-01", "end": "2024-02-20"}
    february_df = run_sql(session, warehouse.root, query, params)
    assert collect_sorted_tuples(february_df) == [(2,)]
    leaves = february_df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]
    assert (
        sum(m.apply("numFiles").value() for m in metrics if m.contains("numFiles")) == 1
    )
