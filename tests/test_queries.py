"""Compare every query with its reference SQL on typical, edge-case and empty tables.

The edge-case tables use large-scale session settings to exercise the salted joins and split
windows. Queries run concurrently, each in its own Spark session.
"""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from tallyloom.queries.catalog import QUERIES, load_reference_sql
from tallyloom.schemas import AMOUNT, BALANCE_TYPE, TOTAL_TYPE
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    large_scale_session,
    assert_same_rows,
    connect_duckdb,
    collect_tuples,
    get_executed_plan,
    session_with_settings,
    write_tables,
)

STATEMENTS = load_reference_sql()
ORDERED_QUERIES = {
    "date_dimension",
    "expense_categories",
    "monthly_long",
    "monthly_summary",
    "period_monthly",
    "period_spending",
    "spending_by_category",
    "transaction_listing",
    "type_counts",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
# Expected number of fact table scans per query when broadcast joins are disabled.
FACT_SCAN_COUNTS = {
    "double_charges": 1,
    "net_spending_by_category": 2,
    "refund_matches": 1,
    "request_hints": 1,
    "request_kpis": 1,
    "request_listing_page": 2,
    "unusual_expenses": 3,
}


class QueryResult(NamedTuple):
    types: dict[str, str]
    rows: list[tuple]
    plans: list[str]


@pytest.fixture(scope="module")
def folders(data_root, odd_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"),
        {table: [] for table in generate_edge_case_tables()},
    )
    return {"ordinary": data_root / "sf0.001", "awkward": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a result future per selected case, capturing the plans of intermediate writes."""
    plans_by_session: dict[object, list[str]] = {}
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans_by_session.get(writer._df.sparkSession, []).append(
            get_executed_plan(writer._df)
        )
        original_write(writer, path)

    def run_query(name: str, tables: str) -> QueryResult:
        timezone_conf = {"spark.sql.session.timeZone": "America/Sao_Paulo"}
        session = (
            large_scale_session(spark)
            if tables == "awkward"
            else session_with_settings(spark, timezone_conf)
        )
        plans_by_session[session] = []
        df = QUERIES[name](session, str(folders[tables]))
        return QueryResult(
            dict(df.dtypes),
            collect_tuples(df),
            [*plans_by_session[session], get_executed_plan(df)],
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
def test_query(results, folders, name, tables):
    result = results[name, tables].result()
    assert [
        op for op in UNSCALABLE_OPERATORS for plan in result.plans if op in plan
    ] == []
    assert {dtype for dtype in result.types.values() if "decimal" in dtype} <= {
        AMOUNT,
        TOTAL_TYPE,
        BALANCE_TYPE,
    }
    if name in STATEMENTS:
        expected = connect_duckdb(folders[tables]).execute(STATEMENTS[name])
        assert list(result.types) == [column[0] for column in expected.description]
        assert_same_rows(
            result.rows, expected.fetchall(), ordered=name in ORDERED_QUERIES
        )
    else:
        assert bool(result.rows) == (tables != "empty")
    if name in FACT_SCAN_COUNTS and tables == "awkward":
        final_plans = "".join(
            plan.partition("== Initial Plan ==")[0] for plan in result.plans
        )
        assert final_plans.count("/fact_transactions.parquet") == FACT_SCAN_COUNTS[name]
