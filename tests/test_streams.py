"""Streaming tests covering out-of-order input, restarts and mid-batch failures."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.errors import LedgerError
from tallyloom.operators.integrity import count_invalid_rows
from tallyloom.operators.star import Star
from tallyloom.plans.staging import import_tables
from tallyloom.queries.catalog import QUERIES, load_reference_sql, inline_subqueries
from tallyloom.schemas import FACT_COLUMNS, FACT_EDITS, FACTS, LEDGER_LINES, QUARANTINE
from tallyloom.sources import warehouse as store
from tallyloom.sources.tables import TableFolder
from tallyloom.streaming import loads, repeats, totals
from tallyloom.streaming.history import read_candidate_rows
from tallyloom.streaming.runner import apply_batch
from tests.support import assert_same_rows, connect_duckdb, facts, collect_sorted_tuples


@pytest.fixture
def run_in_pieces(spark, odd_dir, warehouse, tmp_path, monkeypatch):
    """Return a runner that writes a table in three chunks and collects the query result after each.

    The second chunk's micro-batch fails twice: just before it is published, and just after.
    """
    original_publish = store.WriteTransaction.publish

    def fail(txn):
        raise InterruptedError

    def run(query_name, table):
        filename = f"{table.name}.parquet"
        source_dir = shutil.copytree(
            odd_dir, tmp_path / "source", ignore=shutil.ignore_patterns(filename)
        )
        (source_dir / filename).mkdir()
        rows = pq.read_table(odd_dir / filename)
        shuffled_indices = random.Random(8).sample(range(len(rows)), len(rows))
        results = []
        for chunk in range(3):
            pq.write_table(
                rows.take(shuffled_indices[chunk::3]),
                source_dir / filename / f"{chunk}.parquet",
            )
            for failing_publish in (
                (fail, lambda txn: fail(original_publish(txn))) if chunk == 1 else ()
            ):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(store.WriteTransaction, "publish", failing_publish)
                    QUERIES[query_name](spark, str(source_dir), warehouse.root)
            results.append(
                collect_sorted_tuples(
                    QUERIES[query_name](spark, str(source_dir), warehouse.root)
                )
            )
        return results

    return run


def run_duckdb_query(odd_dir, sql):
    return connect_duckdb(odd_dir).sql(inline_subqueries(sql)).fetchall()


@pytest.mark.parametrize(
    "name",
    [
        "stream_monthly_summary",
        "stream_category_spending",
        "stream_account_balances",
        "stream_fault_rates",
        "stream_repeated_entries",
    ],
)
def test_streaming_aggregates_match_batch_results(
    run_in_pieces, odd_dir, warehouse, name
):
    assert_same_rows(
        run_in_pieces(name, LEDGER_LINES)[-1],
        run_duckdb_query(odd_dir, load_reference_sql()[name]),
    )
    has_state_store = any(Path(warehouse.root).glob("_streams/*/state"))
    assert has_state_store == (name in ("stream_monthly_summary", "stream_fault_rates"))


def test_small_batch_prunes_history_scan(spark, warehouse):
    history_df = spark.range(600_000).selectExpr(
        "struct(id % 1000, date_add('2024-01-01', int(id % 59)), 'a', 'b', 1, 'debit') AS entry",
        *[
            f"id AS {name}"
            for name in ("first_line_id", "last_line_id", "line_count", "upload_id")
        ],
    )
    snapshot = import_tables(warehouse, {repeats.ENTRY_SIGHTINGS: history_df})
    batch_df = repeats.ENTRY_SIGHTINGS.conform(history_df).filter(
        "entry.account_id = 7"
    )
    candidates_df = read_candidate_rows(
        snapshot, repeats.ENTRY_SIGHTINGS, batch_df, "entry.account_id", "entry.date"
    )
    assert len(candidates_df.collect()) == 600
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 60_000


def test_edits_are_independent_of_arrival_order(run_in_pieces, odd_dir, warehouse):
    outcomes = run_in_pieces("stream_apply_edits", FACT_EDITS)[-1]
    assert_same_rows(
        outcomes, run_duckdb_query(odd_dir, load_reference_sql()["stream_apply_edits"])
    )
    assert_same_rows(
        collect_sorted_tuples(warehouse.read(FACTS), *FACT_COLUMNS),
        run_duckdb_query(odd_dir, "FROM $edited_facts"),
    )


def test_ingest_loads_lines_exactly_once_with_stable_ids(
    run_in_pieces, odd_dir, warehouse
):
    first, second, final = run_in_pieces("stream_warehouse_ingest", LEDGER_LINES)
    assert set(first) < set(second) < set(final)
    columns = "line_id, account_id, date, category_name, category_type, description, magnitude, type"
    without_ids = [(row[0], *row[2:4], *row[5:]) for row in final]
    assert_same_rows(
        without_ids, run_duckdb_query(odd_dir, f"SELECT {columns} FROM $typed_lines")
    )
    category_ids, category_names = zip(*{row[4:6] for row in final})
    assert len(set(category_ids)) == len(set(category_names)) == len(category_ids)
    assert (
        count_invalid_rows(Star.read(warehouse.snapshot()))
        .filter("bad_rows > 0")
        .isEmpty()
    )
    invalid_line_ids = run_duckdb_query(
        odd_dir, "SELECT line_id FROM $assessed_lines WHERE NOT is_good"
    )
    assert_same_rows(
        collect_sorted_tuples(warehouse.read(QUARANTINE), "line_id"), invalid_line_ids
    )


def test_concurrent_streams_share_one_warehouse(spark, odd_dir, warehouse):
    def read_ledger_stream():
        return TableFolder(spark, odd_dir).stream(LEDGER_LINES)

    start_functions = (
        loads.start_ingest,
        totals.start_monthly_summary,
        totals.start_account_balances,
    )
    queries = [
        start(read_ledger_stream(), warehouse, every="1 second")
        for start in start_functions
    ]
    for query in queries:
        query.processAllAvailable()
        query.stop()
    loaded_count = warehouse.read(FACTS).count()
    assert [(loaded_count,)] == run_duckdb_query(
        odd_dir, "SELECT count(*) FROM $good_lines"
    )
    for table in (totals.LIVE_MONTHLY_SUMMARY, totals.LIVE_ACCOUNT_BALANCES):
        assert collect_sorted_tuples(
            warehouse.read(table).groupBy().sum("transactions")
        ) == [(loaded_count,)]


def test_batch_is_retried_after_write_conflict(spark, warehouse):
    def append_with_concurrent_write(txn, batch_df):
        if not warehouse.exists():
            import_tables(warehouse, {FACTS: facts(spark, {"transaction_id": 9})})
        txn.append(FACTS, batch_df)

    apply_batch(warehouse, "appends", 3, facts(spark, {}), append_with_concurrent_write)
    assert collect_sorted_tuples(warehouse.read(FACTS), "transaction_id") == [
        (1,),
        (9,),
    ]
    with pytest.raises(LedgerError, match="older than its tables"):
        apply_batch(
            warehouse, "appends", 0, facts(spark, {}), append_with_concurrent_write
        )
