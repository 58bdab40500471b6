"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.skew import SPLIT_ROWS_SETTING
from tallyloom.schemas import (
    DIM_CATEGORY,
    FACT_COLUMNS,
    FACT_EDITS,
    FACTS,
    LEDGER_LINES,
    Table,
)

STORED_FACTS = Table(FACTS.name, FACT_COLUMNS)

_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEXT_PARSERS = {
    "date": date.fromisoformat,
    "decimal(12,2)": Decimal,
    "timestamp_ntz": datetime.fromisoformat,
}
_DEFAULT_FACT = {
    "date_id": "2024-01-15",
    "category_id": 1,
    "description": "Corner Shop",
    "amount": 10,
    "transaction_type": "debit",
    "account_id": 1,
}


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given schema. Dates, timestamps and decimals may be strings."""

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type in _TEXT_PARSERS:
            values = [
                None if value is None else _TEXT_PARSERS[data_type](str(value))
                for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    return pa.table(
        {
            name: build_column(name, data_type)
            for name, data_type in table.columns.items()
        }
    )


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def lines(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one raw line per dict of overrides, defaulting to a valid debit. IDs start at 1."""
    defaults = {
        "upload_id": 1,
        "account_id": 1,
        "received_at": "2024-02-01",
        "date": "2024-01-15",
        "description": "Corner Shop",
        "category": "Food",
        "amount": "-10",
        "type": "debit",
    }
    return make_df(
        spark, LEDGER_LINES, _make_numbered_rows("line_id", defaults, overrides)
    )


def facts(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one fact row per dict of overrides, defaulting to a debit of 10. IDs start at 1."""
    return make_df(
        spark,
        STORED_FACTS,
        _make_numbered_rows("transaction_id", _DEFAULT_FACT, overrides),
    )


def edits(spark: SparkSession, *overrides: dict) -> DataFrame:
    defaults = {
        **_DEFAULT_FACT,
        "transaction_id": 1,
        "edited_at": "2025-01-01",
        "is_delete": False,
    }
    return make_df(
        spark, FACT_EDITS, _make_numbered_rows("edit_id", defaults, overrides)
    )


def categories(spark: SparkSession, *names: str) -> DataFrame:
    """Build a category dimension in which only "Income" has the income type. IDs start at 1."""
    rows = [
        {"category_name": n, "category_type": "income" if n == "Income" else "expense"}
        for n in names
    ]
    return make_df(spark, DIM_CATEGORY, _make_numbered_rows("category_id", {}, rows))


def write_tables(folder: Path, tables: dict[Table, list[dict]]) -> Path:
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return folder


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(collect_tuples(df, *columns), key=_sort_key)


def session_with_settings(
    spark: SparkSession, settings: dict[str, object]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast joins disabled and a hot-key threshold of a few rows."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": -1, SPLIT_ROWS_SETTING: 4}
    return session_with_settings(
        spark, {**settings, "spark.sql.maxMetadataStringLength": 300}
    )


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in folder.glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows match, comparing doubles with a tolerance and all other values exactly."""
    if not ordered:
        actual, expected = (
            sorted(rows, key=_sort_key_without_doubles) for rows in (actual, expected)
        )
    for row, expected_row in zip(actual, expected):
        normalized_row = tuple(
            e if _is_close(value, e) else value
            for value, e in zip(row, expected_row, strict=True)
        )
        assert normalized_row == expected_row
    assert len(actual) == len(expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # In a long-running session, skipped stages are quickly evicted from the status store.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages.extend(map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids))
    assert stages


def _make_numbered_rows(id_column: str, defaults: dict, overrides) -> list[dict]:
    return [
        {id_column: row_id, **defaults, **override}
        for row_id, override in enumerate(overrides, 1)
    ]


def _is_close(a: object, b: object) -> bool:
    return (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, abs_tol=1e-9)
    )


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _sort_key_without_doubles(row: tuple) -> list:
    return _sort_key([None if isinstance(value, float) else value for value in row])
