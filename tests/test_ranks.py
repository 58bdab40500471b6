"""Tests for consecutive row numbering by ID, avoiding a full shuffle where the IDs allow it."""

import pytest
from pyspark.sql.functions import explode, lit

from tallyloom.operators.ranks import with_id_ranks
from tallyloom.operators.star import assign_transaction_ids
from tests.support import stages_run, collect_sorted_tuples


def test_assigns_transaction_ids_without_full_shuffle(spark):
    start_offsets = explode(lit([-(2**63), -5000, 10**12, 2**63 - 9000])).alias("start")
    df = spark.range(9000).filter("id % 7 != 3 AND id NOT BETWEEN 100 AND 400")
    df = df.select("id", start_offsets).selectExpr("start + id AS line_id")
    with stages_run(spark) as stages:
        actual = collect_sorted_tuples(
            assign_transaction_ids(df, last_id=5), "line_id", "transaction_id"
        )
    assert actual == [
        (line_id, n) for n, (line_id,) in enumerate(collect_sorted_tuples(df), 6)
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < len(actual) / 10


@pytest.mark.parametrize("line_id", ["nullif(id, 5)", "greatest(id, 1)", "id * 100000"])
def test_null_duplicate_and_sparse_ids_fall_back_to_window(spark, line_id):
    df = spark.range(2000).selectExpr(f"{line_id} AS line_id")
    assert with_id_ranks(df, "line_id", "rank") is None
    actual = collect_sorted_tuples(
        assign_transaction_ids(df), "transaction_id", "line_id"
    )
    assert actual == [
        (n, value) for n, (value,) in enumerate(collect_sorted_tuples(df), 1)
    ]
