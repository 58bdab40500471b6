import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from tallyloom.operators import skew
from tallyloom.operators.components import connected_components
from tallyloom.operators.star import assign_transaction_ids
from tallyloom.schemas import Table
from tests.support import (
    large_scale_session,
    make_df,
    get_executed_plan,
    session_with_settings,
    collect_sorted_tuples,
)

ROWS_TABLE = Table(
    "rows", {"id": "bigint", "a": "string", "b": "string", "value": "bigint"}
)


def make_skewed_df(spark, spread_ids):
    rng = random.Random(7)
    ids = (
        [rng.getrandbits(64) - 2**63 for _ in range(600)]
        if spread_ids
        else range(-300, 300)
    )
    keys = [("hot", None)] * 8 + [(None, "hot")] * 4 + [(None, None), ("x", "y")]
    rows = [
        (n, *rng.choice([*keys, (str(n), "")]), rng.choice([None] * 9 + [n % 50]))
        for n in ids
    ]
    return make_df(
        spark, ROWS_TABLE, [dict(zip(ROWS_TABLE.columns, row)) for row in rows]
    )


def largest_task_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("keys", "spread_ids"), [(["a", "b"], False), ([], False), ([], True)]
)
@pytest.mark.parametrize("huge", [True, False])
def test_window_columns_match_native_window(spark, keys, spread_ids, huge):
    df = make_skewed_df(large_scale_session(spark) if huge else spark, spread_ids)
    value = col("value")
    value_or_zero = coalesce("value", lit(0))
    window = Window.partitionBy(*keys or [isnull("id")]).orderBy("id")
    expected_df = df.select(
        "*",
        row_number().over(window),
        F.sum(value_or_zero).over(window),
        count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lead(value).over(window),
    )
    actual_df = skew.with_window_columns(
        df,
        keys,
        ["id"],
        place=skew.row_number(),
        so_far=skew.running_sum(value_or_zero),
        size=skew.group_size(),
        before=skew.last_non_null_before(value),
        after=skew.next_value(value),
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_skewed_df(large_scale_session(spark), False)
    lookup_df = df.sparkSession.sql(
        "VALUES ('hot', 1), ('hot', 2), ('x', 3), (NULL, 4) AS t(a, found)"
    )
    salted_df = skew.lookup_join(df, lookup_df, ["a"], how, spread_by=["id"])
    assert "_salt" in get_executed_plan(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        df.join(lookup_df, "a", how)
    )


def test_fits_broadcast_respects_size_threshold(spark):
    assert skew.fits_broadcast(spark.range(1000))
    assert not skew.fits_broadcast(spark.range(10**9))


def test_hot_key_is_distributed_across_partitions(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        skew.SPLIT_ROWS_SETTING: 100,
    }
    session = session_with_settings(spark, settings)
    df = session.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = skew.lookup_join(
        df, session.range(60_000).toDF("key"), ["key"], spread_by=["id"]
    )
    numbered_df = skew.with_window_columns(df, ["key"], ["id"], place=skew.row_number())
    assert largest_task_share(joined_df) < 0.1
    assert largest_task_share(numbered_df.filter("place > 0")) < 0.1


def test_transaction_ids_are_independent_of_partitioning(spark):
    df = large_scale_session(spark).range(1000).selectExpr("id * id AS line_id")
    expected = [(n * n, n + 101) for n in range(1000)]
    for partitioned_df in (df.repartition(13), df.orderBy(desc("line_id")).coalesce(1)):
        assert (
            collect_sorted_tuples(assign_transaction_ids(partitioned_df, last_id=100))
            == expected
        )


def test_results_are_deterministic_after_shuffle_output_loss(spark):
    session = large_scale_session(spark)
    df = (
        session.range(3000)
        .selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
        .repartition(7)
    )
    joined_df = skew.lookup_join(
        df, session.range(3000).toDF("key"), ["key"], spread_by=["id"]
    )
    numbered_df = skew.with_window_columns(
        joined_df, ["key"], ["id"], place=skew.row_number()
    )
    expected = sorted((n, n, 1) if n % 3 else (0, n, n // 3 + 1) for n in range(3000))
    assert collect_sorted_tuples(numbered_df) == expected
    # The broadcast block boundaries and carry-over values are reused, so recomputed rows must
    # be assigned to the same blocks.
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
    assert collect_sorted_tuples(numbered_df) == expected


def test_connected_components_handles_long_chains_and_star_graph(spark):
    chain_edges = (
        spark.range(1000)
        .filter("id != 499")
        .selectExpr("id AS node", "id + 1 AS neighbour")
    )
    star_edges = spark.range(2000, 2300).selectExpr("id AS node", "2000L AS neighbour")
    components = connected_components(chain_edges.union(star_edges)).groupBy(
        "component"
    )
    stats_df = components.agg(F.min("node"), F.max("node"), count("*")).drop(
        "component"
    )
    assert collect_sorted_tuples(stats_df) == [
        (0, 499, 500),
        (500, 1000, 501),
        (2000, 2299, 300),
    ]
