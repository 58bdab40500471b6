"""Tests for materializing intermediate tables."""

from tallyloom.sources.scratch import materialize
from tests.support import stages_run, collect_sorted_tuples


def test_materialize_partitions_by_flag_without_sorting(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    df = session.range(300).selectExpr("id", "nullif(id % 3, 0) = 1 AS mark")
    with stages_run(session) as stages:
        materialized_df = materialize(df, partition_by="mark")
    assert collect_sorted_tuples(materialized_df) == collect_sorted_tuples(df)
    assert len({path.split("/")[-2] for path in materialized_df.inputFiles()}) == 3
    assert not any(stage.peakExecutionMemory() for stage in stages)
    assert session.conf.getAll == original_conf
