import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import explode, expr, isnull, lit, sequence

from tallyloom.errors import ConcurrentWriteError, LedgerError, WarehouseNotFoundError
from tallyloom.operators.filters import filter_by_date_range
from tallyloom.plans.staging import import_tables
from tallyloom.plans.upkeep import compact_tables, find_unused_folders
from tallyloom.schemas import DIM_CATEGORY, FACTS
from tallyloom.sources import warehouse as store
from tallyloom.sources.scratch import materialize, scratch_scope, get_shared_folder
from tests.support import (
    large_scale_session,
    categories,
    facts,
    get_executed_plan,
    session_with_settings,
    stages_run,
    collect_sorted_tuples,
)


def make_three_month_facts(spark):
    return facts(spark, *[{"date_id": f"2024-0{month}-15"} for month in (1, 2, 3)])


def test_unpublished_writes_are_isolated_and_snapshots_are_immutable(spark, warehouse):
    with pytest.raises(WarehouseNotFoundError):
        warehouse.snapshot()
    initial_snapshot = import_tables(warehouse, {FACTS: make_three_month_facts(spark)})
    txn = warehouse.draft()
    assert txn.replace(FACTS, facts(spark, {})) == 1
    assert (txn.read(FACTS).count(), warehouse.read(FACTS).count()) == (1, 3)
    txn.publish()
    assert (initial_snapshot.read(FACTS).count(), warehouse.read(FACTS).count()) == (
        3,
        1,
    )
    assert warehouse.snapshot(1).read(FACTS).count() == 3


def test_empty_tables_keep_their_declared_schema(spark, warehouse):
    snapshot = import_tables(
        warehouse, {FACTS: facts(spark), DIM_CATEGORY: categories(spark)}
    )
    for table in (FACTS, DIM_CATEGORY):
        assert snapshot.has(table)
        assert dict(snapshot.read(table).dtypes) == table.columns


def test_transactions_conflict_only_on_shared_tables(spark, warehouse):
    first_txn, unrelated_txn, reader_txn, conflicting_txn = (
        warehouse.draft() for _ in range(4)
    )
    first_txn.append(FACTS, facts(spark, {}))
    conflicting_txn.append(FACTS, facts(spark, {}))
    reader_txn.read(FACTS)
    unrelated_txn.append(DIM_CATEGORY, categories(spark, "Food"))
    first_txn.publish()
    unrelated_txn.publish()
    for stale_txn in (reader_txn, conflicting_txn):
        with pytest.raises(ConcurrentWriteError):
            stale_txn.publish()
    assert (warehouse.read(FACTS).count(), warehouse.read(DIM_CATEGORY).count()) == (
        1,
        1,
    )


def test_date_filter_prunes_month_partitions(spark, warehouse):
    import_tables(warehouse, {FACTS: make_three_month_facts(spark)})
    verbose_session = session_with_settings(
        spark, {"spark.sql.maxMetadataStringLength": 1000}
    )
    facts_df = (
        store.Warehouse(verbose_session, warehouse.root)
        .snapshot()
        .read(FACTS, with_partition=True)
    )
    february_df = filter_by_date_range(
        facts_df, date(2024, 2, 1), date(2024, 2, 20)
    ).select("transaction_id")
    assert collect_sorted_tuples(february_df) == [(2,)]
    scan = february_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1
    assert (
        "ReadSchema: struct<transaction_id:bigint,date_id:date>"
        in get_executed_plan(february_df)
    )


def test_upserts_match_dict_reference_model(spark, warehouse):
    rng, expected = random.Random(1), {}
    for step in range(7):
        changes = {
            key: (date(2024, rng.randint(1, 3), 1), rng.choice([step, step, None]))
            for key in rng.sample(range(9), 4)
        }
        changes_df = facts(
            spark,
            *[
                {"transaction_id": k, "date_id": d, "amount": a}
                for k, (d, a) in changes.items()
            ],
        )
        txn = warehouse.draft()
        txn.upsert(FACTS, changes_df, delete_if=isnull("amount"))
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value[1] is not None
        }
        expected_rows = sorted((key, *value) for key, value in expected.items())
        assert (
            collect_sorted_tuples(
                txn.publish().read(FACTS), "transaction_id", "date_id", "amount"
            )
            == expected_rows
        )
        assert not txn.files(FACTS).changes
    compacted_df = compact_tables(warehouse).read(FACTS)
    assert (
        collect_sorted_tuples(compacted_df, "transaction_id", "date_id", "amount")
        == expected_rows
    )
    assert not warehouse.snapshot().files(FACTS).changes


def test_small_delete_rewrites_one_partition_without_merge_on_read(spark, warehouse):
    monthly_rows = [
        {"date_id": date(year, month, 15)}
        for year in (2023, 2024)
        for month in range(1, 13)
    ]
    facts_df = facts(spark, {"date_id": date(2023, 1, 1)}, *monthly_rows)
    folders_before = import_tables(warehouse, {FACTS: facts_df}).folders()
    txn = warehouse.draft()
    assert txn.upsert(FACTS, facts(spark, {}), delete_if=lit(True)) == 1
    snapshot = txn.publish()
    assert [folder[-6:] for folder in folders_before ^ snapshot.folders()] == [
        "202301"
    ] * 2
    assert "Join" not in get_executed_plan(snapshot.read(FACTS))
    parquet_df = spark.read.parquet(*snapshot.folders())
    assert collect_sorted_tuples(parquet_df, "transaction_id") == [
        (n,) for n in range(2, 26)
    ]


def test_read_rejects_pending_changes_from_earlier_release(spark, warehouse):
    manifest = {
        "tables": {FACTS.name: {"folders": {"write=0": 1}, "changes": {"write=1": 1}}}
    }
    with pytest.raises(LedgerError, match="release that wrote it"):
        store.Snapshot(spark, warehouse.root, 1, manifest).read(FACTS)


def test_deleted_key_can_be_reinserted(spark, warehouse):
    import_tables(warehouse, {FACTS: make_three_month_facts(spark)})
    txn = warehouse.draft()
    txn.upsert(FACTS, facts(spark, {}), delete_if=lit(True))
    txn.append(FACTS, facts(spark, {"amount": 77}))
    assert collect_sorted_tuples(txn.read(FACTS), "transaction_id", "amount") == [
        (1, 77),
        (2, 10),
        (3, 10),
    ]


def test_auto_compaction_preserves_updates_and_deletes(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store, "MAX_SMALL_FOLDERS", 2)
    txn = warehouse.draft()
    txn.append(FACTS, facts(spark, {}, {}))
    txn.upsert(FACTS, facts(spark, {"amount": None}, {"amount": 77}), isnull("amount"))
    for transaction_id in (3, 4):
        txn.append(FACTS, facts(spark, {"transaction_id": transaction_id}))
    assert len(txn.files(FACTS).folders) == 1
    assert collect_sorted_tuples(txn.read(FACTS), "transaction_id", "amount") == [
        (2, 77),
        (3, 10),
        (4, 10),
    ]


def test_compaction_skips_unchanged_partitions(spark, warehouse):
    folders_before = import_tables(
        warehouse, {FACTS: make_three_month_facts(spark)}
    ).folders()
    txn = warehouse.draft()
    txn.upsert(FACTS, facts(spark, {"amount": 99}))
    txn.append(FACTS, facts(spark, {"transaction_id": 4, "date_id": "2024-02-01"}))
    txn.publish()
    folders_after = compact_tables(warehouse).folders()
    assert len(folders_after) == 3
    assert [folder[-6:] for folder in folders_before & folders_after] == ["202403"]
    unused_folders = set(find_unused_folders(warehouse, keep_versions=1))
    assert (
        folders_before - folders_after <= unused_folders
        and not unused_folders & folders_after
    )
    assert compact_tables(warehouse).version == 3


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_data_dir(materialize(spark.range(1)))
    with scratch_scope():
        scoped_dir = get_data_dir(materialize(spark.range(1)))
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LedgerError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_upsert_shuffles_unchanged_rows_only_on_write(spark, tmp_path):
    session = large_scale_session(spark)
    template_df = facts(session, {}).drop("transaction_id")
    facts_df = template_df.withColumn(
        "transaction_id", explode(sequence(lit(1), lit(20_000)))
    )
    txn = store.Warehouse(session, tmp_path).draft()
    txn.replace(FACTS, facts_df.union(facts_df.filter("transaction_id = 1")))
    changes_df = facts_df.filter("transaction_id % 100 = 0").withColumn(
        "amount", lit(7)
    )
    with stages_run(session) as stages:
        txn.upsert(FACTS, changes_df, delete_if=expr("transaction_id % 200 = 0"))
    assert collect_sorted_tuples(txn.read(FACTS).groupBy("amount").count()) == [
        (7, 100),
        (10, 19_801),
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 25_000
