"""Tests for category consolidation, ledger purging, vacuuming and output locations."""

from datetime import date
from pathlib import Path

import pytest

from tallyloom.operators.categories import build_default_master
from tallyloom.plans.consolidation import consolidate_categories
from tallyloom.plans.purge import purge_dormant
from tallyloom.plans.staging import import_tables
from tallyloom.plans.upkeep import vacuum
from tallyloom.queries import modelling, predictions
from tallyloom.schemas import (
    CATEGORY_MERGES,
    DIM_CATEGORY,
    FACT_EDITS,
    FACTS,
    MODEL_SCORES,
    REPORT_REQUESTS,
    STAR_TOTALS,
)
from tallyloom.sources.scratch import (
    OUTPUT_FOLDER_SETTING,
    new_output_path,
    get_shared_folder,
)
from tallyloom.sources.warehouse import WriteTransaction
from tests.support import (
    categories,
    edits,
    facts,
    make_df,
    session_with_settings,
    collect_sorted_tuples,
)


def test_categories_merge_into_master_idempotently(spark, warehouse):
    # The misspellings are deliberate test data.
    categories_df = categories(spark, "food", "Food", "incme", "INCOME", "Pets")
    facts_df = facts(
        spark,
        *[{"category_id": category_id} for category_id in (1, 1, 2, 4, 5, 99, None)],
    )
    import_tables(warehouse, {DIM_CATEGORY: categories_df, FACTS: facts_df})
    snapshot = consolidate_categories(warehouse, build_default_master(spark))
    assert collect_sorted_tuples(snapshot.read(DIM_CATEGORY)) == [
        (2, "Food", "expense"),
        (3, "Income", "income"),
        (5, "Pets", "expense"),
    ]
    remapped_facts = collect_sorted_tuples(
        snapshot.read(FACTS), "transaction_id", "category_id"
    )
    assert remapped_facts == list(enumerate([2, 2, 2, 3, 5, 99, None], 1))
    assert collect_sorted_tuples(snapshot.read(CATEGORY_MERGES)) == [
        (1, "food", 2, "Food", 2),
        (3, "incme", 3, "Income", 0),
        (4, "INCOME", 3, "Income", 1),
    ]
    assert (
        consolidate_categories(warehouse, build_default_master(spark)).version
        == snapshot.version
    )


def test_purge_recovers_from_failure_and_physically_deletes_rows(
    spark, warehouse, monkeypatch
):
    old_fact = {"date_id": "2023-12-31"}
    requests = [
        {"request_id": n, "account_id": account_id}
        for n, account_id in enumerate([1, None, 4])
    ]
    tables = {
        FACTS: facts(
            spark, old_fact, old_fact, {**old_fact, "account_id": 2}, {"account_id": 3}
        ),
        FACT_EDITS: edits(
            spark, {}, {"account_id": 3}, {"account_id": 3, "transaction_id": 4}
        ),
        REPORT_REQUESTS: make_df(spark, REPORT_REQUESTS, requests),
    }
    warehouse.draft().replace(FACTS, tables[FACTS])
    import_tables(warehouse, tables)
    purge_args = warehouse, [facts(spark, {"account_id": 2})], date(2024, 1, 1)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(WriteTransaction, "publish", None)
        purge_dormant(*purge_args)

    result = purge_dormant(*purge_args)
    assert result.leftovers == []
    assert collect_sorted_tuples(result.accounts) == [
        (1, True, 0, 2, 0, 1, 0, 1),
        (2, False, 1, 0, 0, 0, 0, 0),
        (3, False, 1, 0, 1, 1, 0, 0),
        (4, False, 0, 0, 0, 0, 1, 0),
    ]
    row_counts_on_disk = [
        spark.read.parquet(f"{warehouse.root}/{table.name}").count() for table in tables
    ]
    assert row_counts_on_disk == [2, 1, 2]
    purge_dormant(*purge_args)
    assert warehouse.snapshot().version == 2


def test_vacuum_reports_but_keeps_folders_from_other_runs(
    spark, warehouse, monkeypatch
):
    previous_run_folders = import_tables(warehouse, {FACTS: facts(spark, {})}).folders()
    monkeypatch.setattr("tallyloom.sources.files._own_folders", set())
    stale_folders, latest_folders = (
        import_tables(warehouse, {FACTS: facts(spark, {})}).folders() for _ in range(2)
    )
    assert vacuum(warehouse, keep_versions=1) == sorted(previous_run_folders)
    assert [
        Path(*folders).exists()
        for folders in (previous_run_folders, stale_folders, latest_folders)
    ] == [True, False, True]


def test_output_paths_are_outside_scratch_folder(spark):
    assert get_shared_folder(spark) not in new_output_path(spark, "report")
    configured_session = session_with_settings(
        spark, {OUTPUT_FOLDER_SETTING: "/reports/"}
    )
    assert new_output_path(configured_session, "report").startswith(
        "/reports/tallyloom-report-"
    )


def test_persists_row_counts_and_model_metrics(spark, data_root, warehouse):
    input_path = str(data_root / "sf0.001")
    facts_df = modelling.star_transform(spark, input_path, warehouse.root)
    assert (
        dict(collect_sorted_tuples(warehouse.read(STAR_TOTALS)))[FACTS.name]
        == facts_df.count()
    )
    for model_name in ("category_classifier", "deficit_risk", "expense_forecast"):
        getattr(predictions, model_name)(spark, input_path, output=warehouse.root)
    assert collect_sorted_tuples(
        warehouse.read(MODEL_SCORES).filter("value > 0"), "model", "measure"
    ) == [
        ("category_classifier", "accuracy"),
        ("deficit_risk", "area_under_roc"),
        ("expense_forecast", "baseline_mean_absolute_error"),
        ("expense_forecast", "mean_absolute_error"),
    ]
