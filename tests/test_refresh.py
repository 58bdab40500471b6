"""Tests for the full refresh. The ledgers and their data quality errors are synthetic."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tallyloom.errors import InvalidRecordsError, IntegrityError
from tallyloom.operators.star import build_star
from tallyloom.plans.refresh import OnFault, RefreshStage, refresh, refresh_from_csv
from tallyloom.plans.views import KPI_VIEW, denormalize_facts, build_combined_report
from tallyloom.schemas import DIM_CATEGORY, DIM_DATE, FACTS, STAR_TABLES
from tests.support import lines, collect_sorted_tuples

LEDGER_CSV = """date,description,category,amount,type
2024-03-05,Salary,Income,45000,credit
2024-1-6,Vet,Pets,50,debit
2024-1-6,Vet,Pets,50,debit
2024-03-05,Refund,,-20,Credit
"""


def collect_star_tables(warehouse):
    return {
        table.name: collect_sorted_tuples(warehouse.read(table))
        for table in STAR_TABLES
    }


def test_csv_refresh_builds_star_schema_and_loads_new_rows_on_rerun(
    spark, warehouse, tmp_path
):
    source = tmp_path / "ledger.csv"
    source.write_text(LEDGER_CSV)
    result = refresh_from_csv(spark, source, warehouse.root)
    saturday = date(2024, 1, 6)
    tuesday = date(2024, 3, 5)
    initial_tables = collect_star_tables(warehouse)
    assert initial_tables == {
        DIM_CATEGORY.name: [
            (1, "Income", "income"),
            (2, "Other", "expense"),
            (3, "Pets", "expense"),
        ],
        DIM_DATE.name: [
            (saturday, 2024, 1, "January", 1, 6, "Saturday"),
            (tuesday, 2024, 3, "March", 1, 5, "Tuesday"),
        ],
        FACTS.name: [
            (1, tuesday, 1, "Salary", 45000, "credit", 1, 1),
            (2, saturday, 3, "Vet", 50, "debit", 1, 2),
            (3, saturday, 3, "Vet", 50, "debit", 1, 3),
            (4, tuesday, 2, "Refund", 20, "credit", 1, 4),
        ],
    }
    assert (result.type_counts, result.null_counts) == (
        {"credit": 2, "debit": 2},
        {"category": 1},
    )
    assert ("net", 44920, 44920) in collect_sorted_tuples(result.control_totals)
    assert collect_sorted_tuples(build_combined_report(result.star)) == [
        ("kpi", "all", 45020, 100, 44920, 4),
        ("monthly", "2024-01", 0, 100, -100, None),
        ("monthly", "2024-03", 45020, 0, 45020, None),
        ("spending", "Pets", None, 100, None, None),
    ]
    assert collect_sorted_tuples(denormalize_facts(result.star))[0][:6] == (
        1,
        tuesday,
        "Tuesday",
        1,
        "Income",
        "income",
    )

    refresh_from_csv(spark, source, warehouse.root)
    assert collect_star_tables(warehouse) == initial_tables

    source.write_text(LEDGER_CSV + "2024-04-01,Bakery,Food,-7,debit\n")
    refresh_from_csv(spark, source, warehouse.root)
    assert collect_sorted_tuples(spark.table(KPI_VIEW)) == [(45020, 107, 44913, 5)]
    assert collect_sorted_tuples(warehouse.read(DIM_CATEGORY))[0] == (
        1,
        "Food",
        "expense",
    )


def test_rejects_only_malformed_file_and_rerun_leaves_no_stale_data(
    spark, warehouse, tmp_path
):
    source = tmp_path / "uploads"
    source.mkdir()
    (source / "cut.csv").write_text(LEDGER_CSV + '2024-04-01,"Bak')
    (source / "sound.csv").write_text(LEDGER_CSV.replace("\n", ",\n"))
    for _ in range(2):
        result = refresh_from_csv(
            spark,
            source,
            warehouse.root,
            on_fault=OnFault.REFUSE_UPLOAD,
            keep_versions=1,
        )
    assert collect_sorted_tuples(result.damaged_files, "fault") == [("broken quoting",)]
    assert collect_sorted_tuples(result.extra_null_counts) == [("unnamed: 5", 4)]
    assert spark.read.parquet(f"{warehouse.root}/{FACTS.name}").count() == 4


def test_header_only_csv_creates_empty_tables(spark, warehouse, tmp_path):
    (tmp_path / "ledger.csv").write_text(LEDGER_CSV.splitlines()[0])
    refresh_from_csv(spark, tmp_path / "ledger.csv", warehouse.root)
    assert list(collect_star_tables(warehouse).values()) == [[], [], []]
    assert collect_sorted_tuples(spark.table(KPI_VIEW)) == [(None, None, None, 0)]


@pytest.mark.parametrize(
    ("on_fault", "loaded"),
    [
        (OnFault.REFUSE_UPLOAD, [(1, 3)]),
        (OnFault.SKIP_LINE, [(1, 1), (2, 3)]),
    ],
)
def test_error_policy_rejects_upload_or_skips_line(spark, warehouse, on_fault, loaded):
    result = refresh(
        warehouse,
        lines(spark, {}, {"type": "transfer"}, {"upload_id": 2}),
        None,
        on_fault,
    )
    assert (
        collect_sorted_tuples(result.star.facts, "transaction_id", "line_id") == loaded
    )
    assert collect_sorted_tuples(
        result.faulty_lines, "upload_id", "line_id", "type"
    ) == [(1, 2, "transfer")]
    assert collect_sorted_tuples(result.faulty_uploads) == [(1, 1)]


def test_failed_or_interrupted_refresh_commits_nothing_and_can_be_retried(
    spark, warehouse
):
    refresh(warehouse, lines(spark, {"category": "Old"}))
    initial_tables = collect_star_tables(warehouse)
    with pytest.raises(InvalidRecordsError, match="null_date"):
        refresh(warehouse, lines(spark, {}, {"date": ""}))

    def interrupt_after_facts_written(stage):
        if stage is RefreshStage.FACTS_WRITTEN:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        refresh(
            warehouse, lines(spark, {}, {}), on_progress=interrupt_after_facts_written
        )
    assert collect_star_tables(warehouse) == initial_tables
    refresh(warehouse, lines(spark, {}, {}))
    assert collect_sorted_tuples(warehouse.read(DIM_CATEGORY), "category_name") == [
        ("Food",)
    ]


@pytest.mark.parametrize(
    ("column", "complaint"),
    [
        ("transaction_id", "break their keys"),
        ("category_id", "break their keys"),
        ("amount", "don't add up"),
    ],
)
def test_corrupt_facts_are_not_published(
    spark, warehouse, monkeypatch, column, complaint
):
    def build_corrupt_star(ledger, master):
        star, totals = build_star(ledger, master)
        return replace(star, facts=star.facts.withColumn(column, lit(99))), totals

    monkeypatch.setattr("tallyloom.plans.refresh.build_star", build_corrupt_star)
    with pytest.raises(IntegrityError, match=complaint):
        refresh(warehouse, lines(spark, {}, {}))
    assert not warehouse.exists()
