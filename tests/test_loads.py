"""Tests for jobs that partially update a warehouse. Invalid records are synthetic test data."""

from datetime import date

import pytest

from tallyloom.errors import WarehouseNotFoundError
from tallyloom.operators.edits import (
    edited_facts,
    compute_monthly_totals,
    get_latest_edits,
)
from tallyloom.operators.integrity import count_invalid_rows
from tallyloom.operators.star import Star, date_dimension
from tallyloom.plans.corrections import (
    merge_edits,
    restate_monthly_totals,
    store_monthly_totals,
)
from tallyloom.plans.incremental import add_lines, load_lines
from tallyloom.plans.refresh import refresh
from tallyloom.plans.staging import append_batches, import_tables, replace_star
from tallyloom.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    FACTS,
    QUARANTINE,
    STAGED_FACTS,
    STAR_TABLES,
)
from tests.support import (
    categories,
    edits,
    facts,
    make_df,
    lines,
    collect_sorted_tuples,
)


@pytest.fixture
def star(spark):
    facts_df = facts(spark, {}, {"date_id": "2024-02-01"}, {"transaction_id": 40})
    return Star(
        categories(spark, "Rent"), date_dimension(facts_df, "date_id"), facts_df
    )


def passes_integrity_checks(warehouse):
    return (
        count_invalid_rows(Star.read(warehouse.snapshot()))
        .filter("bad_rows > 0")
        .isEmpty()
    )


def test_incremental_load_extends_star_schema_and_is_idempotent(spark, warehouse, star):
    import_tables(warehouse, star.tables())
    initial_facts = collect_sorted_tuples(warehouse.read(FACTS))
    incoming_rows = [{"date": "2025-05-05"}, {"category": "Rent"}, {"amount": "ten"}]
    add_lines(warehouse.draft(), lines(spark, *incoming_rows))
    assert collect_sorted_tuples(warehouse.read(FACTS)) == initial_facts

    inserted_df = load_lines(warehouse, lines(spark, *incoming_rows))
    assert collect_sorted_tuples(
        inserted_df, "transaction_id", "category_id", "line_id"
    ) == [(41, 2, 1), (42, 1, 2)]
    assert load_lines(warehouse, lines(spark, *incoming_rows)).isEmpty()
    assert collect_sorted_tuples(warehouse.read(QUARANTINE), "line_id", "reasons") == [
        (3, ["bad_amount"])
    ]

    corrected_df = load_lines(
        warehouse, lines(spark, *incoming_rows[:2], {"category": "Art"})
    )
    assert collect_sorted_tuples(
        corrected_df, "transaction_id", "category_id", "line_id"
    ) == [(43, 3, 3)]
    assert collect_sorted_tuples(warehouse.read(FACTS))[:3] == initial_facts
    assert passes_integrity_checks(warehouse)


def test_incremental_load_skips_lines_from_last_refresh(spark, warehouse):
    refresh(warehouse, lines(spark, {}, {}))
    inserted_df = load_lines(warehouse, lines(spark, {}, {}, {}))
    assert collect_sorted_tuples(inserted_df, "transaction_id", "line_id") == [(3, 3)]


def test_replace_star_is_atomic(spark, warehouse, star):
    invalid_star = Star(categories(spark), star.dim_date, star.facts)
    assert (FACTS.name, 3, 3, False, 0) in collect_sorted_tuples(
        replace_star(warehouse, invalid_star)
    )
    assert all(warehouse.snapshot().has(table) for table in STAR_TABLES)
    assert (FACTS.name, 3, 0, True, 3) in collect_sorted_tuples(
        replace_star(warehouse, star)
    )
    version = warehouse.snapshot().version
    assert (DIM_CATEGORY.name, 0, 0, False, 1) in collect_sorted_tuples(
        replace_star(warehouse, invalid_star)
    )
    assert warehouse.snapshot().version == version


def test_append_rejects_key_violations_and_replayed_batches(spark, warehouse, star):
    import_tables(warehouse, star.tables())
    batches = {1: [7, 8], 2: [9, 40], 3: [None], 4: [10], 5: [10, 11], 6: [12]}
    rows = [
        {"batch_id": batch_id, "transaction_id": n}
        for batch_id, ids in batches.items()
        for n in ids
    ]
    staged_df = make_df(spark, STAGED_FACTS, rows)
    first_append = append_batches(warehouse, staged_df)
    assert collect_sorted_tuples(
        first_append.clashes, "batch_id", "transaction_id", "reason"
    ) == [
        (2, 40, "stored"),
        (3, None, "null"),
        (4, 10, "repeated"),
        (5, 10, "repeated"),
    ]
    assert collect_sorted_tuples(
        first_append.batches.filter("appended"), "batch_id", "table_rows"
    ) == [(1, 5), (6, 6)]
    assert append_batches(warehouse, staged_df).batches.filter("appended").isEmpty()
    assert [row[0] for row in collect_sorted_tuples(warehouse.read(FACTS))] == [
        1,
        2,
        7,
        8,
        12,
        40,
    ]


def test_merge_ignores_duplicate_and_stale_edits(spark, warehouse, star):
    with pytest.raises(WarehouseNotFoundError):
        merge_edits(warehouse, edits(spark, {}))
    import_tables(warehouse, star.tables())
    edits_df = edits(
        spark,
        {"date_id": "2024-07-01", "amount": None},
        {"transaction_id": 40, "is_delete": True},
        {"transaction_id": 5},
        {"transaction_id": 900, "is_delete": True},
    )
    merged = merge_edits(warehouse, edits_df)
    assert collect_sorted_tuples(merged.read(FACTS), "transaction_id", "amount") == [
        (1, None),
        (2, 10),
        (5, 10),
    ]
    assert (date(2024, 7, 1),) in collect_sorted_tuples(
        merged.read(DIM_DATE), "date_id"
    )

    stale_edits_df = edits(
        spark, {"edit_id": 50, "transaction_id": 40, "edited_at": "2024-12-31"}
    )
    assert (
        merge_edits(warehouse, edits_df.union(stale_edits_df)).version == merged.version
    )
    assert collect_sorted_tuples(
        load_lines(warehouse, lines(spark, {})), "transaction_id"
    ) == [(41,)]


def test_monthly_totals_are_restated_across_edit_batches(spark, warehouse, star):
    store_monthly_totals(warehouse, star.facts)
    first_batch = edits(
        spark, {"date_id": "2024-03-01"}, {"transaction_id": 2, "is_delete": True}
    )
    second_batch = edits(
        spark, {"edit_id": 3, "date_id": "2024-04-01", "transaction_type": "credit"}
    )
    restate_monthly_totals(warehouse, star.facts, first_batch)
    restated = collect_sorted_tuples(
        restate_monthly_totals(warehouse, star.facts, second_batch)
    )
    assert restated == [
        ("2024-01", 0, 10, 1, 0, 0, 0),
        ("2024-02", 0, 0, 0, 0, 0, 0),
        ("2024-03", 0, 0, 0, 0, -10, -1),
        ("2024-04", 10, 0, 1, 10, 0, 1),
    ]
    replayed = collect_sorted_tuples(
        restate_monthly_totals(warehouse, star.facts, first_batch.union(second_batch))
    )
    assert replayed == [(*row[:4], 0, 0, 0) for row in restated]
    recomputed_df = compute_monthly_totals(
        edited_facts(star.facts, get_latest_edits(first_batch.union(second_batch)))
    )
    assert collect_sorted_tuples(recomputed_df) == [
        row[:4] for row in restated if row[3]
    ]
