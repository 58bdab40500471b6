"""Append-only incremental loads. Existing rows and ids are never modified."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.operators.categories import (
    build_category_dimension,
    build_default_master,
)
from tallyloom.operators.integrity import find_existing_rows
from tallyloom.operators.skew import lookup_join
from tallyloom.operators.star import date_dimension, build_transaction_facts
from tallyloom.plans.extract import extract_lines
from tallyloom.plans.together import run_concurrently
from tallyloom.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    FACTS,
    LOADED_LINES,
    QUARANTINE,
    Table,
)
from tallyloom.sources.scratch import materialize, scratch_scope
from tallyloom.sources.warehouse import WriteTransaction, Warehouse

log = logging.getLogger(__name__)


def load_lines(
    warehouse: Warehouse, lines: DataFrame, master: DataFrame | None = None
) -> DataFrame:
    """Load new raw lines and return the inserted facts.

    Lines are identified by `line_id`. Facts, dimensions and the load history are published
    atomically, so rerunning a completed or interrupted load is idempotent.
    """
    draft = warehouse.draft()
    last_id = draft.last_id(FACTS)
    with scratch_scope():
        add_lines(draft, lines, master)
    return draft.publish().read(FACTS).filter(col("transaction_id") > last_id)


def add_lines(
    draft: WriteTransaction, lines: DataFrame, master: DataFrame | None = None
) -> None:
    """Append new valid lines to the star schema in `draft` and quarantine new invalid lines."""
    extract = extract_lines(lines)
    ledger = _filter_new_lines(draft, LOADED_LINES, extract.ledger)

    def write_audit_tables() -> None:
        draft.append(LOADED_LINES, ledger)
        invalid_lines = _filter_new_lines(draft, QUARANTINE, extract.quarantine)
        draft.append(QUARANTINE, invalid_lines.hint("rebalance"))

    added, _ = run_concurrently(
        draft.spark, partial(add_ledger, draft, ledger, master), write_audit_tables
    )
    skipped = sum(extract.type_counts.values()) - added
    log.info(
        "Added %d facts. Skipped %d lines whose ids were loaded before.", added, skipped
    )


def add_ledger(
    draft: WriteTransaction,
    ledger: DataFrame,
    master: DataFrame | None = None,
    order_by: Sequence[str] = ("line_id",),
) -> int:
    """Append a clean, materialized ledger to the facts and dimensions and return its row count."""
    master = build_default_master(draft.spark) if master is None else master
    dim_keys = materialize(ledger.select("date", "category").distinct())

    def add_facts() -> int:
        existing = draft.read(DIM_CATEGORY)
        last_id = draft.last_id(DIM_CATEGORY)
        draft.append(
            DIM_CATEGORY, build_category_dimension(dim_keys, master, existing, last_id)
        )
        facts = build_transaction_facts(
            ledger, draft.read(DIM_CATEGORY), draft.last_id(FACTS), order_by
        )
        return draft.append(FACTS, facts)

    return run_concurrently(
        draft.spark, add_facts, partial(add_days, draft, dim_keys, "date")
    )[0]


def add_days(draft: WriteTransaction, rows: DataFrame, day_column: str) -> None:
    """Append missing dates to the date dimension."""
    dates = date_dimension(rows, day_column)
    draft.append(DIM_DATE, dates.join(draft.read(DIM_DATE), "date_id", "left_anti"))


def _filter_new_lines(
    draft: WriteTransaction, table: Table, lines: DataFrame
) -> DataFrame:
    if not draft.has(table):
        return lines
    existing_ids = materialize(
        find_existing_rows(draft.read(table), lines, "line_id").select("line_id")
    )
    return lookup_join(
        lines,
        existing_ids,
        ["line_id"],
        "left_anti",
        spread_by=["line_id"],
        read_often=True,
    )
