"""Load prebuilt tables: a complete star schema or batches of facts."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyloom.operators.integrity import (
    count_invalid_rows,
    validate_batches,
    find_id_conflicts,
    with_table_sizes,
)
from tallyloom.operators.skew import lookup_join
from tallyloom.operators.star import Star, count_table_rows
from tallyloom.plans.together import run_concurrently
from tallyloom.schemas import FACTS, STAR_HISTORY_TABLES, Table
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import WriteTransaction, Snapshot, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendResult:
    """The validation result for each batch and the conflicting ids that caused rejections."""

    batches: DataFrame
    clashes: DataFrame


def write_tables(draft: WriteTransaction, tables: dict[Table, DataFrame]) -> None:
    """Overwrite the given tables concurrently within the transaction."""
    counts = run_concurrently(
        draft.spark, *[partial(draft.replace, *table) for table in tables.items()]
    )
    log.info(
        "Rows written: %s", {table.name: count for table, count in zip(tables, counts)}
    )


def import_tables(warehouse: Warehouse, tables: dict[Table, DataFrame]) -> Snapshot:
    """Write and publish tables without validation."""
    draft = warehouse.draft()
    write_tables(draft, tables)
    return draft.publish()


def drop_history_tables(draft: WriteTransaction) -> None:
    """Drop the current star schema's history tables before it is replaced."""
    for table in STAR_HISTORY_TABLES:
        draft.drop(table)


def replace_star(warehouse: Warehouse, star: Star) -> DataFrame:
    """Atomically replace all three tables, unless any input row violates a constraint.

    Returns one row per table with its input and invalid row counts, whether it was replaced, and
    its final row count. Missing tables are always created, and left empty if the input is rejected.
    """
    audit = materialize(count_invalid_rows(star))
    is_valid = audit.filter(col("bad_rows") > 0).isEmpty()
    draft = warehouse.draft()
    missing_tables = [table for table in star.tables() if not draft.has(table)]
    if is_valid:
        drop_history_tables(draft)
        write_tables(draft, star.tables())
    elif missing_tables:
        write_tables(draft, {table: draft.read(table) for table in missing_tables})
    snapshot = draft.publish() if is_valid or missing_tables else warehouse.snapshot()
    row_counts = count_table_rows(Star.read(snapshot)).withColumnRenamed(
        "row_count", "rows_after"
    )
    return audit.withColumn("replaced", lit(is_valid)).join(row_counts, "table_name")


def append_batches(warehouse: Warehouse, staged: DataFrame) -> AppendResult:
    """Append batches of staged facts unchanged, rejecting any batch with an id conflict.

    Resubmitting an appended batch is a no-op because its ids already exist in the fact table.
    """
    draft = warehouse.draft()
    existing_facts = draft.read(FACTS)
    conflicts = materialize(find_id_conflicts(staged, existing_facts))
    batch_results = materialize(validate_batches(staged, conflicts))
    accepted = batch_results.filter("appended").select("batch_id")
    new_facts = lookup_join(
        staged, accepted, ["batch_id"], "left_semi", spread_by=["transaction_id"]
    )
    if added_count := draft.append(FACTS, new_facts):
        draft.publish()
    existing_count = existing_facts.count()
    log.info(
        "Appended %d facts; the table now has %d.",
        added_count,
        existing_count + added_count,
    )
    return AppendResult(with_table_sizes(batch_results, existing_count), conflicts)
