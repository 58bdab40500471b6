"""Apply account owners' corrections to stored tables without a full refresh.

Both jobs track the last edit applied to each fact, including deletes, so duplicate and stale edits
are ignored no matter how late they arrive.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tallyloom.operators.edits import (
    edited_facts,
    get_edits_to_apply,
    compute_monthly_deltas,
    compute_monthly_totals,
)
from tallyloom.plans.incremental import add_days
from tallyloom.plans.staging import import_tables
from tallyloom.schemas import (
    APPLIED_EDITS,
    BALANCE_TYPE,
    DIM_DATE,
    EDIT_COLUMNS,
    FACTS,
    TOTAL_TYPE,
    Table,
)
from tallyloom.sources.scratch import materialize, scratch_scope
from tallyloom.sources.warehouse import WriteTransaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

MONTHLY_TOTALS = Table(
    "monthly_totals",
    {
        "month": "string",
        "total_income": TOTAL_TYPE,
        "total_expenses": TOTAL_TYPE,
        "transactions": "bigint",
    },
    key=("month",),
)
SUMMARISED_EDITS = Table("summarised_edits", EDIT_COLUMNS, key=("transaction_id",))

_MEASURES = ("total_income", "total_expenses", "transactions")


def merge_edits(warehouse: Warehouse, edits: DataFrame) -> Snapshot:
    """Atomically update, insert and delete facts, rewriting only the affected folders."""
    current_snapshot = warehouse.snapshot()
    draft = warehouse.draft()
    with scratch_scope():
        if not apply_edits(draft, edits):
            return current_snapshot
    return draft.publish()


def apply_edits(draft: WriteTransaction, edits: DataFrame) -> int:
    """Apply new edits within the transaction and return the number of facts affected."""
    latest_edits = materialize(get_edits_to_apply(edits, draft.read(APPLIED_EDITS)))
    if applied_count := draft.upsert(APPLIED_EDITS, latest_edits):
        draft.upsert(FACTS, latest_edits, delete_if=col("is_delete"))
        if draft.has(DIM_DATE):
            add_days(draft, latest_edits.filter(~col("is_delete")), "date_id")
    log.info("Applied edits to %d facts.", applied_count)
    return applied_count


def store_monthly_totals(warehouse: Warehouse, facts: DataFrame) -> Snapshot:
    """Recompute and publish the monthly totals, resetting their edit history."""
    empty_edits = warehouse.read(SUMMARISED_EDITS).limit(0)
    return import_tables(
        warehouse,
        {MONTHLY_TOTALS: compute_monthly_totals(facts), SUMMARISED_EDITS: empty_edits},
    )


def restate_monthly_totals(
    warehouse: Warehouse, facts: DataFrame, edits: DataFrame
) -> DataFrame:
    """Apply edits to the stored monthly totals and return the new totals with their deltas.

    `facts` must be the facts passed to `store_monthly_totals`. The update is incremental: each
    edited fact's old values are subtracted from the totals and its new values are added.
    """
    previous_totals = warehouse.snapshot().read(MONTHLY_TOTALS)
    draft = warehouse.draft()
    with scratch_scope():
        summarised_edits = draft.read(SUMMARISED_EDITS)
        latest_edits = materialize(get_edits_to_apply(edits, summarised_edits))
        deltas = compute_monthly_deltas(
            edited_facts(facts, summarised_edits), latest_edits
        )
        draft.upsert(
            MONTHLY_TOTALS,
            _combine_monthly_totals(deltas, draft.read(MONTHLY_TOTALS), 1),
        )
        draft.upsert(SUMMARISED_EDITS, latest_edits)
    updated_totals = draft.publish().read(MONTHLY_TOTALS)
    net_changes = _combine_monthly_totals(updated_totals, previous_totals, -1).select(
        "month",
        col("total_income").cast(BALANCE_TYPE).alias("income_change"),
        col("total_expenses").cast(BALANCE_TYPE).alias("expenses_change"),
        col("transactions").alias("transactions_change"),
    )
    return updated_totals.join(net_changes, "month")


def _combine_monthly_totals(left: DataFrame, right: DataFrame, sign: int) -> DataFrame:
    """Left join on month and compute `left + sign * right` for each measure."""
    right = right.select("month", struct(*_MEASURES).alias("other"))
    joined = left.join(right, "month", "left")
    sums = {
        name: col(name) + sign * coalesce(f"other.{name}", lit(0)) for name in _MEASURES
    }
    return joined.withColumns(sums).drop("other")
