"""Apply account owners' corrections to stored facts.

Each edit is a full-row upsert or a delete. Conflicts are resolved by last-write-wins on
`edited_at`, with ties broken by the highest `edit_id`. Arrival order and duplicate delivery do not
affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct, when

from tallyloom.functions.money import credited, debited, total
from tallyloom.functions.months import month_key, month_start
from tallyloom.operators.integrity import find_existing_rows
from tallyloom.operators.skew import next_value, with_window_columns, running_sum
from tallyloom.schemas import EDIT_COLUMNS, FACT_COLUMNS, FACT_VALUE_COLUMNS
from tallyloom.sources.scratch import materialize


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each fact."""
    latest_edit = max_by(struct(*EDIT_COLUMNS), _edit_sort_key())
    return (
        edits.groupBy("transaction_id")
        .agg(latest_edit.alias("winner"))
        .select("winner.*")
    )


def get_edits_to_apply(edits: DataFrame, applied_edits: DataFrame) -> DataFrame:
    """Return the latest edit for each fact, if it is newer than any edit already applied."""
    current_edits = find_existing_rows(applied_edits, edits, "transaction_id")
    current_edits = current_edits.select(
        "transaction_id", _edit_sort_key().alias("applied")
    )
    return (
        get_latest_edits(edits)
        .join(current_edits, "transaction_id", "left")
        .filter(isnull("applied") | (_edit_sort_key() > col("applied")))
        .select(*EDIT_COLUMNS)
    )


def edited_facts(facts: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Return the facts after applying the upserts and deletes in `latest_edits`."""
    unchanged = facts.join(latest_edits, "transaction_id", "left_anti").select(
        *FACT_COLUMNS
    )
    return unchanged.unionByName(
        latest_edits.filter(~col("is_delete")).select(*FACT_COLUMNS)
    )


def compute_monthly_totals(facts: DataFrame, weight: Column | None = None) -> DataFrame:
    """Compute monthly income, expenses and transaction counts. A `weight` of -1 retracts a fact."""
    weight = lit(1) if weight is None else weight
    totals = facts.groupBy(month_start().alias("month")).agg(
        total(credited() * weight).alias("total_income"),
        total(debited() * weight).alias("total_expenses"),
        F.sum(weight).alias("transactions"),
    )
    return totals.withColumn("month", month_key("month"))


def compute_monthly_deltas(facts: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Compute the change in totals for each month affected by `latest_edits`."""
    old_rows = facts.join(latest_edits, "transaction_id", "left_semi").select(
        *FACT_COLUMNS
    )
    new_rows = latest_edits.filter(~col("is_delete")).select(*FACT_COLUMNS)
    changes = old_rows.withColumn("weight", lit(-1)).unionByName(
        new_rows.withColumn("weight", lit(1))
    )
    return compute_monthly_totals(changes, col("weight"))


def build_fact_history(facts: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each edited fact. Version 0 is the stored original."""
    value_cols = {
        name: when(~col("is_delete"), col(name)) for name in FACT_VALUE_COLUMNS
    }
    changes = edits.select(*EDIT_COLUMNS).distinct().withColumns(value_cols)
    originals = facts.select(*FACT_COLUMNS).withColumn("is_delete", lit(False))
    originals = originals.join(
        edits.select("transaction_id").distinct(), "transaction_id", "left_semi"
    )
    # Original rows have null `edited_at` and `edit_id`, so they sort first.
    versions = with_window_columns(
        materialize(changes.unionByName(originals, allowMissingColumns=True)),
        ["transaction_id"],
        ["edited_at", "edit_id"],
        version=running_sum(isnotnull("edit_id").cast("int")),
        valid_to=next_value(col("edited_at")),
    )
    return versions.select(
        "transaction_id",
        col("version").cast("int"),
        "edit_id",
        col("edited_at").alias("valid_from"),
        "valid_to",
        "is_delete",
        *FACT_VALUE_COLUMNS,
    )


def classify_edit_outcomes(
    applied_edits: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Label each edited fact as updated, deleted, inserted or absent, with its current values."""
    before, after = (
        find_existing_rows(df, applied_edits, "transaction_id")
        for df in (before, after)
    )
    existing_ids = before.select("transaction_id", lit(True).alias("was_stored"))
    outcome_if_existing = when(col("is_delete"), "deleted").otherwise("updated")
    outcome_if_new = when(col("is_delete"), "absent").otherwise("inserted")
    outcome = when(col("was_stored"), outcome_if_existing).otherwise(outcome_if_new)
    return (
        applied_edits.join(existing_ids, "transaction_id", "left")
        .select("transaction_id", "edit_id", outcome.alias("outcome"))
        .join(after.select(*FACT_COLUMNS), "transaction_id", "left")
    )


def _edit_sort_key() -> Column:
    return struct("edited_at", "edit_id")
