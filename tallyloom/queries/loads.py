"""Queries that write to a warehouse and return the resulting data.

Input tables are read-only, so jobs that modify stored facts use a working copy. The copy is
created in `output` on the first run and reused on subsequent runs.
"""

import logging
from contextlib import suppress
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tallyloom.operators import edits
from tallyloom.operators.integrity import drop_invalid_rows
from tallyloom.operators.star import Star, compute_star_totals, with_category_columns
from tallyloom.plans.consolidation import consolidate_categories
from tallyloom.plans.corrections import (
    MONTHLY_TOTALS,
    merge_edits,
    restate_monthly_totals,
    store_monthly_totals,
)
from tallyloom.plans.incremental import load_lines
from tallyloom.plans.purge import purge_dormant
from tallyloom.plans.refresh import OnFault, RefreshStage, refresh
from tallyloom.plans.staging import append_batches, replace_star
from tallyloom.plans.views import REPORT_VIEWS, open_warehouse, union_views
from tallyloom.queries import inputs
from tallyloom.schemas import (
    DIM_CATEGORY,
    FACT_COLUMNS,
    FACT_EDITS,
    FACTS,
    LEDGER_LINES,
    MOVED_FACTS,
    REPORT_REQUESTS,
    STAGED_FACTS,
    STAR_TABLES,
)
from tallyloom.sources.scratch import materialize, new_scratch_folder
from tallyloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# By default, a ledger is dormant if it has had no transactions since this date.
DORMANCY_CUTOFF = date(2024, 1, 1)


def control_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the valid lines and return the star schema's pre-load and post-load control totals."""
    warehouse = inputs.get_output_warehouse(spark, output)
    lines = inputs.read_lines_for_load(spark, data_dir)
    master = inputs.master(spark, data_dir)
    return refresh(warehouse, lines, master, OnFault.SKIP_LINE).control_totals


def refresh_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a failed refresh and return the visible state before, on failure and after retry."""
    warehouse = inputs.get_or_create_working_copy(spark, data_dir, output, *STAR_TABLES)
    lines = inputs.read_lines_for_load(spark, data_dir)
    master = inputs.master(spark, data_dir)
    states = [_capture_visible_state(warehouse, "before")]
    with suppress(InterruptedError):
        refresh(
            warehouse,
            lines,
            master,
            OnFault.REFUSE_UPLOAD,
            _interrupt_before_fact_write,
        )
    states.append(_capture_visible_state(warehouse, "stopped"))
    refresh(warehouse, lines, master, OnFault.REFUSE_UPLOAD)
    states.append(_capture_visible_state(warehouse, "restarted"))
    return reduce(DataFrame.unionByName, states)


def warehouse_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Try to replace the star schema from staging: first as is, then with invalid rows dropped."""
    warehouse = inputs.get_or_create_working_copy(spark, data_dir, output, *STAR_TABLES)
    staged = inputs.read_staged_star(spark, data_dir)
    attempts = [
        replace_star(warehouse, candidate).select(lit(attempt).alias("attempt"), "*")
        for attempt, candidate in enumerate(
            [staged, drop_invalid_rows(staged)], start=1
        )
    ]
    return reduce(DataFrame.unionByName, attempts)


def fact_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the staged batches that have no ID conflicts, and export the conflicting IDs."""
    warehouse = inputs.get_or_create_working_copy(spark, data_dir, output, FACTS)
    result = append_batches(warehouse, inputs.table(spark, data_dir, STAGED_FACTS))
    inputs.export_report(result.clashes, output, "clashing_ids")
    return result.batches


def incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the valid lines to the star schema and return the new facts with their categories."""
    warehouse = inputs.get_or_create_working_copy(spark, data_dir, output, *STAR_TABLES)
    new_facts = load_lines(
        warehouse,
        inputs.read_lines_for_load(spark, data_dir),
        inputs.master(spark, data_dir),
    )
    return with_category_columns(
        new_facts.select(*FACT_COLUMNS), warehouse.snapshot().read(DIM_CATEGORY)
    )


def fact_merge_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge user edits into the fact table and return the full table."""
    warehouse = inputs.get_or_create_working_copy(spark, data_dir, output, FACTS)
    snapshot = merge_edits(warehouse, inputs.table(spark, data_dir, FACT_EDITS))
    return snapshot.read(FACTS).select(*FACT_COLUMNS)


def monthly_summary_upkeep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the edits to the stored monthly summary and return the change for each month."""
    warehouse = inputs.get_output_warehouse(spark, output)
    facts = inputs.facts(spark, data_dir)
    if not warehouse.has(MONTHLY_TOTALS):
        store_monthly_totals(warehouse, facts)
    return restate_monthly_totals(
        warehouse, facts, inputs.table(spark, data_dir, FACT_EDITS)
    )


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail: every version of each edited fact, with its validity period."""
    return edits.build_fact_history(
        inputs.facts(spark, data_dir), inputs.table(spark, data_dir, FACT_EDITS)
    )


def category_consolidation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge misspelt categories into master categories; return each fact's old and new category."""
    warehouse = inputs.get_or_create_working_copy(
        spark, data_dir, output, DIM_CATEGORY, FACTS
    )
    snapshot = consolidate_categories(warehouse, inputs.master(spark, data_dir))
    facts = snapshot.read(FACTS).join(
        snapshot.read(MOVED_FACTS), "transaction_id", "left"
    )
    old_id = coalesce("old_category_id", "category_id").alias("old_category_id")
    facts = facts.select(
        "transaction_id", old_id, "category_id", "amount", "transaction_type"
    )
    return with_category_columns(facts, snapshot.read(DIM_CATEGORY))


def dormant_ledger_purge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = DORMANCY_CUTOFF,
) -> DataFrame:
    """Purge dormant ledgers and return the retained and deleted row counts for each account."""
    warehouse = inputs.get_or_create_working_copy(
        spark, data_dir, output, FACTS, FACT_EDITS, REPORT_REQUESTS
    )
    pending_dfs = [
        inputs.table(spark, data_dir, table) for table in (STAGED_FACTS, LEDGER_LINES)
    ]
    upload_dfs = inputs.read_uploaded_files(spark, data_dir).values()
    result = purge_dormant(warehouse, [*pending_dfs, *upload_dfs], since)
    if result.leftovers:
        log.warning(
            "Delete these folders of earlier runs to finish: %s", result.leftovers
        )
    return result.accounts


def live_report_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a long-lived reader and capture its views after a merge, a load and a refresh."""
    warehouse = inputs.get_or_create_working_copy(spark, data_dir, output, *STAR_TABLES)
    lines = inputs.read_lines_for_load(spark, data_dir)
    master = inputs.master(spark, data_dir)
    reader_session = spark.newSession()
    open_warehouse(reader_session, warehouse.root)
    capture_path = new_scratch_folder(spark).path

    def capture_views(stage: str) -> None:
        views_df = union_views(
            {name: reader_session.table(name) for name in REPORT_VIEWS}
        )
        views_df.select(lit(stage).alias("stage"), "*").write.mode("append").parquet(
            capture_path
        )

    capture_views("stored")
    merge_edits(warehouse, inputs.table(spark, data_dir, FACT_EDITS))
    capture_views("corrected")
    load_lines(warehouse, lines, master)
    capture_views("loaded")
    refresh(warehouse, lines, master, OnFault.REFUSE_UPLOAD)
    capture_views("refreshed")
    return spark.read.parquet(capture_path)


def _interrupt_before_fact_write(stage: RefreshStage) -> None:
    if stage is RefreshStage.DIMENSIONS_WRITTEN:
        raise InterruptedError("Stopped on purpose, with both dimensions written.")


def _capture_visible_state(warehouse: Warehouse, stage: str) -> DataFrame:
    totals = compute_star_totals(Star.read(warehouse.snapshot())).drop("net")
    state = totals.toDF(
        "category_rows", "date_rows", "fact_rows", "total_income", "total_expenses"
    )
    return materialize(state.select(lit(stage).alias("stage"), "*"))
