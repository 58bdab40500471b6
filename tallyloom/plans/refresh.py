"""Full refresh: validate a ledger, build its star schema and overwrite the warehouse."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyloom.errors import InvalidRecordsError, IntegrityError
from tallyloom.operators.categories import build_default_master
from tallyloom.operators.integrity import audit_star
from tallyloom.operators.skew import lookup_join
from tallyloom.operators.star import Star, build_star, control_totals
from tallyloom.plans.extract import ExtractResult, extract_lines
from tallyloom.plans.staging import drop_history_tables, write_tables
from tallyloom.plans.together import run_concurrently
from tallyloom.plans.upkeep import vacuum
from tallyloom.plans.views import open_warehouse
from tallyloom.schemas import (
    CONTROL_TOTALS,
    DAMAGED_FILES,
    DIM_CATEGORY,
    DIM_DATE,
    EXTRA_NULL_COUNTS,
    FACTS,
    LOADED_LINES,
    QUARANTINE,
)
from tallyloom.sources.ledger_csv import (
    DEFAULT_ACCOUNT_ID,
    scan_ledger_csv,
    source_errors,
)
from tallyloom.sources.scratch import materialize, scratch_scope
from tallyloom.sources.warehouse import WriteTransaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

_MAX_ERROR_EXAMPLES = 5


class OnFault(StrEnum):
    """How to handle an invalid line: fail the run, reject its upload or skip the line."""

    FAIL = "fail"
    REFUSE_UPLOAD = "refuse-upload"
    SKIP_LINE = "skip-line"


class RefreshStage(StrEnum):
    """Progress stages of a refresh. All occur before changes become visible to readers."""

    DIMENSIONS_WRITTEN = "dimensions written"
    FACTS_WRITTEN = "facts written"
    CHECKED = "keys and totals checked"


@dataclass(frozen=True)
class Refresh:
    """The published snapshot and data quality metrics of a completed refresh."""

    snapshot: Snapshot
    star: Star
    type_counts: dict[str, int]
    null_counts: dict[str, int]

    @property
    def control_totals(self) -> DataFrame:
        return self.snapshot.read(CONTROL_TOTALS)

    @property
    def extra_null_counts(self) -> DataFrame:
        """Missing value counts for each extra column in the CSV files."""
        return self.snapshot.read(EXTRA_NULL_COUNTS)

    @property
    def damaged_files(self) -> DataFrame:
        """The CSV files that were refused whole for broken quoting or a ragged record."""
        return self.snapshot.read(DAMAGED_FILES)

    @property
    def faulty_lines(self) -> DataFrame:
        """Invalid lines with their raw values, upload id and rejection reasons."""
        return self.snapshot.read(QUARANTINE)

    @property
    def faulty_uploads(self) -> DataFrame:
        """Uploads that contain invalid lines. Under `REFUSE_UPLOAD`, these were rejected."""
        return self.faulty_lines.groupBy("upload_id").agg(
            count("*").alias("faulty_lines")
        )


def refresh_from_csv(
    spark: SparkSession,
    source: str,
    root: str,
    master: DataFrame | None = None,
    on_fault: OnFault = OnFault.FAIL,
    account_id: int = DEFAULT_ACCOUNT_ID,
    keep_versions: int | None = None,
) -> Refresh:
    """Refresh the warehouse at `root` from a CSV file or folder; see `scan_ledger_csv`.

    Malformed files are rejected individually unless `on_fault` is `FAIL`. If `keep_versions` is
    set, older versions are vacuumed afterwards.
    """
    warehouse = Warehouse(spark, root)
    with scratch_scope(), source_errors():
        scan = scan_ledger_csv(spark, source, account_id=account_id)
        if OnFault(on_fault) is OnFault.FAIL:
            scan.require_sound()
        result = refresh(
            warehouse, scan.lines, master, on_fault, damaged_files=scan.damaged_files
        )
    if keep_versions and (undeleted_folders := vacuum(warehouse, keep_versions)):
        log.warning(
            "%d folders of earlier runs are unused; `compact` lists them.",
            len(undeleted_folders),
        )
    return result


def refresh(
    warehouse: Warehouse,
    lines: DataFrame,
    master: DataFrame | None = None,
    on_fault: OnFault = OnFault.FAIL,
    on_progress: Callable[[RefreshStage], None] = partial(log.info, "Refresh: %s."),
    damaged_files: DataFrame | None = None,
) -> Refresh:
    """Rebuild the warehouse's star schema from raw lines and update the report views.

    Readers see the previous version until the new one is written and validated. A failed or
    interrupted run publishes nothing and is safe to retry.
    """
    master = build_default_master(warehouse.spark) if master is None else master
    draft = warehouse.draft()
    with scratch_scope():
        extract = extract_lines(lines)
        ledger = _filter_accepted_lines(extract, OnFault(on_fault))
        star, built_totals = build_star(ledger, master)
        drop_history_tables(draft)
        write_tables(draft, {DIM_CATEGORY: star.dim_category, DIM_DATE: star.dim_date})
        on_progress(RefreshStage.DIMENSIONS_WRITTEN)
        tables = {
            FACTS: star.facts,
            LOADED_LINES: ledger,
            QUARANTINE: extract.quarantine.hint("rebalance"),
            EXTRA_NULL_COUNTS: extract.extra_null_counts,
            DAMAGED_FILES: damaged_files,
        }
        write_tables(
            draft, {table: df for table, df in tables.items() if df is not None}
        )
        if draft.files(DAMAGED_FILES).folders:
            log.warning("Refused damaged files; see %s.", DAMAGED_FILES.name)
        on_progress(RefreshStage.FACTS_WRITTEN)
        written_totals, violations = audit_star(Star.read(draft))
        run_concurrently(
            draft.spark,
            partial(_check_keys, violations),
            partial(_reconcile_totals, draft, built_totals, written_totals),
        )
        on_progress(RefreshStage.CHECKED)
    snapshot = draft.publish()
    open_warehouse(warehouse.spark, warehouse.root)
    return Refresh(
        snapshot, Star.read(snapshot), extract.type_counts, extract.null_counts
    )


def _filter_accepted_lines(extract: ExtractResult, on_fault: OnFault) -> DataFrame:
    if not extract.faulty_count or on_fault is OnFault.SKIP_LINE:
        return extract.ledger_in_blocks
    if on_fault is OnFault.FAIL:
        examples = extract.quarantine.orderBy("line_id").take(_MAX_ERROR_EXAMPLES)
        details = "".join(f"\n  {row.asDict()}" for row in examples)
        raise InvalidRecordsError(
            f"Faulty lines: {extract.faulty_count}. The first are:{details}"
        )
    rejected_uploads = materialize(extract.quarantine.select("upload_id").distinct())
    log.warning(
        "Refused the uploads of %d faulty lines; see %s.",
        extract.faulty_count,
        QUARANTINE.name,
    )
    ledger = extract.ledger_in_blocks
    return lookup_join(
        ledger,
        rejected_uploads,
        ["upload_id"],
        "left_anti",
        spread_by=["line_id"],
        read_often=True,
    )


def _check_keys(broken_tables: DataFrame) -> None:
    if table_names := sorted(row.table_name for row in broken_tables.collect()):
        raise IntegrityError(
            f"The new tables break their keys: {', '.join(table_names)}"
        )


def _reconcile_totals(
    draft: WriteTransaction, built_totals: DataFrame, written_totals: DataFrame
) -> None:
    """Store the pre-load and post-load control totals and raise if they differ."""
    draft.replace(CONTROL_TOTALS, control_totals(built_totals, written_totals))
    totals = draft.read(CONTROL_TOTALS).collect()
    if mismatches := [
        row.asDict() for row in totals if row.before_load != row.after_load
    ]:
        raise IntegrityError(
            f"The written tables don't add up to the built ones: {mismatches}"
        )
    log.info("Control totals: %s", {row.measure: str(row.after_load) for row in totals})
