"""Reprocess rejected uploads by detecting each file's dialect and loading recoverable records."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyloom.operators.repair import (
    build_candidate_parses,
    detect_file_dialects,
    get_recovered_records,
)
from tallyloom.plans.extract import extract_files
from tallyloom.plans.incremental import add_ledger
from tallyloom.plans.together import run_concurrently
from tallyloom.schemas import RECOVERED_RECORDS, RECOVERY_REPORT
from tallyloom.sources.scratch import materialize, scratch_scope
from tallyloom.sources.warehouse import Snapshot, Warehouse


def recover_files(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    master: DataFrame | None = None,
) -> Snapshot:
    """Load recoverable rejected files into the star schema and report on every attempt.

    `sources` maps source names to DataFrames of files; file ids are scoped to their source. The
    report holds each file's rejection `status` and recovery `outcome`. The facts and report are
    published atomically and reported files are never retried, so reruns are idempotent.
    """
    draft = warehouse.draft()
    with scratch_scope():
        previous_report = draft.read(RECOVERY_REPORT)
        steps = [
            partial(_recover_source, name, files, previous_report)
            for name, files in sources.items()
        ]
        records, report = (
            reduce(DataFrame.unionByName, dfs)
            for dfs in zip(*run_concurrently(draft.spark, *steps))
        )
        records = materialize(records)
        run_concurrently(
            draft.spark,
            partial(add_ledger, draft, records, master, RECOVERED_RECORDS.key),
            partial(draft.append, RECOVERED_RECORDS, records),
            partial(draft.append, RECOVERY_REPORT, report),
        )
    return draft.publish()


def _recover_source(source: str, files: DataFrame, tried: DataFrame) -> list[DataFrame]:
    """Return the recovered records and report for a source's rejected files not yet in `tried`."""
    rejected = extract_files(files).refused.select("file_id", "status")
    rejected = rejected.join(
        tried.filter(col("source") == source), "file_id", "left_anti"
    )
    pending_files = materialize(files.join(rejected, "file_id"))
    candidate_parses = materialize(build_candidate_parses(pending_files))
    dialects = materialize(detect_file_dialects(candidate_parses))
    report = pending_files.select("file_id", "status").join(dialects, "file_id")
    results = get_recovered_records(candidate_parses, dialects), report
    return [df.withColumn("source", lit(source)) for df in results]
