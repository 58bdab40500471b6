"""Purge personal data for dormant accounts and report the deleted row counts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit

from tallyloom.operators.skew import lookup_join
from tallyloom.plans.staging import write_tables
from tallyloom.plans.upkeep import vacuum_all_but_latest
from tallyloom.schemas import APPLIED_EDITS, FACT_EDITS, FACTS, REPORT_REQUESTS
from tallyloom.sources.scratch import materialize, scratch_scope
from tallyloom.sources.warehouse import WriteTransaction, Snapshot, Warehouse

_COUNTED_TABLES = {"facts": FACTS, "edits": FACT_EDITS, "requests": REPORT_REQUESTS}
_PURGED_TABLES = (*_COUNTED_TABLES.values(), APPLIED_EDITS)


@dataclass(frozen=True)
class PurgeResult:
    """Retained and deleted row counts per account, and folders that need manual deletion."""

    accounts: DataFrame
    leftovers: list[str]


def purge_dormant(
    warehouse: Warehouse, incoming_dfs: Sequence[DataFrame], cutoff_date: date
) -> PurgeResult:
    """Delete dormant accounts' facts, edits and requests, plus any other edits to those facts.

    An account is dormant if all its facts predate `cutoff_date` and it has no rows in
    `incoming_dfs`. The tables are updated atomically, so an interrupted run can be retried and
    rerunning a completed one is a no-op. Superseded folders written by this application are
    deleted; those from earlier runs are returned in `leftovers`. No other job may use these tables
    during the purge.
    """
    draft = warehouse.draft()
    active_ids = reduce(
        DataFrame.union, [df.select("account_id") for df in incoming_dfs]
    ).distinct()
    is_dormant = coalesce(
        isnull("is_active") & (col("last_day") < cutoff_date), lit(False)
    )
    counts_before = materialize(
        _count_rows_by_account(draft, "held")
        .join(active_ids.withColumn("is_active", lit(True)), "account_id", "left")
        .withColumn("dormant", is_dormant)
        .drop("last_day", "is_active")
    )
    with scratch_scope():
        dormant_ids = materialize(counts_before.filter("dormant").select("account_id"))
        snapshot = (
            warehouse.snapshot()
            if dormant_ids.isEmpty()
            else _delete_account_rows(draft, dormant_ids)
        )
    undeleted_folders = vacuum_all_but_latest(warehouse, _PURGED_TABLES)

    count_columns = []
    for name in _COUNTED_TABLES:
        retained = coalesce(f"{name}_kept", lit(0))
        deleted = col(f"{name}_held") - retained
        count_columns += [
            retained.alias(f"{name}_kept"),
            deleted.alias(f"{name}_erased"),
        ]
    accounts = counts_before.join(
        _count_rows_by_account(snapshot, "kept"), "account_id", "left"
    )
    return PurgeResult(
        accounts.select("account_id", "dormant", *count_columns), undeleted_folders
    )


def _count_rows_by_account(snapshot: Snapshot, suffix: str) -> DataFrame:
    """Return each account's row count per table and the date of its latest fact."""
    dfs = [
        snapshot.read(table).select(
            "account_id",
            lit(name).alias("table"),
            (col("date_id") if table is FACTS else lit(None)).alias("day"),
        )
        for name, table in _COUNTED_TABLES.items()
    ]
    counts = [
        count_if(col("table") == name).alias(f"{name}_{suffix}")
        for name in _COUNTED_TABLES
    ]
    combined = reduce(DataFrame.union, dfs).filter(isnotnull("account_id"))
    return combined.groupBy("account_id").agg(F.max("day").alias("last_day"), *counts)


def _delete_account_rows(draft: WriteTransaction, account_ids: DataFrame) -> Snapshot:
    def filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, keys, keys.columns, how, spread_by=df.columns[:3])

    deleted_ids = materialize(
        filter_by_keys(draft.read(FACTS), account_ids, "left_semi").select(
            "transaction_id"
        )
    )
    remaining = {}
    for table in filter(draft.has, _PURGED_TABLES):
        remaining[table] = filter_by_keys(draft.read(table), account_ids, "left_anti")
        if "edit_id" in table.columns:
            remaining[table] = filter_by_keys(
                remaining[table], deleted_ids, "left_anti"
            )
    write_tables(draft, remaining)
    return draft.publish()
