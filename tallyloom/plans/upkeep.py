"""Compaction and vacuum operations for a frequently written warehouse."""

from collections.abc import Sequence

from tallyloom.schemas import (
    APPLIED_EDITS,
    LOADED_LINES,
    QUARANTINE,
    STAR_TABLES,
    Table,
)
from tallyloom.sources.files import Location, delete_if_owned
from tallyloom.sources.warehouse import Snapshot, Warehouse


def compact_tables(
    warehouse: Warehouse,
    tables: Sequence[Table] = (*STAR_TABLES, LOADED_LINES, QUARANTINE, APPLIED_EDITS),
) -> Snapshot:
    """Compact the small folders created by loads without changing any rows."""
    snapshot = warehouse.snapshot()
    draft = warehouse.draft()
    for table in tables:
        draft.compact(table)
    return (
        draft.publish()
        if any(draft.files(t) != snapshot.files(t) for t in tables)
        else snapshot
    )


def find_unused_folders(warehouse: Warehouse, keep_versions: int = 2) -> list[str]:
    """Return folders referenced only by versions outside the retention window."""
    latest_version = warehouse.snapshot().version
    unused: set[str] = set()
    for version in range(1, latest_version + 1):
        folders = warehouse.snapshot(version).folders()
        unused = (
            unused | folders
            if version <= latest_version - max(keep_versions, 1)
            else unused - folders
        )
    return sorted(
        folder for folder in unused if Location(warehouse.spark, folder).exists()
    )


def vacuum(warehouse: Warehouse, keep_versions: int = 2) -> list[str]:
    """Delete unused folders written by this run and return those written by other runs.

    The library only deletes data created by the current run; the rest needs manual cleanup. Retain
    enough versions for the longest-running reader.
    """
    unused = find_unused_folders(warehouse, keep_versions)
    return [folder for folder in unused if not delete_if_owned(warehouse.spark, folder)]


def vacuum_all_but_latest(warehouse: Warehouse, tables: Sequence[Table]) -> list[str]:
    """Like `vacuum` with one retained version, but also covers orphaned folders in `tables`.

    Orphaned folders were written by interrupted jobs and never published.
    """
    undeleted_folders = vacuum(warehouse, keep_versions=1)
    snapshot = warehouse.snapshot()
    for table in tables:
        table_path = f"{warehouse.root}/{table.name}"
        if (location := Location(warehouse.spark, table_path)).exists():
            referenced = {
                folder.partition("/")[0] for folder in snapshot.files(table).folders
            }
            orphaned = (
                set(location.subfolder_sizes())
                - referenced
                - set(snapshot.files(table).changes)
            )
            paths = [f"{table_path}/{name}" for name in orphaned]
            undeleted_folders += [
                path for path in paths if not delete_if_owned(warehouse.spark, path)
            ]
    return sorted(set(undeleted_folders))
