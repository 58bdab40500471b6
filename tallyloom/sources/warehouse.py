"""Parquet tables under one root folder, with atomic multi-table commits.

Readers use an immutable `Snapshot`. A writer opens a `WriteTransaction`, writes new folders with
ordinary Spark jobs, validates the output, and publishes one manifest listing every table's
folders. Files from earlier versions are never modified, so running reports keep working.
"""

import threading
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit

from tallyloom.errors import ConcurrentWriteError, LedgerError
from tallyloom.functions.months import month_partition
from tallyloom.operators.sieve import apply_bloom_filter, with_bloom_filter_flag
from tallyloom.operators.skew import fits_broadcast
from tallyloom.schemas import MONTH_PARTITION, Table
from tallyloom.sources.files import FreshFolder, Location
from tallyloom.sources.manifests import latest_version, publish_manifest, read_manifest
from tallyloom.sources.scratch import materialize, scratch_scope

# Frequent appends leave many small folders. A partition is compacted once it has more than this.
MAX_SMALL_FOLDERS = 16
SMALL_FOLDER_BYTES = 64 << 20

_WRITE, _DELETED = "write", "_deleted"
# Serialize commits from streams in one application, so they don't race for a version number.
publish_lock = threading.RLock()
_publish_listeners: dict[str, Callable[["Snapshot"], object]] = {}


@dataclass(frozen=True)
class TableFiles:
    """A table's data folders, with each folder's size in bytes.

    Only earlier releases wrote `changes`. Reading a table that still has any raises an error
    rather than returning stale data.
    """

    folders: dict[str, int] = field(default_factory=dict)
    changes: dict[str, int] = field(default_factory=dict)
    last_id: int | None = None
    writes: int = 0

    @property
    def next_write(self) -> str:
        """The next folder's name prefix, zero-padded so that names sort in write order."""
        return f"{self.writes:010d}"


class Snapshot:
    """The tables as of one published version. A table that was never written reads as empty."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, manifest: dict
    ) -> None:
        self.spark = spark
        self.root = root
        self.version = version
        self.stream_batches: dict[str, int] = manifest.get("stream_batches", {})
        self._tables = {
            name: TableFiles(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def files(self, table: Table) -> TableFiles:
        return self._tables.get(table.name, TableFiles())

    def folders(self) -> set[str]:
        """Return the path of every folder that this version references."""
        return {
            f"{self.root}/{name}/{folder}"
            for name, files in self._tables.items()
            for folder in files.folders | files.changes
        }

    def last_id(self, table: Table) -> int:
        """Return the highest serial id written since the table was last replaced, or 0."""
        return self.files(table).last_id or 0

    def read(self, table: Table, *, with_partition: bool = False) -> DataFrame:
        """Read the table. `with_partition` keeps the month column for partition pruning."""
        df = self._scan(table, self.files(table).folders).drop(_WRITE)
        return df if with_partition else df.drop(MONTH_PARTITION)

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        if self.files(table).changes:
            raise LedgerError(
                f"Compact {self.root}/{table.name} with the release that wrote it."
            )
        partition_ddl = f", {MONTH_PARTITION} int" if table.month_of else ""
        schema = f"{table.ddl}, {_WRITE} string{partition_ddl}"
        if not folders:
            null_array = lit(None).cast(f"array<struct<{schema}>>")
            return self.spark.range(1).select(inline(null_array)).limit(0)
        base_path = f"{self.root}/{table.name}"
        paths = [f"{base_path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )


class WriteTransaction(Snapshot):
    """Writes staged on top of a base version, visible only to this transaction until `publish`."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, manifest: dict
    ) -> None:
        super().__init__(spark, root, version, manifest)
        self._tables_at_start = dict(self._tables)
        self._used: set[str] = set()
        self._applied_batches: dict[str, int] = {}

    def files(self, table: Table) -> TableFiles:
        self._used.add(table.name)
        return super().files(table)

    def mark_batch(self, stream: str, batch_id: int) -> None:
        """Mark a stream's batch as applied. The marker is committed atomically with its writes."""
        self._applied_batches[stream] = batch_id

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the table with `rows` and return the row count."""
        self.drop(table)
        return self.append(table, rows)

    def drop(self, table: Table) -> None:
        self._used.add(table.name)
        self._tables.pop(table.name, None)

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append `rows` without checking for duplicate keys, and return the row count."""
        count = self._add(table, rows)
        self.compact(table, more_than=MAX_SMALL_FOLDERS)
        return count

    def upsert(
        self, table: Table, rows: DataFrame, delete_if: Column | None = None
    ) -> int:
        """Update, insert or delete one row per key, and return the number of keys.

        Only folders that contain a matching key are rewritten (copy-on-write).
        """
        is_deleted = lit(False) if delete_if is None else delete_if
        changes = table.conform(rows.withColumn(_DELETED, is_deleted), _DELETED)
        if not self.files(table).folders:
            return self.append(table, changes.filter(~col(_DELETED)))
        with scratch_scope():
            changes = materialize(changes)
            if count := changes.count():
                keys = changes.select(*table.key)
                rows_to_rewrite = self._take_out(table, self._folders_with(table, keys))
                unchanged = _anti_join_keys(rows_to_rewrite, keys)
                self.append(
                    table,
                    unchanged.unionByName(
                        changes.filter(~col(_DELETED)).drop(_DELETED)
                    ),
                )
        return count

    def compact(self, table: Table, more_than: int = 1) -> None:
        """Merge a partition's small folders if it has over `more_than`. Data is unchanged."""
        if small_folders := _find_small_folders(self.files(table), more_than):
            self._add(table, self._take_out(table, small_folders))

    def publish(self) -> Snapshot:
        """Commit the transaction, making all its writes visible to new readers atomically.

        Other jobs may have published since the transaction began. This raises
        `ConcurrentWriteError` only if they changed a table that this transaction read or wrote.
        """
        with publish_lock:
            latest = Warehouse(self.spark, self.root).draft()
            for name in self._used:
                if latest._tables.get(name) != self._tables_at_start.get(name):
                    raise ConcurrentWriteError(
                        f"Another job changed {self.root}/{name} first."
                    )
            other_tables = {
                name: files
                for name, files in latest._tables.items()
                if name not in self._used
            }
            used_tables = {
                name: files
                for name, files in self._tables.items()
                if name in self._used
            }
            manifest = {
                "tables": {
                    name: asdict(files)
                    for name, files in (other_tables | used_tables).items()
                },
                "stream_batches": latest.stream_batches | self._applied_batches,
            }
            publish_manifest(self.spark, self.root, latest.version + 1, manifest)
            published = Snapshot(self.spark, self.root, latest.version + 1, manifest)
            if listener := _publish_listeners.get(
                Location(self.spark, self.root).uri()
            ):
                listener(published)
        return published

    def _add(self, table: Table, rows: DataFrame) -> int:
        rows = _with_partition_column(table, table.conform(rows))
        if table.month_of:
            # Rebalance to write few files per month and to split skewed months.
            rows = rows.hint("rebalance", MONTH_PARTITION)
            rows = rows.sortWithinPartitions(MONTH_PARTITION, *table.key)
        count, new_folders = self._write(table, rows)
        self._update(table, folders=self.files(table).folders | new_folders)
        return count

    def _take_out(self, table: Table, folders: set[str]) -> DataFrame:
        """Remove `folders` from the table's manifest entry and return their rows."""
        files = self.files(table)
        self._update(
            table,
            folders={f: size for f, size in files.folders.items() if f not in folders},
        )
        return table.conform(self._scan(table, folders))

    def _folders_with(self, table: Table, keys: DataFrame) -> set[str]:
        partition_columns = [_WRITE, MONTH_PARTITION] if table.month_of else [_WRITE]
        existing = self._scan(table, self.files(table).folders)
        if not fits_broadcast(keys):
            existing = apply_bloom_filter(existing, keys, *table.key)
        # Use an inner join, because Spark would push a semi-join below the Bloom filter.
        matched = existing.join(keys.distinct(), list(table.key))
        # This collects at most one row per folder in the manifest.
        partitions = matched.select(*partition_columns).distinct().collect()
        return {
            "/".join(f"{name}={row[name]}" for name in partition_columns)
            for row in partitions
        }

    def _write(self, table: Table, rows: DataFrame) -> tuple[int, dict[str, int]]:
        """Write to a new folder and return the row count and the size of each non-empty folder."""
        files = self.files(table)
        folder = FreshFolder(
            self.spark, f"{self.root}/{table.name}", f"{_WRITE}={files.next_write}"
        )
        partition_columns = [MONTH_PARTITION] if MONTH_PARTITION in rows.columns else []
        serial_id = col(table.serial) if table.serial else lit(None).cast("bigint")
        observation = Observation()
        observed = rows.observe(
            observation, F.count("*").alias("count"), F.max(serial_id).alias("last_id")
        )
        observed.write.partitionBy(*partition_columns).parquet(folder.path)
        count, last_id = itemgetter("count", "last_id")(observation.get)
        known_ids = {last_id, files.last_id} - {None}
        self._update(
            table, last_id=max(known_ids, default=None), writes=files.writes + 1
        )
        if not count:
            folder.discard()
            return 0, {}
        if not partition_columns:
            return count, {folder.name: folder.size()}
        return count, {
            f"{folder.name}/{month}": size
            for month, size in folder.subfolder_sizes().items()
        }

    def _update(self, table: Table, **updates) -> TableFiles:
        self._tables[table.name] = replace(self.files(table), **updates)
        return self._tables[table.name]


class Warehouse:
    """Versioned tables under a root folder. Requires a file system with atomic rename."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def exists(self) -> bool:
        return latest_version(self.spark, self.root) > 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version` (latest by default). Raise if it was never published."""
        version = version or latest_version(self.spark, self.root)
        return Snapshot(
            self.spark,
            self.root,
            version,
            read_manifest(self.spark, self.root, version),
        )

    def has(self, table: Table) -> bool:
        return self.draft().has(table)

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of a table, which is empty if nothing has been published yet."""
        return self.draft().read(table)

    def follow(self, listener: Callable[[Snapshot], object]) -> None:
        """Register `listener` to be called with each snapshot that this application publishes."""
        _publish_listeners[Location(self.spark, self.root).uri()] = listener

    def draft(self) -> WriteTransaction:
        """Begin a write transaction on the latest version, or on an empty warehouse."""
        base_version = latest_version(self.spark, self.root)
        manifest = (
            read_manifest(self.spark, self.root, base_version) if base_version else {}
        )
        return WriteTransaction(self.spark, self.root, base_version, manifest)


def _anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `rows` against the materialized `keys`, shuffling only rows that might match."""
    if fits_broadcast(keys):
        return rows.join(keys, keys.columns, "left_anti")
    flagged = with_bloom_filter_flag(rows, "_suspect", keys, *keys.columns)
    # Use a left join, because Spark would push an anti-join below the Bloom filter.
    distinct_keys = keys.distinct().withColumn("_listed", lit(True))
    false_positives = (
        flagged.filter("_suspect")
        .join(distinct_keys, keys.columns, "left")
        .filter("_listed IS NULL")
    )
    return (
        flagged.filter("NOT _suspect")
        .unionByName(false_positives.drop("_listed"))
        .drop("_suspect")
    )


def _with_partition_column(table: Table, rows: DataFrame) -> DataFrame:
    if not table.month_of:
        return rows
    return rows.withColumn(MONTH_PARTITION, month_partition(expr(table.month_of)))


def _find_small_folders(files: TableFiles, more_than: int) -> set[str]:
    """Return the small folders of each partition where their count exceeds `more_than`."""
    by_partition: dict[str, list[str]] = {}
    for folder, size in files.folders.items():
        if size < SMALL_FOLDER_BYTES:
            by_partition.setdefault(folder.partition("/")[2], []).append(folder)
    return {
        folder
        for folders in by_partition.values()
        if len(folders) > more_than
        for folder in folders
    }
