"""Source tables stored under one root folder, each as a `<name>.parquet` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import SourceError, WarehouseNotFoundError
from tallyloom.schemas import FACTS, Table
from tallyloom.sources.files import Location
from tallyloom.sources.warehouse import Snapshot, Warehouse


class TableFolder:
    """Read-only access to source tables using their declared schemas."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def has(self, table: Table) -> bool:
        return Location(self.spark, self._path(table)).exists()

    def read(self, table: Table, *, with_partition: bool = False) -> DataFrame:
        """Read the table, including any partition columns if `with_partition` is set."""
        df = self.spark.read.schema(table.ddl).parquet(self._existing_path(table))
        return df if with_partition else df.selectExpr(*table.columns)

    def read_as_delivered(self, table: Table) -> DataFrame:
        """Read the table with the schema inferred from its files, for jobs that validate it."""
        return self.spark.read.parquet(self._existing_path(table))

    def stream(self, table: Table, max_batch_bytes: int = 64 << 30) -> DataFrame:
        """Stream the table's files as they arrive, reading any backlog in size-limited batches."""
        self._existing_path(table)
        reader = self.spark.readStream.schema(table.ddl).options(
            maxBytesPerTrigger=max_batch_bytes
        )
        # A file stream needs a folder or a glob. Braces make a glob that also matches a single file.
        return reader.parquet(f"{self.root}/{{{table.name}.parquet}}")

    def _path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def _existing_path(self, table: Table) -> str:
        if not self.has(table):
            raise SourceError(f"Table not found: {self._path(table)}")
        return self._path(table)


def open_tables(spark: SparkSession, root: str) -> Snapshot | TableFolder:
    """Open the latest warehouse snapshot at `root`, or else a star schema in plain Parquet."""
    if (warehouse := Warehouse(spark, root)).exists():
        return warehouse.snapshot()
    if (folder := TableFolder(spark, root)).has(FACTS):
        return folder
    raise WarehouseNotFoundError(f"No warehouse found at {root}. Run a refresh first.")
