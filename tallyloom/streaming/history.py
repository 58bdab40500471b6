"""Prune reads of a large history table to the rows that could match a micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyloom.functions.months import month_partition
from tallyloom.schemas import MONTH_PARTITION, Table
from tallyloom.sources.warehouse import Snapshot

# With more distinct values than this in a batch column, an IN filter would skip little data.
MAX_LISTED_VALUES = 20_000


def read_candidate_rows(
    snapshot: Snapshot, table: Table, batch: DataFrame, *columns: str
) -> DataFrame:
    """Read the rows that may match the materialized `batch` on the given id or date columns.

    The result is a superset of the matches, so callers must still join. The batch's months prune
    partitions, and its values are pushed down to the Parquet scan, which skips most pages because
    the files are sorted by the table's key.
    """
    df = snapshot.read(table, with_partition=True)
    if table.month_of:
        batch = batch.withColumn(MONTH_PARTITION, month_partition(expr(table.month_of)))
        columns = (MONTH_PARTITION, *columns)
    for name in columns:
        data_type = batch.select(name).dtypes[0][1]
        values = (
            batch.select(col(name).cast("string"))
            .distinct()
            .take(MAX_LISTED_VALUES + 1)
        )
        if len(values) <= MAX_LISTED_VALUES and (None,) not in values:
            in_list = ", ".join(
                f"CAST('{value}' AS {data_type})" for (value,) in values
            )
            df = df.filter(f"{name} IN ({in_list or 'NULL'})")
    return df.drop(MONTH_PARTITION)
