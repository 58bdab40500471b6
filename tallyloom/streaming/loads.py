"""Streaming jobs for incremental loads and for merging corrections."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.plans.corrections import apply_edits
from tallyloom.plans.incremental import add_lines
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming.runner import start_stream


def start_ingest(
    lines: DataFrame,
    warehouse: Warehouse,
    master: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load raw lines into the star schema as they arrive, and quarantine invalid ones.

    New date and category dimension rows are committed atomically with the facts that use them.
    """
    return start_stream(
        lines, warehouse, "ingest", partial(add_lines, master=master), every
    )


def start_edits(
    edits: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge streamed corrections into the fact table, handling out-of-order and duplicate edits."""
    return start_stream(edits, warehouse, "edits", apply_edits, every)
