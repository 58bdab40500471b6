"""Tests for Python worker memory usage during and after a task."""

import os
import platform
import re
import sys
from pathlib import Path

import pyarrow as pa
import pytest

from tallyloom.llm.batches import BATCH_BYTES_CONFIG_KEY, map_batches
from tests.support import session_with_settings


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Only glibc's heap can be trimmed."
)
def test_worker_releases_freed_memory_after_task(spark):
    def get_rss_mb(pid: int) -> float:
        status = Path(f"/proc/{pid}/status").read_text()
        return int(re.search(r"RssAnon:\s+(\d+)", status)[1]) / 1024

    def fragment_heap(batches):
        list(batches)
        blocks = [b"x" * (50_000 + n) for n in range(4000)]
        peak_mb = get_rss_mb(os.getpid())
        # Retain a few blocks, as a late import would, so the heap cannot shrink on its own.
        sys.surviving_blocks = blocks[99::100]
        del blocks
        yield pa.record_batch({"pid": [os.getpid()], "peak": [peak_mb]})

    [(pid, peak_mb)] = map_batches(
        spark.range(0, 1, 1, 1), fragment_heap, "pid long, peak double"
    ).collect()
    assert get_rss_mb(pid) < peak_mb - 100


def test_wide_rows_use_small_batches_unless_overridden_by_session_config(spark):
    def get_max_batch_bytes(session) -> int:
        def measure_batches(batches):
            yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

        wide_df = session.range(0, 200, 1, 1).selectExpr(
            "lpad(string(id), 100000, 'x') AS text"
        )
        return max(
            row.size
            for row in map_batches(wide_df, measure_batches, "size long").collect()
        )

    assert get_max_batch_bytes(spark.newSession()) < 4 << 20
    assert (
        get_max_batch_bytes(
            session_with_settings(spark, {BATCH_BYTES_CONFIG_KEY: 12 << 20})
        )
        > 8 << 20
    )
