"""Utilities for processing Spark's Arrow batches with NumPy, in slices of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.llm.columns import valid_utf8_text

SLICE_BYTES = 1 << 20

# A batch is copied off-heap several times during transfer to Python. At Spark's default size that
# costs each task hundreds of megabytes. Buffers grow by doubling and a batch exceeds this limit by
# one row, so a power-of-two limit would use twice the memory.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 3 << 20

TextFunction = Callable[[pa.Array], Sequence]


def map_texts(
    docs_df: DataFrame,
    init_task: Callable[[], TextFunction],
    added_ddl: str,
    passthrough_cols: Sequence[Column | str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each document to `passthrough_cols` plus the columns in `added_ddl`, without a shuffle.

    Each task calls `init_task` once. The resulting function takes an array of texts and
    returns a sequence of values for each added column.
    """
    input_df = docs_df.select(*passthrough_cols, valid_utf8_text().alias("_whole_text"))
    added_schema = StructType.fromDDL(added_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compute = init_task()
        for batch in iter_text_slices(batches, slice_bytes):
            *passthrough_arrays, texts = batch.columns
            added_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(compute(texts), arrow_types)
            ]
            yield pa.record_batch(
                [*passthrough_arrays, *added_arrays], names=schema.names
            )

    return map_batches(input_df, process_partition, schema)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run `mapInArrow` on wide rows, setting a small session batch size if none is configured.

    Workers are reused across tasks, so each task returns freed memory to the OS. Otherwise a
    chain of operators would retain the peak memory of every earlier one.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, DEFAULT_BATCH_BYTES)

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The worker drops the previous task's broadcast variables only when this task starts.
        _release_freed_memory()
        yield from func(batches)
        _release_freed_memory()

    return df.mapInArrow(run_and_release, schema)


def _release_freed_memory() -> None:
    """Release unused memory from Arrow's pool and from glibc, which NumPy and DuckDB also use."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices of similar-length texts. The text must be the last column.

    A slice exceeds `slice_bytes` by less than the size of one text.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).to_numpy().astype(np.int64)
        order = np.argsort(sizes, kind="stable")
        for row_indices in chunk_by_size(order, sizes[order], slice_bytes):
            yield batch.take(row_indices)
        # Workers are reused across tasks, and would otherwise retain each allocator's peak memory.
        pa.default_memory_pool().release_unused()


def chunk_by_size(items: np.ndarray, sizes: np.ndarray, limit: int) -> list[np.ndarray]:
    """Split items into non-empty chunks whose total size exceeds `limit` by less than one item."""
    split_indices = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return np.split(items, split_indices) if len(items) else []


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by numeric `keys` so that no group spans multiple batches.

    Yields each batch with its group offsets, so many small groups can be processed in one call.
    """
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        offsets = np.flatnonzero(np.r_[True, key_changed])
        if len(offsets) > 1:
            yield batch.slice(0, offsets[-1]), offsets
        pending = batch.slice(offsets[-1])
    if pending is not None:
        yield pending, np.array([0, len(pending)])


class Ragged(NamedTuple):
    """A ragged array stored contiguously: sequence i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, np.r_[0, np.cumsum(lengths, dtype=np.int64)])

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged byte array from an Arrow string or binary array with no nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each sequence, or 0 for an empty one."""
        non_empty = self.lengths > 0
        sums = np.zeros(
            (len(non_empty), *self.values.shape[1:]), dtype or self.values.dtype
        )
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def hashes(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each sequence."""
        lengths = self.lengths
        powers = np.cumprod(np.full(lengths.max(initial=0), 0x100000001B3, np.uint64))
        terms = (
            self.values.astype(np.uint64)
            * powers[concat_ranges(np.zeros_like(lengths), lengths)]
        )
        return Ragged(terms, self.offsets).sums()

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return self.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def only(self, value_indices: np.ndarray) -> "Ragged":
        """Filter each sequence to the values at `value_indices`, which must be ascending."""
        return Ragged(
            self.values[value_indices], np.searchsorted(value_indices, self.offsets)
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.r_[self.offsets, self.offsets[-1] + other.offsets[1:]]
        return Ragged(np.r_[self.values, other.values], offsets)

    def as_binary(self) -> pa.Array:
        """Return a zero-copy Arrow binary array of each sequence's bytes."""
        offsets = self.offsets * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct sequences, and each original sequence's index into them."""
        itemsize = self.values.itemsize
        encoded = self.as_binary().dictionary_encode()
        data, offsets = self.of_bytes(encoded.dictionary)
        return (
            Ragged(data.view(self.values.dtype), offsets // itemsize),
            encoded.indices.to_numpy(),
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values bijectively, so that any of their bits can be used as a hash."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 32
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values


def fibonacci_hash(values: np.ndarray, bits: int) -> np.ndarray:
    """Map unsigned 64-bit values to 2**bits buckets using Fibonacci hashing."""
    return ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(
        np.int32
    )
