"""A bounded-size Bloom filter for sets of hashed keys too large to materialize as rows."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.llm.batches import Ragged, map_batches, mix64, iter_text_slices

# The broadcast filter is capped at 2**MAX_WORD_BITS 64-bit words, regardless of the key count.
MAX_WORD_BITS = 23

_KEYS_PER_WORD = 5

# The filter uses only a key's shard prefix and the next 32 bits, so only those bits are shuffled.
_SHARD_BITS = 10
_UNUSED_BITS = 32 - _SHARD_BITS

_MASK_BITS = 12
_MASKS = np.bitwise_or.reduce(
    np.uint64(1)
    << (mix64(np.arange(4 << _MASK_BITS, dtype=np.uint64)) >> 58).reshape(4, -1)
)
_SECOND_WORD, _REPEAT = 1, 2


class KeyBloomFilter(NamedTuple):
    """A Bloom filter that sets bits in two words per key and also tracks duplicate keys.

    It has no false negatives, but the false positive rate climbs beyond about 50 million keys.
    Use it only as a prefilter, followed by an exact join.
    """

    words: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        maybe_present = self._is_marked(keys)
        candidates = np.flatnonzero(maybe_present)
        maybe_present[candidates] = self._is_marked(
            _derive_keys(keys[candidates], _SECOND_WORD)
        )
        return maybe_present

    def may_hold_twice(self, keys: np.ndarray) -> np.ndarray:
        return self.may_hold(_derive_keys(keys, _REPEAT))

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        keys = np.r_[
            keys, _derive_keys(keys[(counts > 1) | self.may_hold(keys)], _REPEAT)
        ]
        for hashes in (keys, _derive_keys(keys, _SECOND_WORD)):
            np.bitwise_or.at(self.words, *self._slots(hashes))

    def _is_marked(self, keys: np.ndarray) -> np.ndarray:
        word_indices, masks = self._slots(keys)
        words = self.words.take(word_indices)
        words &= masks
        return words == masks

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = (keys >> _UNUSED_BITS).view(np.int64)
        masks = _MASKS.take(bits & len(_MASKS) - 1)
        bits >>= 65 - _UNUSED_BITS - len(self.words).bit_length()
        return bits, masks


@contextmanager
def shared_filter(
    rows: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], expected_keys: int
) -> Iterator[Callable[[], KeyBloomFilter]]:
    """Broadcast a Bloom filter of the keys in `rows` and yield a getter valid within the context.

    Tasks build the filter in shards. Only its bit array is broadcast, so unpickling does not
    require this library.
    """
    size = 1 << min(
        max((expected_keys // _KEYS_PER_WORD).bit_length(), _SHARD_BITS), MAX_WORD_BITS
    )
    shards = np.arange(1 << _SHARD_BITS)

    def shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = np.sort(keys_of(batch) >> _UNUSED_BITS)
            # Two copies are enough to detect a duplicate, and a hot key would skew its shard.
            keys = np.delete(keys, np.flatnonzero(keys[2:] == keys[:-2]))
            shard_ids, counts = np.unique(
                (keys >> 32).view(np.int64), return_counts=True
            )
            packed = Ragged.of_lengths(keys.astype(np.uint32), counts).as_binary()
            yield pa.record_batch(
                {"shard": shard_ids, "keys": packed.cast(pa.binary())}
            )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom = KeyBloomFilter(np.zeros(size, np.uint64))
        is_local = np.zeros(len(shards), bool)
        for batch in iter_text_slices(batches):
            keys = unpack_keys(batch["keys"], np.uint32)
            shard_ids = batch["shard"].to_numpy()
            prefixes = np.repeat(shard_ids.astype(np.uint64) << 32, keys.lengths)
            bloom.add((prefixes | keys.values) << _UNUSED_BITS)
            is_local[shard_ids] = True
        words = [
            bloom.words.reshape(len(shards), -1)[shard].tobytes()
            for shard in shards[is_local]
        ]
        yield pa.record_batch(
            {"shard": shards[is_local], "words": pa.array(words, pa.binary())}
        )

    sharded_df = map_batches(rows, shard_keys, "shard long, keys binary").repartition(
        "shard"
    )
    filter_words = np.zeros((len(shards), size // len(shards)), np.uint64)
    for shard, words in map_batches(
        sharded_df, build_shards, "shard long, words binary"
    ).collect():
        filter_words[shard] = np.frombuffer(words, np.uint64)
    broadcast_words = rows.sparkSession.sparkContext.broadcast(filter_words.ravel())
    del filter_words
    try:
        yield lambda: KeyBloomFilter(broadcast_words.value)
    finally:
        broadcast_words.destroy()


def unpack_keys(packed: pa.Array, dtype: type = np.uint64) -> Ragged:
    """Unpack keys serialized by `Ragged.as_binary`."""
    data, offsets = Ragged.of_bytes(packed)
    return Ragged(data.view(dtype), offsets // np.dtype(dtype).itemsize)


def _derive_keys(keys: np.ndarray, salt: int) -> np.ndarray:
    """Rehash each key with `salt` to derive another key in the same shard."""
    return keys ^ mix64(keys >> _UNUSED_BITS | salt << 64 - _UNUSED_BITS) >> _SHARD_BITS
