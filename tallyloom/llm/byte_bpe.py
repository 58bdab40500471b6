"""Byte-level BPE encoding and decoding using recursive DuckDB queries within each partition.

Each task splits its texts into words and passes the uncached ones to DuckDB, as one row per token
and position. Each recursive step joins the rows to the merge table and merges the leftmost
lowest-rank pair in every word. No shuffle is required, and memory per task is bounded.

Token IDs are packed as little-endian unsigned 32-bit integers, the format that trainers read.
Use `unpack_token_ids` to convert them to an array.
"""

import base64
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallyloom.llm.batches import (
    Ragged,
    TextFunction,
    chunk_by_size,
    map_batches,
    map_texts,
    concat_ranges,
    iter_text_slices,
)

# Pre-tokenization pattern used by the published byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A task clears its cache of encoded words once it reaches roughly this size.
CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 130

LONG_WORD_BYTES = 128

# Amount of text scanned for new words at a time. Larger slices use more memory for little speedup.
_SLICE_BYTES = 256 << 10

# Approximate rows per query. Text grows to about 50 times its size when stored as DuckDB rows.
_ROWS_PER_BATCH = 1 << 16

_DATABASE_SETTINGS = {
    "threads": 1,
    # Cardinality estimates are unreliable in recursive CTEs, so each join lists its small side last.
    "disabled_optimizers": "join_order,build_side_probe_side",
    "allocator_flush_threshold": "4MB",
    "allocator_bulk_deallocation_flush_threshold": "4MB",
}

# A token's ID is its rank. A merge keeps the pair's right row, which holds the following token.
BPE_MERGE_SQL = """
WITH RECURSIVE steps(word, position, token, following, done) AS (
    SELECT word, position, token, following, false FROM tokens
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT word, position, token, following, rank
            FROM steps LEFT JOIN merges USING (token, following)
            WHERE NOT done
        ), choices AS (
            SELECT word, min((rank::BIGINT << 32) | position) AS choice FROM pairs GROUP BY word
        ), chosen AS (
            SELECT word, (choice >> 32)::INT AS merged, (choice & 2147483647)::INT AS place
            FROM choices
        )
        SELECT word,
               if(position > place, position - 1, position),
               if(position = place + 1, merged, token),
               if(position = place - 1, merged, following),
               place IS NULL
        FROM pairs JOIN chosen USING (word)
        WHERE position IS DISTINCT FROM place
    )
)
SELECT word, token FROM steps WHERE done ORDER BY word, position
"""

# One merge per step is quadratic in word length. If a merge cannot enable a lower-rank merge, the
# pair's other occurrences would be merged next anyway, so long words merge them all in one step.
BPE_MERGE_REPEATS_SQL = """
WITH RECURSIVE steps(word, position, token, done) AS (
    SELECT word, position, token, false FROM tokens
    UNION ALL (
        WITH neighbours AS (
            SELECT word, row_number() OVER along AS position, token,
                   lag(token) OVER along AS previous, lead(token) OVER along AS following
            FROM steps WHERE NOT done WINDOW along AS (PARTITION BY word ORDER BY position)
        ), pairs AS (
            SELECT word, position, token, following, rank, ascends,
                   min(rank) OVER whole AS least,
                   min((rank::BIGINT << 32) | position) OVER whole & 2147483647 AS leftmost,
                   position - max(if(token = previous, 0, position)) OVER along AS place_in_run
            FROM neighbours LEFT JOIN merges USING (token, following)
            WINDOW whole AS (PARTITION BY word), along AS (PARTITION BY word ORDER BY position)
        ), chosen AS (
            SELECT *, token = following AND place_in_run % 2 = 1 AS is_taken,
                   (rank = least AND if(ascends, NOT is_taken, position = leftmost)) IS TRUE
                       AS contracts
            FROM pairs
        )
        SELECT word, position::INT, if(contracts, rank, token), least IS NULL
        FROM chosen
        QUALIFY NOT lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY position)
    )
)
SELECT word, token FROM steps WHERE done ORDER BY word, position
"""

DECODE_SQL = """
SELECT word, if(count(spelling) = count(*), unhex(string_agg(spelling, '' ORDER BY position)), NULL)
FROM tokens LEFT JOIN spellings USING (token)
GROUP BY word
"""


class Vocabulary(NamedTuple):
    """Tokenizer lookup tables. Their size depends on the rank file, not on the corpus."""

    pattern: str
    byte_ids: np.ndarray
    merges: pa.Table
    spellings: pa.Table
    unmergeable: dict[bytes, int]


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a tiktoken rank file, which has one base64-encoded token and its rank per line."""
    entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return build_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def build_vocabulary(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Build a vocabulary and its merge table from `ranks`, which must include all 256 single bytes.

    A token that is unreachable through merges is used only when it matches an entire word.
    """
    splits = {
        token: _find_last_merge(token, ranks) for token in ranks if len(token) > 1
    }
    merges = [
        (ranks[p[0]], ranks[p[1]], ranks[t]) for t, p in splits.items() if len(p) == 2
    ]
    left, right, rank = np.array(merges, np.int32).reshape(-1, 3).T
    is_monotonic = ~np.isin(rank, np.r_[left[left > rank], right[right > rank]])
    hex_tokens = [token.hex() for token in ranks]
    return Vocabulary(
        pattern,
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        pa.table(
            {"token": left, "following": right, "rank": rank, "ascends": is_monotonic}
        ),
        pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "spelling": hex_tokens}
        ),
        {token: ranks[token] for token, parts in splits.items() if len(parts) > 2},
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep_cols: Sequence[Column | str] = ("doc_id",),
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document, returning `keep_cols`, packed `token_ids` and `n_tokens`.

    The IDs match tiktoken without special tokens; null or empty text yields no tokens. Duplicate
    rows are preserved. With `round_trip`, the same task also decodes the IDs into `decoded` bytes.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def make_encoder() -> TextFunction:
        codec = _Codec(Vocabulary(*broadcast_vocab.value))

        def encode_batch(texts: pa.Array) -> list:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)] if round_trip else [ids]

        return encode_batch

    added_schema = (
        "token_ids binary, decoded binary" if round_trip else "token_ids binary"
    )
    encoded = map_texts(docs, make_encoder, added_schema, keep_cols, _SLICE_BYTES)
    return encoded.withColumn("n_tokens", expr("octet_length(token_ids) div 4"))


def decode(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    keep_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's packed `token_ids`, returning `keep_cols` and the `decoded` bytes.

    Null input is treated as empty. A row with an unknown or truncated ID decodes to null.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    packed = coalesce("token_ids", lit(b""))
    aligned_ids = when(octet_length(packed) % 4 == 0, packed).otherwise(
        lit(b"\xff" * 4)
    )
    input_df = encoded.select(*keep_cols, aligned_ids.alias("decoded"))
    schema = StructType(input_df.schema.fields[:-1]).add("decoded", "binary")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(Vocabulary(*broadcast_vocab.value))
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            *passthrough_cols, ids = batch.columns
            decoded = pa.array(codec.decode(ids), pa.binary())
            yield pa.record_batch([*passthrough_cols, decoded], names=schema.names)

    return map_batches(input_df, decode_batches, schema)


def unpack_token_ids(packed: Column) -> Column:
    """Convert packed token IDs to an array of integers."""

    def parse_token_id(hex_digits: Column) -> Column:
        big_endian = concat(*[hex_digits.substr(start, 2) for start in (7, 5, 3, 1)])
        return conv(big_endian, 16, 10).cast("long")

    return transform(regexp_extract_all(F.hex(packed), lit(".{8}"), 0), parse_token_id)


class _Codec:
    """Per-task encoder and decoder with an in-memory database and a cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._split = regex.compile(vocabulary.pattern).findall
        self._database = duckdb.connect(config=_DATABASE_SETTINGS)
        self._database.from_arrow(vocabulary.merges).create("merges")
        self._database.from_arrow(vocabulary.spellings).create("spellings")
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._memo_bytes > CACHE_BYTES:
            self._forget()
        n_cached = len(self._numbers)
        get_word_id = self._numbers.__getitem__
        text_word_ids = [
            np.fromiter(map(get_word_id, self._split(text)), np.int32)
            for text in texts.to_pylist()
        ]
        if misses := [word.encode() for word in islice(self._numbers, n_cached, None)]:
            ids = self._encode_words(misses)
            self._ids = self._ids.followed_by(ids)
            self._memo_bytes += ids.values.nbytes + sum(
                len(w) + _CACHE_ENTRY_BYTES for w in misses
            )
        words = Ragged.of_lengths(
            np.concatenate(text_word_ids), list(map(len, text_word_ids))
        )
        ids, offsets = self._ids.take(words.values)
        return (
            Ragged(ids.astype("<u4"), offsets[words.offsets])
            .as_binary()
            .cast(pa.binary())
        )

    def decode(self, packed: pa.Array) -> list[bytes | None]:
        data, offsets = Ragged.of_bytes(packed)
        ids, offsets = data.view("<i4"), offsets // 4
        parts: list[list[bytes | None]] = [[] for _ in range(len(packed))]
        for start in range(0, len(ids), _ROWS_PER_BATCH):
            end = start + _ROWS_PER_BATCH
            batch = Ragged(ids[start:end], offsets.clip(start, end) - start)
            self._database.register("tokens", _explode_token_ids(batch))
            for text_index, part in self._database.execute(DECODE_SQL).fetchall():
                parts[text_index].append(part)
        return [
            None if None in text_parts else b"".join(text_parts) for text_parts in parts
        ]

    def _forget(self) -> None:
        self._numbers: dict[str, int] = defaultdict(count().__next__)
        self._ids = Ragged.of_lengths(np.empty(0, np.int32), [])
        self._memo_bytes = 0

    def _encode_words(self, words: list[bytes]) -> Ragged:
        data, offsets = Ragged.of_bytes(pa.array(words, pa.large_binary()))
        byte_tokens = Ragged(self._vocabulary.byte_ids[data], offsets)
        direct_ids = np.array(
            [self._vocabulary.unmergeable.get(w, -1) for w in words], np.int32
        )
        results = [(np.flatnonzero(direct_ids >= 0), direct_ids[direct_ids >= 0])]
        is_long = byte_tokens.lengths > LONG_WORD_BYTES
        for query, mask in (
            (BPE_MERGE_SQL, ~is_long),
            (BPE_MERGE_REPEATS_SQL, is_long),
        ):
            indices = np.flatnonzero(mask & (direct_ids < 0))
            for batch in chunk_by_size(
                indices, byte_tokens.lengths[indices], _ROWS_PER_BATCH
            ):
                tokens = self._contract(byte_tokens.take(batch), query)
                results.append((batch[tokens["word"]], tokens["token"]))
        word_indices, ids = map(np.concatenate, zip(*results))
        lengths = np.bincount(word_indices, minlength=len(words))
        return Ragged.of_lengths(ids[np.argsort(word_indices, kind="stable")], lengths)

    def _contract(self, words: Ragged, query: str) -> dict[str, np.ndarray]:
        next_tokens = np.roll(words.values, -1)
        next_tokens[words.offsets[1:] - 1] = -1
        token_table = _explode_token_ids(words).append_column(
            "following", pa.array(next_tokens)
        )
        self._database.register("tokens", token_table)
        return self._database.execute(query).fetchnumpy()


def _explode_token_ids(ids: Ragged) -> pa.Table:
    lengths = ids.lengths
    word_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    positions = concat_ranges(np.zeros_like(lengths), lengths).astype(np.int32)
    return pa.table({"word": word_indices, "position": positions, "token": ids.values})


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the pair that merges into `token` in any word, or more parts if it is unreachable."""
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    while len(parts) > 2:
        pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
        candidates = [(ranks[pair], pos, pair) for pos, pair in pairs if pair in ranks]
        if not candidates:
            break
        _, pos, pair = min(candidates)
        parts[pos : pos + 2] = [pair]
    return parts
