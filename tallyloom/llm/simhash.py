"""SimHash near-duplicate detection, with bit-sliced comparison of fingerprints.

Fingerprints are deduplicated before the search. Fingerprints within Hamming distance r agree on two
of any r + 2 bit blocks, so they share a bucket keyed by those blocks. Oversized buckets are split
recursively on their remaining bits, which bounds the bucket size. Within a bucket, fingerprints are
transposed into bit planes and compared 64 at a time using carry-save counters.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from tallyloom.llm.batches import map_texts, align_batches_to_groups
from tallyloom.llm.columns import document_key, key_documents
from tallyloom.operators.components import connected_components
from tallyloom.operators.skew import lookup_join
from tallyloom.sources.scratch import materialize

HASH_SEED = 42

# Buckets with more fingerprints than this are split, unless too few bits remain to split on.
BUCKET_ROWS = 256
_FEW_BITS = 16

_SHINGLES_PER_BATCH = 1 << 18
_PLANES_BETWEEN_CHECKS = 8
_ALL_LANES = np.uint64(2**64 - 1)


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = 3,
    keep_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_cols` followed by each document's 64-bit `fingerprint`, as a signed long.

    ASCII letters are lower-cased, and words are split on ASCII whitespace. A bit is set if it is
    set in the XXH64 of more than half of the shingles, counting duplicates, so a tie gives 0. A text
    with too few words forms a single shingle. Null, empty or blank text has a fingerprint of 0.
    """

    def hash_batch(texts: pa.Array) -> list:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return [
            [
                _compute_simhash(content.lower().split(), shingle_words)
                for content in contents
            ]
        ]

    return map_texts(docs, lambda: hash_batch, "fingerprint long", keep_cols)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `fingerprint` and `component_id` per document.

    Fingerprints are connected if they differ in at most `max_distance` bits, and `component_id` is
    the smallest `doc_id` in the connected component. Texts with no words are treated like any
    other, and duplicate rows are preserved. Null ids are ignored when choosing `component_id`, so
    it is null only if every id in the component is null.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    components = _min_per_component(fingerprints, "doc_id", max_distance)
    joined = lookup_join(
        fingerprints, components, ["fingerprint"], "left", spread_by=["doc_id"]
    )
    component_id = coalesce("minimum", "doc_id").alias("component_id")
    return joined.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest `doc_id` (nulls first) in each connected component.

    If several rows share that document's id and text, only one is kept.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words, [document_key().alias("doc")])
    )
    components = _min_per_component(fingerprints, "doc", max_distance)
    duplicates = materialize(
        lookup_join(fingerprints, components, ["fingerprint"], spread_by=["doc"])
        .groupBy("doc", (col("doc") == col("minimum")).alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
        .drop("count")
    )
    flagged = key_documents(docs).join(duplicates, "doc", "left")
    deduplicated = flagged.filter("stays IS NULL")
    if not duplicates.filter("stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(["doc"])
        )
    return deduplicated.select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Find (`node`, `neighbour`) pairs within `max_distance` bits. Pairs may be duplicated.

    `fingerprints` must be a materialized table of distinct `fingerprint` values, so the number of
    neighbours per fingerprint is bounded by the distance alone: at most 2,080 for two bits.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be between 0 and 6 bits.")
    bucketed = _assign_buckets(
        fingerprints.select("fingerprint"), max_distance, bucket_rows
    )
    bucket_cols = ["mask", "key"]

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in align_batches_to_groups(batches, bucket_cols):
            hashes = batch["fingerprint"].to_numpy()
            for rows, neighbours in _find_pairs_in_buckets(
                hashes.view(np.uint64), offsets, max_distance
            ):
                yield pa.record_batch(
                    {"node": hashes[rows], "neighbour": hashes[neighbours]}
                )

    partitioned = bucketed.repartition(*bucket_cols).sortWithinPartitions(*bucket_cols)
    return partitioned.mapInArrow(find_pairs, "node long, neighbour long").filter(
        "node != neighbour"
    )


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    hashes = np.fromiter(hashes, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _min_per_component(
    fingerprints: DataFrame, col_name: str, max_distance: int
) -> DataFrame:
    """Map each fingerprint in a multi-row component to the component's `minimum` of `col_name`."""
    min_value = F.min(col_name).alias("own")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(min_value, count("*").alias("copies"))
    )
    nodes = connected_components(find_near_duplicate_pairs(distinct, max_distance))
    nodes = nodes.withColumnRenamed("node", "fingerprint")
    members = materialize(
        distinct.join(nodes, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    component_mins = members.groupBy("component").agg(F.min("own").alias("minimum"))
    joined = lookup_join(
        members, component_mins, ["component"], spread_by=["fingerprint"]
    )
    return materialize(joined.select("fingerprint", "minimum"))


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Assign each fingerprint to its (`mask`, `key`) buckets, where `key` is the masked bits."""
    bucket_cols = ["mask", "key"]
    to_split = fingerprints.withColumn("mask", lit(0).cast("long"))
    refinements, assigned = {0: _refine_mask(0, max_distance)}, None
    while True:
        mask_map = map_from_arrays(
            _long_array_literal(list(refinements)),
            array(*map(_long_array_literal, refinements.values())),
        )
        bucketed = to_split.select(
            "fingerprint", explode(mask_map[col("mask")]).alias("mask")
        )
        bucketed = bucketed.withColumn("key", expr("fingerprint & mask"))
        current_masks = {mask for masks in refinements.values() for mask in masks}
        if min(mask.bit_count() for mask in current_masks) >= 64 - _FEW_BITS:
            break
        sizes = bucketed.groupBy(*bucket_cols).count()
        oversized = materialize(sizes.filter(col("count") > bucket_rows).drop("count"))
        if oversized.isEmpty():
            break
        within_limit = lookup_join(
            bucketed, oversized, bucket_cols, "left_anti", spread_by=["fingerprint"]
        )
        assigned = (
            within_limit if assigned is None else assigned.unionByName(within_limit)
        )
        to_split = lookup_join(
            bucketed, oversized, bucket_cols, "left_semi", spread_by=["fingerprint"]
        )
        refinements = {mask: _refine_mask(mask, max_distance) for mask in current_masks}
    return bucketed if assigned is None else assigned.unionByName(bucketed)


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return extensions of `mask` such that near-duplicates agreeing on it agree on at least one."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    num_blocks = max_distance + 2
    blocks = [sum(free_bits[start::num_blocks]) for start in range(num_blocks)]
    return [mask | block_a | block_b for block_a, block_b in combinations(blocks, 2)]


def _long_array_literal(unsigned: list[int]) -> Column:
    return lit(np.array(unsigned, np.uint64).view(np.int64))


def _find_pairs_in_buckets(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each row with the later rows of its bucket, one block of 64 at a time."""
    planes = _to_bit_planes(fingerprints)
    rows = np.arange(len(fingerprints))
    starts = rows + 1
    ends = np.repeat(offsets[1:], np.diff(offsets))
    while (is_active := starts < ends).any():
        rows = rows[is_active]
        starts = starts[is_active]
        ends = ends[is_active]
        blocks = starts // 64
        stops = np.minimum(ends, 64 * blocks + 64)
        lanes = (
            _ALL_LANES
            >> (64 - stops + starts).view(np.uint64)
            << (starts % 64).view(np.uint64)
        )
        probes, lanes = _find_lanes_within_radius(
            fingerprints[rows], planes, blocks, lanes, radius
        )
        hits, lane = np.divmod(np.flatnonzero(_unpack_bits(lanes)), 64)
        yield rows[probes[hits]], 64 * blocks[probes[hits]] + lane
        starts = stops


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little")


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that lane i of `planes[bit, block]` is that bit of fingerprint 64 * block + i."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).reshape(
        -1, 64
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _find_lanes_within_radius(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of probes with a match in their block, and masks of the matching lanes.

    Each lane has a vertical counter, preset to overflow once the distance exceeds `radius`. A full
    adder processes two planes at a time. A block is pruned once all its lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    preset = [(2**width - 1 - radius) >> digit & 1 for digit in range(width)]
    counters = np.array(preset, np.uint64)[:, None] * np.full_like(lanes, _ALL_LANES)
    probes = np.arange(len(fingerprints))
    for first_bit in range(0, 64, _PLANES_BETWEEN_CHECKS):
        for bit in range(first_bit, first_bit + _PLANES_BETWEEN_CHECKS, 2):
            diff_a = planes[bit, blocks] ^ (fingerprints >> bit & 1) * _ALL_LANES
            diff_b = (
                planes[bit + 1, blocks] ^ (fingerprints >> (bit + 1) & 1) * _ALL_LANES
            )
            half_sum = diff_a ^ diff_b
            carry = (diff_a & diff_b) | (half_sum & counters[0])
            counters[0] ^= half_sum
            for digit in counters[1:]:
                digit ^= carry
                carry &= ~digit
            lanes = lanes & ~carry
        is_active = lanes != 0
        probes = probes[is_active]
        fingerprints = fingerprints[is_active]
        blocks = blocks[is_active]
        lanes = lanes[is_active]
        counters = counters[:, is_active]
    return probes, lanes
