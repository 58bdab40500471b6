"""Exact maximum inner product search over vectors bucketed by norm.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product" (SIGMOD 2015). The highest-norm vectors give each query a lower bound on its k-th score.
A query then probes only the buckets whose norms are large enough to reach that bound. Within a
bucket, the bound becomes a local cosine threshold: a high threshold prunes by coordinates, and a
low one by norm. The remaining candidates are scored exactly. Vectors and queries are cogrouped in
blocks of bounded size, and neither side is broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.batches import concat_ranges
from tallyloom.sources.scratch import materialize

BLOCK_ROWS = 4096

# Maximum ratio between the largest and smallest norm in a bucket. Vectors of 64-bit integers
# therefore fall into fewer than 600 buckets.
BUCKET_RATIO = 1.1

# At or above this local cosine threshold, a few coordinates prune more candidates than norms do.
_COORDINATE_COSINE = 0.9
_FOCUS_COORDINATES = 4

_QUERIES_PER_BATCH = 128

# Floating-point bounds are relaxed by this much so that rounding never prunes a valid candidate.
_TOLERANCE = 1e-6
_NO_FLOOR, _MAX_SCORE = -(2**63), 2**63 - 1


def quantize(vector: Column, scale: float) -> Column:
    """Map each component x to floor(scale * x), clamped to 64 bits, or null if x is not finite."""

    def quantize_component(component: Column) -> Column:
        return when(
            F.abs(component) < math.inf, floor(component.cast("double") * scale)
        )

    return transform(vector, quantize_component)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    exclude_self: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to k top matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. The score is the exact inner product,
    clamped to 64 bits. Ties go to the smaller id, and vectors with fewer dimensions are
    zero-padded. Rows with a null id, vector or component are dropped. Rows are deduplicated by id,
    keeping the vector that sorts first. `exclude_self` skips a query's own id.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    bucket = floor(log(BUCKET_RATIO, greatest("norm", lit(0.5))))
    vectors = materialize(_filter_valid_vectors(vectors).withColumn("bucket", bucket))
    queries = materialize(_filter_valid_vectors(queries))
    num_query_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_blocks = ceil(count("*") / block_rows).alias("blocks")
    stats = vectors.groupBy("bucket").agg(
        num_blocks, F.max("norm").alias("longest"), count("*")
    )
    buckets = sorted(stats.collect(), reverse=True)

    def search(
        candidates: DataFrame, query_df: DataFrame, bucket_stats: list[Row]
    ) -> DataFrame:
        return _search_tiles(
            candidates, query_df, bucket_stats, num_query_blocks, k, exclude_self
        )

    unbounded_queries = queries.withColumn("floor", lit(_NO_FLOOR))
    seeds = _select_high_norm_vectors(
        vectors, buckets, max(block_rows // 4, 2 * k)
    ).withColumn("bucket", lit(0))
    seed_hits = search(seeds, unbounded_queries, [Row(bucket=0, blocks=1, longest=1.0)])
    lower_bounds = seed_hits.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    bounded_queries = queries.join(lower_bounds, "vec_id", "left").select(
        *queries.columns, coalesce("score", lit(_NO_FLOOR)).alias("floor")
    )
    return search(vectors, materialize(bounded_queries), buckets)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        df.filter("vec_id IS NOT NULL")
        .select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .withColumn("norm", sqrt(squared_norm))
        .filter("norm IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.min(struct("vector", "norm")).alias("first"))
        .select("vec_id", "first.*")
    )


def _select_high_norm_vectors(
    vectors: DataFrame, buckets: list[Row], sample_size: int
) -> DataFrame:
    """Select about `sample_size` vectors from the top buckets. Any sample gives valid bounds."""
    for bucket, _, _, size in buckets:
        if size >= sample_size:
            is_sampled = (col("bucket") == bucket) & (
                pmod(xxhash64("vec_id"), size) < sample_size
            )
            return vectors.filter((col("bucket") > bucket) | is_sampled)
        sample_size -= size
    return vectors


def _search_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    buckets: list[Row],
    num_query_blocks: int,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    """Search each vector block against each block of queries whose lower bounds it could reach."""
    bucket_literals = [
        f"({row.bucket}L, {row.blocks}L, {row.longest!r}D)" for row in buckets
    ]
    bucket_stats = expr(f"array({', '.join(bucket_literals)})").cast(
        "array<struct<bucket: long, blocks: long, longest: double>>"
    )
    block_hash = xxhash64(lit("block"), "vec_id")
    num_blocks = map_from_arrays(bucket_stats["bucket"], bucket_stats["blocks"])[
        col("bucket")
    ]
    candidates = vectors.select(
        "vec_id",
        "vector",
        "norm",
        col("bucket").cast("long"),
        pmod(block_hash, num_blocks).alias("block"),
        explode(sequence(lit(0).cast("long"), lit(num_query_blocks - 1))).alias(
            "query_block"
        ),
    )
    probes = (
        queries.select("*", inline(bucket_stats))
        .filter(col("norm") * col("longest") * (1 + _TOLERANCE) >= col("floor"))
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("query_block", pmod(block_hash, num_query_blocks))
        .drop("blocks", "longest")
    )

    def search_tile(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        hits = [
            np.empty((3, 0), np.int64),
            *_search_block(query_block, vector_block, k, exclude_self),
        ]
        return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])

    tile_keys = ["bucket", "block", "query_block"]
    tiles = probes.groupBy(*tile_keys).cogroup(candidates.groupBy(*tile_keys))
    scored = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _search_block(
    queries: pa.Table, vector_block: pa.Table, k: int, exclude_self: bool
) -> Iterator[np.ndarray]:
    """Yield query ids, vector ids and scores for each query's top k that meet its lower bound."""
    if not len(queries) or not len(vector_block):
        return
    vector_block = vector_block.sort_by("vec_id")
    vectors, query_vectors = _to_matrices(vector_block["vector"], queries["vector"])
    ids = vector_block["vec_id"].to_numpy()
    norms = vector_block["norm"].to_numpy()
    query_ids, query_norms, lower_bounds = (
        queries[c].to_numpy() for c in ("vec_id", "norm", "floor")
    )
    # Floating point is much faster, and is exact as long as no partial sum can exceed 2**53.
    upper_bound = norms.max() * query_norms.max()
    dtype = (
        np.float64
        if upper_bound < 2.0**52
        else np.int64 if upper_bound < 2.0**62 else object
    )
    cast_vectors = vectors.astype(dtype)
    for rows, candidates in _prune(
        query_vectors, query_norms, lower_bounds, vectors, norms
    ):
        if not len(candidates):
            continue
        scores = query_vectors[rows].astype(dtype) @ cast_vectors[candidates].T
        scores = scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        if exclude_self:
            scores[query_ids[rows, None] == ids[candidates]] = _NO_FLOOR
        kth = max(len(candidates) - k, 0)
        cutoffs = np.maximum(
            np.partition(scores, kth)[:, kth], lower_bounds[rows].clip(_NO_FLOOR + 1)
        )
        is_above = scores > cutoffs[:, None]
        is_tied = scores == cutoffs[:, None]
        max_ties = k - is_above.sum(axis=1, keepdims=True)
        row, column = np.nonzero(
            is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= max_ties)
        )
        yield np.array(
            [query_ids[rows[row]], ids[candidates[column]], scores[row, column]]
        )


def _prune(
    queries: np.ndarray,
    query_norms: np.ndarray,
    lower_bounds: np.ndarray,
    vectors: np.ndarray,
    norms: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices with the indices of vectors that may meet their bounds."""
    min_norms = (
        np.maximum(lower_bounds, 0) / np.maximum(query_norms, 1) * (1 - _TOLERANCE)
    )
    min_cosines = np.minimum(min_norms / max(norms.max(), 1), 1)

    prune_by_norm = np.flatnonzero(min_cosines < _COORDINATE_COSINE)
    prune_by_norm = prune_by_norm[np.argsort(min_norms[prune_by_norm])]
    for start in range(0, len(prune_by_norm), _QUERIES_PER_BATCH):
        rows = prune_by_norm[start : start + _QUERIES_PER_BATCH]
        yield rows, np.flatnonzero(norms >= min_norms[rows[0]])

    # Triangle inequality: two vectors' angles to any axis differ by at most the angle between them.
    prune_by_coords = np.flatnonzero(min_cosines >= _COORDINATE_COSINE)
    if len(prune_by_coords):
        angles = np.arccos(np.clip(vectors.T / np.maximum(norms, 1), -1, 1), order="C")
    for row in prune_by_coords:
        direction = queries[row] / query_norms[row]
        focus_dims = np.argsort(-abs(direction))[:_FOCUS_COORDINATES]
        query_angles = np.arccos(direction[focus_dims, None].clip(-1, 1))
        is_feasible = (
            abs(angles[focus_dims] - query_angles)
            <= np.arccos(min_cosines[row]) + _TOLERANCE
        )
        yield np.array([row]), np.flatnonzero(is_feasible.all(axis=0))


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to matrices, zero-padded to a common width."""
    lists = [column.combine_chunks() for column in columns]
    lengths = [values.value_lengths().to_numpy() for values in lists]
    width = max(sizes.max() for sizes in lengths)
    matrices = [np.zeros((len(values), width), np.int64) for values in lists]
    for matrix, values, sizes in zip(matrices, lists, lengths):
        matrix.ravel()[
            concat_ranges(width * np.arange(len(sizes)), sizes)
        ] = values.flatten().to_numpy()
    return matrices
