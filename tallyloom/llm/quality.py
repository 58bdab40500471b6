"""Quality-based data selection using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (NeurIPS 2023).
The target text and the raw corpus are each modelled as a bag of hashed unigrams and bigrams. A
document's importance weight is its target-to-raw likelihood ratio. The Gumbel top-k trick on the
log-weights then samples without replacement, in proportion to the weights.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, log, xxhash64

from tallyloom.llm.batches import (
    Ragged,
    fibonacci_hash,
    map_batches,
    map_texts,
    iter_text_slices,
)
from tallyloom.llm.columns import deterministic_uniform, valid_utf8_text
from tallyloom.operators.skew import with_window_columns, row_number
from tallyloom.sources.scratch import materialize

FEATURE_BITS = 16

_SPACE, _WORD, _MARK = range(3)
_BYTE_KINDS = np.full(256, _MARK, np.uint8)
_BYTE_KINDS[[byte for byte in range(256) if byte > 127 or bytes([byte]).isalnum()]] = (
    _WORD
)
_BYTE_KINDS[list(b" \t\n\v\f\r")] = _SPACE


def sample_target_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int = 50_000
) -> DataFrame:
    """Return the documents for a random sample of up to `sample_size` ids with `quality` = 1."""
    positive_ids = (
        labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    )
    sampled_ids = positive_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, smoothing: float = 4.0
) -> np.ndarray:
    """Compute the target-to-raw log probability ratio of each hashed n-gram.

    Both tables are scanned in full. Target counts are smoothed towards the raw distribution with
    `smoothing` pseudo-counts per bucket, so an empty target gives every document a weight of 1.
    """
    raw_counts = _count_features(raw) + 1
    target_counts = _count_features(target)
    raw_probs = raw_counts / raw_counts.sum()
    smoothed = target_counts + smoothing * len(raw_probs) * raw_probs
    return np.log(smoothed / smoothed.sum() / raw_probs)


def compute_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    keep_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_cols` followed by `n_terms` and `log_weight` for each document.

    A term is a lower-cased run of letters and digits, or a run of punctuation. A text with no terms
    has a log-weight of 0.
    """

    def score_batch(texts: pa.Array) -> list:
        unigrams, bigrams, offsets = _extract_features(texts)
        term_scores = Ragged(log_ratios[unigrams] + log_ratios[bigrams], offsets)
        return [term_scores.lengths, term_scores.sums()]

    return map_texts(
        docs, lambda: score_batch, "n_terms long, log_weight double", keep_cols
    )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample a `fraction` of the documents by importance weight, rounded to a whole row count.

    Returns every row with `doc_id`, `n_terms`, `log_weight`, a 1-based `draw_rank` and a `selected`
    flag. The noise is derived from a hash of the seed, id and text, so sampling is deterministic.
    Ties are broken by ascending id, and duplicate rows get consecutive ranks. Texts with no terms
    rank last and are never selected.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must be between 0 and 1.")
    noise = -log(-log(deterministic_uniform(seed, "doc_id", "text")))
    weighted = materialize(
        compute_importance_weights(docs, log_ratios, ["doc_id", noise.alias("noise")])
    )
    sort_keys = {
        "is_blank": expr("n_terms = 0"),
        "shortfall": expr("-(log_weight + noise)"),
    }
    ranked = with_window_columns(
        weighted.withColumns(sort_keys),
        [],
        [*sort_keys, "doc_id"],
        draw_rank=row_number(),
    )
    selected = (col("draw_rank") <= round(fraction * weighted.count())) & ~col(
        "is_blank"
    )
    return ranked.select(
        "doc_id", "n_terms", "log_weight", "draw_rank", selected.alias("selected")
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hash buckets for each term and the bigram ending in it, plus per-text term offsets."""
    data, offsets = Ragged.of_bytes(pc.utf8_lower(texts))
    kinds = _BYTE_KINDS[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_term = kinds[boundaries[:-1]] != _SPACE
    terms = Ragged.of_lengths(data[kinds != _SPACE], np.diff(boundaries)[is_term])
    term_offsets = np.searchsorted(boundaries[:-1][is_term], offsets)

    unique_terms, term_ids = terms.distinct()
    hashes = unique_terms.hashes()[term_ids]
    prev_hashes = np.r_[np.uint64(0), hashes]
    prev_hashes[term_offsets] = 0
    bigrams = (prev_hashes[:-1] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93) + hashes
    return (
        fibonacci_hash(hashes, FEATURE_BITS),
        fibonacci_hash(bigrams, FEATURE_BITS),
        term_offsets,
    )


def _count_features(docs: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket, pre-aggregating in each task before summing in Spark."""
    num_buckets = 1 << FEATURE_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for chunk in iter_text_slices(batches):
            for buckets in _extract_features(chunk["text"])[:2]:
                counts += np.bincount(buckets, minlength=num_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial = map_batches(
        docs.select(valid_utf8_text().alias("text")),
        count_partition,
        "bucket long, n long",
    )
    totals = partial.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), num_buckets)
