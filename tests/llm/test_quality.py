import math
import re
from collections import Counter

import numpy as np
import pytest

from tallyloom.llm import quality
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import large_scale_session, collect_sorted_tuples

NUM_BUCKETS = 1 << quality.FEATURE_BITS


def grams(text: str) -> list:
    terms = re.findall(r"[^\W_]+|(?:[^\w\s]|_)+", text.lower())
    return [*terms, *zip([None, *terms], terms)]


def test_importance_weights_match_ngram_log_ratios(spark):
    target = ["Good text, well made.", "good TEXT"]
    raw = [*target, "buy!!! now!!!", "text Größe " * 20_000]
    target_counts, raw_counts = (
        Counter(g for t in texts for g in grams(t)) for texts in (target, raw)
    )

    def log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + NUM_BUCKETS)
        return math.log(
            (target_counts[ngram] / raw_prob + NUM_BUCKETS)
            / (target_counts.total() + NUM_BUCKETS)
        )

    docs_df = make_documents_df(spark, list(enumerate(raw)))
    log_ratios = quality.fit_log_ratios(
        docs_df.filter("doc_id < 2"), docs_df, smoothing=1
    )
    actual = [
        row[2]
        for row in collect_sorted_tuples(
            quality.compute_importance_weights(docs_df, log_ratios)
        )
    ]
    assert actual == pytest.approx([sum(map(log_ratio, grams(text))) for text in raw])


def test_selects_unlabelled_documents_similar_to_target(spark):
    rows = [
        (n, generate_text(n, 150).replace(" ", " " if n % 4 else "$$$ "))
        for n in range(400)
    ]
    docs_df = make_documents_df(spark, rows)
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 1),
        (None, 1),
        (300, None),
    ]
    target_df = quality.sample_target_documents(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    resampled_df = quality.resample(
        docs_df, quality.fit_log_ratios(target_df, docs_df), 0.75
    )
    assert collect_sorted_tuples(resampled_df, "doc_id", "selected") == [
        (n, n % 4 > 0) for n in range(400)
    ]


def test_samples_documents_in_proportion_to_weights(spark):
    docs_df = make_documents_df(
        spark, [(n, "a a" if n % 2 else "a") for n in range(20_000)]
    )
    log_ratios = np.full(NUM_BUCKETS, math.log(3) / 2)
    selected_ids = collect_sorted_tuples(
        quality.resample(docs_df, log_ratios, 0.05).filter("selected"), "doc_id"
    )
    assert len(selected_ids) == 1000
    assert sum(doc_id % 2 for (doc_id,) in selected_ids) == pytest.approx(745, abs=45)
    repartitioned_sample_df = quality.resample(
        docs_df.repartition(5), log_ratios, 0.05
    ).filter("selected")
    assert collect_sorted_tuples(repartitioned_sample_df, "doc_id") == selected_ids


def test_handles_null_blank_and_duplicate_rows(spark):
    rows = [(1, None), (2, " "), (None, "text"), *[(4, "same row")] * 9]
    docs_df = make_documents_df(large_scale_session(spark), rows)
    log_ratios = quality.fit_log_ratios(docs_df.limit(0), docs_df)
    assert np.allclose(log_ratios, 0)
    actual = collect_sorted_tuples(
        quality.resample(docs_df, log_ratios, 1.0), "draw_rank", "selected"
    )
    assert actual == [(rank, rank <= 10) for rank in range(1, 13)]
