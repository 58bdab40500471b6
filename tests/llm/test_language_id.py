from itertools import product

import numpy as np
import pytest

from tallyloom.llm import language_id
from tallyloom.llm.batches import Ragged
from tallyloom.llm.crf import forward_backward
from tests.llm.corpus import SYLLABLES, make_documents_df, generate_text
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES, "aa", "aa"] * 12)
    ]
    return language_id.train(
        make_documents_df(spark, [*rows, (None, None, "aa"), (99, "kalo", None)])
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    scores = Ragged.of_lengths(rng.normal(size=(10, 3)) * 3, [3, 0, 1, 4, 2])
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((10, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in zip(scores.offsets, scores.offsets[1:]):
        rows = np.arange(start, end)
        paths = [np.array(path, int) for path in product(range(3), repeat=len(rows))]
        path_scores = [
            scores.values[rows, p].sum() + transitions[p[:-1], p[1:]].sum()
            for p in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[rows, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_predicts_language_of_unseen_text_regardless_of_label(spark, model):
    expected = [(n, lang) for n, lang in enumerate([*SYLLABLES] * 20)]
    rows = [(n, generate_text(-n - 1, 6, lang).title(), "xx") for n, lang in expected]
    predictions_df = language_id.identify_languages(
        make_documents_df(spark, rows), model
    )
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred") == expected


def test_detects_language_switch_offset(spark, model):
    first = generate_text("x", 30, "aa") + " kalomi"
    second = "zürgch " + generate_text("y", 9, "bb")
    docs_df = make_documents_df(spark, [(1, f"{first}, {second}!"), (2, None)])
    spans = dict(
        collect_sorted_tuples(language_id.detect_language_spans(docs_df, model))
    )
    offset = len(first) + 2
    assert spans == {
        1: [("aa", 0, len(first)), ("bb", offset, offset + len(second))],
        2: [],
    }
    _, lang, score, num_switches = collect_sorted_tuples(
        language_id.identify_languages(docs_df, model)
    )[0]
    assert (lang, num_switches) == ("aa", 1) and score == pytest.approx(
        31 / 41, abs=0.02
    )


def test_context_disambiguates_word_shared_by_two_languages(spark, model):
    docs_df = make_documents_df(
        spark, [(1, "kalomi tusa ne mitu"), (2, "zürgch öpwä ne schtöp")]
    )
    predictions_df = language_id.identify_languages(docs_df, model)
    assert collect_sorted_tuples(predictions_df, "lang_pred", "n_switches") == [
        ("aa", 0),
        ("bb", 0),
    ]


def test_handles_edge_case_rows(spark, model):
    mixed_text = generate_text(1, 10_000, "aa") + " " + generate_text(2, 15_000, "cc")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ²"),
        (None, mixed_text),
        *[(5, "ka" * 90_000)] * 2,
    ]
    docs_df = make_documents_df(spark, rows)
    predictions = collect_sorted_tuples(language_id.identify_languages(docs_df, model))
    assert [row[1] for row in predictions] == ["cc", "und", "und", "und", "aa", "aa"]
    assert [round(row[2], 1) for row in predictions] == [0.6, 0, 0, 0, 1, 1]
    filtered_df = language_id.filter_by_language(docs_df, model, min_score=0.7)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "score") == [(5, "extra")] * 2


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, "kalo mitu", None)])
    assert collect_sorted_tuples(
        language_id.identify_languages(docs_df, language_id.train(docs_df))
    ) == [(1, "und", 0, 0)]
