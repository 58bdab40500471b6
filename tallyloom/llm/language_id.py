"""Language identification for code-switched text using a linear-chain conditional random field.

Text is tokenized into words: lowercased runs of letters. Each word's features are its hashed
prefixes, suffixes and character n-grams, plus its lexicon entry. Learned transition weights link
adjacent words, and the forward-backward algorithm computes per-word language probabilities.
Inference runs within each input partition and needs no shuffle.
"""

import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, length, lit, struct, substring

from tallyloom.llm.batches import (
    SLICE_BYTES,
    Ragged,
    TextFunction,
    fibonacci_hash,
    map_texts,
)
from tallyloom.llm.columns import deterministic_uniform, valid_utf8_text
from tallyloom.llm.crf import forward_backward
from tallyloom.operators.skew import lookup_join
from tallyloom.sources.scratch import materialize

UNDETERMINED = "und"

_FEATURE_BITS = 17
_LEXICON_BITS = 20
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_LEXICON_MIN_COUNT = 3

_EPOCHS = 2
_MIN_UPDATES = 40
_BATCH_SEQUENCES = 192
_SEQUENCE_WORDS = 40
_MEAN_RUN_WORDS = 20
_LEARNING_RATE = 0.25


class LanguageModel(NamedTuple):
    """CRF model parameters. Model size depends only on the number of languages."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def train(
    docs: DataFrame, sample_rows: int = 3000, passage_chars: int = 800
) -> LanguageModel:
    """Train a model on documents labelled with `lang`, ignoring unlabelled ones.

    Samples at most `sample_rows` documents, stratified evenly by language, and takes one passage of
    at most `passage_chars` from each at a random offset. Labels are only available per document, so
    runs of words are spliced into synthetic code-switched sequences. Without training data, the
    model has no languages and labels every text as undetermined.
    """
    passages = _sample_passages(docs, sample_rows, passage_chars)
    words = _split_words(passages["text"].combine_chunks(), _build_letter_table())
    passage_langs = np.array(passages["lang"].to_pylist(), object)[words.counts > 0]
    languages, labels = np.unique(passage_langs, return_inverse=True)
    labels = np.repeat(labels, words.counts[words.counts > 0])
    n_langs = max(len(languages), 1)
    model = LanguageModel(
        languages.tolist(),
        _build_lexicon(words, labels, n_langs),
        np.zeros((n_langs, 1 << _FEATURE_BITS), np.float32),
        np.zeros((n_langs, n_langs), np.float32),
    )
    if len(labels):
        _fit(model, words, labels)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns followed by `lang_pred`, `score` and `n_switches` per document.

    The prediction is the language with the largest expected fraction of words, and the score is
    that fraction. Ties go to the name that sorts first. `n_switches` counts language changes
    between adjacent words. Text that is null or has no letters is labelled `und` with score 0.
    """

    def summarise(
        words: _TokenizedTexts, marginals: np.ndarray, lang_names: np.ndarray
    ) -> list:
        totals = Ragged.of_lengths(marginals, words.counts).sums(np.float64)
        is_known = (words.counts > 0) & (len(lang_names) > 1)
        scores = (
            np.clip(totals.max(axis=1) / np.maximum(words.counts, 1), 0, 1) * is_known
        )
        run_starts = Ragged.of_lengths(
            _run_start_mask(words, marginals.argmax(axis=1)), words.counts
        )
        n_switches = np.maximum(run_starts.sums(np.int64) - 1, 0)
        return [
            lang_names[np.where(is_known, totals.argmax(axis=1), -1)],
            scores,
            n_switches,
        ]

    return _run_inference(
        docs, model, summarise, "lang_pred string, score double, n_switches long", keep
    )


def detect_language_spans(
    docs: DataFrame, model: LanguageModel, keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return each document's `spans`: runs of consecutive words with the same predicted language.

    Offsets are in code points, and the end is exclusive. Text without letters has no spans.
    """

    def summarise(
        words: _TokenizedTexts, marginals: np.ndarray, lang_names: np.ndarray
    ) -> list:
        labels = marginals.argmax(axis=1)
        first_idx = np.flatnonzero(_run_start_mask(words, labels))
        last_idx = np.r_[first_idx, len(labels)][1:] - 1
        ends = words.starts[last_idx] + words.spellings.lengths[words.numbers[last_idx]]
        fields = [
            pa.array(lang_names[labels[first_idx]], pa.string()),
            words.starts[first_idx],
            ends,
        ]
        spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
        offsets = np.searchsorted(first_idx, np.r_[0, np.cumsum(words.counts)])
        return [pa.ListArray.from_arrays(offsets.astype(np.int32), spans)]

    result_schema = "spans array<struct<lang: string, start: long, end: long>>"
    return _run_inference(docs, model, summarise, result_schema, keep)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents predicted as one of `languages` (default: any known) with score >= `min_score`."""
    is_target_lang = col("lang_pred").isin(
        model.languages if languages is None else list(languages)
    )
    labelled = identify_languages(docs, model, [struct("*").alias("row")])
    return labelled.filter(is_target_lang & (col("score") >= min_score)).select("row.*")


class _TokenizedTexts(NamedTuple):
    """A tokenized batch, with each word's index into the `spellings` vocabulary and start offset."""

    spellings: Ragged
    numbers: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def _run_inference(
    docs: DataFrame,
    model: LanguageModel,
    summarise: Callable[[_TokenizedTexts, np.ndarray, np.ndarray], list],
    result_schema: str,
    keep: Sequence[Column | str],
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def init_task() -> TextFunction:
        languages, lexicon, weights, transitions = broadcast_model.value
        lang_names = np.array([*languages, UNDETERMINED], object)
        is_letter = _build_letter_table()

        def predict_batch(texts: pa.Array) -> list:
            words = _split_words(texts, is_letter)
            scores = _compute_emission_scores(
                _extract_features(words.spellings, lexicon), weights
            )
            sequences = Ragged.of_lengths(
                scores.take(words.numbers, axis=0), words.counts
            )
            return summarise(
                words, forward_backward(sequences, transitions)[0], lang_names
            )

        return predict_batch

    # Memory per slice is proportional to its word count times the number of languages.
    slice_bytes = SLICE_BYTES // (len(model.languages) // 8 + 1)
    return map_texts(docs, init_task, result_schema, keep, slice_bytes)


def _sample_passages(docs: DataFrame, sample_rows: int, passage_chars: int) -> pa.Table:
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    lang_counts = materialize(labelled.groupBy("lang").count())
    rows_per_lang = sample_rows / max(lang_counts.count(), 1)
    sample_rank = deterministic_uniform(1, "text") * col("count")
    max_offset = greatest(length(valid_utf8_text()) - passage_chars, lit(0))
    start = (deterministic_uniform(2, "text") * max_offset).cast("int") + 1
    passage = substring(valid_utf8_text(), start, passage_chars)
    return (
        lookup_join(labelled, lang_counts, ["lang"], spread_by=["text"])
        .filter(sample_rank < rows_per_lang)
        .select(sample_rank.alias("place"), "lang", passage.alias("text"))
        .distinct()
        .orderBy("place", "lang", "text")
        .limit(sample_rows)
        .toArrow()
    )


def _build_letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _split_words(texts: pa.Array, is_letter: np.ndarray) -> _TokenizedTexts:
    joined = " ".join([*pc.utf8_lower(texts).to_pylist(), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    text_starts = np.r_[
        0, np.cumsum(pc.utf8_length(texts).to_numpy() + 1, dtype=np.int64)
    ]
    letter_mask = is_letter.take(code_points)
    starts, ends = np.flatnonzero(np.diff(letter_mask, prepend=False)).reshape(-1, 2).T
    counts = np.diff(np.searchsorted(starts, text_starts))
    vocab, word_ids = Ragged.of_lengths(
        code_points[letter_mask], ends - starts
    ).distinct()
    return _TokenizedTexts(
        vocab, word_ids, starts - np.repeat(text_starts[:-1], counts), counts
    )


def _run_start_mask(words: _TokenizedTexts, labels: np.ndarray) -> np.ndarray:
    text_ids = np.repeat(np.arange(len(words.counts)), words.counts)
    return (np.diff(labels, prepend=-1) != 0) | (np.diff(text_ids, prepend=-1) != 0)


def _build_lexicon(
    words: _TokenizedTexts, labels: np.ndarray, n_langs: int
) -> np.ndarray:
    """Map each word hash to a signature of the set of languages in which the word is frequent."""
    slots = fibonacci_hash(words.spellings.hashes(), _LEXICON_BITS).astype(np.int64)[
        words.numbers
    ]
    pairs, counts = np.unique(slots * n_langs + labels, return_counts=True)
    slots, lang_ids = np.divmod(pairs[counts >= _LEXICON_MIN_COUNT], n_langs)
    lexicon = np.zeros(1 << _LEXICON_BITS, np.uint16)
    np.add.at(
        lexicon, slots, np.random.default_rng(0).integers(1, 1 << 16, n_langs)[lang_ids]
    )
    return lexicon


def _extract_features(vocab: Ragged, lexicon: np.ndarray) -> list[Ragged]:
    """Return each word's hashed feature ids, as one ragged array per feature template."""
    letters = vocab.values.astype(np.uint64)
    offsets = vocab.offsets
    starts, lengths = offsets[:-1], vocab.lengths
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(letters))
    unit_offsets = np.arange(len(offsets))
    lexicon_entries = lexicon[fibonacci_hash(vocab.hashes(), _LEXICON_BITS)]
    templates = [Ragged(lexicon_entries.astype(np.uint64), unit_offsets)]
    ngrams = np.zeros_like(letters)
    for size in range(1, _MAX_AFFIX_LENGTH + 1):
        ngrams = ngrams * np.uint64(1_000_003) + np.roll(letters, 1 - size) * (
            remaining >= size
        )
        templates.append(Ragged(ngrams[starts], unit_offsets))
        templates.append(
            Ragged(ngrams[starts + np.maximum(lengths - size, 0)], unit_offsets)
        )
        if size <= _MAX_NGRAM_LENGTH:
            templates.append(Ragged(ngrams, offsets))
    return [
        Ragged(
            fibonacci_hash(
                values * np.uint64(len(templates)) + np.uint64(i), _FEATURE_BITS
            ),
            bounds,
        )
        for i, (values, bounds) in enumerate(templates)
    ]


def _compute_emission_scores(features: list[Ragged], weights: np.ndarray) -> np.ndarray:
    """Return a (words, languages) matrix of summed feature weights."""
    columns = [
        sum(Ragged(row.take(ids), offsets).sums() for ids, offsets in features)
        for row in weights
    ]
    return np.stack(columns, axis=1)


def _fit(model: LanguageModel, words: _TokenizedTexts, labels: np.ndarray) -> None:
    """Maximize the conditional likelihood of spliced sequences with mini-batch AdaGrad."""
    rng = np.random.default_rng(0)
    parameters = [model.weights, model.transitions]
    grad_sq_sums = [np.ones_like(param) for param in parameters]
    batch_words = _BATCH_SEQUENCES * _SEQUENCE_WORDS
    n_batches = -(-len(labels) // batch_words)
    for _ in range(max(_EPOCHS, -(-_MIN_UPDATES // n_batches))):
        splits = np.flatnonzero(rng.random(len(labels)) < 1 / _MEAN_RUN_WORDS)
        runs = Ragged(np.arange(len(labels)), np.r_[0, splits, len(labels)])
        for batch in np.array_split(
            runs.take(rng.permutation(len(splits) + 1)).values, n_batches
        ):
            gradients = _compute_gradients(
                model, words.spellings, words.numbers[batch], labels[batch]
            )
            for param, grad_sq_sum, gradient in zip(
                parameters, grad_sq_sums, gradients
            ):
                grad_sq_sum += gradient**2
                param += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)


def _compute_gradients(
    model: LanguageModel, vocab: Ragged, word_ids: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature weight and transition gradients: observed minus expected counts."""
    unique_ids, word_ids = np.unique(word_ids, return_inverse=True)
    features = _extract_features(vocab.take(unique_ids), model.lexicon)
    offsets = np.r_[np.arange(0, len(labels), _SEQUENCE_WORDS), len(labels)]
    sequences = Ragged(
        _compute_emission_scores(features, model.weights)[word_ids], offsets
    )
    marginals, expected = forward_backward(sequences, model.transitions)

    weight_grads = np.zeros_like(model.weights)
    for lang_id, row in enumerate(weight_grads):
        errors = np.bincount(word_ids, (labels == lang_id) - marginals[:, lang_id])
        for template in features:
            row += np.bincount(
                template.values, np.repeat(errors, template.lengths), len(row)
            )
    transition_idx = np.flatnonzero(np.arange(len(labels)) % _SEQUENCE_WORDS)
    observed = np.zeros_like(expected)
    np.add.at(observed, (labels[transition_idx - 1], labels[transition_idx]), 1)
    return weight_grads, observed - expected
