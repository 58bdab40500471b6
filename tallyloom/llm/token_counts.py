"""Token counts for a unigram tokenizer, using Viterbi decoding over a prefix trie.

Text is split into pre-tokens wherever no vocabulary piece contains the two adjacent bytes, which
cannot change its optimal segmentation. Each task inserts the distinct pre-tokens from a few
megabytes of text into a trie, computes the best forward score once per node, and reads the counts
from the terminal nodes. No shuffle is required.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame

from tallyloom.llm.batches import Ragged, TextFunction, map_texts

# Costs are negative log-probabilities in integer multiples of this unit, so that ties are exact.
COST_UNIT = 2.0**-16

# An out-of-vocabulary byte becomes its own token, with the lowest piece log-probability minus this.
_FALLBACK_PENALTY = 10.0

_SLICE_BYTES = 4 << 20
_DEAD, _ROOT = 0, 1
_INFINITE_COST = 1 << 60


class UnigramModel(NamedTuple):
    """Vocabulary stored as a byte trie. Edge i, `256 * state + byte`, leads to state i + 2."""

    edges: np.ndarray
    costs: np.ndarray
    joinable: np.ndarray


def read_pieces(path: str) -> dict[str, float]:
    """Read the non-special pieces and their log-probabilities from a SentencePiece model file.

    BPE models score pieces by rank instead, so their probabilities are derived from Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.all(scores == np.round(scores)):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    pieces = [
        model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ") for i in ids
    ]
    return dict(zip(pieces, scores.tolist()))


def build_unigram_model(pieces: Mapping[str, float]) -> UnigramModel:
    """Build a model from pieces and their log-probabilities. Spaces in a piece are literal."""
    fallback_score = min(pieces.values(), default=0.0) - _FALLBACK_PENALTY
    scores = {bytes([byte]): fallback_score for byte in range(256)}
    scores |= {piece.encode(): score for piece, score in pieces.items() if piece}
    prefixes = {piece[: end + 1] for piece in scores for end in range(len(piece))}
    prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
    states = {prefix: state for state, prefix in enumerate([b"", *prefixes], _ROOT)}
    edges = np.array([256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes])
    costs = np.full(len(states) + 1, _INFINITE_COST)
    costs[[states[piece] for piece in scores]] = [
        round(-s / COST_UNIT) for s in scores.values()
    ]
    joinable = np.zeros(1 << 16, bool)
    joinable[
        [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
    ] = True
    return UnigramModel(edges, costs, joinable)


def count_tokens(
    docs: DataFrame,
    model: UnigramModel,
    keep_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_cols` followed by `n_pretokens`, `n_tokens` and `log_prob` for each document.

    The values describe the most likely segmentation of the text with one space prepended, as in
    SentencePiece. Ties are broken by fewest tokens. Null or empty text yields zeros. Duplicate rows
    are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def init_task() -> TextFunction:
        task_model = UnigramModel(*broadcast_model.value)

        def count_batch(texts: pa.Array) -> list:
            pretokens, text_offsets = _pretokenize(texts, task_model.joinable)
            unique_pretokens, inverse = pretokens.distinct()
            costs, counts = _terminal_scores(unique_pretokens, task_model)
            cost, count = (
                Ragged(values[inverse], text_offsets).sums()
                for values in (costs, counts)
            )
            return [np.diff(text_offsets), count, -cost * COST_UNIT]

        return count_batch

    output_schema = "n_pretokens long, n_tokens long, log_prob double"
    return map_texts(docs, init_task, output_schema, keep_cols, _SLICE_BYTES)


def _pretokenize(texts: pa.Array, joinable: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return all pre-tokens and each text's offset into them."""
    data, offsets = Ragged.of_bytes(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + np.r_[0, np.cumsum(is_nonempty)]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries), np.searchsorted(boundaries, offsets)


def _terminal_scores(
    pretokens: Ragged, model: UnigramModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pre-token's minimum cost and token count, building the trie level by level.

    Each node has one entry per partially matched piece, holding that piece's state and the forward
    cost and token count of the ancestor where the match started.
    """
    lengths = pretokens.lengths
    terminal_costs, terminal_counts = np.zeros((2, len(lengths)), np.int64)
    pending = np.arange(len(lengths))
    nodes = np.zeros(len(lengths), np.int64)
    depth = 0
    states, costs, counts = np.array([[_ROOT]]), np.array([[0]]), np.array([[0]])
    while len(pending):
        next_bytes = pretokens.values[pretokens.offsets[pending] + depth]
        children, nodes = np.unique(256 * nodes + next_bytes, return_inverse=True)
        parents, edge_bytes = np.divmod(children, 256)
        states = _advance_states(states.take(parents, axis=1), edge_bytes, model.edges)
        active_rows = np.flatnonzero(states.any(axis=1))
        states = states[active_rows]
        costs, counts = (
            values[active_rows].take(parents, axis=1) for values in (costs, counts)
        )

        total_costs = costs + model.costs[states]
        best_costs = total_costs.min(axis=0)
        best_counts = (
            np.where(total_costs == best_costs, counts, _INFINITE_COST).min(axis=0) + 1
        )
        states = np.vstack([states, np.full_like(best_costs, _ROOT)])
        costs, counts = np.vstack([costs, best_costs]), np.vstack([counts, best_counts])

        depth += 1
        is_terminal = lengths[pending] == depth
        terminal_costs[pending[is_terminal]] = best_costs[nodes[is_terminal]]
        terminal_counts[pending[is_terminal]] = best_counts[nodes[is_terminal]]
        pending = pending[~is_terminal]
        nodes = nodes[~is_terminal]
    return terminal_costs, terminal_counts


def _advance_states(
    states: np.ndarray, edge_bytes: np.ndarray, edges: np.ndarray
) -> np.ndarray:
    is_active = states != _DEAD
    edge_keys = (256 * states + edge_bytes)[is_active]
    indices = np.searchsorted(edges, edge_keys)
    states[is_active] = np.where(
        edges.take(indices, mode="clip") == edge_keys, indices + 2, _DEAD
    )
    return states
