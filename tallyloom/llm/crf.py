"""Batched inference for a linear-chain conditional random field (CRF)."""

import numpy as np

from tallyloom.llm.batches import Ragged, concat_ranges


def forward_backward(
    scores: Ragged, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts.

    `scores` has one row of label scores per position. Sequences are packed by time step, longest
    first, so step t operates on one contiguous block holding all sequences longer than t.
    """
    lengths = scores.lengths
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = concat_ranges(np.zeros_like(lengths), lengths)
    bounds = np.r_[0, np.cumsum(np.bincount(steps))]
    packed_rows = bounds[steps] + np.repeat(length_ranks, lengths)
    bounds = bounds.tolist()
    blocks = list(zip(bounds, bounds[1:], bounds[2:]))

    exp_transitions = np.exp(transitions - transitions.max()).astype(
        scores.values.dtype
    )
    ones = np.ones_like(exp_transitions)
    emissions = np.empty_like(scores.values)
    emissions[packed_rows] = np.exp(
        scores.values - np.maximum.reduce([*scores.values.T])[:, None]
    )

    forward = emissions / (emissions @ ones)
    for prev, start, end in blocks:
        unnormalized = (
            forward[prev : prev + end - start] @ exp_transitions
        ) * emissions[start:end]
        np.divide(unnormalized, unnormalized @ ones, out=forward[start:end])

    backward = np.ones_like(emissions)
    pairwise_sums = np.zeros_like(exp_transitions)
    for prev, start, end in reversed(blocks):
        prev_block = slice(prev, prev + end - start)
        next_weights = backward[start:end] * emissions[start:end]
        backward_message = next_weights @ exp_transitions.T
        normalizer = (forward[prev_block] * backward_message) @ ones
        np.divide(backward_message, normalizer, out=backward[prev_block])
        pairwise_sums += forward[prev_block].T @ (next_weights / normalizer)
    return (forward * backward)[packed_rows], pairwise_sums * exp_transitions
