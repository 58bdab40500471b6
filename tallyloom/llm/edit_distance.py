"""Fast bounded edit distance checks for pairs of lines."""

import numpy as np

from tallyloom.llm.batches import chunk_by_size, fibonacci_hash

# Must be powers of two, since each n-gram hash is built from the hashes of its halves.
_NGRAM_SIZES = (4, 2)
_SKETCH_WORDS = 2
_CHARS_PER_WORD = 48
_HISTOGRAM_BITS = 6

_LANE_BITS_PER_BATCH = 1 << 15
_SPARE_DIAGONALS = 64
# Resolved pairs are dropped after each block of columns. A block's edit count must fit in a byte.
_FIRST_STRETCH, _LONGEST_STRETCH = 32, 128


class EncodedLines:
    """Concatenated lines, with code points dictionary-encoded into the smallest integer type."""

    def __init__(self, lines: list[str]) -> None:
        self.lengths = np.array(list(map(len, lines)), np.int64)
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
        is_used = np.arange(code_points.max(initial=0) + 1) < 128
        is_used[code_points[code_points >= 128]] = True
        codes = np.cumsum(is_used).astype(np.min_scalar_type(is_used.sum()))
        padding = 2 * (self.lengths.max(initial=0) + _LONGEST_STRETCH)
        self._codes = np.pad(codes.take(code_points), padding)
        self._starts = padding + np.cumsum(self.lengths) - self.lengths

    def within_edits(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair of lines, given by index, is within its Levenshtein limit.

        Common prefixes and suffixes do not affect the distance and are skipped. The rest is checked
        with a band of limit + 1 diagonals. Long lines try a narrower band first, which can only
        overestimate the distance and is sufficient for most matching pairs.
        """
        is_longer = self.lengths[left] >= self.lengths[right]
        pairs = np.where(is_longer, [left, right], [right, left])
        starts = self._starts[pairs]
        lengths = self.lengths[pairs]
        windows = _sliding_windows(self._codes, _LONGEST_STRETCH)
        prefix_len = _common_prefix_lengths(windows, starts, lengths[1])
        rev_starts = len(self._codes) - starts - lengths
        suffix_len = _common_prefix_lengths(
            windows[::-1, ::-1], rev_starts, lengths[1] - prefix_len
        )
        starts = starts + prefix_len
        lengths = lengths - prefix_len - suffix_len
        limits = np.minimum(limits, lengths[0])
        length_diffs = lengths[0] - lengths[1]
        narrow_widths = _lane_bits(
            np.minimum(limits, length_diffs + _SPARE_DIAGONALS + limits // 16)
        )
        full_widths = _lane_bits(limits)
        is_match = limits == lengths[0]
        is_pending = ~is_match & (length_diffs <= limits)
        for widths in (narrow_widths, full_widths):
            for bits in np.unique(widths[is_pending]).tolist():
                indices = np.flatnonzero(is_pending & (widths == bits))
                for batch in chunk_by_size(
                    indices, widths[indices], _LANE_BITS_PER_BATCH
                ):
                    batch_args = starts[:, batch], lengths[:, batch], limits[batch]
                    is_match[batch] = self._within_band(*batch_args, bits)
            is_pending &= ~is_match & (widths < full_widths)
        return is_match

    def _within_band(
        self, starts: np.ndarray, lengths: np.ndarray, limits: np.ndarray, bits: int
    ) -> np.ndarray:
        """Run Hyyrö's banded form of Myers' bit-parallel algorithm on pairs packed in one integer.

        Each pair gets a lane `bits` wide, whose top bit only absorbs carries. Bit i represents
        diagonal i - n_below, and the distance is tracked along the diagonal on which the texts end.
        Characters that the band covers outside the longer text do not affect that diagonal. In
        `starts` and `lengths`, row 0 describes the longer texts and row 1 the shorter.
        """
        remaining = lengths[1]
        length_diffs = lengths[0] - lengths[1]
        n_below = (bits - 2 - length_diffs) // 2
        starts = starts[0] - n_below, starts[1]
        state = np.array(
            [
                np.arange(len(remaining)),
                *starts,
                remaining,
                limits - length_diffs,
                n_below + length_diffs,
            ]
        )
        diagonals = np.arange(bits)
        vn_bytes = _pack_bits(diagonals < n_below[:, None])
        lane_mask = _pack_bits(diagonals < bits - 1)
        vp_bytes, is_match, block_size = (
            lane_mask ^ vn_bytes,
            np.zeros(len(remaining), bool),
            _FIRST_STRETCH,
        )
        while state.size:
            pairs, rows, columns, remaining, edit_budget, end_bits = state
            vectors = (
                np.tile(lane_mask, len(pairs)),
                _pack_bits(diagonals == end_bits[:, None]),
                vp_bytes,
                vn_bytes,
            )
            band_mask, end_mask, vp, vn = (
                int.from_bytes(v.tobytes(), "little") for v in vectors
            )
            edits = 0
            for matches in self._matches(rows, columns, remaining, block_size, bits):
                eq = int.from_bytes(matches, "little")
                d0 = (((eq & vp) + vp ^ vp) | eq | vn) & band_mask
                edits += d0 & end_mask ^ end_mask
                hp = vn | band_mask ^ (d0 | vp)
                d0_shifted = d0 >> 1 & band_mask
                vp, vn = d0 & vp | band_mask ^ (d0_shifted | hp), d0_shifted & hp
            byte_index, shift = np.divmod(np.arange(len(pairs)) * bits + end_bits, 8)
            counts = _int_to_bytes(edits, vp_bytes.size + 1).astype(np.int64)
            edit_budget -= (
                counts[byte_index] | counts[byte_index + 1] << 8
            ) >> shift & 255
            rows += block_size
            columns += block_size
            remaining -= block_size
            is_match[pairs] = edit_budget >= 0
            active = (edit_budget >= 0) & (remaining > 0)
            vp_bytes, vn_bytes = [
                _int_to_bytes(v, vp_bytes.size).reshape(vp_bytes.shape)[active]
                for v in (vp, vn)
            ]
            state = state[:, active]
            block_size = min(block_size + _FIRST_STRETCH, _LONGEST_STRETCH)
        return is_match

    def _matches(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        remaining: np.ndarray,
        block_size: int,
        bits: int,
    ) -> list[bytes]:
        """Return each column's match bitmask over all pairs' bands; all ones past a pair's end."""
        block_size = min(block_size, remaining.max(initial=1))
        column_codes = _sliding_windows(self._codes, block_size)[columns]
        band_codes = _sliding_windows(self._codes, block_size + bits - 1)[rows]
        masks = _pack_bits(
            _sliding_windows(band_codes, bits) == column_codes[:, :, None]
        )
        masks[np.arange(block_size) >= remaining[:, None]] = 255
        by_column = np.ascontiguousarray(masks.view(f"V{bits // 8}")[:, :, 0].T)
        return by_column.view(f"V{len(rows) * bits // 8}").ravel().tolist()


def within_edits(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance, in code points, is at most `limit`."""
    return bool(
        EncodedLines([left, right]).within_edits(*np.array([[0], [1], [limit]]))[0]
    )


def sketch_word_counts(lengths: np.ndarray) -> np.ndarray:
    """Return the power-of-two sketch sizes needed to distinguish lines of the given lengths."""
    return 1 << np.ceil(
        np.log2(np.maximum(lengths / _CHARS_PER_WORD, _SKETCH_WORDS))
    ).astype(int)


def build_parity_sketches(lines: list[str], n_words: int = _SKETCH_WORDS) -> np.ndarray:
    """Build bitsets of the hashed n-grams with odd counts, indexed by n-gram size, line and word."""
    padding = max(_NGRAM_SIZES) - 1
    padded = [line + "\0" * padding for line in lines]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    bits = 64 * n_words
    line_offsets = bits * np.repeat(np.arange(len(lines)), list(map(len, padded)))
    ngram_hashes, sketches = {1: code_points}, []
    while (size := max(ngram_hashes)) <= padding:
        ngram_hashes[2 * size] = ngram_hashes[size] * np.uint64(1_000_003**size)
        ngram_hashes[2 * size][size:] += ngram_hashes[size][:-size]
    for size in _NGRAM_SIZES:
        buckets = line_offsets + fibonacci_hash(
            ngram_hashes[size], bits.bit_length() - 1
        )
        parity = np.bincount(buckets, minlength=bits * len(lines)).astype(np.uint8) & 1
        sketches.append(np.packbits(parity).view(np.uint64).reshape(-1, n_words))
    return np.array(sketches)


def filter_pairs_by_sketch(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the indices of pairs that pass the sketch filter. An edit flips at most 2n bits."""
    pairs = np.arange(len(left))
    for size, words in zip(_NGRAM_SIZES, sketches):
        diff_bits = words.take(left[pairs], axis=0) ^ words.take(right[pairs], axis=0)
        hamming_distances = np.einsum(
            "ij->i", np.bitwise_count(diff_bits), dtype=np.int64
        )
        pairs = pairs[hamming_distances <= 2 * size * limits[pairs]]
    return pairs


def build_char_histograms(lines: list[str]) -> np.ndarray:
    """Build a histogram of hashed characters per line, used to distinguish repetitive lines."""
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    line_offsets = np.repeat(
        np.arange(len(lines)) << _HISTOGRAM_BITS, list(map(len, lines))
    )
    buckets = line_offsets + fibonacci_hash(code_points, _HISTOGRAM_BITS)
    counts = np.bincount(buckets, minlength=len(lines) << _HISTOGRAM_BITS)
    return counts.astype(np.int32).reshape(len(lines), -1)


def histogram_filter_mask(
    histograms: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Flag the pairs that pass the histogram filter. An edit changes at most two counts by one."""
    return abs(histograms[left] - histograms[right]).sum(axis=1) <= 2 * limits


def _common_prefix_lengths(
    windows: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return common prefix lengths, up to `max_lengths`, of the texts at the two rows of `starts`."""
    lengths = np.zeros_like(max_lengths)
    active = np.flatnonzero(max_lengths)
    while len(active):
        left, right = starts[:, active] + lengths[active]
        mismatches = windows[left] != windows[right]
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), _LONGEST_STRETCH
        )
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def _sliding_windows(codes: np.ndarray, size: int) -> np.ndarray:
    """Return a sliding window view of contiguous rows, without NumPy's validation overhead."""
    shape = *codes.shape[:-1], codes.shape[-1] - size + 1, size
    return np.ndarray(
        shape, codes.dtype, codes, strides=(*codes.strides, codes.itemsize)
    )


def _lane_bits(limits: np.ndarray) -> np.ndarray:
    """Return lane widths for limit + 1 diagonals and a carry: byte-aligned, two per power of two."""
    min_bits = np.maximum(limits + 2, 16)
    alignment = np.maximum(1 << np.ceil(np.log2(min_bits)).astype(np.int64) - 2, 8)
    return -(-min_bits // alignment) * alignment


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, bitorder="little").reshape(*flags.shape[:-1], -1)


def _int_to_bytes(value: int, size: int) -> np.ndarray:
    return np.frombuffer(value.to_bytes(size, "little"), np.uint8)
