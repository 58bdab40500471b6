"""Substring-hash blocking keys that collide for lines within the edit distance threshold."""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.batches import Ragged, chunk_by_size, mix64, concat_ranges

# Each key encodes the zone of the line that contains the segment. In long lines, adjacent segments
# share a zone, so the probe count is linear in the line length rather than quadratic.
_MAX_ZONES = 32
_ALL_ZONES = range(sys.maxsize)

_HASH_BASE = 0xD6E8FEB86659FD93
_WORD_CHARS = 8

# Probes are generated and filtered in batches that fit in the CPU cache.
_PROBES_PER_BATCH = 1 << 15


class EditThreshold(NamedTuple):
    """One edit per `chars_per_edit` of the shorter line, optionally capped at `max_edits`."""

    max_edits: int = sys.maxsize
    chars_per_edit: int = 20

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(lengths // self.chars_per_edit, self.max_edits)


class ZonePartition(NamedTuple):
    """A range of `zones`, the length range of lines with keys in it, and a segment count bound."""

    zones: range
    shortest: int
    longest: int
    segments: int


def partition_zones(
    lengths: np.ndarray,
    counts: np.ndarray,
    threshold: EditThreshold,
    target_segments: int,
) -> Iterator[ZonePartition]:
    """Partition the zones, given a histogram of line lengths as `lengths` and `counts`.

    Keys in different zones never match. A partition may exceed `target_segments`, but by less than
    one zone.
    """
    lengths, counts = np.array([lengths, counts], np.int64)[
        :, threshold.edits(lengths) > 0
    ]
    if not len(lengths):
        return
    bands = _LengthBands(threshold, lengths.max())
    min_bands = bands.of(lengths - threshold.edits(lengths))
    line_bands = bands.of(lengths)
    band_counts = np.bincount(line_bands, counts).astype(np.int64)
    used_bands = np.unique(line_bands)
    max_edits, _, per_zone = bands.layout(used_bands)
    band_idx, zone_idx = _enumerate_group_items(max_edits // per_zone + 1)
    zones = used_bands[band_idx] * _MAX_ZONES + zone_idx
    sizes = (band_counts[used_bands] * per_zone)[band_idx]
    balanced_size = sizes.sum() // (sizes.sum() // target_segments + 1) + 1
    for chunk in chunk_by_size(np.arange(len(zones)), sizes, balanced_size):
        first, last = zones[chunk[[0, -1]]].tolist()
        chunk_lengths = lengths[
            (line_bands >= first // _MAX_ZONES) & (min_bands <= last // _MAX_ZONES)
        ].tolist()
        yield ZonePartition(
            range(first, last + 1),
            min(chunk_lengths),
            max(chunk_lengths),
            int(sizes[chunk].sum()),
        )


class LineKeys:
    """Blocking keys for a batch of lines, with segments and probes restricted to `zones`.

    Lines are grouped into length bands, each using the edit threshold k of its longest line. Of a
    line's k + 1 segments, some segment i is unedited, with at most i edits before it and k - i
    after it. The first half of the segments is anchored to the start of the line and the rest to
    the end, which keeps position shifts small.
    """

    def __init__(
        self, texts: pa.Array, threshold: EditThreshold, zones: range = _ALL_ZONES
    ) -> None:
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.edits = threshold.edits(self.lengths)
        self._bands = _LengthBands(threshold, self.lengths.max(initial=0))
        self._zones = zones
        self._origins = np.cumsum(self.lengths) - self.lengths
        self._bytes = Ragged.of_bytes(texts).values
        # Viewed as int8, only UTF-8 continuation bytes are below -64.
        is_last = np.ones(len(self._bytes), bool)
        np.greater_equal(self._bytes[1:].view(np.int8), -64, out=is_last[:-1])
        self._last_bytes = self._bytes[is_last]
        self._points = None

    def segments(self) -> Ragged:
        """Return the keys of each line's k + 1 segments, or none if its edit threshold is 0."""
        line_bands = np.where(self.edits > 0, self._bands.of(self.lengths), -1)
        key_batches = []
        for band in self._chosen(line_bands):
            lines = np.flatnonzero(line_bands == band)
            cuts = self._bands.segments(band, self._zones)
            if len(cuts.zones):
                chars, _ = self._covered(lines, cuts)
                hashes = _hash_rows(chars.reshape(-1, cuts.width)).reshape(
                    len(lines), -1
                )
                key_batches.append(
                    (
                        np.repeat(lines, len(cuts.zones)),
                        _salt_hashes(hashes, cuts.salts),
                    )
                )
        return self._by_line(key_batches)

    def probes(
        self, key_filter: Callable[[np.ndarray], np.ndarray] | None = None
    ) -> Ragged:
        """Return each line's probe keys for finding near-duplicates of equal or shorter length.

        A probe is a substring that could be a segment of such a line. If `key_filter` is given,
        only keys that pass it are returned, and the line's own segment positions are skipped.
        """
        key_batches = []
        for lines, cuts in self._probing_alike(unshifted=not key_filter):
            (chars, columns), salts = self._covered(lines, cuts), cuts.salts
            batch_size = _PROBES_PER_BATCH // max(len(columns), chars.shape[1]) + 1
            for start in range(0, len(lines), batch_size):
                hashes = _substring_hashes(
                    chars[start : start + batch_size], cuts.width
                )
                keys = _salt_hashes(hashes.take(columns, axis=1), salts)
                key_idx = (
                    np.flatnonzero(key_filter(keys))
                    if key_filter
                    else np.arange(len(keys))
                )
                key_batches.append(
                    (lines[start + key_idx // len(columns)], keys[key_idx])
                )
        return self._by_line(key_batches)

    def grams(self, size: int) -> Ragged:
        """Return each line's character n-gram keys, independent of position and line length."""
        counts = np.maximum(self.lengths - size + 1, 0)
        keys = _substring_hashes(self._chars(size), size).take(
            concat_ranges(self._origins, counts)
        )
        return Ragged.of_lengths(mix64(keys), counts)

    def _chosen(self, bands: np.ndarray) -> list[int]:
        """Return the distinct `bands` that overlap the selected zones."""
        first = self._zones.start // _MAX_ZONES
        last = (self._zones.stop - 1) // _MAX_ZONES
        return np.flatnonzero(
            np.bincount(bands[(first <= bands) & (bands <= last)])
        ).tolist()

    def _probing_alike(self, unshifted: bool) -> Iterator[tuple[np.ndarray, "_Cuts"]]:
        """Yield groups of lines probing the same bands, with those bands' cuts merged by width."""
        probe_lines = np.flatnonzero(self.edits > 0)
        line_bands = self._bands.of(self.lengths[probe_lines])
        min_bands = self._bands.of((self.lengths - self.edits)[probe_lines])
        for band in np.unique(line_bands).tolist():
            cuts_by_band = {
                target: self._bands.probes(
                    target, self._zones, unshifted or target < band
                )
                for target in self._chosen(
                    np.arange(min_bands[line_bands == band].min(), band + 1)
                )
            }
            for min_band in np.unique(min_bands[line_bands == band]).tolist():
                probe_cuts = [
                    cuts
                    for target, cuts in cuts_by_band.items()
                    if target >= min_band and len(cuts.zones)
                ]
                for width in {cuts.width for cuts in probe_cuts}:
                    same_width = [
                        (cuts.starts, cuts.zones)
                        for cuts in probe_cuts
                        if cuts.width == width
                    ]
                    yield probe_lines[
                        (line_bands == band) & (min_bands == min_band)
                    ], _Cuts(width, *np.hstack(same_width))

    def _chars(self, width: int) -> np.ndarray:
        """Return the code points, or only the last byte of each character for wide substrings.

        Any resulting collisions only add candidates to a bucket, where they are compared exactly.
        """
        if width >= _WORD_CHARS:
            return self._last_bytes
        if self._points is None:
            self._points = np.frombuffer(
                str(self._bytes, "utf-8").encode("utf-32-le"), np.uint32
            )
        return self._points

    def _covered(
        self, lines: np.ndarray, cuts: "_Cuts"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the characters spanned by `cuts`, one row per line, and each cut's column index."""
        chars = self._chars(cuts.width)
        starts = self._origins[lines]
        sides = (starts, cuts.starts >= 0), (
            starts + self.lengths[lines],
            cuts.starts < 0,
        )
        parts, columns = [], np.empty_like(cuts.starts)
        for anchors, is_on_side in sides:
            if len(positions := cuts.starts[is_on_side]):
                first = positions.min()
                end = positions.max() + cuts.width
                columns[is_on_side] = (
                    positions - first + sum(part.shape[1] for part in parts)
                )
                parts.append(sliding_window_view(chars, end - first)[anchors + first])
        return np.hstack(parts), columns

    def _by_line(self, key_batches: list[tuple[np.ndarray, np.ndarray]]) -> Ragged:
        empty = np.empty(0, np.int64), np.empty(0, np.uint64)
        lines, keys = map(np.concatenate, zip(empty, *key_batches))
        keys = keys[np.argsort(lines, kind="stable")] if len(key_batches) > 1 else keys
        return Ragged.of_lengths(keys, np.bincount(lines, minlength=len(self.lengths)))


class _Cuts(NamedTuple):
    """Offsets and zones of fixed-`width` substrings. Negative offsets count from the line's end."""

    width: int
    starts: np.ndarray
    zones: np.ndarray

    @property
    def salts(self) -> np.ndarray:
        return mix64(self.zones.astype(np.uint64))


class _LengthBands:
    """Line length ranges up to `longest`. All lines in a band share the same segment layout."""

    def __init__(self, threshold: EditThreshold, longest: int) -> None:
        step = threshold.chars_per_edit
        edges = [step]
        while edges[-1] <= longest:
            edges.append(edges[-1] + step * max(1, 2 * edges[-1] // step**2))
        self._edges = np.array(edges)
        self._closeness = threshold

    def of(self, lengths: np.ndarray) -> np.ndarray:
        return np.maximum(np.searchsorted(self._edges, lengths, "right") - 1, 0)

    def layout(self, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each band's edit threshold k, segment width and number of segments per zone."""
        max_edits = self._closeness.edits(self._edges[bands + 1] - 1)
        return (
            max_edits,
            self._edges[bands] // (max_edits + 1),
            max_edits // _MAX_ZONES + 1,
        )

    def segments(self, band: int, zone_range: range) -> _Cuts:
        """Return the positions of a band's segments within `zone_range`."""
        max_edits, width, per_zone = map(int, self.layout(band))
        indices = np.arange(max_edits + 1)
        zones = band * _MAX_ZONES + indices // per_zone
        indices = indices[(zone_range.start <= zones) & (zones < zone_range.stop)]
        starts = (
            np.where(2 * indices <= max_edits, indices, indices - max_edits - 1) * width
        )
        return _Cuts(width, starts, zones[indices])

    def probes(self, band: int, zone_range: range, unshifted: bool) -> _Cuts:
        """Return every position that edits can shift a band's segments to, deduplicated per zone.

        A segment shifts by at most the number of segments between it and its anchor.
        """
        width, starts, zones = self.segments(band, zone_range)
        max_shift = np.where(starts >= 0, starts // width, -starts // width - 1)
        lower = starts - max_shift
        upper = starts + max_shift
        adjacent = (
            np.flatnonzero((np.diff(zones) == 0) & (np.diff(starts) == width)) + 1
        )
        lower[adjacent] = np.maximum(lower[adjacent], upper[adjacent - 1] + 1)
        positions = concat_ranges(lower, upper - lower + 1)
        probe_zones = np.repeat(zones, upper - lower + 1)
        if not unshifted:
            is_shifted = np.ones(len(positions), bool)
            is_shifted[np.cumsum(upper - lower + 1) - 1 - max_shift] = False
            positions = positions[is_shifted]
            probe_zones = probe_zones[is_shifted]
        return _Cuts(width, positions, probe_zones)


def _salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Apply each column's zone salt to `hashes` in place and return the flattened keys."""
    hashes += salts
    hashes *= np.uint64(_HASH_BASE)
    return hashes.ravel()


def _substring_hashes(chars: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width`-character substring at each position by repeatedly combining shorter ones.

    Hashes of substrings that extend past the end of their row are invalid.
    """
    padded = np.concatenate([chars.ravel(), np.zeros(width, chars.dtype)])
    hashes = _initial_hash_units(padded, width).astype(np.uint64)
    for step, factor in _hash_combine_steps(width):
        combined = hashes[:-step] * factor
        combined += hashes[step:]
        hashes = combined
    return hashes[: chars.size].reshape(chars.shape)


def _hash_rows(chars: np.ndarray) -> np.ndarray:
    """Hash each full row as a weighted sum, matching `_substring_hashes` at its first position."""
    width = chars.shape[1]
    offsets = np.zeros(1, int)
    weights = np.ones(1, np.uint64)
    for step, factor in _hash_combine_steps(width):
        offsets = np.append(offsets, offsets + step)
        weights = np.append(weights * factor, weights)
    return np.einsum("ij,j->i", _initial_hash_units(chars, width)[:, offsets], weights)


def _initial_hash_units(chars: np.ndarray, width: int) -> np.ndarray:
    """Return the hash input at each position: one character, or eight for wide substrings."""
    if width < _WORD_CHARS:
        return chars
    shape = *chars.shape[:-1], chars.shape[-1] - _WORD_CHARS + 1
    return np.ndarray(shape, "<u8", chars, strides=chars.strides)


def _hash_combine_steps(width: int) -> Iterator[tuple[int, np.uint64]]:
    """Yield (right offset, left multiplier) for each step in hashing `width` characters."""
    covered = 1 if width < _WORD_CHARS else _WORD_CHARS
    while covered < width:
        yield min(covered, width - covered), np.uint64(
            pow(_HASH_BASE, covered, 1 << 64)
        )
        covered *= 2


def _enumerate_group_items(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and its index within the group, given the group sizes."""
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        np.zeros_like(counts), counts
    )
