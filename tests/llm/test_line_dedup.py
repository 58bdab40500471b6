import hashlib
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import line_dedup
from tallyloom.llm.edit_distance import (
    EncodedLines,
    build_char_histograms,
    filter_pairs_by_sketch,
    build_parity_sketches,
    histogram_filter_mask,
    within_edits,
)
from tallyloom.llm.line_dedup import EditThreshold
from tallyloom.llm.segments import LineKeys, _substring_hashes, partition_zones
from tallyloom.sources.scratch import materialize
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import (
    large_scale_session,
    assert_same_rows,
    stages_run,
    collect_sorted_tuples,
)


@cache
def plainly_within(one: str, other: str, limit: int) -> bool:
    if not one or not other:
        return len(one + other) <= limit
    if one[0] == other[0]:
        return plainly_within(one[1:], other[1:], limit)
    suffix_pairs = [(one[1:], other), (one, other[1:]), (one[1:], other[1:])]
    return limit > 0 and any(plainly_within(*pair, limit - 1) for pair in suffix_pairs)


def add_typos(line: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", "x", "😀"]) + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.text("ab😀", max_size=9), st.text("ab😀", max_size=9), st.integers(0, 4))
def test_banded_distance_is_exact_and_sketch_filter_keeps_matches(one, other, limit):
    is_match = plainly_within(one, other, limit)
    assert within_edits(one, other, limit) == is_match
    candidates = filter_pairs_by_sketch(
        build_parity_sketches([one, other]), *np.array([[0], [1], [limit]])
    )
    assert len(candidates) >= is_match


def plain_distance(one: str, other: str) -> int:
    row = indices = np.arange(len(other) + 1)
    codepoints = np.array(list(map(ord, other)))
    for char in one:
        row = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (codepoints != ord(char)))
        ]
        row = np.minimum.accumulate(row - indices) + indices
    return row[-1]


@pytest.mark.parametrize("alphabet", ["ab", [chr(0x4E00 + n) for n in range(400)]])
def test_batch_verification_is_exact_at_edit_distance_boundary(alphabet):
    rng, lines = random.Random(0), []
    for size in [*range(0, 300, 7), 2500]:
        line = "".join(rng.choices(alphabet, k=size))
        shift = size // 12
        lines += [
            line,
            add_typos(line, size // 9, rng),
            line,
            line[shift:] + "y" * shift,
        ]
    distances = np.array(list(map(plain_distance, lines[::2], lines[1::2])))
    left_indices = np.arange(0, len(lines), 2)
    encoded = EncodedLines(lines)
    assert encoded.within_edits(left_indices, left_indices + 1, distances).all()
    assert not encoded.within_edits(left_indices, left_indices + 1, distances - 1).any()
    assert histogram_filter_mask(
        build_char_histograms(lines), left_indices, left_indices + 1, distances
    ).all()


@pytest.mark.parametrize(
    ("closeness", "block_lines"), [(EditThreshold(), 3), (EditThreshold(3, 7), 99)]
)
def test_duplicate_detection_matches_brute_force(spark, closeness, block_lines):
    rng = random.Random(block_lines)
    base_lines = [
        generate_text(size, 40)[:size]
        for size in (7, 14, 20, 21, 23, 35, 36, 39, 40, 52, 55, 68)
    ]
    lines = [
        add_typos(rng.choice(base_lines), rng.randint(0, 5), rng) for _ in range(400)
    ]
    rows = [(n, "\n".join(lines[8 * n : 8 * n + 8])) for n in range(50)]

    def is_near_duplicate(one: str, other: str) -> bool:
        allowed_edits = min(len(one), len(other)) // closeness.chars_per_edit
        return plainly_within(one, other, min(allowed_edits, closeness.max_edits))

    expected = []
    for n, line in enumerate(lines):
        near_matches = (m for m in range(n) if is_near_duplicate(line, lines[m]))
        match_index = (
            lines.index(line) if line in lines[:n] else next(near_matches, None)
        )
        if match_index is not None:
            expected.append(
                (*divmod(n, 8), line == lines[match_index], *divmod(match_index, 8))
            )
    docs_df = make_documents_df(
        large_scale_session(spark) if block_lines == 3 else spark, rows
    )
    duplicates_df = line_dedup.find_duplicate_lines(docs_df, closeness, block_lines)
    columns = [
        "doc.doc_id",
        "line_no",
        "is_exact",
        "earlier.doc.doc_id",
        "earlier.line_no",
    ]
    assert collect_sorted_tuples(duplicates_df, *columns) == expected


def test_long_lines_allow_one_edit_per_twenty_characters(spark):
    lines, expected = [], []
    for size in (300, 919, 5000):
        line, max_edits = generate_text(size, size)[:size], size // 20
        words = line.split(" ")
        one_word_changed = " ".join([*words[:3], "OTHER", *words[4:]])
        two_words_changed = " ".join(
            [*words[:9], "WORD", *words[10:-1], words[-1] + " NEW"]
        )
        at_limit = "".join("#" if n % 20 == 19 else char for n, char in enumerate(line))
        over_limit = "%" * (max_edits + 1) + line[max_edits + 1 :]
        expected += [(len(lines) + n, len(lines)) for n in (1, 2, 3, 4)]
        lines += [
            line,
            one_word_changed,
            two_words_changed,
            at_limit,
            "+" * max_edits + line,
            over_limit,
        ]
    duplicates_df = line_dedup.find_duplicate_lines(
        make_documents_df(spark, list(enumerate(lines)))
    )
    assert (
        collect_sorted_tuples(duplicates_df, "doc.doc_id", "earlier.doc.doc_id")
        == expected
    )


@pytest.mark.parametrize(
    "closeness", [EditThreshold(), EditThreshold(3, 7), EditThreshold(chars_per_edit=2)]
)
def test_near_duplicate_probes_match_a_segment_of_the_shorter_line(closeness):
    rng = random.Random(0)
    for size in [*range(20, 900), 3000, 20_000]:
        line = [chr(0x4E00 + n) for n in range(size)]
        variant = list(line)
        insert_probability = rng.choice([0, 0.5, 1])
        max_edits = int(closeness.edits(size))
        spaced_positions = range(
            rng.randrange(size // max_edits), size, size // max_edits
        )[:max_edits]
        for pos in rng.choice([spaced_positions, rng.sample(range(size), max_edits)]):
            variant[pos] = "x" + variant[pos] * (rng.random() < insert_probability)
        keys = LineKeys(pa.array(["".join(line), "".join(variant)]), closeness)
        segments = keys.segments().take([0])
        probes = keys.probes().take([1])
        assert np.isin(segments.values, probes.values).any()


@pytest.mark.parametrize(
    "closeness", [EditThreshold(), EditThreshold(3, 7), EditThreshold(chars_per_edit=2)]
)
def test_partitions_contain_each_segment_once_with_all_matching_probes(closeness):
    line = generate_text("portions", 900)
    lengths = np.arange(1, 900, 7)
    texts = pa.array([line[:size] for size in lengths])
    all_keys = LineKeys(texts, closeness)
    segments_by_partition = []
    all_segments = all_keys.segments().values
    all_probes = all_keys.probes().values
    for partition in partition_zones(
        lengths, np.ones_like(lengths), closeness, len(all_segments) // 20
    ):
        partition_texts = texts.filter(
            (partition.shortest <= lengths) & (lengths <= partition.longest)
        )
        keys = LineKeys(partition_texts, closeness, partition.zones)
        segments_by_partition.append(segments := keys.segments().values)
        assert len(segments) <= partition.segments
        assert (
            np.isin(keys.probes().values, segments).sum()
            == np.isin(all_probes, segments).sum()
        )
    assert len(segments_by_partition) > 10
    assert np.array_equal(
        np.sort(np.concatenate(segments_by_partition)), np.sort(all_segments)
    )


def test_finds_all_duplicates_across_partitions(spark, monkeypatch):
    rng = random.Random(0)
    base_lines = [generate_text(size, size)[:size] for size in range(20, 220)]
    variants = [add_typos(line, len(line) // 20 - 1, rng) for line in base_lines]
    padded_lines = [line + "#" * (len(line) // 20) for line in base_lines]
    monkeypatch.setattr(line_dedup, "PORTION_SEGMENTS", 1500)
    duplicates_df = line_dedup.find_duplicate_lines(
        make_documents_df(spark, list(enumerate(base_lines + variants + padded_lines)))
    )
    expected = [(n, n % 200) for n in range(200, 600)]
    assert (
        collect_sorted_tuples(duplicates_df, "doc.doc_id", "earlier.doc.doc_id")
        == expected
    )


def test_chunked_bucket_search_finds_all_duplicates(spark, monkeypatch):
    base_lines = [generate_text(size, size)[:size] for size in range(20, 220)]
    entry_counts = []
    padded_lines = [line + "#" * (len(line) // 20) for line in base_lines]

    def spy_search_tiles(entries_df, closeness, original=line_dedup._search_tiles):
        entry_counts.append(entries_df.count())
        return original(entries_df, closeness)

    monkeypatch.setattr(line_dedup, "_search_tiles", spy_search_tiles)
    monkeypatch.setattr(line_dedup, "PORTION_MEMBERS", 250, raising=False)
    monkeypatch.setattr(line_dedup, "BROADCAST_IDS", 0, raising=False)
    duplicates_df = line_dedup.find_duplicate_lines(
        make_documents_df(
            large_scale_session(spark), list(enumerate(base_lines + padded_lines))
        )
    )
    assert collect_sorted_tuples(duplicates_df, "doc.doc_id", "earlier.doc.doc_id") == [
        (n + 200, n) for n in range(200)
    ]
    assert max(entry_counts) < 0.6 * sum(entry_counts)


def test_candidate_text_is_shuffled_once(spark):
    # Synthetic test data: each line is a random hexadecimal string.
    rng = random.Random(0)
    session = large_scale_session(spark)
    lines = [rng.randbytes(5000).hex() for _ in range(100)]
    lines += [line + "!" for line in lines]
    with stages_run(session) as stages:
        duplicates_df = line_dedup.find_duplicate_lines(
            make_documents_df(session, list(enumerate(lines))), EditThreshold(2)
        )
        pairs = collect_sorted_tuples(duplicates_df, "doc.doc_id", "earlier.doc.doc_id")
    assert pairs == [(n + 100, n) for n in range(100)]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1.5 * sum(
        map(len, lines)
    )


@pytest.mark.parametrize(
    "closeness", [EditThreshold(), EditThreshold(3, 7), EditThreshold(chars_per_edit=2)]
)
def test_probe_filter_keeps_all_accepted_keys_except_self_matches(closeness):
    lines = [
        generate_text(size, size, "bb")[:size]
        for size in (900, 5, 20, 41, 2500, 40, 333)
    ]
    keys = LineKeys(pa.array([*lines, "ab" * 400]), closeness)
    segments = keys.segments()
    all_probes = keys.probes()
    filtered_probes = keys.probes(lambda hashes: hashes % 3 > 0)
    for n in range(len(lines) + 1):
        expected, actual = (
            {k for k in probes.take([n]).values if k % 3}
            for probes in (all_probes, filtered_probes)
        )
        assert expected - set(segments.take([n]).values) <= actual <= expected
    assert (filtered_probes.values % 3).all()


def test_lines_that_only_share_a_template_are_not_compared(spark, monkeypatch):
    template = "This message was posted to the public board by: "
    lines = [template + hashlib.md5(b"%d" % n).hexdigest() for n in range(2000)]
    rows = list(enumerate([*lines, lines[7][:-2]]))

    def check_tile_sizes(
        texts, offsets, closeness, original=line_dedup._first_partners
    ):
        assert np.diff(offsets).max() < 40
        return original(texts, offsets, closeness)

    monkeypatch.setattr(line_dedup, "_first_partners", check_tile_sizes)
    duplicates_df = line_dedup.find_duplicate_lines(
        make_documents_df(spark, rows), block_lines=100
    )
    assert collect_sorted_tuples(duplicates_df, "doc.doc_id") == [(2000,)]


def test_search_cost_is_linear_in_near_duplicate_cluster_size(spark, monkeypatch):
    template = "Every visitor to this page is given the sign {} and a welcome."
    outliers = [template.format("vxyz"), template.format("vxyw")]
    rows = list(
        enumerate([*(template.format(chr(0x4E00 + n)) for n in range(1500)), *outliers])
    )
    bucket_sizes = []

    def spy_search_tiles(entries_df, closeness, original=line_dedup._search_tiles):
        bucket_sizes.extend(
            entries_df.groupBy("key").count().toArrow()["count"].to_pylist()
        )
        return original(entries_df, closeness)

    monkeypatch.setattr(line_dedup, "_search_tiles", spy_search_tiles)
    duplicates_df = line_dedup.find_duplicate_lines(
        make_documents_df(spark, rows), block_lines=16
    )
    expected = [*((n, 0) for n in range(1, 1500)), (1501, 1500)]
    assert (
        collect_sorted_tuples(duplicates_df, "doc.doc_id", "earlier.doc.doc_id")
        == expected
    )
    assert max(bucket_sizes) < 2 * len(rows)


def test_long_line_variants_are_shuffled_once_regardless_of_shared_segments(
    spark, monkeypatch
):
    rng = random.Random(0)
    line = generate_text("variants", 2000)[:2000]
    entry_counts = []
    rows = list(enumerate([line, *(add_typos(line, 20, rng) for _ in range(59))]))

    def spy_search_tiles(entries_df, closeness, original=line_dedup._search_tiles):
        entry_counts.append(entries_df.count())
        return original(entries_df, closeness)

    monkeypatch.setattr(line_dedup, "_search_tiles", spy_search_tiles)
    duplicates_df = line_dedup.find_duplicate_lines(make_documents_df(spark, rows))
    assert collect_sorted_tuples(duplicates_df, "doc.doc_id", "earlier.doc.doc_id") == [
        (n, 0) for n in range(1, 60)
    ]
    assert sum(entry_counts) < 2 * len(rows)


def test_substring_hashes_are_computed_only_for_probed_range(monkeypatch):
    lines = [generate_text(n, 900)[:900] for n in range(20)]
    hashed_char_counts = []

    def spy_substring_hashes(chars, width):
        hashed_char_counts.append(chars.size)
        return _substring_hashes(chars, width)

    monkeypatch.setattr(
        "tallyloom.llm.segments._substring_hashes", spy_substring_hashes
    )
    partitions = list(
        partition_zones(np.array([900]), np.array([20]), EditThreshold(), 100)
    )
    keys_by_partition = [
        LineKeys(pa.array(lines), EditThreshold(), partition.zones)
        for partition in partitions
    ]
    assert len(partitions) > 8
    assert all(len(keys.segments().values) for keys in keys_by_partition)
    assert not hashed_char_counts
    assert all(len(keys.probes().values) for keys in keys_by_partition)
    assert sum(hashed_char_counts) < 2 * sum(map(len, lines))


@pytest.mark.parametrize("alphabet", ["abcdef", "aé中😀"])
def test_alignment_skips_common_prefix_and_suffix(alphabet, monkeypatch):
    line = "".join(random.Random(0).choices(alphabet, k=5000))
    aligned_columns = []
    encoded = EncodedLines(
        [line, line[:2000] + "#" + line[2001:2100] + "##" + line[2100:]]
    )

    def spy_matches(*args, original=EncodedLines._matches):
        aligned_columns.extend(columns := original(*args))
        return columns

    monkeypatch.setattr(EncodedLines, "_matches", spy_matches)
    assert encoded.within_edits(*np.array([[0, 0], [1, 1], [2, 3]])).tolist() == [
        False,
        True,
    ]
    assert len(aligned_columns) < 200


def test_merges_only_high_overlap_buckets_and_groups_by_line_once(spark):
    dense_rows = [
        (n << 24, line_id, 500, 49)
        for n in range(50)
        for line_id in range(50)
        if line_id != n
    ]
    star_rows = [
        (n << 24, line_id, 20, 2) for n in range(100, 5000) for line_id in (99, n)
    ]
    schema = "key long, line_id long, length int, lines long"
    members_df = materialize(
        spark.createDataFrame(dense_rows + star_rows, schema).coalesce(1)
    )
    with stages_run(spark) as stages:
        merged = collect_sorted_tuples(
            line_dedup._merge_overlapping_buckets(members_df), "key", "line_id"
        )
    assert merged[: len(star_rows)] == [row[:2] for row in star_rows]
    assert merged[len(star_rows) :] == [
        (merged[-1][0], line_id) for line_id in range(50)
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * len(star_rows)


def test_only_whitespace_lines_are_blank(spark):
    chars = [chr(codepoint) for codepoint in [*range(0x3100), 0xFEFF, 0x1F600]]
    docs_df = make_documents_df(spark, list(enumerate(chars)))
    expected = [
        (char,) for char in chars if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
    ]
    assert (
        collect_sorted_tuples(
            docs_df.filter(~line_dedup._is_non_blank(docs_df["text"])), "text"
        )
        == expected
    )


def test_line_dedup_matches_hand_computed_results(spark):
    notice = "All rights reserved by the makers, 2023 onwards."
    long_line = generate_text("long", 30_000)
    rows = [
        (2, f"Own text\n\n{notice.replace('2023', '2031')}\nMenu\nMenü\n\nOwn text"),
        (1, f"Menu\n{notice}\n{long_line}"),
        (1, f"Menu\n{notice}\n{long_line}"),
        (3, f"x{long_line}y\n "),
        (None, "Menü"),
        (4, None),
        (5, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = [
        (2, "Own text\n\n", 7, 3, 1, [(2, 1, 1), (3, 1, 0), (4, None, 0), (6, 2, 0)]),
        *[(1, rows[1][1], 3, 0, 0, [])] * 2,
        (3, " ", 2, 0, 1, [(0, 1, 2)]),
        (None, "Menü", 1, 0, 0, []),
        (4, None, 0, 0, 0, []),
        (5, "", 0, 0, 0, []),
    ]
    assert_same_rows(
        collect_sorted_tuples(line_dedup.build_line_dedup_report(docs_df)), expected
    )
    deduped_df = line_dedup.drop_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_tuples(deduped_df, "doc_id", "text"),
        [row[:2] for row in expected if row[0] != 3],
    )
