import random
import re
from itertools import combinations

import pytest
import xxhash

from tallyloom.llm import simhash
from tests.llm.corpus import (
    find_connected_components,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)
from tests.support import large_scale_session, assert_same_rows, collect_sorted_tuples


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


@pytest.fixture(scope="module")
def rows():
    base_text = generate_text("base", 700)
    variants = [f"{base_text} {generate_text(n, n % 9)}" for n in range(30)]
    short_texts = [
        "One",
        "one\ttwo",
        "ONE  two",
        "a b c d",
        "É\u00a0x y\x1cz",
        "é\u00a0x y\x1cz",
    ]
    return with_edge_case_rows(
        [
            *variants,
            *short_texts,
            generate_text("long", 20_000),
            generate_text("other", 50),
        ]
    )


def test_near_duplicate_groups_match_brute_force(spark, rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = find_connected_components(
        range(len(rows)), lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 2
    )
    expected = [
        (
            doc_id,
            fingerprints[n],
            min(rows[m][0] for m in groups[n] if rows[m][0] is not None),
        )
        for n, (doc_id, _) in enumerate(rows)
    ]
    assert len({fingerprints[n] for n in groups[0]}) > 5
    result_df = simhash.group_near_duplicates(
        make_documents_df(large_scale_session(spark), rows)
    )
    assert_same_rows(collect_sorted_tuples(result_df), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 40) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (3, text_b),
        (None, text_c),
        (7, text_c),
        (8, ""),
        (9, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_tuples(deduplicated_df, "doc_id", "text"),
        [(3, text_a), (3, text_b), (None, text_c), (8, "")],
    )


@pytest.mark.parametrize(
    ("radius", "bucket_rows"), [(0, 256), (1, 256), (2, 4), (3, 64), (4, 999)]
)
def test_finds_all_pairs_in_skewed_buckets(spark, radius, bucket_rows):
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 15)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 4)))
        for _ in range(500)
    )
    fingerprints = sorted(
        {to_signed_int64(base_fingerprint ^ mask) for mask in flip_masks}
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = {
        tuple(sorted(row))
        for row in collect_sorted_tuples(
            simhash.find_near_duplicate_pairs(fingerprints_df, radius, bucket_rows)
        )
    }
    assert actual == {
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    }
