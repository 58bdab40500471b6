import base64
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from tallyloom.llm import byte_bpe
from tallyloom.llm.inputs import BYTE_BPE_FILE, tokenizer_file
from tests.llm.corpus import make_documents_df, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_tuples

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def assert_encodes_like_tiktoken(spark, rows, ranks, vocabulary):
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in rows:
        token_ids = reference_encoder.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        expected.append((doc_id, packed, (text or "").encode(), len(token_ids)))
    encoded_df = byte_bpe.encode(
        make_documents_df(spark, rows), vocabulary, round_trip=True
    )
    assert_same_rows(collect_sorted_tuples(encoded_df), expected)


def test_matches_tiktoken_with_public_vocabulary(spark):
    path = tokenizer_file(BYTE_BPE_FILE)
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    texts = [
        "It's 2024, we'll   see.\r\n\n  <|endoftext|> 'S ",
        "你好，世界 🧾🧾 नमस्ते ½² \x00\x1c\x85\u00a0\u2028 x",
        "".join(f"{chr(codepoint)}a{chr(codepoint)} " for codepoint in range(0x3100)),
        *[generate_text(lang, 3000, lang) for lang in ("aa", "bb", "cc")],
        generate_text("unspaced", 4000, "bb").replace(" ", ""),
        " " + "a" * 20_001 + "=" * 999 + " " * 500,
    ]
    assert_encodes_like_tiktoken(
        spark, with_edge_case_rows(texts), ranks, byte_bpe.read_vocabulary(path)
    )


@pytest.mark.parametrize("seed", range(3))
def test_matches_tiktoken_with_random_merge_ranks(spark, seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"aab", k=rng.randint(2, 6))) for _ in range(50)
    )
    ranks = SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    words = [
        "".join(rng.choices("aaab", k=rng.choice([3, 9, 40, 300]))) for _ in range(80)
    ]
    rows = list(enumerate([*words, *map(bytes.decode, tokens)]))
    assert_encodes_like_tiktoken(spark, rows, ranks, byte_bpe.build_vocabulary(ranks))


def test_decodes_and_unpacks_stored_token_ids(spark):
    vocabulary = byte_bpe.build_vocabulary(SINGLE_BYTE_RANKS | {b"ab": 70_000})
    packed = [struct.pack("<2I", 70_000, 33), None, struct.pack("<2I", 33, 999), b"abc"]
    encoded_df = spark.createDataFrame(
        list(enumerate(packed)), "doc_id long, token_ids binary"
    )
    decoded_df = byte_bpe.decode(encoded_df, vocabulary)
    assert collect_sorted_tuples(decoded_df) == list(
        enumerate([b"ab!", b"", None, None])
    )
    unpacked_df = encoded_df.filter("doc_id = 0").select(
        byte_bpe.unpack_token_ids(encoded_df.token_ids)
    )
    assert collect_sorted_tuples(unpacked_df) == [([70_000, 33],)]


def test_matches_tiktoken_on_long_text(spark):
    rng = random.Random(5)
    ranks = SINGLE_BYTE_RANKS | {
        b"ab": 256,
        b"cd": 257,
        b"abcd": 258,
        " é".encode(): 259,
    }
    text = " ".join(
        "".join(rng.choices("abcdé", k=rng.randint(1, 12))) for _ in range(60_000)
    )
    rows = [(1, "ab"), (2, text), (3, ""), (4, text[::-1])]
    assert_encodes_like_tiktoken(spark, rows, ranks, byte_bpe.build_vocabulary(ranks))
