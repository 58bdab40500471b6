import random

from tokenizers.models import Unigram

from tallyloom.llm import token_counts
from tallyloom.llm.inputs import PIECES_FILE, tokenizer_file
from tests.llm.corpus import make_documents_df, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_tuples


def reference_viterbi(text: str | None, pieces: dict[str, float]) -> tuple[int, float]:
    data = f" {text}".encode() if text else b""
    scores = {bytes([byte]): min(pieces.values()) - 10 for byte in range(256)}
    scores |= {piece.encode(): score for piece, score in pieces.items()}
    best = [(0.0, 0)]
    for end in range(1, len(data) + 1):
        starts = [
            start for start in range(max(end - 12, 0), end) if data[start:end] in scores
        ]
        best.append(
            min((best[s][0] - scores[data[s:end]], best[s][1] + 1) for s in starts)
        )
    return best[-1][1], -best[-1][0]


def test_token_counts_match_full_text_viterbi(spark):
    rng = random.Random(0)
    # Integer scores produce many ties between segmentations.
    piece_texts = ["".join(rng.choices("ab é", k=rng.randint(1, 5))) for _ in range(60)]
    pieces = {piece: -float(rng.randint(1, 2 * len(piece))) for piece in piece_texts}
    texts = [
        "".join(rng.choices("aaabb é\n😀", k=rng.randint(1, 60))) for _ in range(200)
    ]
    rows = with_edge_case_rows([*texts, "ab" * 3000, "ab éa " * 10_000, "a"])
    result_df = token_counts.count_tokens(
        make_documents_df(spark, rows), token_counts.build_unigram_model(pieces)
    )
    expected = [(doc_id, *reference_viterbi(text, pieces)) for doc_id, text in rows]
    assert_same_rows(
        collect_sorted_tuples(result_df, "doc_id", "n_tokens", "log_prob"), expected
    )


def test_token_counts_match_huggingface_unigram_tokenizer(spark):
    pieces = token_counts.read_pieces(tokenizer_file(PIECES_FILE))
    byte_fallbacks = [(f"<0x{byte:02X}>", -99.0) for byte in range(256)]
    reference_tokenizer = Unigram(
        [("<unk>", 0.0), *pieces.items(), *byte_fallbacks], 0, True
    )
    texts = [
        generate_text(1, 200, "bb"),
        generate_text(2, 200, "cc"),
        "Hello,   world!\n\t12 345 ₹ 你好 🧾",
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    result_df = token_counts.count_tokens(
        docs_df, token_counts.build_unigram_model(pieces)
    )
    expected = [
        (n, len(reference_tokenizer.tokenize(f" {text}")))
        for n, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "n_tokens") == expected
