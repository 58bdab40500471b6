import random
import re

import pytest

from tallyloom.llm import decontamination
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import large_scale_session, assert_same_rows, collect_sorted_tuples

TWELVE_WORD_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def find_earliest_match_end(
    words: list[str], phrase: list[str], start: int
) -> int | None:
    end = start
    for word in phrase:
        if word not in words[end:]:
            return None
        end = words.index(word, end) + 1
    return end if words[start] == phrase[0] else None


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    codepoints = [
        codepoint for codepoint in range(0x110000) if not 0xD800 <= codepoint <= 0xDFFF
    ]
    text = "x".join(map(chr, codepoints))
    expected = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    docs_df = make_documents_df(spark, [(1, text)])
    assert (
        docs_df.select(decontamination.extract_words(docs_df.text)).first()[0]
        == expected
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_brute_force(spark, slop):
    rng = random.Random(slop)
    texts = [rng.choices("abcde", [9, 5, 3, 2, 1], k=60) for _ in range(12)]
    phrases = [
        rng.choices("abcdef", [5, 5, 3, 2, 2, 1], k=rng.randint(1, 5))
        for _ in range(40)
    ]
    expected = {
        (" ".join(phrase), doc_id, start, end)
        for phrase in phrases
        for doc_id, words in enumerate(texts)
        for start in range(len(words))
        if (end := find_earliest_match_end(words, phrase, start))
        and end - start <= len(phrase) + slop
    }
    index = decontamination.build_index(
        make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    )
    phrases_df = spark.createDataFrame(
        [(phrase,) for phrase in phrases], "words array<string>"
    )
    matches_df = decontamination.find_phrases(index, phrases_df, slop)
    matches_df = matches_df.selectExpr(
        "array_join(words, ' ')", "doc.doc_id", "start", "end"
    )
    assert len(expected) > 500 and collect_sorted_tuples(matches_df) == sorted(expected)


def test_contamination_matches_hand_computed_results(spark):
    spark = large_scale_session(spark)
    benchmark = [
        *[(10, TWELVE_WORD_TEXT)] * 2,
        (9, "Nine, TEN!"),
        (3, None),
        (4, "?!"),
        (None, "École"),
    ]
    rows = [
        (1, f"Before: {TWELVE_WORD_TEXT.upper().replace(' ', '_')}; after"),
        (2, TWELVE_WORD_TEXT.replace("ten", "10")),
        (3, "nine ten nine\nten"),
        (3, "nine ten nine\nten"),
        (3, "ten nine école"),
        (None, "École"),
        (5, None),
        (6, ""),
        (7, f"{generate_text(7, 50_000)} nine-ten"),
    ]
    result_df = decontamination.measure_contamination(
        make_documents_df(spark, rows), items(spark, benchmark)
    )
    expected = [
        (1, 14, 12, [9, 10], True),
        (2, 12, 0, [], False),
        (3, 4, 4, [9], True),
        (3, 4, 4, [9], True),
        (3, 3, 0, [], False),
        (None, 1, 1, [], True),
        (5, 0, 0, [], False),
        (6, 0, 0, [], False),
        (7, 50_002, 2, [9], True),
    ]
    assert_same_rows(collect_sorted_tuples(result_df), expected)


def test_drops_only_contaminated_rows(spark):
    docs_df = make_documents_df(
        spark,
        [(1, TWELVE_WORD_TEXT), (1, "one two"), (None, TWELVE_WORD_TEXT), (None, None)],
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, items(spark, [(1, TWELVE_WORD_TEXT)])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "one two"),
    ]
