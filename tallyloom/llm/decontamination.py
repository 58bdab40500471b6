"""Benchmark decontamination using a distributed positional inverted index.

The corpus is stored as postings (term, doc, position). A phrase search starts from its rarest term:
those postings, shifted by the term's offset in the phrase, are intersected with the second rarest
term's, and only the remaining candidates are checked against the other terms. Intersections join on
document and position, so a frequent term is never a hot key. Only DataFrame functions are used.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyloom.llm.columns import (
    ascii_lower,
    document_key,
    key_documents,
    valid_utf8_text,
)
from tallyloom.operators.sieve import apply_bloom_filter
from tallyloom.operators.skew import lookup_join
from tallyloom.sources.scratch import materialize, materialize_steps

# Matches runs of ASCII alphanumerics and non-ASCII characters in lowercased text. Characters are
# listed explicitly because Java checks them with one table lookup but tests ranges sequentially.
WORD_PATTERN = rf"[{string.digits}{string.ascii_lowercase}\x80-\x{{10FFFF}}]+"

# Sentinel term appended to each document. Its position equals the document's word count.
END_OF_TEXT = ""

_CANDIDATE_KEYS = ["phrase", "doc", "origin"]
_CHUNK_WORDS = 32


def extract_words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def build_benchmark_windows(benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Return distinct sliding windows (`item_id`, `words`). A shorter item yields one window."""
    items = benchmark.select("item_id", extract_words(valid_utf8_text()).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    exploded = items.select("item_id", explode(windows).alias("words"))
    return exploded.filter(size("words") > 0).distinct()


def build_index(docs: DataFrame, phrases: DataFrame | None = None) -> DataFrame:
    """Materialize postings for all terms, or only those the materialized `phrases` may need."""
    terms = array_append(extract_words(valid_utf8_text()), END_OF_TEXT)
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    postings = keyed_docs.select("doc", posexplode(terms).alias("position", "term"))
    if phrases is not None:
        query_terms = phrases.select(
            explode(array_append("words", END_OF_TEXT)).alias("term")
        )
        postings = apply_bloom_filter(postings, query_terms, "term")
    return materialize(postings)


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all phrase occurrences as (`words`, `doc`, `start`, `end`), with `end` exclusive.

    Words must appear in order, with at most `slop` intervening words in total, so 0 matches exact
    phrases. Each start position is reported once, with its earliest end.
    """
    plans = _build_search_plans(index, phrases)
    candidates = materialize(_intersect_rarest(index, plans, slop))
    with_words = lookup_join(
        candidates,
        plans.select("phrase", "words"),
        ["phrase"],
        spread_by=["doc", "origin"],
    )
    terms = with_words.select(
        *_CANDIDATE_KEYS, posexplode("words").alias("offset", "term")
    )
    probes = _expand_probe_positions(terms, slop)
    # Shuffle only the postings in text chunks that overlap a candidate.
    chunk_id = floor(col("position") / _CHUNK_WORDS).alias("stretch")
    candidate_chunks = materialize(probes.select("doc", chunk_id).distinct())
    postings = apply_bloom_filter(
        index.select("*", chunk_id), candidate_chunks, "doc", "stretch"
    )
    matches = (
        probes.join(postings.distinct(), ["doc", "position", "term"])
        .groupBy(*_CANDIDATE_KEYS)
        .agg(sort_array(collect_list(struct("offset", "position"))).alias("found"))
    )
    starts = F.filter("found", lambda posting: posting["offset"] == 0)
    chains = matches.select(
        "phrase", "doc", "found", explode(starts).alias("first")
    ).select(
        "phrase",
        "doc",
        col("first.position").alias("start"),
        aggregate("found", "first", _extend_chain).alias("last"),
    )
    return (
        lookup_join(
            chains,
            plans.select("phrase", "words"),
            ["phrase"],
            spread_by=["doc", "start"],
        )
        .filter(
            f"last.offset = size(words) - 1 AND last.position - start - last.offset <= {slop:d}"
        )
        .select("words", "doc", "start", (col("last.position") + 1).alias("end"))
        .distinct()
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `contaminated` for each document.

    `n_hit` counts the words covered by any benchmark window match, and `item_ids` lists the
    distinct matching items. Null and empty texts have no words in either input. An item with a
    null ID contributes hits but is not listed. Duplicate documents are preserved.
    """
    windows = materialize(build_benchmark_windows(benchmark, window_words))
    index = build_index(docs, windows)
    matches = materialize(find_phrases(index, windows, slop))

    # Each document has at most one row per word and benchmark item here.
    item_matches = lookup_join(matches, windows, ["words"], spread_by=["doc", "start"])
    preceding = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_until = greatest(F.max("end").over(preceding), "start")
    hits = (
        item_matches.withColumn(
            "new_words", greatest(col("end") - covered_until, lit(0))
        )
        .groupBy("doc")
        .agg(
            F.sum("new_words").alias("n_hit"), collect_set("item_id").alias("item_ids")
        )
    )
    doc_lengths = index.filter(col("term") == END_OF_TEXT)
    return doc_lengths.join(hits, "doc", "left").select(
        "doc.doc_id",
        col("position").cast("long").alias("n_words"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce(sort_array("item_ids"), array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any benchmark window. Documents without text are kept."""

    def find_contaminated_keys() -> DataFrame:
        windows = materialize(build_benchmark_windows(benchmark, window_words))
        return (
            find_phrases(build_index(docs, windows), windows, slop)
            .select("doc")
            .distinct()
        )

    contaminated_keys = materialize_steps(docs.sparkSession, find_contaminated_keys)
    return (
        key_documents(docs).join(contaminated_keys, "doc", "left_anti").select("row.*")
    )


def _build_search_plans(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Assign each distinct phrase an ID and find its `rarest` and `second` rarest terms."""
    terms = phrases.select("words", posexplode("words").alias("offset", "term"))
    frequencies = materialize(index.groupBy("term").count())
    with_counts = lookup_join(terms, frequencies, ["term"], "left", spread_by=["words"])
    by_frequency = sort_array(collect_set(struct("count", "offset", "term")))
    return materialize(
        with_counts.groupBy("words")
        .agg(by_frequency.alias("slots"))
        .filter("slots[0].count IS NOT NULL")
        .select(
            monotonically_increasing_id().alias("phrase"),
            "words",
            expr("slots[0]").alias("rarest"),
            expr("coalesce(get(slots, 1), slots[0])").alias("second"),
        )
    )


def _intersect_rarest(index: DataFrame, plans: DataFrame, slop: int) -> DataFrame:
    """Find each phrase's candidate start positions (`origin`) from its two rarest terms."""
    anchors = plans.select("phrase", "rarest.term", "rarest.offset", "second")
    postings = apply_bloom_filter(index, anchors, "term")
    candidates = lookup_join(
        postings, anchors, ["term"], spread_by=["doc", "position"]
    ).select(
        "phrase",
        "doc",
        (col("position") - col("offset")).alias("origin"),
        "second.offset",
        "second.term",
    )
    second_postings = apply_bloom_filter(index, plans.select("second.term"), "term")
    matched = _expand_probe_positions(candidates, slop).join(
        second_postings, ["doc", "position", "term"], "left_semi"
    )
    return matched.select(*_CANDIDATE_KEYS).distinct()


def _expand_probe_positions(terms: DataFrame, slop: int) -> DataFrame:
    """Expand each term to one row per `position` within `slop` of its expected position."""
    expected = col("origin") + col("offset")
    positions = (
        explode(sequence(expected - slop, expected + slop)) if slop else expected
    )
    return terms.withColumn("position", positions)


def _extend_chain(last: Column, posting: Column) -> Column:
    """Greedily advance to the next word's earliest posting. Assumes (offset, position) order."""
    is_next = (posting["offset"] == last["offset"] + 1) & (
        posting["position"] > last["position"]
    )
    return when(is_next, posting).otherwise(last)
