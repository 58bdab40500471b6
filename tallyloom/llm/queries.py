"""Queries that run each corpus operator on a full table, given a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyloom.llm import (
    byte_bpe,
    decontamination,
    language_id,
    line_dedup,
    quality,
    secret_scan,
    simhash,
    token_counts,
    top_k,
    url_filters,
)
from tallyloom.llm.inputs import (
    BYTE_BPE_FILE,
    PIECES_FILE,
    is_held_out,
    read_table,
    tokenizer_file,
)

# Crawl filter rules. Each matches a host (including its subdomains) and a path prefix.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs.filter(~is_held_out()))
    return language_id.identify_languages(
        docs, model, ["doc_id", is_held_out().alias("held_out")]
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its group (Hamming distance <= 2)."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.group_near_duplicates(docs, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark's 10-word windows, and the items matched."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.measure_contamination(docs, items, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens in each document's most likely segmentation under a 32,000-piece vocabulary."""
    pieces = token_counts.read_pieces(tokenizer_file(PIECES_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, token_counts.build_unigram_model(pieces))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled high quality, and flag the resampled ones.

    The sampling fraction is the proportion of positive labels, or 1 if there are no labels.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    log_ratios = quality.fit_log_ratios(
        quality.sample_target_documents(docs, labels), docs
    )
    fraction = labels.selectExpr("coalesce(avg(double(quality = 1)), 1)").first()[0]
    return quality.resample(docs, log_ratios, fraction)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    scanned = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return scanned.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by a direct rule match or through an alias."""
    pages = read_table(spark, data_dir, "pages")
    return url_filters.classify_urls(
        pages, url_filters.build_rule_table(spark, URL_RULES)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's BPE token ids and of the decoded bytes."""
    vocabulary = byte_bpe.read_vocabulary(tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return byte_bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate document lines, dropping any within 1 edit per 20 characters of an earlier one."""
    return line_dedup.build_line_dedup_report(read_table(spark, data_dir, "documents"))


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 other embeddings by quantized inner product."""
    vector = top_k.quantize(col("embedding"), 1024).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_k(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10, exclude_self=True
    )
