"""Exact and near-duplicate line removal using a partition-based edit distance join.

Based on Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (VLDB 2011). Each line
is indexed by k + 1 disjoint segments, so k edits leave at least one intact; k grows with line length.
Each line probes the substrings that could be another line's segment, and a Bloom filter drops most
non-matching probes. Segments are joined one partition at a time so the filter doesn't saturate as
the corpus grows. Keys are shuffled as hashes, and text is shuffled only for lines that share a
bucket with a different line. Buckets are also searched one partition at a time, which bounds the
text in flight. Lines in oversized buckets are re-bucketed by rare n-grams where possible, which
separates lines that only share a template. Heavily overlapping buckets are merged, so each text is
shuffled, and each pair verified, about once. In buckets that remain oversized, lines are compared
with the earliest lines first, which resolves a cluster of near duplicates in one pass. The remaining
comparisons are split into tiles, and each tile returns at most one row per line.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_repeat,
    arrays_zip,
    bit_or,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.llm.batches import (
    Ragged,
    chunk_by_size,
    map_batches,
    concat_ranges,
    iter_text_slices,
    align_batches_to_groups,
)
from tallyloom.llm.columns import document_key, key_documents, valid_utf8_text
from tallyloom.llm.edit_distance import (
    EncodedLines,
    build_char_histograms,
    filter_pairs_by_sketch,
    build_parity_sketches,
    sketch_word_counts,
    histogram_filter_mask,
)
from tallyloom.llm.key_filter import KeyBloomFilter, shared_filter, unpack_keys
from tallyloom.llm.segments import (
    EditThreshold,
    LineKeys,
    ZonePartition,
    partition_zones,
)
from tallyloom.operators.sieve import (
    MAX_WORDS,
    apply_bloom_filter,
    with_bloom_filter_flag,
)
from tallyloom.operators.skew import fits_broadcast, lookup_join
from tallyloom.sources.scratch import (
    materialize,
    materialize_steps,
    new_scratch_folder,
    scratch_scope,
    shuffle_cleanup_enabled,
)

# Approximate number of segments joined at a time.
PORTION_SEGMENTS = 1 << 24

# Approximate total number of bucket members searched at a time.
PORTION_MEMBERS = 1 << 21

# A partition's id tables are broadcast up to this many rows; larger ones are shuffled.
BROADCAST_IDS = 1 << 19

# Buckets are split into blocks of about this many lines. A very long line counts as several.
BLOCK_LINES = 1024
_LINE_CHARS = 4096

# An oversized bucket's earliest lines (leaders), up to this fraction of a block, are copied to every block.
_LEADER_FRACTION = 1 / 16

# An n-gram is rare if its line count across oversized buckets is at most this fraction of a block.
_RARE_FRACTION = 1 / 16
_NGRAM_CHARS = 6

# For tiles of up to this many lines, verifying pairs directly is cheaper than building sketches.
_UNSKETCHED_LINES = 8

_LINE_KEYS_SCHEMA = (
    "line_id long, length int, hits binary, shared binary, single binary"
)
_ENTRIES_SCHEMA = "line_id long, length int, key long, is_indexed boolean"
_MEMBERS_SCHEMA = "key long, line_id long, length int, lines long, shortest int"

# Lines are sorted by length and written in small pages, so length filters skip most unrelated rows.
_LINE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.page.row.count.limit": 1000,
}
_ID_WRITE_OPTIONS = {"parquet.enable.dictionary": False}
_KEY_WRITE_OPTIONS = {"compression": "none", **_ID_WRITE_OPTIONS}

_CHARS_PER_BATCH = 1 << 17
_TILE_CHARS_PER_BATCH = 1 << 22
_ENTRIES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 16
_SKETCH_WORDS_PER_BATCH = 1 << 20


def find_duplicate_lines(
    docs: DataFrame,
    closeness: EditThreshold = EditThreshold(),
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Return `doc`, `line_no` and `is_exact` for each exact or near duplicate of an earlier line.

    `earlier` points from an exact duplicate to the first occurrence of its text, and from a first
    occurrence to its earliest near match, which may itself be a duplicate. Lines are split on line
    feeds, numbered from 0, and ordered by `doc_id` (nulls first), then line number. Whitespace-only
    lines are never duplicates. Rows with the same id and text count as one document. Exact matching
    uses a 128-bit digest, and near matching uses Levenshtein distance.
    """
    if closeness.max_edits < 0 or closeness.chars_per_edit < (
        2 if closeness.max_edits else 1
    ):
        raise ValueError("max_edits must be at least 0, and chars_per_edit at least 2.")
    spark = docs.sparkSession
    lines = _materialize_lines(docs)
    exact_duplicates = materialize_steps(spark, lambda: _find_exact_duplicates(lines))
    members = _build_segment_buckets(lines, exact_duplicates, closeness)
    near = _find_near_duplicates(lines, members, closeness, block_lines)
    exact = exact_duplicates.filter("place != earlier").selectExpr(
        "place", "earlier", "true AS is_exact"
    )
    duplicates = exact.unionByName(near.withColumn("is_exact", lit(False)))
    return duplicates.select("place.doc", "place.line_no", "is_exact", "earlier")


def build_line_dedup_report(
    docs: DataFrame, closeness: EditThreshold = EditThreshold()
) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text` and details of the removed lines.

    `n_lines` is the original line count, `n_exact` and `n_near` count the removed lines, and
    `removed_lines` lists each with the line it duplicates. Null or empty text has no lines and is
    left unchanged. Duplicate input rows are all preserved.
    """
    text = col("row.text").cast("string")
    n_lines = when(text != "", size(F.split(text, "\n"))).otherwise(0)
    return _with_removed_lines(docs, closeness).select(
        "row.doc_id",
        _remaining_text().alias("text"),
        n_lines.cast("long").alias("n_lines"),
        coalesce("n_exact", lit(0)).alias("n_exact"),
        coalesce(size("removed") - col("n_exact"), lit(0)).alias("n_near"),
        coalesce("removed", array()).alias("removed_lines"),
    )


def drop_duplicate_lines(
    docs: DataFrame, closeness: EditThreshold = EditThreshold()
) -> DataFrame:
    """Remove duplicate lines, and drop any document that becomes blank as a result."""
    row = col("row").withField("text", _remaining_text())
    rewritten = _with_removed_lines(docs, closeness).select("removed", row.alias("row"))
    should_keep = col("removed").isNull() | _is_non_blank(col("row.text"))
    return rewritten.filter(should_keep).select("row.*")


def _is_non_blank(text: Column) -> Column:
    # Most lines start in a whitespace-free code point range, which is cheaper to check than a regex.
    starts_non_blank = (
        text.between("!", "~") | text.between("\u00a1", "\u167f") | (text >= "\u3001")
    )
    return starts_non_blank | text.rlike(r"(?U)\S")


def _materialize_lines(docs: DataFrame) -> DataFrame:
    """Materialize each non-blank `line` with its `place`, `length`, `hash` and compact, unique `line_id`."""
    split = docs.select(
        document_key().alias("doc"), F.split(valid_utf8_text(), "\n").alias("line")
    )
    # Zip the key into the array; as a separate column it would be recomputed from the full text per line.
    keyed = arrays_zip(array_repeat("doc", size("line")).alias("doc"), "line")
    lines = split.select(posexplode(keyed).alias("line_no", "keyed")).select(
        "line_no", "keyed.*"
    )
    lines_with_ids = (
        lines.filter(_is_non_blank(col("line")))
        .select(
            struct("doc", "line_no").alias("place"),
            "line",
            F.length("line").alias("length"),
        )
        .sortWithinPartitions("length")
        .withColumns(
            {"hash": xxhash64("line"), "line_id": monotonically_increasing_id()}
        )
    )
    return materialize(lines_with_ids, **_LINE_WRITE_OPTIONS)


def _with_removed_lines(docs: DataFrame, closeness: EditThreshold) -> DataFrame:
    entry = expr(
        "(line_no, earlier.doc.doc_id AS of_doc_id, earlier.line_no AS of_line_no)"
    )
    removed = sort_array(collect_list(entry)).alias("removed")
    n_exact = count_if("is_exact").alias("n_exact")

    def aggregate_removals() -> DataFrame:
        return (
            find_duplicate_lines(docs, closeness)
            .groupBy("doc")
            .agg(removed, n_exact.alias("n_exact"))
        )

    with shuffle_cleanup_enabled(docs.sparkSession):
        removals = materialize_steps(docs.sparkSession, aggregate_removals)
    rows = with_bloom_filter_flag(key_documents(docs), "may_change", removals, "doc")
    candidates = rows.filter("may_change").join(
        removals.hint("shuffle_hash"), "doc", "left"
    )
    return candidates.unionByName(
        rows.filter("NOT may_change"), allowMissingColumns=True
    )


def _remaining_text() -> Column:
    lines = F.split(valid_utf8_text("row.text"), "\n")

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), "removed.line_no"
        )
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    rewritten = transform(array(lines), join_remaining_lines)[0]
    return when(col("removed").isNull(), col("row.text")).otherwise(rewritten)


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each line, with the first one's position as `earlier`."""
    duplicate_hashes = materialize(
        lines.groupBy("hash").count().filter("count > 1").drop("count")
    )
    with_digest = apply_bloom_filter(lines, duplicate_hashes, "hash").withColumn(
        "digest", unhex(md5("line"))
    )
    candidates = materialize(with_digest.drop("hash", "line"))
    first = F.min(struct("place", "line_id")).alias("first")
    first_occurrences = materialize(candidates.groupBy("digest").agg(first))
    joined = lookup_join(
        candidates, first_occurrences, ["digest"], spread_by=["line_id"]
    )
    duplicates = joined.filter("line_id != first.line_id")
    return duplicates.select(
        "line_id", "length", "place", col("first.place").alias("earlier")
    )


def _build_segment_buckets(
    lines: DataFrame, exact_duplicates: DataFrame, closeness: EditThreshold
) -> DataFrame:
    """Bucket first occurrences by shared segment and return the materialized bucket members."""
    spark = lines.sparkSession
    count_deltas = lines.selectExpr("length", "1 AS sign").union(
        exact_duplicates.selectExpr("length", "-1")
    )
    lengths, counts = (
        count_deltas.groupBy(col("length").cast("long")).sum("sign").toArrow().columns
    )
    partitions = list(
        partition_zones(
            lengths.to_numpy(), counts.to_numpy(), closeness, PORTION_SEGMENTS
        )
    )
    if not partitions:
        return materialize(spark.createDataFrame([], _MEMBERS_SCHEMA))
    path = new_scratch_folder(spark).path
    for partition in partitions:
        with scratch_scope():
            line_filter = col("length").between(partition.shortest, partition.longest)
            unique_lines = _exclude_lines(
                lines.filter(line_filter), exact_duplicates.filter(line_filter)
            )
            members = _build_bucket_members(
                _find_candidate_entries(unique_lines, partition, closeness), closeness
            )
            members.write.options(**_ID_WRITE_OPTIONS).mode("append").parquet(path)
    return spark.read.schema(_MEMBERS_SCHEMA).parquet(path)


def _exclude_lines(lines: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join on `line_id`. Ids come in contiguous runs, so a small bitmap can avoid the shuffle."""
    word = shiftright("line_id", 6).alias("word")
    bit = expr("shiftleft(1L, int(line_id & 63))")
    bitmap = materialize(excluded.groupBy(word).agg(bit_or(bit).alias("bits")))
    if bitmap.count() <= MAX_WORDS:
        bitmap = broadcast(bitmap)
    joined = lines.select("*", word).join(bitmap, "word", "left")
    return joined.filter(zeroifnull("bits").bitwiseAND(bit) == 0).select(*lines.columns)


def _find_candidate_entries(
    lines: DataFrame, partition: ZonePartition, closeness: EditThreshold
) -> DataFrame:
    """Return a partition's distinct segments (`is_indexed`) and probes that may match another line."""

    def extract_segments(batch: pa.RecordBatch) -> np.ndarray:
        keys = (
            LineKeys(chunk["line"], closeness, partition.zones)
            for chunk in iter_text_slices([batch])
        )
        return np.concatenate([chunk_keys.segments().values for chunk_keys in keys])

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_slices(batches):
            key_groups = _classify_keys(
                LineKeys(chunk["line"], closeness, partition.zones),
                get_segment_filter(),
            )
            packed = dict(
                zip(("hits", "shared", "single"), map(Ragged.as_binary, key_groups))
            )
            columns = {name: keys.cast(pa.binary()) for name, keys in packed.items()}
            yield pa.record_batch(
                {name: chunk[name] for name in ("line_id", "length")} | columns
            )

    def extract_hits(batch: pa.RecordBatch) -> np.ndarray:
        return unpack_keys(batch["hits"]).values

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            singletons = unpack_keys(batch["single"])
            probed = singletons.only(
                np.flatnonzero(get_probe_filter().may_hold(singletons.values))
            )
            yield from _iter_entry_batches(batch, probed, is_indexed=True)
            yield from _iter_entry_batches(
                batch, unpack_keys(batch["shared"]), is_indexed=True
            )
            yield from _iter_entry_batches(
                batch, unpack_keys(batch["hits"]), is_indexed=False
            )

    with shared_filter(
        lines.select("line"), extract_segments, partition.segments
    ) as get_segment_filter:
        keyed = map_batches(
            lines.select("line_id", "length", "line"),
            classify_batches,
            _LINE_KEYS_SCHEMA,
        )
        keyed = materialize(keyed, **_KEY_WRITE_OPTIONS)
    with shared_filter(
        keyed.select("hits"), extract_hits, partition.segments // 8
    ) as get_probe_filter:
        return materialize(
            map_batches(keyed, emit_candidates, _ENTRIES_SCHEMA), **_ID_WRITE_OPTIONS
        )


def _classify_keys(
    lines: LineKeys, segment_filter: KeyBloomFilter
) -> tuple[Ragged, Ragged, Ragged]:
    """Split each line's keys into possible probe hits, possibly shared segments and singletons.

    Keys are deduplicated per line, and a line's own segments are excluded from its hits.
    """
    segments = lines.segments()
    hits = lines.probes(segment_filter.may_hold)
    is_shared = segment_filter.may_hold_twice(segments.values)
    shared = segments.only(np.flatnonzero(is_shared))
    singletons = segments.only(np.flatnonzero(~is_shared))
    # Singletons are already distinct, so only check those that share a 16-bit prefix with a hit.
    is_hit_prefix = np.zeros(1 << 16, bool)
    is_hit_prefix[hits.values >> 48] = True
    candidates = singletons.only(np.flatnonzero(is_hit_prefix[singletons.values >> 48]))
    _, shared, hits = _deduplicate_keys(candidates, shared, hits)
    return hits, shared, singletons


def _deduplicate_keys(*key_groups: Ragged) -> list[Ragged]:
    """Keep each key's first occurrence per line across groups. Repeated words produce duplicate keys."""
    line_indices = np.arange(len(key_groups[0].lengths), dtype=np.uint64)
    tagged = [
        keys.values + np.repeat(line_indices, keys.lengths) for keys in key_groups
    ]
    codes = pa.array(np.concatenate(tagged)).dictionary_encode().indices.to_numpy()
    is_new = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    masks = np.split(is_new, np.cumsum(list(map(len, tagged))))
    return [keys.only(np.flatnonzero(mask)) for keys, mask in zip(key_groups, masks)]


def _iter_entry_batches(
    lines: pa.RecordBatch, keys: Ragged, is_indexed: bool
) -> Iterator[pa.RecordBatch]:
    """Explode the lines into one row per key, yielding batches of bounded size."""
    line_indices = np.repeat(np.arange(len(lines), dtype=np.int32), keys.lengths)
    for start in range(0, len(line_indices), _ENTRIES_PER_BATCH):
        batch_slice = slice(start, start + _ENTRIES_PER_BATCH)
        rows = lines.select(["line_id", "length"]).take(line_indices[batch_slice])
        rows = rows.append_column(
            "key", pa.array(keys.values[batch_slice].view(np.int64))
        )
        yield rows.append_column("is_indexed", pa.repeat(is_indexed, len(rows)))


def _find_near_duplicates(
    lines: DataFrame, members: DataFrame, closeness: EditThreshold, block_lines: int
) -> DataFrame:
    """Return first occurrences that are within the edit threshold of a different, earlier line."""
    spark = lines.sparkSession
    path = new_scratch_folder(spark).path
    for line_filter, member_filter in _partition_buckets(members):
        with scratch_scope():
            part_lines, part_members = lines.filter(line_filter), members.filter(
                member_filter
            ).drop("shortest")
            build_buckets = partial(
                _prepare_search_buckets,
                part_lines,
                part_members,
                closeness,
                block_lines,
            )
            matches = _search_buckets(
                part_lines,
                materialize_steps(spark, build_buckets),
                closeness,
                block_lines,
            )
            matches.drop("key").write.mode("append").parquet(path)
    matches = spark.read.schema(
        lines.selectExpr("place", "place AS earlier").schema
    ).parquet(path)
    return matches.groupBy("place").agg(F.min("earlier").alias("earlier"))


def _partition_buckets(members: DataFrame) -> Iterator[tuple[Column, Column]]:
    """Partition buckets by `shortest` line length, yielding a line filter and member filter for each.

    A partition can exceed `PORTION_MEMBERS`, but by less than the member count for a single length.
    """
    stats = members.groupBy("shortest").agg(F.max("length"), count("*")).toArrow()
    shortest, longest, counts = (
        column.to_numpy() for column in stats.sort_by("shortest").columns
    )
    if not len(counts):
        yield lit(False), lit(False)
    target_size = counts.sum() // (counts.sum() // PORTION_MEMBERS + 1) + 1
    for chunk in chunk_by_size(np.arange(len(counts)), counts, target_size):
        lower, upper = shortest[chunk[[0, -1]]].tolist()
        line_filter = col("length").between(lower, int(longest[chunk].max()))
        yield line_filter, col("shortest").between(lower, upper)


def _can_broadcast_ids(ids: DataFrame) -> bool:
    return fits_broadcast(ids) or ids.count() <= BROADCAST_IDS


def _prepare_search_buckets(
    lines: DataFrame, members: DataFrame, closeness: EditThreshold, block_lines: int
) -> DataFrame:
    """Split oversized buckets, merge overlapping ones, and return the members to search."""
    # Members already carry their bucket's line count, so only long lines contribute extra weight.
    extra_weight = _line_weight(block_lines) - 1
    heavy_members = members.filter((extra_weight > 0) | (col("lines") > block_lines))
    weights = heavy_members.groupBy("key").agg(
        (F.max("lines") + F.sum(extra_weight)).alias("weight")
    )
    members = _with_block_counts(members, weights, block_lines)
    if not (oversized := members.filter("blocks > 1").drop("blocks")).isEmpty():
        split_members = _split_oversized_buckets(
            lines, oversized, closeness, block_lines
        )
        members = members.filter("blocks = 1").drop("blocks").unionByName(split_members)
    merged = _merge_overlapping_buckets(members.drop("blocks"))
    weights = merged.groupBy("key").agg(
        F.sum(_line_weight(block_lines)).alias("weight")
    )
    return _with_block_counts(merged, weights, block_lines)


def _merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets that have the same largest overlapping bucket, preserving all candidate pairs.

    Checking a pair costs about as much as shuffling a character, so buckets are left unmerged
    when merging would add more pairs than it saves characters.
    """
    size_bits = shiftleft(least("lines", lit(1 << 22)), 40)
    largest = F.max(size_bits + shiftrightunsigned("key", 24)).alias("home")
    line_targets = materialize(
        members.groupBy("line_id").agg(largest), **_ID_WRITE_OPTIONS
    )
    joined = members.join(
        broadcast(line_targets) if _can_broadcast_ids(line_targets) else line_targets,
        "line_id",
    )
    bucket_targets = materialize(
        joined.groupBy("key").agg(F.max("home").alias("home")), **_ID_WRITE_OPTIONS
    )
    if _can_broadcast_ids(bucket_targets):
        assigned = members.join(broadcast(bucket_targets), "key")
    else:
        assigned = lookup_join(
            members, bucket_targets, ["key"], spread_by=["line_id"], read_often=True
        )
    savings = (F.sum(col("lines") + col("length")) - F.max("length")).alias("saved")
    merged = materialize(
        assigned.groupBy("home", "line_id", "length").agg(savings), **_ID_WRITE_OPTIONS
    )
    skip_merge = (F.pow(count("*"), 2) > F.sum("saved")).alias("stays_apart")
    skipped = materialize(merged.groupBy("home").agg(skip_merge).filter("stays_apart"))
    line_cols = ["line_id", "length"]
    if skipped.isEmpty():
        return merged.selectExpr("home AS key", *line_cols)
    accepted = lookup_join(
        merged, skipped, ["home"], "left_anti", spread_by=["line_id"]
    )
    unmerged_keys = materialize(
        lookup_join(bucket_targets, skipped, ["home"], "left_semi", spread_by=["key"])
    )
    unmerged = lookup_join(
        members, unmerged_keys, ["key"], "left_semi", spread_by=["line_id"]
    )
    buckets = unmerged.select("key", *line_cols).union(
        accepted.select("home", *line_cols)
    )
    return materialize(buckets, **_ID_WRITE_OPTIONS)


def _search_buckets(
    lines: DataFrame, members: DataFrame, closeness: EditThreshold, block_lines: int
) -> DataFrame:
    """Return some `earlier` near matches per `key` and `place`, including the bucket's earliest match."""
    single_block = _with_text(
        lines, members.filter("blocks = 1").select("line_id", "key")
    )
    matches = _search_tiles(single_block.withColumn("tile", lit(0)), closeness)
    if not (oversized := members.filter("blocks > 1").drop("length")).isEmpty():
        entries = materialize(_with_text(lines, oversized))
        matches = matches.union(
            _search_oversized_buckets(entries, closeness, block_lines)
        )
    return matches


def _with_text(lines: DataFrame, line_refs: DataFrame) -> DataFrame:
    """Join the materialized `line_refs` rows to their lines on `line_id`."""
    if _can_broadcast_ids(line_refs):
        return lines.drop("hash").join(broadcast(line_refs), "line_id")
    return apply_bloom_filter(lines.drop("hash"), line_refs, "line_id").join(
        line_refs, "line_id"
    )


def _search_tiles(entries: DataFrame, closeness: EditThreshold) -> DataFrame:
    """Return the first `earlier` near match, if any, per `key` and `place` within each `tile`."""
    tiled = entries.select("key", "tile", "place", "line")
    schema = tiled.selectExpr("key", "place", "place AS earlier").schema

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in align_batches_to_groups(batches, ["key", "tile"]):
            matches = _first_partners(batch["line"], offsets, closeness)
            duplicates = batch.select(["key", "place"]).filter(matches >= 0)
            yield duplicates.append_column(
                "earlier", batch["place"].take(matches[matches >= 0])
            )

    partitioned = tiled.repartition("key", "tile").sortWithinPartitions(
        "key", "tile", "place"
    )
    return map_batches(partitioned, verify, schema)


def _search_oversized_buckets(
    oversized: DataFrame, closeness: EditThreshold, block_lines: int
) -> DataFrame:
    """Search multi-block buckets. Leaders are the earliest lines, so matching one resolves a line."""
    max_leaders = math.ceil(block_lines * _LEADER_FRACTION)
    rank = row_number().over(Window.partitionBy("key").orderBy("place"))
    # Spark applies this limit in every task before the shuffle, so no task receives a whole bucket.
    earliest = oversized.withColumn("rank", rank).filter(col("rank") <= max_leaders)
    leaders = materialize(
        earliest.filter((col("rank") - 1) * _line_weight(block_lines) < max_leaders)
    )
    replicated_leaders = leaders.drop("rank").withColumn(
        "tile", explode(expr("sequence(0, blocks - 1)"))
    )
    blocks = oversized.withColumn("tile", pmod(xxhash64("place"), "blocks"))
    matches = materialize(
        _search_tiles(blocks.unionByName(replicated_leaders), closeness)
    )

    leader_keys = leaders.select("key", col("place").alias("earlier"))
    leader_matches = lookup_join(
        matches, leader_keys, ["key", "earlier"], "left_semi", spread_by=["place"]
    )
    resolved = leader_matches.select("key", "place").union(leader_keys).distinct()
    flagged = oversized.join(
        resolved.withColumn("is_open", lit(False)), ["key", "place"], "left"
    )
    tiles = _build_unresolved_tiles(
        materialize(flagged.fillna({"is_open": True})), block_lines
    )
    return matches.union(_search_tiles(tiles, closeness))


def _build_unresolved_tiles(entries: DataFrame, block_lines: int) -> DataFrame:
    """Pair each block of unresolved (`is_open`) lines with every other block in its bucket."""
    is_open = col("is_open")
    other_block = col("other")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, _line_weight(block_lines))) / block_lines)

    counts = [
        count_blocks(is_open).alias("open"),
        count_blocks(~is_open).alias("settled"),
    ]
    buckets = materialize(entries.groupBy("key").agg(*counts).filter("open > 0"))
    position_hash = xxhash64("place")
    n_blocks = expr("open + settled")
    block = when(is_open, pmod(position_hash, "open")).otherwise(
        col("open") + pmod(position_hash, "settled")
    )
    n_target_blocks = when(is_open, n_blocks).otherwise(col("open"))
    return (
        lookup_join(entries, buckets, ["key"], spread_by=["place"])
        .withColumn("other", explode(sequence(lit(0), n_target_blocks - 1)))
        .filter(block != other_block)
        .withColumn(
            "tile", least(block, other_block) * n_blocks + greatest(block, other_block)
        )
    )


def _build_bucket_members(entries: DataFrame, closeness: EditThreshold) -> DataFrame:
    """Return the members of each `key` that has multiple `lines` and at least one `is_indexed` entry.

    Long near duplicates share most of their keys, so identical buckets are deduplicated. Two-line
    buckets ruled out by length alone are dropped. `entries` must be materialized and distinct.
    """
    digests = [F.min("line_id"), bit_xor(xxhash64("line_id"))]
    lengths_compatible = F.max("length") - F.min("length") <= _allowed_edits(
        F.min("length"), closeness
    )
    buckets = entries.groupBy("key").agg(
        F.max("is_indexed").alias("is_indexed"),
        count("*").alias("lines"),
        F.min("length").alias("shortest"),
        lengths_compatible.alias("fits"),
        struct(*digests).alias("digest"),
    )
    by_digest = buckets.filter("is_indexed AND lines > if(fits, 1, 2)").groupBy(
        "digest", "lines"
    )
    unique_buckets = by_digest.agg(
        F.min("key").alias("key"), F.min("shortest").alias("shortest")
    )
    unique_buckets = materialize(unique_buckets.drop("digest"), **_ID_WRITE_OPTIONS)
    if _can_broadcast_ids(unique_buckets):
        return entries.drop("is_indexed").join(broadcast(unique_buckets), "key")
    members = apply_bloom_filter(entries.drop("is_indexed"), unique_buckets, "key")
    return lookup_join(members, unique_buckets, ["key"], spread_by=["line_id"])


def _allowed_edits(length: Column, closeness: EditThreshold) -> Column:
    return least(floor(length / closeness.chars_per_edit), lit(closeness.max_edits))


def _line_weight(block_lines: int) -> Column:
    """Return how much a line counts towards the block size, based on its `length`."""
    return least(ceil(col("length") / _LINE_CHARS), lit(block_lines))


def _with_block_counts(
    members: DataFrame, weights: DataFrame, block_lines: int
) -> DataFrame:
    """Add a `blocks` count to materialized members, derived from their bucket's `weight` (default 1)."""
    n_blocks = ceil(col("weight") / block_lines).alias("blocks")
    oversized = materialize(weights.select("key", n_blocks).filter("blocks > 1"))
    joined = lookup_join(members, oversized, ["key"], "left", spread_by=["line_id"])
    with_blocks = joined.fillna({"blocks": 1})
    # Materialize so that the downstream passes don't each recompute the join.
    return (
        with_blocks
        if oversized.isEmpty()
        else materialize(with_blocks, **_ID_WRITE_OPTIONS)
    )


def _split_oversized_buckets(
    lines: DataFrame, members: DataFrame, closeness: EditThreshold, block_lines: int
) -> DataFrame:
    """Return the members of oversized buckets, re-bucketed by rare n-grams where possible.

    An edit changes at most n of a line's n-grams, so any near match contains one of its nk + 1 rarest.
    A line with too few rare n-grams stays in its buckets and also probes the other lines' n-grams.
    """

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_slices(batches, _CHARS_PER_BATCH):
            keys = LineKeys(chunk["line"], closeness).grams(_NGRAM_CHARS)
            yield from _iter_entry_batches(chunk, keys, is_indexed=False)

    line_ids = materialize(members.select("line_id").distinct())
    texts = _with_text(lines, line_ids).repartition("line_id")
    ngrams = materialize(
        map_batches(
            texts.select("line_id", "length", "line"), extract_ngrams, _ENTRIES_SCHEMA
        )
    )
    counts = ngrams.groupBy("key").count()
    rare_keys = materialize(
        counts.filter(col("count") <= math.ceil(block_lines * _RARE_FRACTION))
    )
    rare_ngrams = lookup_join(ngrams, rare_keys, ["key"], spread_by=["line_id"])

    min_ngrams = _NGRAM_CHARS * _allowed_edits(col("length"), closeness) + 1
    line_window = Window.partitionBy("line_id")
    is_rarest = row_number().over(line_window.orderBy("count", "key")) <= min_ngrams
    rare_ngrams = rare_ngrams.withColumn(
        "moves", count("*").over(line_window) >= min_ngrams
    )
    rare_ngrams = materialize(
        rare_ngrams.withColumn("is_indexed", col("moves") & is_rarest)
    )
    rebucketed_ids = rare_ngrams.filter("moves").select("line_id").distinct()
    remaining = materialize(
        members.drop("lines").join(rebucketed_ids, "line_id", "left_anti")
    )
    sizes = materialize(
        remaining.groupBy("key").agg(count("*").alias("lines")).filter("lines > 1")
    )
    remaining = lookup_join(remaining, sizes, ["key"], spread_by=["line_id"])
    unique_entries = rare_ngrams.groupBy("key", "line_id", "length").agg(
        F.max("is_indexed").alias("is_indexed")
    )
    ngram_members = _build_bucket_members(materialize(unique_entries), closeness).drop(
        "shortest"
    )
    return materialize(remaining.unionByName(ngram_members))


def _first_partners(
    texts: pa.Array, offsets: np.ndarray, closeness: EditThreshold
) -> np.ndarray:
    """Return the index of each row's first earlier, non-identical near match in its tile, or -1."""
    tile_chars = Ragged(pc.utf8_length(texts).to_numpy(), offsets).sums(int)
    sizes = np.diff(offsets)
    sketch_widths = np.where(
        sizes > _UNSKETCHED_LINES, sketch_word_counts(tile_chars / sizes), 0
    )
    matches = np.full(len(texts), -1)
    for width in np.unique(sketch_widths).tolist():
        tile_indices = np.flatnonzero(sketch_widths == width)
        for tiles in chunk_by_size(
            tile_indices, tile_chars[tile_indices], _TILE_CHARS_PER_BATCH
        ):
            rows, batch_offsets = Ragged.of_lengths(
                concat_ranges(offsets[tiles], sizes[tiles]), sizes[tiles]
            )
            batch_matches = _find_first_matches(
                texts.take(rows), batch_offsets, closeness, width
            )
            matches[rows[batch_matches >= 0]] = rows[batch_matches[batch_matches >= 0]]
    return matches


def _find_first_matches(
    texts: pa.Array, offsets: np.ndarray, closeness: EditThreshold, words: int
) -> np.ndarray:
    """Find each row's first match in tiles with a sketch width of `words` (0 disables sketching)."""
    lines = texts.to_pylist()
    text_ids = texts.dictionary_encode().indices.to_numpy()
    encoded = EncodedLines(lines)
    rows = np.arange(len(lines))
    lengths = encoded.lengths
    allowed_edits = closeness.edits(encoded.lengths)
    if words:
        row_chunks = chunk_by_size(
            rows, np.maximum(lengths, 64 * words), _CHARS_PER_BATCH
        )
        line_chunks = [lines[indices[0] : indices[-1] + 1] for indices in row_chunks]
        sketches = np.hstack(
            [build_parity_sketches(chunk, words) for chunk in line_chunks]
        )
        histograms = np.vstack([build_char_histograms(chunk) for chunk in line_chunks])
    pairs_per_batch = min(_PAIRS_PER_BATCH, _SKETCH_WORDS_PER_BATCH // max(words, 1))
    matches = np.full(len(lines), -1)
    next_candidate = np.repeat(offsets[:-1], np.diff(offsets))
    step = 0
    while (is_active := (next_candidate < rows) & (matches[rows] < 0)).any():
        rows = rows[is_active]
        next_candidate = next_candidate[is_active]
        step = min(8 * step, pairs_per_batch // len(rows)) + 1
        counts = np.minimum(rows - next_candidate, step)
        later = np.repeat(rows, counts)
        earlier = concat_ranges(next_candidate, counts)
        limits = np.minimum(allowed_edits[later], allowed_edits[earlier])
        is_candidate = abs(lengths[later] - lengths[earlier]) <= limits
        is_candidate &= text_ids[later] != text_ids[earlier]
        pairs = np.array([later, earlier, limits])[:, is_candidate]
        if words:
            pairs = pairs[:, filter_pairs_by_sketch(sketches, *pairs)]
            pairs = pairs[:, histogram_filter_mask(histograms, *pairs)]
        later, earlier, _ = pairs[:, encoded.within_edits(*pairs)]
        matched_rows, first_indices = np.unique(later, return_index=True)
        matches[matched_rows] = earlier[first_indices]
        next_candidate = next_candidate + counts
    return matches
