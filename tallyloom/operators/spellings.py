"""Fuzzy matching of misspelled payee names, so that spending is aggregated per canonical payee."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    overlay,
    sequence,
    sha2,
    sqrt,
    struct,
    substr,
    when,
)

from tallyloom.functions.money import is_debit, total
from tallyloom.operators.components import connected_components
from tallyloom.operators.payees import with_payee
from tallyloom.operators.skew import lookup_join, ensure_parallelism
from tallyloom.sources.scratch import materialize

# Matches any single character. Payee names are truncated at the first #, so none contains it.
_WILDCARD = "#"
_MIN_BLOCK_LENGTH = 64


def cluster_payees(facts: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster payees linked by single-character edits and pick each cluster's most used spelling.

    Names shorter than `min_length` are never merged, since one edit often gives a different payee.
    """
    payee_counts = (
        with_payee(facts).groupBy("payee").agg(count("*").alias("transactions"))
    )
    payees = materialize(payee_counts.withColumn("node", monotonically_increasing_id()))
    edges = _build_single_edit_edges(payees.filter(length("payee") >= min_length))
    members = payees.join(connected_components(edges), "node", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        min_by("payee", struct(-col("transactions"), "payee")).alias("canonical_payee"),
        count("*").alias("cluster_size"),
    )
    resolved = lookup_join(members, clusters, ["component"], spread_by=["node"])
    return resolved.select("payee", "transactions", "canonical_payee", "cluster_size")


def compute_merged_payee_spending(facts: DataFrame) -> DataFrame:
    """Aggregate debits per canonical payee, including its misspelled variants."""
    by_spelling = with_payee(facts.filter(is_debit())).groupBy("payee")
    return (
        by_spelling.agg(count("*").alias("debits"), total("amount").alias("spent"))
        .join(cluster_payees(facts), "payee")
        .groupBy("canonical_payee")
        .agg(
            count("*").alias("spellings"),
            F.sum("debits").alias("debits"),
            total("spent").alias("total_spent"),
        )
    )


def _build_single_edit_edges(payees: DataFrame) -> DataFrame:
    """Build edges that connect exactly the payees linked by single-character edits.

    Each name generates patterns by substituting or inserting a wildcard at each position. Two
    names have edit distance 1 if and only if they share a pattern. Linking each name to the
    pattern's lowest node id connects them all without enumerating every pair.
    """
    patterns = _generate_wildcard_patterns(payees)
    shared_patterns = materialize(
        patterns.groupBy("pattern")
        .agg(F.min("node").alias("neighbour"), count("*").alias("names"))
        .filter(col("names") > 1)
        .drop("names")
    )
    edges = lookup_join(patterns, shared_patterns, ["pattern"], spread_by=["node"])
    return edges.select("node", "neighbour")


def _generate_wildcard_patterns(payees: DataFrame) -> DataFrame:
    """Generate each name's wildcard patterns, pruning most that cannot match another name.

    Generating them all takes time and space quadratic in the name's length. Long names are split
    into blocks instead, and a block is expanded only if another name has the same `rest` hash.
    """
    is_long = length("payee") >= _MIN_BLOCK_LENGTH
    payees = ensure_parallelism(payees, "node")
    blocks = materialize(_split_name_blocks(payees.filter(is_long)))
    unmatched_hashes = blocks.groupBy("rest").count().filter(col("count") == 1)
    candidate_blocks = lookup_join(
        blocks, unmatched_hashes, ["rest"], "left_anti", spread_by=["node"]
    )
    wildcarded = overlay("letters", lit(_WILDCARD), "place", "covered")
    return (
        _split_name_blocks(payees.filter(~is_long))
        .unionByName(candidate_blocks)
        .withColumn("place", explode(sequence(lit(1), "width")))
        .select("node", concat_ws("", "rest", wildcarded).alias("pattern"))
    )


def _split_name_blocks(payees: DataFrame) -> DataFrame:
    """Split names into blocks for wildcard expansion, hashing any remaining text into `rest`."""
    name, size, start, width = map(col, ("payee", "size", "start", "width"))
    # An inserted wildcard replaces no character, so the pattern is one character longer.
    inserted = 1 - col("covered")
    block_length = greatest(sqrt(size).cast("int"), lit(_MIN_BLOCK_LENGTH))
    prefix = left(name, start - 1)
    suffix = substr(name, start + width - inserted)
    rest_hash = when(width < size, sha2(concat(prefix, lit(_WILDCARD), suffix), 256))
    block_text = substr(name, start, width - inserted)
    return (
        payees.withColumn("covered", explode(lit([0, 1])))
        .withColumn("size", length(name) + inserted)
        .withColumn("start", explode(sequence(lit(1), size, block_length)))
        .withColumn("width", least(block_length, size - start + 1))
        .select(
            "node",
            "covered",
            "width",
            rest_hash.alias("rest"),
            block_text.alias("letters"),
        )
    )
