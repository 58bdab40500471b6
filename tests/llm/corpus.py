"""Helpers for building small test documents. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "sa", "ri"],
    "bb": ["zür", "gch", "ßen", "öp", "wä", "ne", "scht"],
    "cc": ["да", "не", "ом", "ка", "ры", "ст"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "score",
    "line",
    "key",
    "count",
    "place",
    "term",
    "spans",
    "fingerprint",
]


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows, adding columns with conflicting names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Number the texts from 1, then append null and blank texts, a null ID and a duplicate row."""
    edge_cases = [(-1, None), (-2, ""), (-3, " \n\t"), (None, texts[-1]), (1, texts[0])]
    return [*enumerate(texts, 1), *edge_cases]


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to its connected component by comparing all pairs."""
    components: list[set] = []
    for node in nodes:
        adjacent = [
            comp for comp in components if any(has_edge(node, other) for other in comp)
        ]
        components = [comp for comp in components if comp not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return {node: comp for comp in components for node in comp}
