import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyloom.llm import top_k
from tests.support import collect_sorted_tuples


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    return df.selectExpr(
        "*", "'extra' AS norm", "'extra' AS bucket", "'extra' AS score"
    )


def scattered(random):
    return random.normal(size=(400, 3)) * random.lognormal(5, 0.5, size=(400, 1))


def tied(random):
    return random.integers(-1, 2, size=(400, 4))


def huge(random):
    return 10**9 + random.integers(-2, 3, size=(100, 4))


@pytest.mark.parametrize("make", [scattered, tied, huge])
def test_top_k_matches_brute_force(spark, make):
    matrix = make(np.random.default_rng(0)).astype(np.int64)
    expected = []
    for query_id in range(0, len(matrix), 4):
        scores = enumerate((matrix @ matrix[query_id]).tolist())
        top_matches = sorted((-score, n) for n, score in scores if n != query_id)[:3]
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_matches, 1)
        ]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    result_df = top_k.top_k(
        vectors_df,
        vectors_df.filter("vec_id % 4 = 0"),
        3,
        exclude_self=True,
        block_rows=40,
    )
    assert collect_sorted_tuples(result_df) == expected


def test_handles_nulls_duplicates_ragged_vectors_and_overflow(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-3]),
        (2, [9, 9]),
        (3, []),
        (4, [0, 1, 7]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (5, None), (6, [1, None]), (None, [5, 5]), (7, [2**62])]
    )
    result_df = top_k.top_k(vectors_df, vectors_df.filter("vec_id IN (1, 5, 6, 7)"))
    assert collect_sorted_tuples(result_df) == [
        *[(1, 1, 7, 2**62), (1, 2, 1, 5), (1, 3, 4, 2), (1, 4, 3, 0), (1, 5, 2, -3)],
        *[
            (7, 1, 7, 2**63 - 1),
            (7, 2, 1, 2**62),
            (7, 3, 3, 0),
            (7, 4, 4, 0),
            (7, 5, 2, 1 - 2**63),
        ],
    ]


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    values = [0.5, -0.0001, float("nan"), float("inf"), 1e38, None]
    embeddings_df = spark.createDataFrame([(values,)], "embedding array<float>")
    result_df = embeddings_df.select(top_k.quantize(col("embedding"), 1024))
    assert collect_sorted_tuples(result_df) == [
        ([512, -1, None, None, 2**63 - 1, None],)
    ]
