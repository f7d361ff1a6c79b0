import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.rows import VECTOR_SCHEMA, sort_rows, table, collect_sorted_tuples
from twinframe.llm import top_k_search
from twinframe.llm.top_k import SortedLists, quantize

INTEGER_VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<BIGINT>"
RESULT_COLUMNS = ["query_id", "rank", "vec_id", "score"]


def brute_force_top_k(vectors, query_ids, k):
    hits = []
    for query_id in query_ids:
        scored = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        hits += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sort_rows(hits)


@pytest.mark.parametrize("largest, k", [(1, 20), (30, 7), (2**28, 5), (5, 1_000)])
def test_matches_brute_force(spark, largest, k):
    values = np.random.default_rng(k).integers(-largest, largest + 1, (300, 10))
    vectors = dict(enumerate(values.tolist()))
    vectors |= dict.fromkeys(range(300, 400), vectors[5]) | {
        400: [],
        401: [3],
        405: [0] * 12,
    }
    null_rows = [(None, [1]), (500, None), (505, [1, None])]
    df = table(
        spark,
        [*vectors.items(), (5, vectors[5]), *null_rows],
        INTEGER_VECTOR_SCHEMA,
        "shard rank score",
    )
    result_df = top_k_search(
        df.filter("vec_id % 5 = 0"), df, k, shard_size=150, block_size=30
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 5 == 0]
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        vectors, query_ids, k
    )


def test_scores_saturate_on_int64_overflow(spark):
    df = table(
        spark, [(1, [-(2**63)]), (2, [-(2**40)]), (3, [2])], INTEGER_VECTOR_SCHEMA
    )
    result_df = top_k_search(df.filter("vec_id = 2"), df)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (2, 1, 1, 2**63 - 1),
        (2, 2, 3, -(2**41)),
    ]


def test_dominant_candidate_terminates_scan_early():
    candidates = np.random.default_rng(1).integers(-1_000, 1_000, (4_000, 8))
    candidates[77] = 50_000
    candidates[[5, 9], 0] = -60_000
    candidates[[5, 9], 1] = 1, 2
    queries = np.array([[1] * 8, [-1, 1] + [0] * 6])
    top_indices, scan_depths = SortedLists(candidates, 8).winners(queries, 1)
    assert top_indices.tolist() == [[77], [9]]
    assert scan_depths[0] < len(candidates) / 50 < scan_depths[1]


def test_sparse_vectors_terminate_scan_early():
    rng = np.random.default_rng(2)
    candidates = rng.integers(-60, 60, (2_000, 40)) * (rng.random((2_000, 40)) < 0.03)
    queries = rng.integers(-60, 60, (200, 40))
    top_indices, scan_depths = SortedLists(candidates, 60 * 40).winners(queries, 5)
    expected = np.argsort(-queries @ candidates.T, axis=1, kind="stable")[:, :5]
    assert top_indices.tolist() == np.sort(expected).tolist()
    assert scan_depths.max() <= len(candidates) / 16


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.99], [float("nan")], [float("-inf")], [None], None]
    df = table(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    quantized_df = df.withColumn("steps", quantize(col("embedding"), 64))
    assert [
        row[1] for row in collect_sorted_tuples(quantized_df, "vec_id", "steps")
    ] == [[32, -1, 63], *[None] * 4]


def test_empty_tables(spark):
    empty_df = table(spark, [], INTEGER_VECTOR_SCHEMA)
    one_row_df = table(spark, [(1, [])], INTEGER_VECTOR_SCHEMA)
    for queries, candidates in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ):
        assert (
            collect_sorted_tuples(top_k_search(queries, candidates), *RESULT_COLUMNS)
            == []
        )
