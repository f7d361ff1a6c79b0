import numpy as np
import pytest

from tests.llm.rows import (
    VECTOR_SCHEMA,
    brute_force_components,
    table,
    collect_sorted_tuples,
)
from twinframe.llm import embedding_dedup, link_similar_vectors

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


@pytest.fixture(scope="module")
def rows():
    """Generate clusters with cosine similarities above and below 0.98.

    Also includes a transitive chain, exact duplicates and invalid vectors.
    """
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((25, 20))
    cluster_ids = [0] * 120 + [*rng.integers(25, size=200)]
    vectors = [
        centroids[cluster_id] + 0.14 * rng.standard_normal(20)
        for cluster_id in cluster_ids
    ]
    vectors += [centroids[0] + 0.08 * rng.standard_normal(20) for _ in range(80)]
    vectors += [
        np.cos(step / 6) * centroids[1] + np.sin(step / 6) * centroids[2]
        for step in range(15)
    ]
    vectors += [vectors[3]] * 6 + [
        vectors[4] * 1e30,
        np.ones(3),
        np.ones(3),
        np.ones(3) * 2,
    ]
    vectors = [vector.astype(np.float32).tolist() for vector in vectors]
    for invalid_vector in (
        None,
        [],
        [0.0] * 20,
        [None] + [1.0] * 19,
        [np.nan] * 20,
        [np.inf] * 20,
    ):
        vectors += [invalid_vector] * 3
    ids = rng.permutation(len(vectors)).tolist()
    records = [
        (vec_id, vector, n % 2) for n, (vec_id, vector) in enumerate(zip(ids, vectors))
    ]
    return records + [
        records[0],
        (None, vectors[0], 0),
        (900, vectors[0], None),
        (901, vectors[0], None),
    ]


def brute_force_dedup(rows, threshold):
    def to_unit_vector(vec_id, vector, label):
        values = np.array(vector or [], float)
        is_valid = (
            None not in (vec_id, label) and np.isfinite(values).all() and values.any()
        )
        return values / np.linalg.norm(values) if is_valid else None

    unit_vectors = [to_unit_vector(*row) for row in rows]

    def is_linked(i, j):
        if (
            unit_vectors[i] is None
            or unit_vectors[j] is None
            or rows[i][2] != rows[j][2]
        ):
            return False
        return (
            len(unit_vectors[i]) == len(unit_vectors[j])
            and unit_vectors[i] @ unit_vectors[j] >= threshold
        )

    return brute_force_components([row[0] for row in rows], is_linked)


@pytest.mark.parametrize(
    "threshold, block_dims, room_size", [(0.98, 8, 1_500), (0.98, 3, 12), (0.6, 8, 40)]
)
def test_matches_brute_force(spark, rows, threshold, block_dims, room_size):
    vectors_df = table(spark, rows, VECTOR_SCHEMA, clashing="key id scope kept n_links")
    result_df = link_similar_vectors(vectors_df, threshold, block_dims, room_size)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == brute_force_dedup(
        rows, threshold
    )
    assert set(collect_sorted_tuples(result_df, "key", "id", "scope")) == {
        ("extra",) * 3
    }


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("No tile should be needed")

    monkeypatch.setattr(embedding_dedup, "_cosines", fail_if_called)
    vectors_df = spark.range(10_000).selectExpr(
        "id AS vec_id", "array(3D, 1D, 1 + id / 1e9, 2D) AS embedding", "0 AS label"
    )
    counts_df = (
        link_similar_vectors(vectors_df).groupBy("n_links", "component_id").count()
    )
    assert collect_sorted_tuples(counts_df, "*") == [(9_999, 0, 10_000)]


def test_empty_table(spark):
    assert (
        collect_sorted_tuples(
            link_similar_vectors(table(spark, [], VECTOR_SCHEMA)), *RESULT_COLUMNS
        )
        == []
    )
