"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa

from creditloom.llm import queries
from creditloom.llm.embedding_dedup import find_near_duplicate_vectors
from creditloom.llm.projection_forest import ForestConfig, fit_forest
from tests.comparing import assert_matches_reference
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, read_table_rows

NAN, INFINITY = float("nan"), float("inf")


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.coalesce(3).selectExpr(
        "*", "0 AS node", "0 AS row", "0 AS kept", "0 AS usable"
    )


def make_vectors_at_cosine(vectors, cosine, rng):
    """Return one random unit vector per input vector, at exactly the given cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [INFINITY, 1.0],
        [-INFINITY, 1.0],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (1, [1.0, 0.0], 1),
        (2, [5.0, 0.9], 1),
        (3, [5.0, 1.9], 1),
        (4, [1.0, 0.0], 2),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
        (8, [-1.0, -1.0], 1),
        (8, [-1.0, -1.0], 1),
        (None, [-2.0, -2.0], 1),
        (None, [0.0, 1.0], 3),
    ]
    result_df = find_near_duplicate_vectors(embeddings(spark, rows))
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert to_multiset(result_df) == to_multiset(brute_force.cluster_by_cosine(rows))
    assert (3, 1, 1, False) in to_multiset(result_df)


def test_handles_deep_trees_dense_cluster_and_many_duplicates(spark, as_if_large):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(900, 32)) + 0.7
    cluster = make_vectors_at_cosine(np.tile(base[0], (400, 1)), 0.99, rng)
    above_threshold = make_vectors_at_cosine(base[:300], 0.9801, rng)
    below_threshold = make_vectors_at_cosine(base[300:500], 0.9799, rng)
    vectors = np.concatenate(
        [base, cluster, above_threshold, below_threshold, np.tile(base[1], (500, 1))]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = find_near_duplicate_vectors(
        embeddings(spark, rows), plan=ForestConfig(leaf_size=40)
    )
    assert to_multiset(result_df) == to_multiset(brute_force.cluster_by_cosine(rows))


def test_recall_at_threshold_in_forest_sized_for_ten_billion_vectors():
    rng = np.random.default_rng(4)
    config = ForestConfig()
    vectors = rng.normal(size=(2000, 64))
    forest = fit_forest(
        config, config.projections(pa.array(list(vectors))), 10**10, 0.98
    )
    pair_sides = (vectors, make_vectors_at_cosine(vectors, 0.98, rng))
    left_leaves, right_leaves = (
        forest.leaves(pa.array(list(side))).to_pylist() for side in pair_sides
    )
    assert (
        np.mean(
            [
                bool(set(left) & set(right))
                for left, right in zip(left_leaves, right_leaves)
            ]
        )
        > 0.99
    )
    assert not any(
        set(left) & set(right)
        for left, right in zip(left_leaves[:200], left_leaves[1:])
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()


def test_sample_embeddings_match_reference(spark, small_dir):
    rows = read_table_rows(small_dir, "embeddings", "vec_id", "embedding", "label")
    result_df = queries.embedding_duplicates(spark, small_dir)
    assert to_multiset(result_df) == to_multiset(brute_force.cluster_by_cosine(rows))
    assert_matches_reference(result_df, "embedding_duplicates", small_dir)
