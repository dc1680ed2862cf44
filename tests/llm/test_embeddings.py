"""Test LSH collision counting against brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dialmart.llm.embeddings import CosineLSH, cluster_embeddings
from dialmart.llm.queries import embedding_components
from tests.llm.corpus import collect_records
from tests.support import assert_same_rows, brute_force_clusters

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random vector with exactly the given cosine similarity to each input vector."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit.shape)
    orthogonal -= (orthogonal * unit).sum(axis=1, keepdims=True) * unit
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors: np.ndarray):
    columns = {"vec_id": range(len(vectors)), "embedding": vectors.tolist()}
    return spark.createDataFrame(pa.table(columns)).withColumn("label", F.lit(0))


def test_collision_threshold_accepts_similar_pairs_and_rejects_unrelated_pairs():
    rng, lsh = np.random.default_rng(1), CosineLSH()
    vectors = rng.standard_normal((1500, 64))
    is_candidate = (
        lsh.collisions(vectors, make_vectors_at_cosine(vectors, 0.93, rng))
        >= lsh.min_collisions
    )
    assert is_candidate.diagonal().mean() > 0.99
    assert (is_candidate.sum() - is_candidate.trace()) / is_candidate.size < 0.001


def test_high_recall_at_threshold_and_no_links_below_it(spark):
    rng = np.random.default_rng(2)
    above, below = rng.standard_normal((2, 400, 64))
    pairs = [
        above,
        make_vectors_at_cosine(above, 0.9301, rng),
        below,
        make_vectors_at_cosine(below, 0.9299, rng),
    ]
    lsh = CosineLSH(cell_size=100)
    result = cluster_embeddings(table(spark, np.vstack(pairs)), lsh).toPandas()
    similar = result[result.vec_id < 800]
    dissimilar = result[result.vec_id >= 800]
    assert similar.n_links.max() == 1 and similar.n_links.mean() > 0.97
    assert (similar.component_id == similar.vec_id % 400)[similar.n_links == 1].all()
    assert dissimilar.n_links.max() == 0 and dissimilar.kept.all()


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(3)
    dense_cluster = make_vectors_at_cosine(
        np.tile(rng.standard_normal(32), (150, 1)), 0.995, rng
    )
    angles = np.arange(12) * 0.2
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)])
    vectors = np.vstack(
        [
            dense_cluster,
            dense_cluster[:1].repeat(99, 0),
            chain,
            rng.standard_normal((50, 32)),
        ]
    )
    vectors = rng.permutation(vectors)

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit @ unit.T >= 0.93
    clusters = brute_force_clusters(np.argwhere(adjacency).tolist())
    expected = [
        (n, int(adjacency[n].sum()) - 1, min_id, n == min_id)
        for n, min_id, _ in clusters
    ]
    lsh = CosineLSH(recall=0.9999, cell_size=20)
    assert_same_rows(cluster_embeddings(table(spark, vectors), lsh), expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)] + [
        (20, [1.0, 0.0], 0),
        (21, [1e300, 1e290], 0),
        (21, [1e-320, -0.0], 0),
        (None, [1.0, 0.0], 0),
        (22, [1.0, 0.0, 0.0], 0),
        (23, [1.0, 0.0], 1),
        (24, [1.0, 0.0], None),
        (25, [1.0, 0.0], None),
    ]
    conflicting_columns = dict.fromkeys(
        ["node", "copies", "kept", "count", "leader"], F.lit("mine")
    )
    result = cluster_embeddings(
        spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(conflicting_columns)
    )
    expected_cluster = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_same_rows(
        result,
        expected_cluster + [(n, 0, n, True) for n in [*range(12), 22, 23, 24, 25]],
    )


def test_clusters_single_precision_vectors_from_parquet(spark, tmp_path):
    rows = [(1, [3.0, 4.0], 0), (2, [0.3, 0.41], 0), (3, [4.0, -3.0], 0)]
    embeddings = spark.createDataFrame(rows, VECTOR_SCHEMA.replace("double", "float"))
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert_same_rows(embedding_components(spark, str(tmp_path)), expected)


def test_empty_input_returns_no_clusters(spark):
    assert (
        collect_records(cluster_embeddings(spark.createDataFrame([], VECTOR_SCHEMA)))
        == []
    )


def test_rejects_invalid_recall():
    with pytest.raises(ValueError):
        CosineLSH(recall=1.0)
