import math

import numpy as np
import pyarrow as pa
import pytest

from catalogspark.llm.embedding_dedup import SearchSettings, embedding_duplicates
from catalogspark.llm.queries import embedding_groups
from catalogspark.llm.small_world import HnswGraph
from tests.llm.corpora import collect_by_id, connected_components, with_dirty_data
from tests.support import read_stored_rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def create_embeddings_df(spark, vectors):
    columns = [
        pa.array(range(len(vectors)), pa.int64()),
        pa.array(vectors, pa.list_(pa.float64())),
    ]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def brute_force(vectors):
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    edges = np.argwhere(np.triu(is_similar, 1)).tolist()
    component_ids = connected_components(range(len(vectors)), edges)
    return is_similar.sum(axis=1) - 1, np.array(list(component_ids.values()))


def collect_results(df):
    table = df.orderBy("vec_id").toArrow()
    return (
        table["n_links"].to_numpy(),
        table["component_id"].to_numpy(),
        table.to_pylist()[0],
    )


def generate_near_threshold_pairs(num_pairs, dimension):
    rng = np.random.default_rng(3)
    points = l2_normalize(rng.normal(size=(num_pairs, dimension)))
    return np.vstack(
        [points, points + 0.46 * l2_normalize(rng.normal(size=points.shape))]
    )


def test_hnsw_search_finds_nearest_neighbour():
    rng = np.random.default_rng(0)
    points, queries = (
        l2_normalize(rng.normal(size=(n, 24))).astype("f4") for n in (3000, 200)
    )
    graph = HnswGraph.build(points, degree=16, beam=48)
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    nearest = np.concatenate(
        [hits[:, 0] for _, hits in graph.search(queries, 32, cosine=-1)]
    )
    assert np.mean(nearest == (queries @ points.T).argmax(axis=1)) >= 0.95


def test_sample_embeddings_match_brute_force(spark, small_dir):
    rows = sorted(
        read_stored_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected, _ = brute_force(np.array([row["embedding"] for row in rows]))
    assert (
        collect_results(embedding_groups(spark, small_dir))[0].tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("beam, degree", [(32, 16), (1, 4)])
def test_beam_widens_until_near_threshold_pairs_are_found(spark, beam, degree):
    vectors = generate_near_threshold_pairs(2000, 64)
    settings = SearchSettings(
        shard_size=900, partners_per_pass=2, first_beam=beam, degree=degree
    )
    link_counts, _, audit = collect_results(
        embedding_duplicates(create_embeddings_df(spark, list(vectors)), 0.9, settings)
    )
    expected, _ = brute_force(vectors)
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.97 * expected.sum() > 2000
    assert audit["audited_recall"] >= 0.95 and audit["widest_beam"] > 1


def test_large_exact_and_near_duplicate_clusters_match_brute_force(spark, no_broadcast):
    rng = np.random.default_rng(4)
    centre, offset = np.eye(32)[:2]
    clusters = [
        c + 0.002 * rng.normal(size=(300, 32)) for c in (centre, centre + 0.4 * offset)
    ]
    angles = np.arange(0, 3, 0.3)[:, None]
    chain = np.cos(angles) * np.eye(32)[5] + np.sin(angles) * np.eye(32)[6]
    duplicates = np.tile(chain[3], (400, 1))
    vectors = rng.permutation(
        np.vstack([*clusters, chain, duplicates, rng.normal(size=(500, 32))])
    )
    link_counts, component_ids, _ = collect_results(
        embedding_duplicates(create_embeddings_df(spark, list(vectors)))
    )
    assert [link_counts.tolist(), component_ids.tolist()] == [
        expected.tolist() for expected in brute_force(vectors)
    ]


def test_handles_edge_case_vectors_and_dirty_data(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    valid_vectors = [
        [1.0, 0.0],
        [1.0, -0.0],
        [1e300, 1e299],
        [1e-300, 0.0],
        [-1.0, 0.0],
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [2.0],
        [3.0],
    ]
    actual = collect_by_id(
        embedding_duplicates(
            with_dirty_data(
                create_embeddings_df(spark, [*valid_vectors, *invalid_vectors * 2])
            )
        )
    )
    expected_valid = [
        (3, 0),
        (3, 0),
        (3, 0),
        (3, 0),
        (0, 4),
        (1, 5),
        (1, 5),
        (1, 7),
        (1, 7),
    ]
    expected = [*expected_valid, *((0, vec_id) for vec_id in range(9, 21))]
    assert [actual[vec_id][1:3] for vec_id in sorted(actual)] == expected
    assert all(
        row.kept == (vec_id == row.component_id) for vec_id, row in actual.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicates(create_embeddings_df(spark, [])).collect() == []


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 2.0**-13]), (3, [1.0, -0.0])]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    result_df = embedding_duplicates(embeddings_df, threshold=1 - 1e-9)
    assert dict(result_df.select("vec_id", "component_id").collect()) == {
        1: 1,
        2: 2,
        3: 1,
    }
