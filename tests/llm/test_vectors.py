import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.brute_force import find_component_ids
from tests.llm.corpora import embeddings, collect_multiset, with_conflicting_columns
from wakeline.llm.bit_slices import SlicedBlock
from wakeline.llm.embedding_dedup import (
    EmbeddingDedupSettings,
    find_near_duplicate_embeddings,
)
from wakeline.llm.multi_index import MultiIndex
from wakeline.llm.top_k import build_index, search

EMBEDDING_DIM = 24


def make_vector_rows():
    """Build edge cases and clusters near the similarity threshold, one with a third of the rows."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, EMBEDDING_DIM))
    cluster_ids = np.concatenate([np.zeros(300, int), rng.integers(150, size=600)])
    points = centroids[cluster_ids] + rng.normal(
        scale=0.27, size=(len(cluster_ids), EMBEDDING_DIM)
    )
    rows = [
        (vec_id, point.tolist(), int(cluster_ids[vec_id] % 2))
        for vec_id, point in enumerate(points)
    ]
    base = rows[400][1]
    edge_cases = [
        None,
        [],
        [0.0] * EMBEDDING_DIM,
        [None, *base[1:]],
        [math.nan, *base[1:]],
        [math.inf, *base[1:]],
    ]
    edge_cases += [base, [2 * value for value in base], base[:7]]
    rows += [
        (1000 + i, vector, rows[400][2]) for i, vector in enumerate(edge_cases * 2)
    ]
    return [
        *rows,
        (2000, base, None),
        (2001, base, None),
        (2002, base, 9),
        (None, base, rows[400][2]),
    ]


def is_finite(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def groups_by_brute_force(rows):
    valid_rows = [
        row for row in rows if None not in row and is_finite(row[1]) and any(row[1])
    ]
    unit_vectors = np.array(
        [
            np.pad(v, (0, EMBEDDING_DIM - len(v))) / np.linalg.norm(v)
            for _, v, _ in valid_rows
        ]
    )
    edges = [
        (valid_rows[a][0], valid_rows[b][0])
        for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.93)
        if a != b
        and valid_rows[a][2] == valid_rows[b][2]
        and len(valid_rows[a][1]) == len(valid_rows[b][1])
    ]
    component_ids = find_component_ids([row[0] for row in rows], edges)
    degrees = Counter(a for a, _ in edges)
    return Counter(
        (
            vec_id,
            degrees[vec_id],
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id, _, _ in rows
    )


@pytest.mark.parametrize(
    "tiles", [{}, {"tile_vectors": 100}, {"tile_components": 200 * EMBEDDING_DIM}]
)
def test_edges_are_counted_once_regardless_of_tile_size(spark, tiles):
    rows = make_vector_rows()
    exact_settings = EmbeddingDedupSettings(target_recall=1.0, **tiles)
    groups = find_near_duplicate_embeddings(
        with_conflicting_columns(embeddings(spark, rows)), exact_settings
    )
    assert groups.measured_recall == 1.0
    assert collect_multiset(groups.rows, "*") == groups_by_brute_force(rows)


def test_probing_few_cells_meets_target_recall_without_false_positives(spark):
    rows = make_vector_rows()
    approx_settings = EmbeddingDedupSettings(
        target_recall=0.92, sample_vectors=400, recall_queries=150
    )
    groups = find_near_duplicate_embeddings(embeddings(spark, rows), approx_settings)
    expected = {vec_id: degree for vec_id, degree, _, _ in groups_by_brute_force(rows)}
    actual = dict(groups.rows.select("vec_id", "n_links").collect())
    assert groups.visited_cells < 18 and groups.measured_recall >= 0.92
    assert all(actual[vec_id] <= degree for vec_id, degree in expected.items())
    assert sum(actual.values()) >= 0.92 * sum(expected.values())


def test_cell_with_thousands_of_near_duplicates_keeps_all_edges(spark):
    points = 1 + np.random.default_rng(0).normal(scale=1e-9, size=(4500, 8))
    embeddings_df = embeddings(
        spark, [(vec_id, point.tolist(), 0) for vec_id, point in enumerate(points)]
    )
    groups = find_near_duplicate_embeddings(
        embeddings_df, EmbeddingDedupSettings(recall_queries=16)
    )
    assert collect_multiset(groups.rows, "n_links", "component_id") == {(4499, 0): 4500}


def test_duplicate_rows_match_each_other(spark):
    groups = find_near_duplicate_embeddings(
        embeddings(spark, [(4, [1.0], 0)] * 2 + [(5, [3.0], 0)])
    )
    assert collect_multiset(groups.rows, "*") == {
        (4, 2, 4, True): 2,
        (5, 2, 4, False): 1,
    }


def test_traversal_visits_cells_by_distance():
    points = np.random.default_rng(1).normal(size=(200, 6))
    index = MultiIndex.fit(points, 7, seed=0)
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    expected = np.argsort(((points[:, None] - centroids) ** 2).sum(axis=2), axis=1)
    for count in (1, 5, 49):
        assert np.array_equal(index.nearest_cells(points, count), expected[:, :count])
    assert index.visit_numbers(points[0], expected[0]).tolist() == list(range(1, 50))


@pytest.mark.parametrize("steps", [1, 1000], ids=["many ties", "few ties"])
def test_last_cell_determines_all_visited_cells(steps):
    points = (
        np.random.default_rng(2).integers(-steps, steps + 1, size=(300, 4)) / steps / 2
    )
    index = MultiIndex.fit(points, 12, seed=0)
    for count in (1, 2, 17, 144):
        cells = index.nearest_cells(points, count)
        expected_mask = (cells[:, :, None] == np.arange(144)).any(axis=1)
        assert np.array_equal(
            index.visits(points, cells[:, -1], np.arange(144)), expected_mask
        )


@pytest.mark.parametrize(("block_rows", "task_queries"), [(16_384, 2_048), (70, 4)])
def test_search_matches_brute_force(spark, block_rows, task_queries):
    rows = [
        *make_vector_rows(),
        (3000, [1e6] * EMBEDDING_DIM, 0),
        *[(3001, [0.5] * EMBEDDING_DIM, 0)] * 2,
    ]
    valid_rows = [
        (vec_id, v) for vec_id, v, _ in rows if vec_id is not None and is_finite(v)
    ]
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    expected = Counter()
    for query_id, query in dict(quantized).items():
        if query_id % 100 == 0 or query_id > 1000:
            scored = [
                (-math.sumprod(query[: len(v)], v[: len(query)]), vec_id)
                for vec_id, v in quantized
            ]
            top_k = sorted(pair for pair in scored if pair[1] != query_id)[:10]
            expected.update(
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k, 1)
            )
    embeddings_df = with_conflicting_columns(embeddings(spark, rows))
    queries_df = embeddings_df.filter(
        "vec_id % 100 = 0 or vec_id > 1000 or vec_id is null"
    )
    index = build_index(embeddings_df, block_rows=block_rows)
    actual_df = search(index, queries_df, 10, task_queries=task_queries)
    assert collect_multiset(actual_df, "*") == expected


@settings(deadline=None)
@given(
    st.sampled_from([2, 1000, 2**61]).flatmap(
        lambda bound: arrays(np.int64, (70, 3), elements=st.integers(-bound, bound))
    ),
    st.integers(1, 80),
)
def test_bitmap_arithmetic_is_exact_and_breaks_ties_by_row(vectors, k):
    rows, scores = SlicedBlock.of(vectors).top(vectors[0], k, np.arange(70) > 0)
    exact_scores = vectors.astype(object) @ vectors[0].astype(object)
    top_k = sorted(range(1, 70), key=lambda row: -exact_scores[row])[:k]
    assert dict(zip(rows.tolist(), scores)) == {row: exact_scores[row] for row in top_k}


def test_empty_table(spark):
    empty_df = embeddings(spark, [])
    assert find_near_duplicate_embeddings(empty_df).rows.collect() == []
    assert search(build_index(empty_df), empty_df, 10).collect() == []
