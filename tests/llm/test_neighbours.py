"""Test multi-index nearest-neighbour search against brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.multi_index import Codebooks
from millrace.llm.neighbours import MultiIndex
from tests.compare import collect_rows
from tests.llm.corpora import table, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )


def compute_recall(results, vectors):
    """Return recall@10, asserting that the reported distances are exact and sorted."""
    hits = 0
    query_ids = sorted({row[0] for row in results})
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
        ranks, ids, scores = zip(
            *(row[1:] for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, 11)) and query_id not in ids
        assert list(zip(scores, ids, strict=True)) == sorted(
            (distances[vec_id], vec_id) for vec_id in ids
        )
        hits += len(
            set(ids)
            & set(
                [
                    vec_id
                    for vec_id in np.argsort(distances, kind="stable")
                    if vec_id != query_id
                ][:10]
            )
        )
    return hits / (10 * len(query_ids))


def test_cells_are_traversed_by_summed_distance():
    rng = np.random.default_rng(1)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    order = list(codebooks.traverse(query))
    assert order == np.argsort(((centroids - query) ** 2).sum(axis=1)).tolist()
    assert order[0] == codebooks.cells_of(query[None])[0]


@pytest.mark.parametrize(("clusters", "most_visited"), [(1, 0.8), (40, 0.15)])
def test_recall_with_partial_index_scan(spark, clusters, most_visited):
    rng = np.random.default_rng(2)
    centroids = 4 * rng.normal(size=(clusters, 32))
    vectors = centroids[rng.integers(clusters, size=4000)] + rng.normal(size=(4000, 32))
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = MultiIndex.build(vectors_df, block_size=500)
    assert index.entries.count() == 4000
    assert index.entries_to_visit(10, 0.95) < most_visited * 4000
    queries_df = vectors_df.filter(F.col("vec_id") % 50 == 0)
    result_df = index.search(queries_df)
    assert (
        0.9
        <= compute_recall(collect_rows(result_df), vectors)
        == pytest.approx(index.measure_recall(queries_df, result_df))
    )


def test_splits_skewed_cell_across_blocks_and_breaks_ties_by_lowest_id(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = MultiIndex.build(vectors_df, block_size=40)
    assert (
        max(count for _, count in collect_rows(index.entries.groupBy("block").count()))
        < 80
    )
    assert (
        compute_recall(
            collect_rows(index.search(vectors_df.filter(F.col("vec_id") % 6 == 0))),
            vectors,
        )
        == 1
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = embeddings(spark, rows)
    assert collect_rows(MultiIndex.build(vectors_df).search(vectors_df)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    vectors_df = embeddings(spark, rows)
    assert collect_rows(MultiIndex.build(vectors_df).search(vectors_df)) == []
