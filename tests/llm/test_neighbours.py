"""Test nearest-neighbour search against a brute-force cosine similarity ranking."""

import math

import numpy as np
import pytest

from scorebox.llm import dimension_scan, neighbours, queries
from scorebox.llm.neighbours import (
    SearchConfig,
    measure_recall,
    find_nearest_neighbours,
)
from tests.compare import rows_of
from tests.llm import corpus
from tests.llm.corpus import make_df

EXHAUSTIVE_SEARCH = SearchConfig(
    target_recall=1.0, significance=math.inf, block_rows=40
)


def rank_by_cosine_similarity(
    rows: list[tuple], query_stride: int
) -> dict[int, dict[int, float]]:
    """Map each query ID to all candidate IDs and their cosine similarities, ordered from nearest to farthest."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    rankings = {}
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (vectors * vectors[query]).sum(axis=1) / (norms * norms[query])
        rankings[ids[query]] = {
            ids[index]: scores[index]
            for index in np.lexsort((ids, -scores))
            if index != query
        }
    return rankings


def clustered(count: int, dimensions: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, dimensions))
    vectors = centroids[rng.integers(30, size=count)] + 0.5 * rng.normal(
        size=(count, dimensions)
    )
    return list(enumerate((vectors * rng.uniform(0.01, 100, (count, 1))).tolist()))


@pytest.fixture(params=["sample", "clustered"])
def folder(request, sample_folder, tmp_path) -> str:
    if request.param == "sample":
        return sample_folder
    return corpus.write_corpus(tmp_path, embeddings=clustered(6_000, 100))


def test_recall_order_and_exact_scores(spark, folder):
    expected = rank_by_cosine_similarity(corpus.read_rows(folder, "embeddings"), 50)
    actual = rows_of(queries.neighbour_search(spark, folder))
    assert [row[:2] for row in actual] == [
        (query, rank) for query in sorted(expected) for rank in range(1, 6)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(expected[query][neighbour], abs=1e-14)
        for query, _, neighbour, score in actual
    )
    assert (
        np.mean(
            [
                neighbour in list(expected[query])[:5]
                for query, _, neighbour, _ in actual
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "search",
    [EXHAUSTIVE_SEARCH, SearchConfig(block_rows=40)],
    ids=["exhaustive", "pruned"],
)
def test_blocked_search_handles_skew_from_duplicate_vectors(uncoalesced, search):
    rows = clustered(600, 20)
    rows = [
        (vec_id, rows[0][1] if vec_id % 3 == 0 else vector) for vec_id, vector in rows
    ]
    vectors_df = make_df(uncoalesced, "embeddings", rows)
    actual = rows_of(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 4 = 0"), search
        ),
        "query_id",
        "rank",
        "vec_id",
    )
    expected = [
        (query, *hit)
        for query, scores in rank_by_cosine_similarity(rows, 4).items()
        for hit in enumerate(list(scores)[:5], 1)
    ]
    checked_remainders = range(3) if search is EXHAUSTIVE_SEARCH else [0]
    assert [row for row in actual if row[0] % 3 in checked_remainders] == [
        row for row in expected if row[0] % 3 in checked_remainders
    ]


def test_most_candidates_are_pruned_after_leading_dimensions():
    vectors = np.array([vector for _, vector in clustered(500, 128)])
    column_blocks = dimension_scan.rotate_and_split_columns(
        vectors, np.eye(128, dtype=np.float32)
    )
    unit_vectors = dimension_scan.normalize_rows(vectors)
    distances = 2 - 2 * unit_vectors @ unit_vectors.T
    limits = np.sort(distances, axis=1)[:, 5] + 1e-5
    leading_blocks = [
        *column_blocks[:2],
        *(np.zeros_like(block) for block in column_blocks[2:]),
    ]
    assert (
        len(
            dimension_scan.find_candidate_pairs(
                leading_blocks, leading_blocks, limits, 2.1
            )[0]
        )
        < 0.1 * distances.size
    )
    assert len(
        dimension_scan.find_candidate_pairs(column_blocks, column_blocks, limits, 2.1)[
            0
        ]
    ) >= 0.99 * 6 * len(vectors)


def test_clustered_vectors_need_few_probes(spark):
    rows = clustered(3_000, 32)
    centroids = neighbours._fit_centroids(
        dimension_scan.normalize_rows(np.array([vector for _, vector in rows])), 40
    )
    table = corpus.make_arrow_table("embeddings", rows)
    indexed_df = spark.createDataFrame(
        table.append_column(
            "list", neighbours._assign_lists(centroids, table["embedding"])
        )
    )
    assert (
        neighbours._estimate_probe_count(
            indexed_df, indexed_df, centroids, SearchConfig()
        )
        <= 4
    )


def test_recall_holds_with_centroids_fitted_on_small_sample(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(4_000, 256)).tolist()))
    vectors_df = make_df(spark, "embeddings", rows)
    expected = rank_by_cosine_similarity(rows, 5)
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 5 = 0"),
        SearchConfig(sample_values=500 * 256),
    )
    assert (
        np.mean(
            [
                neighbour in list(expected[query])[:5]
                for query, _, neighbour, _ in rows_of(result_df)
            ]
        )
        >= 0.97
    )


def test_handles_invalid_vectors_duplicate_ids_and_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [3e38, 0]),
        (1, [3e38, 0]),
        (2, [-1, 0]),
        (2, [0, 1e-40]),
        (3, [-2, 0]),
        (None, [1, 0]),
    ]
    vectors_df = corpus.with_conflicting_columns(
        make_df(spark, "embeddings", [*rows, *enumerate(invalid_vectors, 10)])
    )
    assert rows_of(find_nearest_neighbours(vectors_df, vectors_df)) == [
        *((1, 1, 2, 0.0), (1, 2, 3, -1.0)),
        *((2, 1, 1, 0.0), (2, 2, 3, 0.0)),
        *((3, 1, 2, 0.0), (3, 2, 1, -1.0)),
    ]


def test_recall_can_be_measured(spark):
    vectors_df = make_df(spark, "embeddings", clustered(1_000, 24))
    assert 0.9 <= measure_recall(vectors_df, vectors_df.filter("vec_id % 20 = 0")) <= 1


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_empty_result_without_queries_or_candidates(spark, tmp_path, rows):
    result_df = queries.neighbour_search(
        spark, corpus.write_corpus(tmp_path, embeddings=rows)
    )
    assert result_df.collect() == [] and [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
