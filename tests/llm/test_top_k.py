import math

import duckdb
import numpy as np
import pytest

from newsift.llm import queries
from newsift.llm.kernels.ball_tree import NO_SCORE, BallTree
from newsift.llm.top_k import quantize, top_inner_products
from newsift.session import create_small_dataframe
from tests.helpers import evaluate_expression
from tests.llm.made_up import sort_by_repr, with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, vector array<double>")
    )


def brute_force_top_k(query_ids, vectors, k):
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(int(x) * int(y) for x, y in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, match_id, scores[match_id])
            for rank, match_id in enumerate(top_ids, 1)
        ]
    return sort_by_repr(results)


@pytest.mark.parametrize("options", [{}, {"shard_rows": 70, "block_rows": 9}])
def test_ties_and_edge_cases_match_brute_force_across_shard_and_block_sizes(
    spark, options
):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-3, 4, (500, 4)).tolist())
    )
    vectors |= {1000 + n: [3, 3, 3, 3] for n in range(250)}
    vectors |= {-20: [0, 0, 0, 0], -40: [], -60: [9]}
    vectors |= {-80: [1, 0, 0, 0, 2**30 + 1], -1: [0] * 4 + [2**30 + 1]}
    rows = [*vectors.items(), (20, vectors[20]), (None, [9, 9, 9, 9]), (2000, None)]
    query_df = table(spark, rows).filter("vec_id % 20 = 0")
    result_df = top_inner_products(query_df, table(spark, rows), 5, **options)
    assert sort_by_repr(result_df.collect()) == brute_force_top_k(
        [n for n in vectors if n % 20 == 0], vectors, 5
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    two_row_df = table(spark, [(1, [1e30]), (2, [-1e30])])
    empty_df = table(spark, [])
    actual = sort_by_repr(top_inner_products(two_row_df, two_row_df, 5).collect())
    assert actual == [(1, 1, 2, NO_SCORE + 1), (2, 1, 1, NO_SCORE + 1)]
    assert (
        top_inner_products(two_row_df, empty_df, 5).isEmpty()
        and top_inner_products(empty_df, two_row_df, 5).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.999, -0.001, 0.5, 2.5 / 256],
        [1.0, None],
        [math.nan],
        [-math.inf],
        None,
        [],
    ]
    results = evaluate_expression(
        spark, lambda vector: quantize(vector, 256), vectors, "array<float>"
    )
    assert results == [[255, -1, 128, 2], None, None, None, None, []]


def test_bounds_and_shared_score_thresholds_prune_most_inner_products():
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 100, (20, 8)).repeat(400, axis=0)
    vectors = np.floor(centres + rng.normal(0, 3, (8000, 8)))
    ids, product_counts = np.arange(8000), []
    for min_score in (NO_SCORE, 10**6):
        tree = BallTree(ids, vectors)
        tree.search(ids[::400], vectors[::400], np.full(20, min_score), 5)
        product_counts.append(tree.products)
    assert product_counts[0] < 20 * 8000 / 2 and product_counts[1] == 0


def test_stored_embeddings_match_reference_sql(spark, medium):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium}/embeddings.parquet").create_view("embeddings")
    expected = connection.execute(queries.BEST_MATCHES_SQL).fetchall()
    assert expected and sort_by_repr(
        queries.best_matches(spark, medium).collect()
    ) == sort_by_repr(expected)
