import numpy as np
import pytest

from starforge.llm import maxscore, multi_index, queries
from tests.llm.samples import read_table_rows, with_conflicting_columns
from tests.support import to_multiset


def create_vector_df(spark, rows, element_type):
    df = spark.createDataFrame(rows, f"vec_id long, vector array<{element_type}>")
    return with_conflicting_columns(df).coalesce(2)


def brute_force(entries, query_rows, k, score_fn):
    hits = []
    for query_id, query in query_rows:
        scored = sorted(
            (-score_fn(query, v), vec_id) for vec_id, v in entries if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(scored[:k], 1)
        ]
    return hits


def inner_product(one, other):
    return sum(a * b for a, b in zip(one, other))


def cosine_similarity(one, other):
    return inner_product(one, other) / np.linalg.norm(one) / np.linalg.norm(other)


def assert_recall(result, entries, query_rows, min_recall):
    ground_truth = brute_force(entries, query_rows, 5, cosine_similarity)
    vectors_by_id = dict(entries)
    assert sorted(row[:2] for row in result) == sorted(hit[:2] for hit in ground_truth)
    assert sorted(result) == sorted(
        result, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for query_id, _, vec_id, score in result:
        assert score == pytest.approx(
            cosine_similarity(vectors_by_id[query_id], vectors_by_id[vec_id]), abs=1e-12
        )
    true_positives = {(row[0], row[2]) for row in result} & {
        (hit[0], hit[2]) for hit in ground_truth
    }
    assert len(true_positives) >= min_recall * len(ground_truth)


@pytest.mark.parametrize("values", [range(-90, 90), (-1, 0, 1), (0, 0, 0, 0, 0, 3, 40)])
def test_maxscore_matches_brute_force_with_ties_across_shards(spark, values):
    entries = list(
        enumerate(np.random.default_rng(1).choice(values, (900, 8)).tolist(), -5)
    )
    query_rows = [*entries[::60], (5000, [0] * 8), (5001, [-1] * 8)]
    result = maxscore.search_top_k(
        create_vector_df(spark, entries, "long"),
        create_vector_df(spark, query_rows, "int"),
        5,
        100,
        7,
    )
    assert to_multiset(result.collect()) == to_multiset(
        brute_force(entries, query_rows, 5, inner_product)
    )


def test_maxscore_handles_edge_case_rows_and_fewer_than_k_entries(spark):
    valid_rows = [
        (1, [2, -3]),
        (2, [-1]),
        (3, []),
        (4, [2**40 + 1, 5, 7]),
        (5, [2**20 + 1, 0]),
    ]
    df = create_vector_df(
        spark,
        [*valid_rows, valid_rows[0], (6, None), (7, [1, None]), (None, [9, 9])],
        "long",
    )
    assert to_multiset(maxscore.search_top_k(df, df, 9).collect()) == to_multiset(
        brute_force(valid_rows, valid_rows, 9, inner_product)
    )


def test_cells_are_ordered_by_summed_distance():
    first_distances, second_distances = np.random.default_rng(1).random((2, 9))
    expected_order = np.argsort(
        np.add.outer(first_distances, second_distances).ravel()
    ).tolist()
    assert (
        list(multi_index.iter_cells_by_distance(first_distances, second_distances))
        == expected_order
    )


def test_multi_index_handles_skew_from_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 11))
    vectors[::3] = vectors[0]
    entries = list(enumerate(vectors.tolist()))
    index = multi_index.build_index(
        create_vector_df(spark, entries, "double"), fitting_rows=400
    )
    assert index.sizes.sum() == len(entries)
    query_rows = entries[::50]
    query_df = create_vector_df(spark, query_rows, "double")
    result = multi_index.search_nearest(
        index, query_df, 5, shard_rows=100, block_queries=16
    ).collect()
    assert_recall(result, entries, query_rows, 0.9)
    assert [row.vec_id for row in sorted(result)[:5]] == [3, 6, 9, 12, 15]


def test_multi_index_handles_edge_case_rows_and_fewer_than_k_entries(spark):
    valid_rows = [(1, [1.0, 2.0, 3.0]), (2, [-1.0]), (3, [0.0, 4.0, 0.5])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf")],
    ]
    df = create_vector_df(
        spark,
        [*valid_rows, valid_rows[0], (None, [1.0]), *enumerate(invalid_vectors, 10)],
        "float",
    )
    result = multi_index.search_nearest(multi_index.build_index(df), df, 5).collect()
    assert_recall(result, valid_rows, valid_rows, 1)


def test_empty_entries_or_queries(spark):
    empty_df = create_vector_df(spark, [], "long")
    single_row_df = create_vector_df(spark, [(1, [1, 2])], "long")
    for entries_df, query_df in [(empty_df, single_row_df), (single_row_df, empty_df)]:
        assert maxscore.search_top_k(entries_df, query_df, 5).collect() == []
        assert (
            multi_index.search_nearest(
                multi_index.build_index(entries_df), query_df, 5
            ).collect()
            == []
        )


def test_reports_on_sample_embeddings(spark, small_dir):
    rows = read_table_rows(small_dir, "embeddings", "vec_id", "embedding")
    entries = [(vec_id, vector) for vec_id, vector in rows if vector is not None]
    query_rows = [entry for entry in entries if entry[0] % 50 == 0]
    assert_recall(
        queries.nearest_neighbours(spark, small_dir).collect(), entries, query_rows, 0.9
    )

    entries, query_rows = (
        [(vec_id, [int(256 * x // 1) for x in vector]) for vec_id, vector in rows]
        for rows in (entries, query_rows)
    )
    assert to_multiset(
        queries.top_inner_products(spark, small_dir).collect()
    ) == to_multiset(brute_force(entries, query_rows, 5, inner_product))
