"""Test the generic operators against hand-computed and brute-force results."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starforge.errors import ValidationError
from starforge.operators import constraints, keys, mutations, spans, versions
from starforge.operators.components import find_connected_components
from starforge.operators.itemsets import find_frequent_itemsets
from starforge.operators.versions import OPEN_END
from tests.support import to_multiset, create_df, settings

ID_VALUE_SCHEMA = "id int, value string"


def january(number: int) -> date:
    return date(2020, 1, 1) + timedelta(days=number - 1)


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = create_df(spark, "a int, b int", [(1, 2), (5, 6), (None, 7)])
    swapped_df = mutations.update_where(
        df, F.col("a") < 3, {"a": F.col("b"), "b": F.col("a")}
    )
    assert to_multiset(swapped_df) == to_multiset([(2, 1), (5, 6), (None, 7)])


def test_update_from_copies_nulls_and_does_not_insert_rows(spark):
    target_df = create_df(
        spark, ID_VALUE_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (3, "d")]
    )
    source_df = create_df(spark, ID_VALUE_SCHEMA, [(1, "x"), (2, None), (9, "z")])
    updated_df = mutations.update_from(target_df, source_df, ["id"])
    assert to_multiset(updated_df) == to_multiset(
        [(1, "x"), (1, "x"), (2, None), (3, "d")]
    )


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    changes_df = create_df(spark, ID_VALUE_SCHEMA, [(2, None), (3, "c")])
    upserted_df = mutations.upsert(
        create_df(spark, ID_VALUE_SCHEMA, [(1, "a"), (2, "b")]), changes_df, ["id"]
    )
    rerun_df = mutations.upsert(upserted_df, changes_df, ["id"])
    assert (
        to_multiset(upserted_df)
        == to_multiset(rerun_df)
        == to_multiset([(1, "a"), (2, None), (3, "c")])
    )


def test_add_missing_columns_preserves_existing_columns(spark):
    defaults = {"value": F.lit("new"), "flag": F.lit(True)}
    result_df = mutations.add_missing_columns(
        create_df(spark, ID_VALUE_SCHEMA, [(1, "a")]), defaults
    )
    assert to_multiset(result_df) == to_multiset([(1, "a", True)])


def test_surrogate_keys_do_not_depend_on_order_or_partitioning(spark):
    members_df = spark.range(30_000).selectExpr("concat('C', id) AS id")
    existing_df = create_df(spark, "key bigint", [(3,), (500,)])
    original_keys, repartitioned_keys = (
        dict(keys.assign_surrogate_keys(df, "key", ["id"], existing_df).collect())
        for df in (
            members_df,
            members_df.repartition(5).sortWithinPartitions(F.desc("id")),
        )
    )
    assert original_keys == repartitioned_keys
    assert (
        len(set(original_keys.values())) == 30_000 and min(original_keys.values()) > 500
    )


def test_consecutive_keys_are_ordered_across_partitions(spark):
    members_df = spark.range(5000).selectExpr("CAST(hash(id) AS STRING) AS id")
    existing_df = create_df(spark, "key bigint", [(7,)])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        keyed_df = keys.assign_consecutive_keys(members_df, "key", ["id"], existing_df)
    assert len(keyed_df.inputFiles()) > 1
    assert [key for _, key in sorted(keyed_df.collect())] == list(range(8, 5008))
    assert keys.assign_consecutive_keys(members_df.limit(0), "key", ["id"]).isEmpty()


def test_point_in_time_join_matches_exactly_one_version_per_date(spark):
    dimension_df = create_df(
        spark,
        "id string, version_no int, valid_from date, valid_until date, status string",
        [
            ("a", 1, january(5), january(9), "N"),
            ("a", 2, january(10), january(9), "N"),
            ("a", 3, january(10), OPEN_END, "C"),
        ],
    )
    expected = {
        None: 1,
        january(1): 1,
        january(9): 1,
        january(10): 3,
        date(2040, 1, 1): 3,
    }
    df = create_df(spark, "id string, day date", [("a", day) for day in expected])
    joined_df = spans.point_in_time_join(
        df, versions.validity_to_spans(dimension_df), ["id"], "day"
    )
    assert to_multiset(joined_df.select("day", "version_no")) == to_multiset(
        expected.items()
    )


def test_point_in_time_join_handles_many_unevenly_spaced_versions(spark):
    change_dates = [
        january(-9000),
        *map(january, [1, 2, 3, 5, 8, 13, 21, 34, 55]),
        january(9000),
    ]
    start_dates = {
        "busy": [None, *change_dates],
        "newcomer": change_dates[1:-1],
        "calm": [None, change_dates[3]],
    }
    lookup_dates = [
        date(1970, 1, 1),
        *map(january, range(-2, 60)),
        *change_dates,
        date(2100, 1, 1),
    ]
    states = [
        (member, since, version)
        for member in start_dates
        for version, since in enumerate(start_dates[member])
    ]

    def get_version_as_of(member, day):
        started = [
            since
            for since in start_dates[member]
            if since is None or (day and since <= day)
        ]
        return len(started) - 1 if started else None

    spans_df = spans.states_to_spans(
        create_df(spark, "id string, since date, place int", states), ["id"]
    )
    lookup_rows = [
        (member, day) for member in start_dates for day in [None, *lookup_dates]
    ]
    joined_df = spans.point_in_time_join(
        create_df(spark, "id string, day date", lookup_rows), spans_df, ["id"], "day"
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, get_version_as_of(*row)) for row in lookup_rows
    )


def test_expire_superseded_closes_only_open_versions_and_is_idempotent(spark):
    dimension_df = create_df(
        spark,
        "key int, id string, valid_from date, valid_until date, status string",
        [
            (1, "a", january(1), january(2), "N"),
            (3, "a", january(8), OPEN_END, "C"),
            (2, "a", january(8), OPEN_END, "C"),
            (4, "a", january(20), OPEN_END, "C"),
        ],
    )
    result_df = versions.expire_superseded(dimension_df, ["id"], "key")
    expected = {
        (1, january(2), "N"),
        (2, january(7), "N"),
        (3, january(19), "N"),
        (4, OPEN_END, "C"),
    }
    assert to_multiset(result_df.select("key", "valid_until", "status")) == to_multiset(
        expected
    )
    assert to_multiset(
        versions.expire_superseded(result_df, ["id"], "key")
    ) == to_multiset(result_df)


def test_audit_history_matches_brute_force_day_counts(spark):
    rng = random.Random(3)
    rows = [
        (rng.randrange(60), start, start + rng.randint(-2, 6), rng.choice("CNN"))
        for start in rng.choices(range(1, 20), k=200)
    ]
    expected = []
    for member in {row[0] for row in rows}:
        member_versions = [
            (range(start, end + 1), status)
            for id_, start, end, status in rows
            if id_ == member
        ]
        coverage = Counter(day for days, _ in member_versions for day in days)
        current_count = sum(status == "C" for _, status in member_versions)
        overlap_count = sum(
            any(coverage[day] > 1 for day in days) for days, _ in member_versions
        )
        gap_days = max(coverage) - min(coverage) + 1 - len(coverage) if coverage else 0
        findings = (current_count, overlap_count, gap_days)
        expected.append(
            (member, len(member_versions), *findings, findings == (1, 0, 0))
        )
    history_rows = [
        (member, january(start), january(end), status)
        for member, start, end, status in rows
    ]
    history_df = create_df(
        spark, "id int, valid_from date, valid_until date, status string", history_rows
    )
    assert to_multiset(constraints.audit_history(history_df, ["id"])) == to_multiset(
        expected
    )


def test_primary_key_violations_and_orphans_are_reported_with_examples(spark):
    child_df = create_df(spark, "id int", [(1,), (1,), (2,), (None,)])
    parent_df = create_df(spark, "id int", [(2,), (None,)])
    assert to_multiset(
        constraints.find_primary_key_violations(child_df, ["id"])
    ) == to_multiset([(1, 2), (None, 1)])
    with pytest.raises(ValidationError, match='parents: {"id":1,"orphan_rows":2}$'):
        constraints.assert_no_violations(
            {"parents": constraints.find_orphan_keys(child_df, "id", parent_df)}
        )


@pytest.mark.parametrize(
    "values, differs",
    [
        ("baa", False),
        ("ab", True),
        ("abb", True),
        ("aac", True),
        ("ccb", True),
        ("", True),
    ],
)
def test_checksum_compares_tables_as_multisets(spark, values, differs):
    left_df, right_df = (
        create_df(spark, ID_VALUE_SCHEMA, [(1, char) for char in text])
        for text in ("aab", values)
    )
    assert constraints.find_checksum_mismatch(left_df, right_df).count() == differs
    assert constraints.find_row_differences(left_df, right_df).isEmpty() != differs


def create_baskets_df(spark, baskets):
    rows = [(number, item) for number, basket in enumerate(baskets) for item in basket]
    return create_df(spark, "basket int, item int", rows)


@pytest.mark.parametrize("few_siblings", [3, 256])
def test_frequent_itemsets_match_brute_force_enumeration(spark, few_siblings):
    rng = random.Random(5)
    sizes = [1, 2, 3, 4] * 15 + [9, 12, 12, 20, 25]
    baskets = [sorted(rng.sample(range(25), size)) for size in sizes]
    itemsets_by_size = find_frequent_itemsets(
        create_baskets_df(spark, baskets), 3, 4, few_siblings
    )
    for size, itemsets_df in enumerate(itemsets_by_size, start=1):
        counts = Counter(
            items for basket in baskets for items in combinations(basket, size)
        )
        expected = [(*items, count) for items, count in counts.items() if count >= 3]
        assert expected and to_multiset(itemsets_df) == to_multiset(expected)


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    # Enumerating all item pairs in the two large baskets would produce ten billion rows.
    items_df = spark.range(100_000).withColumnRenamed("id", "item")
    large_baskets_df = items_df.select(
        F.explode(F.lit([-1, -2])).alias("basket"), "item"
    )
    two_item_baskets_df = items_df.select(F.expr("item DIV 2").alias("basket"), "item")
    _, pairs_df = find_frequent_itemsets(
        large_baskets_df.union(two_item_baskets_df), min_baskets=3, max_size=2
    )
    assert to_multiset(pairs_df) == to_multiset(
        (item, item + 1, 3) for item in range(0, 100_000, 2)
    )


def test_connected_components_handle_chain_star_and_cycle_graphs(spark):
    chain_nodes = random.Random(7).sample(range(60), 60)
    star_edges = [(199, leaf) for leaf in range(100, 140)]
    cycle_edges = [(201, 202), (202, 203), (203, 201), (202, 201), (300, 300)]
    edges_df = create_df(
        spark,
        "a int, b int",
        [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *cycle_edges],
    )
    components = {0: range(1, 60), 100: [*range(101, 140), 199], 201: [202, 203]}
    expected = [(node, root) for root, nodes in components.items() for node in nodes]
    assert to_multiset(find_connected_components(edges_df)) == to_multiset(expected)
