from collections import Counter

import numpy as np
import pytest

from starforge.llm import cube, mixing, queries
from tests.llm.samples import read_table_rows, with_conflicting_columns
from tests.support import to_multiset


def create_corpus(spark, rows):
    """Create a corpus DataFrame from (doc_id, word count, source) tuples."""
    text_rows = [
        (doc_id, n_words and "w " * n_words or None, source)
        for doc_id, n_words, source in rows
    ]
    df = spark.createDataFrame(text_rows, "doc_id long, text string, source string")
    return with_conflicting_columns(df).coalesce(2)


def collect_mixing_plan(documents, **options):
    plan_df = mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, (5, 2, 1)), **options
    )
    return plan_df.select(
        "row.doc_id", "row.source", "size", "target", "copies"
    ).collect()


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = rng.choice([0, 5, 5, 5, 40, 41, 900], 60)
    probabilities = rng.random(60)
    trials = np.array(
        [cube.run_flight_phase(sizes, probabilities, rng) for _ in range(600)]
    )
    assert (cube.is_undecided(trials).sum(axis=1) <= cube.LANDING_UNITS).all()
    assert trials @ sizes == pytest.approx(probabilities @ sizes)
    assert trials.sum(axis=1) == pytest.approx(probabilities.sum())
    assert trials.mean(axis=0) == pytest.approx(probabilities, abs=0.08)


def test_skewed_source_split_across_buckets_meets_targets_deterministically(spark):
    sizes = np.random.default_rng(1).lognormal(3, 1, 3000).astype(int).tolist()
    sources = ["hot", "hot", "b", "é", None, "Z"]
    rows = [(n, n_words, sources[n % 6]) for n, n_words in enumerate(sizes)]
    rows += [(-1, 10, "a"), (-2, 0, "\U0001f600"), (-3, 7, "\uffff")]
    source_sizes = Counter()
    for _, n_words, source in rows:
        source_sizes[source] += n_words
    documents = create_corpus(spark, rows)
    plan = collect_mixing_plan(documents, lane_units=48)
    for source, target in reference_targets(source_sizes).items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / (source_sizes[source] or 1)
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, rel=0.01
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=4
        )
        assert {row.copies for row in source_rows} <= {np.floor(rate), np.ceil(rate)}
    assert to_multiset(
        collect_mixing_plan(documents.repartition(5), lane_units=48)
    ) == to_multiset(plan)


def test_duplicate_rows_and_null_ids_are_counted_individually(spark):
    rows = [
        *[(1, 10, "a")] * 7,
        *[(None, 10, "b")] * 5,
        (1, 10, "b"),
        (2, 10, "b"),
        (3, 0, None),
    ]
    documents = create_corpus(spark, rows)
    assert len(collect_mixing_plan(documents)) == len(rows)
    mixed_df = mixing.mix(documents, mixing.assign_cyclic_weights(documents, (5, 2, 1)))
    assert mixed_df.columns == documents.columns
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 10, "b": 4}


def test_source_without_weight_is_excluded(spark):
    documents = create_corpus(spark, [(1, 10, "a"), (2, 200_000, "b")])
    weights_df = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert [row.doc_id for row in mixing.mix(documents, weights_df).collect()] == [
        1,
        1,
        1,
    ]


def test_empty_input(spark):
    assert collect_mixing_plan(create_corpus(spark, [])) == []


def test_report_on_sample_corpus(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text", "source")
    sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows}
    result = queries.source_mix(spark, medium_dir).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(sizes.items())
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in result:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(source_sizes)
    for row in result:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.02)
