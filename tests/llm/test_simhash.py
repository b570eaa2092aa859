import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starforge.llm import queries, simhash
from starforge.llm.pivots import find_hamming_edges
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import to_multiset


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {fp for _, fp in fingerprints}
    components = find_connected_components(
        distinct, find_pairs_within_radius(distinct, 2)
    )
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


def make_near_duplicates():
    base = generate_text(700, 1)
    variants = [f"{base} {generate_text(seed, seed)}" for seed in range(1, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "TWO\nwords ",
        base,
        base,
        *variants,
        generate_text(40_000, 2),
    ]
    return [
        *enumerate(texts),
        (11, base),
        (None, base),
        (None, "alone without an id"),
        (3, "else"),
    ]


@pytest.mark.parametrize("radius, tile_rows", [(2, 1024), (2, 8), (3, 32), (0, 8)])
def test_pivot_edges_yield_same_components_as_all_pairs(spark, radius, tile_rows):
    rng, fingerprints = random.Random(1), [0, 2**64 - 1, 2**63]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    edges = find_hamming_edges(df, radius, tile_rows).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rows = make_near_duplicates()
    result = simhash.group_near_duplicates(documents(spark, rows)).collect()
    assert to_multiset(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in result
    ) == to_multiset(brute_force(rows))
    assert len({row.fingerprint for row in result}) > len(
        {row.component_id for row in result}
    )


def test_deduplication_keeps_one_row_per_component(spark):
    rows = make_near_duplicates()
    corpus = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    # Two unrelated texts share doc_id 3, so it represents two separate components.
    expected_ids = [*{component_id for _, _, component_id in brute_force(rows)}, 3]
    assert to_multiset(deduplicated_df.select("doc_id").collect()) == to_multiset(
        (doc_id,) for doc_id in expected_ids
    )


def test_empty_input(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).collect() == []


def test_report_on_sample_corpus(spark, small_dir):
    expected = brute_force(read_table_rows(small_dir, "documents", "doc_id", "text"))
    assert to_multiset(
        queries.near_duplicates(spark, small_dir).collect()
    ) == to_multiset(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )
