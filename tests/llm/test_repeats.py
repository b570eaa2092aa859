import hashlib
import os.path
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm import queries, repeats
from starforge.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import to_multiset


def brute_force(rows, min_length):
    """Return (doc_id, repeated spans, retained bytes) for rows ordered from earliest to latest."""
    seen, results = set(), []
    for doc_id, text in rows:
        data, spans = (text or "").encode(), []
        for pos in range(len(data) - min_length + 1):
            if data[pos : pos + min_length] not in seen:
                seen.add(data[pos : pos + min_length])
            elif spans and pos <= spans[-1][1]:
                spans[-1] = (spans[-1][0], pos + min_length)
            else:
                spans.append((pos, pos + min_length))
        retained = bytearray(data)
        for start, end in reversed(spans):
            del retained[start:end]
        results.append((doc_id, tuple(spans), bytes(retained)))
    return results


def collect_repeats(spark, rows, min_length, **options):
    result = repeats.find_repeats(
        documents(spark, rows), min_length, **options
    ).collect()
    return to_multiset(
        (r.row.doc_id, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([0, 1, 255]), max_size=300).map(bytes)
)
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    suffixes = [b"", *(text[pos:] for pos in suffix_array)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def test_finds_repeats_in_shared_passages_duplicates_and_periodic_texts(spark):
    passage = generate_text(60, 1)
    long_text = generate_text(40_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(30, seed)} {passage} {generate_text(30, -seed - 50)}"
            for seed in range(3, 9)
        ),
        *(long_text, long_text, long_text[5000:200_000] + "!" + long_text[:300]),
        *("a" * 99, "a" * 100, "a" * 101, "b" * 3000, "héé " * 500, "x" * 99, "x" * 99),
    ]
    rows = list(enumerate(texts, start=-3))
    assert collect_repeats(spark, rows[::-1], 100) == to_multiset(
        brute_force(rows, 100)
    )


@pytest.mark.parametrize("length", [1, 12, 30])
def test_skewed_anchors_are_split_without_losing_matches(spark, length):
    rng = random.Random(length)
    noise = ["".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(600)]
    rows = [(n, f"{noise[n]}a common short line{noise[-n]}") for n in range(300)]
    assert collect_repeats(spark, rows, length, shard_bytes=600) == to_multiset(
        brute_force(rows, length)
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(50, 1)
    other_text = generate_text(50, 2)
    first_result, null_id_result = brute_force(
        [(7, text), (None, text + other_text)], 100
    )
    assert collect_repeats(
        spark, [(None, text + other_text), (7, text), (7, text)], 100
    ) == to_multiset([first_result, first_result, null_id_result])
    same_id_rows = [(1, text + " one"), (1, text + "two")]
    valid_results = [
        to_multiset(brute_force(rows, 100))
        for rows in (same_id_rows, same_id_rows[::-1])
    ]
    assert collect_repeats(spark, same_id_rows, 100) in valid_results


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    # In UTF-8, é and © share their last byte, and é and è share their first byte.
    passage = generate_text(40, 1)
    input_df = documents(
        spark, [(1, f"é{passage}é"), (2, f"©{passage}è"), (3, None), (4, passage)]
    )
    cleaned_df = repeats.remove_repeats(input_df)
    assert cleaned_df.columns == input_df.columns
    assert {row.doc_id: (row.text, row.kept) for row in cleaned_df.collect()} == {
        1: (f"é{passage}é", "extra"),
        2: ("©è", "extra"),
        3: (None, "extra"),
        4: ("", "extra"),
    }


def test_empty_input(spark):
    assert not collect_repeats(spark, [], 100)


def test_report_on_sample_corpus(spark, small_dir):
    rows = sorted(read_table_rows(small_dir, "documents", "doc_id", "text"))
    sizes = [len((text or "").encode()) for _, text in rows]
    assert to_multiset(
        queries.repeated_passages(spark, small_dir).collect()
    ) == to_multiset(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for size, (doc_id, spans, retained) in zip(sizes, brute_force(rows, 100))
    )
