from collections import Counter

import pytest

import corpus_pipeline
from starforge.llm.corpus import materialize_and_cleanup
from starforge.llm.queries import read_table
from tests.llm.samples import EDGE_CASE_TEXTS, read_table_rows, with_conflicting_columns


def run_stages(spark, docs, source_dir):
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize_and_cleanup(
                stage(spark, outputs[-1] if outputs else docs, source_dir)
            )
        )
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return [output.collect() for output in outputs]


@pytest.fixture(scope="module")
def longest_good_text(small_dir):
    labels = dict(read_table_rows(small_dir, "labels", "doc_id", "quality"))
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    return max(
        (text for doc_id, text in rows if text and labels.get(doc_id) == 1), key=len
    )


def test_each_stage_handles_injected_and_edge_case_rows(
    spark, small_dir, longest_good_text
):
    # Derived from a sample text: a corrupted version, a duplicate, and a new text that quotes it.
    words = longest_good_text.split()
    unique_text = " ".join(reversed(words[-200:])) + "~"
    injected = {
        9001: "$$$ ".join(words),
        9002: longest_good_text,
        9003: unique_text + longest_good_text[:500],
    }
    extra_rows = [
        *injected.items(),
        (9003, injected[9003]),
        *enumerate(EDGE_CASE_TEXTS, 9100),
        (None, words[0]),
    ]
    sample_df = read_table(spark, small_dir, "documents")
    extra_df = spark.createDataFrame(
        [(*row, None, None, None) for row in extra_rows], sample_df.schema
    )
    docs = with_conflicting_columns(sample_df.union(extra_df))

    filtered, deduplicated, cleaned, mixed, encoded = run_stages(spark, docs, small_dir)
    assert sorted(row.doc_id for row in filtered if row.doc_id in injected) == [
        9002,
        9003,
        9003,
    ]
    assert [row.doc_id for row in deduplicated if row.doc_id in injected] == [9003]
    assert len(cleaned) == len(deduplicated)
    assert [(row.text, row.n_chars) for row in cleaned if row.doc_id == 9003] == [
        (unique_text, len(unique_text))
    ]
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(cleaned) and 1 < max(copy_counts.values()) <= 3
    assert Counter(row.doc_id for row in encoded) == copy_counts


def test_empty_input(spark, small_dir):
    empty_df = read_table(spark, small_dir, "documents").limit(0)
    assert run_stages(spark, empty_df, small_dir) == [[]] * len(corpus_pipeline.STAGES)


def test_pipeline_outputs_token_ids(spark, small_dir):
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == ["doc_id", "ids", "decoded", "n_tokens"]
    assert result.filter("n_tokens > 0").count() > 50
