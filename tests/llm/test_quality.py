import zlib

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm import byte_network, queries
from starforge.llm.arrays import flatten_bytes
from starforge.llm.quality import train_quality_classifier, quality_score
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

LABEL_SCHEMA = "doc_id long, quality int"


def make_chunks(*texts):
    return byte_network.Chunks(*flatten_bytes(pa.array(texts)))


def generate_corrupted_text(words, seed):
    """Generate synthetic text corrupted with symbols between words."""
    return generate_text(words, seed).replace(" ", "### ")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, (generate_text if n % 4 else generate_corrupted_text)(20 + 3 * n, n))
        for n in range(60)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(60)]
    edge_case_labels = [(0, 1), (1, None), (2, 7), (None, 0), (999, 0), labels[5]]
    corpus = documents(spark, [*rows, rows[0], (None, "no id"), (60, None)])
    return corpus, spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def network(examples):
    return train_quality_classifier(*examples)


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 496, 497, 2000])
def test_chunks_cover_every_byte_window(size):
    text = np.random.default_rng(size).integers(0, 128, size, np.uint8).tobytes()
    chunks = make_chunks(b"before", text, b"after")
    text_chunks = [row.tobytes().rstrip(b"\xff") for row in chunks[1:-1]]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[pos : pos + 16] in chunk for chunk in text_chunks)
        for pos in range(size)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    initial_params = [
        rng.normal(0, 0.2, param.shape) for param in byte_network.init_network(rng)
    ]
    chunks = make_chunks(generate_text(90, 1), "ha " * 30)
    labels = np.array([1, 0])

    def loss(params):
        probabilities = byte_network.predict_proba(
            byte_network.Network(*params), chunks
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    inputs = np.split(byte_network.encode_inputs(chunks[:]), chunks.firsts[1:])
    for i, grad in enumerate(
        byte_network.compute_gradient(
            byte_network.Network(*initial_params), inputs, labels
        )
    ):
        delta = rng.normal(0, 1e-7, grad.shape)
        perturbed_params = [
            param + delta if j == i else param for j, param in enumerate(initial_params)
        ]
        assert loss(perturbed_params) - loss(initial_params) == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )


def test_score_uses_full_text_and_handles_edge_cases(spark, network):
    clean_text = generate_text(3000, 100)
    texts = [
        clean_text,
        clean_text + generate_corrupted_text(30_000, 101),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", quality_score(network)
    )
    scores = [score for _, score in sorted(scored_df.collect())]
    assert scores[0] > 0.9 and scores[1] < 0.1
    assert scores[2] == pytest.approx(scores[3]) and all(
        0 <= score <= 1 for score in scores
    )


def test_training_is_independent_of_partitioning(examples, network):
    retrained = train_quality_classifier(*(df.repartition(5) for df in examples))
    assert all(
        np.array_equal(expected, actual) for expected, actual in zip(network, retrained)
    )


@pytest.mark.parametrize("marks, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, examples, marks, expected
):
    corpus, _ = examples
    score = quality_score(
        train_quality_classifier(corpus, spark.createDataFrame(marks, LABEL_SCHEMA))
    )
    assert {round(row[0], 6) for row in corpus.select(score).collect()} == {expected}
    assert documents(spark, []).select(score).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    result = queries.quality_scores(spark, medium_dir).collect()
    assert len(result) == len(read_table_rows(medium_dir, "documents", "doc_id"))
    for row in result:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert row.predicted == (row.score >= 0.7)
    true_labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    for label in (0, 1):
        held_out_rows = [
            row
            for row in result
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9
