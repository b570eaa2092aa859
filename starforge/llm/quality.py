"""Train a quality classifier on a bounded sample of labelled texts and apply it to full texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import flatten_bytes
from starforge.llm.byte_network import (
    CHUNK_BYTES,
    Chunks,
    Network,
    predict_proba,
    train,
)
from starforge.llm.corpus import materialize_and_cleanup, text_or_empty

TEXTS_PER_LABEL = 2048
CHUNKS_PER_TEXT = 6


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    texts_per_label: int = TEXTS_PER_LABEL,
    chunks_per_text: int = CHUNKS_PER_TEXT,
) -> Network:
    """Train a network to predict `quality` (0 or 1, keyed by `doc_id` in `labels`) from text alone.

    Samples at most `texts_per_label` texts per label and at most `chunks_per_text` evenly spaced
    chunks per text. Training is deterministic regardless of partitioning or row order.

    Invalid or null labels and rows with a null id are ignored. Conflicting labels resolve to the
    lower one, and rows are deduplicated by id. Unless both classes are present, all texts get the
    same score: the smoothed fraction of positive labels, which is 0.5 when there are no labels.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("quality").cast("int").alias("label"))
    valid_labels = materialize_and_cleanup(
        valid_labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    labelled_count, positive_count = valid_labels.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    negative_sample, positive_sample = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(texts_per_label)
        for label in (0, 1)
    )

    @F.arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks = Chunks(*flatten_bytes(texts))
        sampled_chunks = []
        for first_chunk, chunk_count in zip(chunks.firsts, chunks.counts):
            sample_size = min(chunk_count, chunks_per_text)
            midpoints = (
                np.arange(1, 2 * sample_size, 2) * chunk_count // (2 * sample_size)
            )
            sampled_chunks.append(chunks[first_chunk + midpoints].tobytes())
        return pa.array(sampled_chunks, pa.binary())

    examples = sorted(
        documents.select("doc_id", "text")
        .join(F.broadcast(negative_sample.union(positive_sample)), "doc_id")
        .withColumn("chunks", sample_chunks(text_or_empty()))
        .groupBy("doc_id", "label")
        .agg(F.min("chunks").alias("chunks"))
        .collect()
    )
    return train(
        [
            np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES)
            for row in examples
        ],
        np.array([row.label for row in examples]),
        prior=(positive_count + 1) / (labelled_count + 2),
    )


def quality_score(network: Network) -> Column:
    """Return the probability that a row's full `text` has quality 1. Null is scored as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(predict_proba(network, Chunks(*flatten_bytes(texts))))

    # Mark the UDF nondeterministic so Spark evaluates it once, however many columns and filters use it.
    return score.asNondeterministic()(text_or_empty())
