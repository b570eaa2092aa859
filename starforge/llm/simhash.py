"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get similar fingerprints.

Fingerprints are deduplicated before searching for pairs, so a large group of duplicates costs no
more than a single document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starforge.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    materialize_and_cleanup,
    whole_row,
    text_or_empty,
)
from starforge.llm.pivots import find_hamming_edges
from starforge.operators.components import find_connected_components
from starforge.operators.joins import prepare_skew_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (its group's smallest id).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    `max_distance`. Null and blank texts have fingerprint zero, which is matched like any other.
    Duplicate rows each get a result. Rows with a null id are included; a group containing only
    such rows has a null `component_id`.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    canonical_docs = prepare_skew_join(
        _find_canonical_documents(fingerprints, max_distance), ["fingerprint"]
    )
    grouped = fingerprints.join(canonical_docs, "fingerprint")
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each `group_near_duplicates` group."""
    canonical_docs = _find_canonical_documents(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    canonical_docs = canonical_docs.filter("first <=> leader").select("leader.*")
    row_number = F.row_number().over(
        Window.partitionBy(DOCUMENT_KEY).orderBy(DOCUMENT_KEY)
    )
    rows = (
        select_with_document_key(documents, whole_row())
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return rows.join(canonical_docs, DOCUMENT_KEY, "left_semi").select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = fingerprint_udf(text_or_empty().cast("binary")).alias(
        "fingerprint"
    )
    return materialize_and_cleanup(
        select_with_document_key(documents, "doc_id", fingerprint_col)
    )


def _find_canonical_documents(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct `fingerprint` to its `first` document and its group's earliest (`leader`)."""
    first_doc = F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    nodes = materialize_and_cleanup(fingerprints.groupBy("fingerprint").agg(first_doc))
    components = find_connected_components(
        materialize_and_cleanup(find_hamming_edges(nodes, max_distance))
    )
    labeled_nodes = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labeled_nodes = labeled_nodes.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_docs = labeled_nodes.groupBy("root").agg(F.min("first").alias("leader"))
    return labeled_nodes.join(prepare_skew_join(canonical_docs, ["root"]), "root").drop(
        "root"
    )
