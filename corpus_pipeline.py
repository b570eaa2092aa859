"""Corpus preprocessing: quality filtering, two deduplication passes, source mixing, tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the corpus
tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import mixing, queries, repeats, simhash, word_table
from starforge.llm.corpus import materialize_and_cleanup
from starforge.llm.tokenizer_files import tokenizer_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality classifier score is below the threshold."""
    return docs.filter(
        queries.fit_quality_score(spark, docs, sf_dir) >= queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage and recompute `n_chars`."""
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their id."""
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return `doc_id`, token `ids`, `decoded` text and `n_tokens`."""
    path = tokenizer_path(queries.WORD_TOKENIZER)
    encoded = word_table.encode(docs, word_table.build_word_table(docs, path))
    tokens = word_table.decode(
        F.col("ids"), word_table.broadcast_vocabulary(spark, path)
    )
    decoded = encoded.select("doc_id", tokens.alias("tokens")).select(
        "doc_id", "tokens.*"
    )
    return decoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
    return docs
