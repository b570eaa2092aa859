"""Report queries that run each corpus operator with production settings on a directory of tables."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    maxscore,
    mixing,
    multi_index,
    simhash,
    url_filter,
    warc,
    word_table,
)
from starforge.llm.corpus import apply_in_batches
from starforge.llm.quality import train_quality_classifier, quality_score
from starforge.llm.repeats import find_repeats
from starforge.llm.token_counts import count_tokens
from starforge.llm.tokenizer_files import tokenizer_path
from starforge.session import scratch_folder

NEIGHBOURS = 5
QUERY_STRIDE = 50
QUANTISATION_STEPS = 256
QUALITY_THRESHOLD = 0.7
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
ENCODING_BATCHES = 4
CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    (url_filter.ALLOW, "com", "/"),
    (url_filter.BLOCK, "example.com", "/en/"),
    (url_filter.ALLOW, "www.example.com", "/en/"),
    (url_filter.BLOCK, "net", "/es/"),
    (url_filter.BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings` or `pages`."""
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def fit_quality_score(
    spark: SparkSession, documents: DataFrame, source_dir: str
) -> Column:
    """Train a classifier on the labels outside the holdout set and return its score column."""
    labels = read_table(spark, source_dir, "labels").filter(~is_held_out())
    return quality_score(train_quality_classifier(documents, labels))


def top_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five other embeddings by quantised inner product for every 50th embedding."""
    embeddings = _read_embeddings(spark, source_dir)

    def quantise(x: Column) -> Column:
        return F.when(
            F.abs(x) < float("inf"), F.floor(x.cast("double") * QUANTISATION_STEPS)
        )

    entries = embeddings.withColumn("vector", F.transform("vector", quantise))
    return maxscore.search_top_k(entries, _select_query_vectors(entries), NEIGHBOURS)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, source_dir, "documents")
    score = fit_quality_score(spark, documents, source_dir)
    scored_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def encoding_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    documents = read_table(spark, source_dir, "documents")
    path = tokenizer_path(WORD_TOKENIZER)
    word_lookup = word_table.build_word_table(documents, path)
    vocabulary = word_table.broadcast_vocabulary(spark, path)

    @F.arrow_udf("struct<n_tokens long, ids_sha256 string, decoded_sha256 string>")
    def digest_tokens(tokens: pa.Array) -> pa.Array:
        return _compute_digests(tokens.field("ids"), tokens.field("decoded"))

    def digest_batch(batch_df: DataFrame) -> DataFrame:
        checksums = digest_tokens(word_table.decode(F.col("ids"), vocabulary)).alias(
            "sums"
        )
        return (
            word_table.encode(batch_df, word_lookup)
            .select("doc_id", checksums)
            .select("doc_id", "sums.*")
        )

    return apply_in_batches(documents, digest_batch, ENCODING_BATCHES)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to a temporary WARC archive, and list the records that are read back."""
    archive_dir = scratch_folder(spark, "archive")
    warc.write_archive(read_table(spark, source_dir, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, source_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    documents = read_table(spark, source_dir, "documents")
    counts = count_tokens(documents, tokenizer_path(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return five approximate cosine neighbours for every 50th embedding, using the multi-index."""
    embeddings = _read_embeddings(spark, source_dir)
    index = multi_index.build_index(embeddings)
    return multi_index.search_nearest(
        index, _select_query_vectors(embeddings), NEIGHBOURS
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    documents = read_table(spark, source_dir, "documents")
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(documents, weights, columns=["doc_id", "source"])
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "row.source",
        "copies",
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL. Unmatched URLs are allowed."""
    rules = url_filter.build_rule_table(spark, URL_RULES)
    return url_filter.apply_url_rules(read_table(spark, source_dir, "pages"), rules)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a checksum of the remainder."""
    repeats = find_repeats(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return repeats.select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _compute_digests(token_ids: pa.ListArray, decoded: pa.Array) -> pa.Array:
    columns = (pc.binary_join(token_ids.cast(pa.list_(pa.string())), " "), decoded)
    checksums = (
        [sha256(text.as_buffer()).hexdigest() for text in texts] for texts in columns
    )
    field_names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    return pa.StructArray.from_arrays(
        [token_ids.value_lengths().cast(pa.int64()), *checksums], field_names
    )


def _read_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    embeddings = read_table(spark, source_dir, "embeddings")
    return embeddings.select("vec_id", F.col("embedding").alias("vector"))


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
