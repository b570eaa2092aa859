"""BPE encoding with a lookup table of distinct words, and decoding with a broadcast vocabulary.

Spark splits the texts into words, each distinct word is tokenized once, and the token ids are
joined back to the word positions. Word frequencies are heavily skewed, so the join is split in
two: a bounded set of the most frequent words is broadcast, and only the rest are shuffled.
Decoding joins the ids to the fixed-size vocabulary and needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.arrays import split_by_size
from starforge.llm.corpus import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    select_with_document_key,
    materialize_and_cleanup,
    text_or_empty,
)
from starforge.llm.tokenizer_files import load_tokenizer
from starforge.operators.joins import prepare_skew_join

# These two limits cap the broadcast at 8 MB of words, plus at most a few token ids per byte.
MAX_FREQUENT_WORDS = 1 << 18
_MAX_FREQUENT_WORD_LENGTH = 32
_BYTES_AT_ONCE, _IDS_AT_ONCE = 1 << 22, 1 << 20


@dataclass(frozen=True)
class WordTable:
    """Token `ids` for each distinct `word` in a corpus, plus a broadcast of the frequent subset."""

    words: DataFrame
    frequent: Broadcast


def build_word_table(
    documents: DataFrame,
    tokenizer_path: str,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> WordTable:
    """Encode each distinct word in the documents once. The tokenizer must drop whitespace."""
    sc = documents.sparkSession.sparkContext
    tokenizer = load_tokenizer(tokenizer_path)
    if tokenizer.encode(" \t\n", add_special_tokens=False).ids:
        raise ValueError(
            f"{tokenizer_path} encodes white space, so its words aren't independent"
        )
    tokenizer_broadcast = sc.broadcast(tokenizer)

    @F.arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        encode_word = tokenizer_broadcast.value.encode
        ids = [
            encode_word(word, add_special_tokens=False).ids
            for word in words.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    word = F.explode(F.split(text_or_empty(), f"[{WHITE_SPACE}]+")).alias("word")
    counts = documents.select(word).groupBy("word").count()
    words = materialize_and_cleanup(counts.withColumn("ids", encode_words("word")))
    frequent_words = (
        _select_frequent_words(words, max_frequent_words).toArrow().combine_chunks()
    )
    return WordTable(words.drop("count"), sc.broadcast(frequent_words))


def encode(documents: DataFrame, word_table: WordTable) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, equivalent to tokenizing its full text.

    `word_table` must be built from a corpus that includes these texts. Special tokens in a text
    are recognised, but none are added. Null or blank text produces an empty list. Duplicate rows
    and rows with a null or non-unique `doc_id` are encoded normally.
    """
    frequent_words = word_table.frequent

    def iter_rare_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_size(pc.binary_length(batch["text"]), _BYTES_AT_ONCE):
                yield _extract_rare_words(batch[chunk], frequent_words.value)

    @F.arrow_udf("array<int>")
    def assemble_ids(texts: pa.Array, rare_word_lists: pa.Array) -> pa.Array:
        chunks = split_by_size(pc.binary_length(texts), _BYTES_AT_ONCE)
        return pa.concat_arrays(
            [
                _assemble_token_ids(
                    texts[chunk], rare_word_lists[chunk], frequent_words.value
                )
                for chunk in chunks
            ]
        )

    rare_words = (
        select_with_document_key(documents, text_or_empty().alias("text"))
        .mapInArrow(
            iter_rare_words, "owner long, variant long, position int, word string"
        )
        .join(word_table.words, "word")
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("position", "ids")).alias("rare"))
    )
    return (
        select_with_document_key(documents, "doc_id", "text")
        .join(prepare_skew_join(rare_words, DOCUMENT_KEY), DOCUMENT_KEY, "left")
        .select("doc_id", assemble_ids(text_or_empty(), "rare").alias("ids"))
    )


def broadcast_vocabulary(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Broadcast the (`id`, `piece`) vocabulary, including special tokens.

    The tokenizer must not have a decoder.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    if tokenizer.decoder is not None:
        raise ValueError(
            f"{tokenizer_path} has a decoder, so its pieces can't simply be joined"
        )
    vocabulary = tokenizer.get_vocab()
    ids = pa.array(vocabulary.values(), pa.int32())
    return spark.sparkContext.broadcast(
        pa.table({"id": ids, "piece": list(vocabulary)})
    )


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """Return a struct of the token `ids` and their `decoded` text, with pieces joined by spaces.

    Unknown and null ids are skipped, and an empty list decodes to an empty string. The ids of many
    rows are flattened into one column and hash-joined to the table from `broadcast_vocabulary`,
    because exploding to one Spark row per token would cost several times as much as encoding.
    The ids are returned with the text so that Spark can chain encoding, decoding and a downstream
    UDF in one Python worker.
    """

    @F.arrow_udf("struct<ids array<int>, decoded string>")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = split_by_size(id_lists.value_lengths(), _IDS_AT_ONCE)
        texts = pa.concat_arrays(
            [_join_pieces(id_lists[chunk], vocabulary.value) for chunk in chunks]
        )
        return pa.StructArray.from_arrays([id_lists, texts], ["ids", "decoded"])

    return decode_batch(ids.try_cast("array<int>"))


def _join_pieces(id_lists: pa.ListArray, vocabulary: pa.Table) -> pa.Array:
    vocab_indices = pc.index_in(id_lists.flatten(), vocabulary["id"])
    offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
    skipped_counts = np.searchsorted(
        pc.indices_nonzero(vocab_indices.is_null()), offsets
    )
    pieces = vocabulary["piece"].combine_chunks().take(vocab_indices.drop_null())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets - skipped_counts, pieces), " "
    )


def _select_frequent_words(words: DataFrame, limit: int) -> DataFrame:
    """Select all short words above a frequency threshold chosen to keep at most `limit` words."""
    short_words = words.filter(F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    frequency_bucket = F.floor(F.log2("count") * 4).alias("level")
    cumulative_size, min_bucket = 0, 0
    for bucket, size in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_size += size
        if cumulative_size > limit:
            min_bucket = bucket + 1
            break
    return short_words.filter(frequency_bucket >= min_bucket).select("word", "ids")


def _look_up_words(
    texts: pa.Array, frequent_words: pa.Table
) -> tuple[pa.ListArray, np.ndarray]:
    """Return the words of each text and each word's index in `frequent_words`, or -1 if rare.

    Leading or trailing whitespace produces an empty word, which gets index `len(frequent_words)`.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    lookup_indices = np.array(
        pc.index_in(word_lists.values, frequent_words["word"]).fill_null(-1)
    )
    lookup_indices[pc.binary_length(word_lists.values).to_numpy() == 0] = len(
        frequent_words
    )
    return word_lists, lookup_indices


def _extract_rare_words(
    batch: pa.RecordBatch, frequent_words: pa.Table
) -> pa.RecordBatch:
    word_lists, lookup_indices = _look_up_words(batch["text"], frequent_words)
    rare_indices = np.flatnonzero(lookup_indices < 0).astype(np.int32)
    offsets = word_lists.offsets.to_numpy()
    row_indices = offsets.searchsorted(rare_indices, "right") - 1
    word_columns = {
        "position": rare_indices - offsets[row_indices],
        "word": word_lists.values.take(rare_indices),
    }
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in DOCUMENT_KEY} | word_columns
    )


def _assemble_token_ids(
    texts: pa.Array, rare_word_lists: pa.ListArray, frequent_words: pa.Table
) -> pa.ListArray:
    """Merge the token ids of rare and frequent words by position into one flat list per text."""
    word_lists, lookup_indices = _look_up_words(texts, frequent_words)
    rare_words = rare_word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    text_starts = np.repeat(offsets[:-1], rare_word_lists.value_lengths().fill_null(0))
    lookup_indices[text_starts + rare_words.field("position").to_numpy()] = (
        len(frequent_words) + 1 + np.arange(len(rare_words))
    )
    if (lookup_indices < 0).any():
        raise ValueError("A text has a word that the word table lacks")
    id_list_type = pa.list_(pa.int32())
    lookup_chunks = [
        *frequent_words["ids"].chunks,
        pa.array([[]], id_list_type),
        rare_words.field("ids"),
    ]
    ids_by_word = pa.concat_arrays(
        [ids.cast(id_list_type) for ids in lookup_chunks]
    ).take(lookup_indices)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(offsets), ids_by_word.values
    )
