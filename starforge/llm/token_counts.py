"""Exact token counts, with long documents encoded in overlapping chunks across executors.

Why merging chunk counts is exact: byte-level BPE pre-tokenizes text into words with a left-to-right
scan that has no lookbehind, and no token crosses a word boundary. From any true boundary onward, a
chunk is therefore encoded exactly like the full text, except near the chunk's end, where the scan's
lookahead or a special token may be truncated. The first chunk starts on a true boundary. By
induction, a boundary far enough from a chunk's end is a true one, and if the next chunk shares it,
counting can continue there. If an overlap has no such boundary, the document is rechunked with a
larger overlap.

Text that fits in one chunk needs no offsets. A space after a non-whitespace character is always a
true boundary, so the text is split there and token counts are cached per word.
"""

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from starforge.llm.arrays import find_run_starts
from starforge.llm.corpus import materialize_and_cleanup, text_or_empty
from starforge.llm.tokenizer_files import load_tokenizer

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 128
_OVERLAP_GROWTH_FACTOR = 8
# The pre-tokenizer regex needs its longest lookahead for contractions such as 're.
_LOOK_AHEAD = 3
_WORD_BOUNDARY_RE = re.compile(r" (?<=\S )")
# The symbol that represents a space in a byte-level vocabulary.
_SPACE_SYMBOL = "Ġ"
_REMEMBERED_WORDS = 1 << 19
_LONGEST_REMEMBERED = 32
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODED_CHUNK_TYPE = pa.struct(
    {"tokens": pa.int64(), "opening": _BOUNDARIES_TYPE, "closing": _BOUNDARIES_TYPE}
)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 `n_bytes` and `n_tokens` using a byte-level BPE tokenizer.

    Special tokens in the text count as one token each, and none are added. Null text is treated as
    empty. Duplicate rows and rows with null or duplicate ids are counted like any other.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character")
    sc = documents.sparkSession.sparkContext
    counter = sc.broadcast(_TokenCountCache(_load_spliceable_tokenizer(tokenizer_path)))

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [counter.value.total(text.as_py()) for text in texts], pa.int64()
        )

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    short_counts = texts.filter(F.col("n_bytes") <= chunk_chars).withColumn(
        "n_tokens", count_tokens_udf("text")
    )
    long_texts = texts.filter(F.col("n_bytes") > chunk_chars).withColumn(
        "digest", F.sha2("text", 256)
    )
    long_counts = long_texts.join(
        _count_tokens_chunked(long_texts, counter, chunk_chars, overlap_chars), "digest"
    )
    columns = ["doc_id", "n_bytes", "n_tokens"]
    return short_counts.select(columns).unionByName(long_counts.select(columns))


class _TokenCountCache(dict):
    """Bounded cache of token counts for short words, each encoded with a leading space."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> int:
        if word.isascii() and word.isalpha():
            # Pre-tokenization won't split or remap ASCII letters, so call the BPE model directly.
            count = len(self.tokenizer.model.tokenize(_SPACE_SYMBOL + word))
        else:
            count = self._encoded_length(" " + word)
        if len(self) < _REMEMBERED_WORDS and len(word) <= _LONGEST_REMEMBERED:
            self[word] = count
        return count

    def total(self, text: str) -> int:
        first, *words = _WORD_BOUNDARY_RE.split(text)
        return self._encoded_length(first) + sum(map(self.__getitem__, words))

    def _encoded_length(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))


def _load_spliceable_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer and validate that its chunk counts can be merged exactly."""
    tokenizer = load_tokenizer(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or any(
            " " in token.content or token.content.isalpha() for token in added_tokens
        )
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
    # A post-processor could shift offsets away from word boundaries.
    tokenizer.post_processor = None
    return tokenizer


def _count_tokens_chunked(
    texts: DataFrame, counter: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Compute `n_tokens` per `digest`, growing the overlap until chunks align or only one remains."""
    results = []
    while True:
        stride = max(stride, overlap)
        chunks = _split_into_chunks(texts, stride, overlap).dropDuplicates(
            ["digest", "start"]
        )
        counts = materialize_and_cleanup(
            _merge_chunk_counts(_encode_chunks(chunks, counter, stride, overlap))
        )
        results.append(counts.filter("aligned"))
        unaligned = counts.filter("NOT aligned")
        if unaligned.isEmpty():
            return reduce(DataFrame.unionByName, results)
        texts = texts.join(unaligned, "digest", "left_semi")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    def generate_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, value in zip(batch["digest"].to_pylist(), batch["text"]):
                text = value.as_py()
                for start in range(0, max(1, len(text) - overlap), stride):
                    chunk = text[start : start + stride + overlap]
                    yield pa.record_batch(
                        {"digest": [digest], "start": [start], "chunk": [chunk]}
                    )

    return texts.select("digest", "text").mapInArrow(
        generate_chunks, "digest string, start long, chunk string"
    )


def _encode_chunks(
    chunks: DataFrame, counter: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the token index of each word boundary in its overlaps."""

    def encode_chunk(chunk: str, start: int, margin: int) -> dict:
        encoding = counter.value.tokenizer.encode(chunk, add_special_tokens=False)
        offsets = encoding.offsets
        word_starts = find_run_starts(np.array(encoding.word_ids)).tolist()
        boundaries = [(offsets[index][0], index) for index in word_starts]
        stable_range = range(stride, len(chunk) - margin)
        return {
            "tokens": len(encoding),
            "opening": [
                (start + offset, index)
                for offset, index in boundaries
                if offset < overlap
            ],
            "closing": [
                (start + offset, index)
                for offset, index in boundaries
                if offset in stable_range
            ],
        }

    @F.arrow_udf(
        "struct<tokens long, opening map<long, long>, closing map<long, long>>"
    )
    def encode_udf(texts: pa.Array, starts: pa.Array) -> pa.Array:
        added_tokens = counter.value.tokenizer.get_added_tokens_decoder().values()
        margin = _LOOK_AHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )
        rows = [
            encode_chunk(text.as_py(), start.as_py(), margin)
            for text, start in zip(texts, starts)
        ]
        return pa.array(rows, _ENCODED_CHUNK_TYPE)

    chunks = chunks.withColumn("encoded", encode_udf("chunk", "start"))
    return chunks.select("digest", "start", "encoded.*")


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum token counts, switching from each chunk to the next at their first shared boundary."""
    next_opening = F.lead("opening").over(Window.partitionBy("digest").orderBy("start"))
    shared_boundary = F.array_min(
        F.array_intersect(F.map_keys("closing"), F.map_keys("following"))
    )
    net_tokens = F.when(F.col("following").isNull(), F.col("tokens")).otherwise(
        F.try_element_at("closing", shared_boundary)
        - F.try_element_at("following", shared_boundary)
    )
    return (
        chunks.withColumn("following", next_opening)
        .groupBy("digest")
        .agg(
            F.sum(net_tokens).alias("n_tokens"),
            F.every(net_tokens.isNotNull()).alias("aligned"),
        )
    )
