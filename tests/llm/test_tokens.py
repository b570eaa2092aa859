import hashlib
import random

import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from starforge.llm import queries, word_table
from starforge.llm.token_counts import count_tokens
from starforge.llm.tokenizer_files import tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import to_multiset, get_executed_plan


@pytest.fixture(scope="module")
def word_path():
    return tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def byte_path():
    return tokenizer_path(queries.BYTE_TOKENIZER)


def reference_tokenize(path, rows):
    """Yield (doc_id, byte count, token ids, decoded text), encoding each text in a single call."""
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded_text = tokenizer.decode(ids, skip_special_tokens=False)
        yield doc_id, len((text or "").encode()), tuple(ids), decoded_text


def decoded(encoded_df, vocabulary):
    decoded_df = encoded_df.withColumn(
        "ids", word_table.decode(encoded_df.ids, vocabulary)
    )
    return decoded_df.select(encoded_df.columns[0], "ids.*")


def make_edge_case_rows():
    """Build edge-case rows, including random texts of fragments that affect word boundaries."""
    rng = random.Random(1)
    fragments = [
        *" \n\t'sre1é.🙂語",
        "  ",
        "'ll",
        "'re",
        "\n\n",
        "word",
        "<|endoftext|>",
        "<|",
        "|>",
    ]
    random_texts = ["".join(rng.choices(fragments, k=400)) for _ in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(5000, 1),
        "a" * 3000,
        " " * 900 + "x",
        "語" * 700 + " end",
    ]
    duplicate = generate_text(100, 2)
    return [
        *enumerate(texts),
        (None, duplicate),
        (None, duplicate),
        (3, duplicate),
        (3, duplicate),
        (None, None),
    ]


@pytest.mark.parametrize("frequent_words", [0, 50, word_table.MAX_FREQUENT_WORDS])
def test_encoding_and_decoding_match_reference_tokenizer(
    spark, word_path, frequent_words
):
    rows = make_edge_case_rows()
    corpus = documents(spark, rows)
    table = word_table.build_word_table(corpus, word_path, frequent_words)
    assert len(table.frequent.value) <= frequent_words
    vocabulary = word_table.broadcast_vocabulary(spark, word_path)
    result = decoded(word_table.encode(corpus, table), vocabulary).collect()
    assert to_multiset(
        (row.doc_id, tuple(row.ids), row.decoded) for row in result
    ) == to_multiset(
        (doc_id, ids, text)
        for doc_id, _, ids, text in reference_tokenize(word_path, rows)
    )


def test_decoding_skips_invalid_ids_and_preserves_other_columns(spark, word_path):
    rows = [("a", [99_999, 320, None, 49_407]), ("b", []), ("c", None), (None, [-1])]
    encoded_df = spark.createDataFrame(rows, "piece string, ids array<int>")
    result = decoded(encoded_df, word_table.broadcast_vocabulary(spark, word_path))
    assert {row.piece: row.decoded for row in result.collect()} == {
        "a": "a</w> <|endoftext|>",
        "b": "",
        "c": "",
        None: "",
    }


def test_encoding_and_decoding_share_one_python_worker(spark, word_path):
    corpus = documents(spark, [(1, "known")])
    encoded_df = word_table.encode(
        corpus, word_table.build_word_table(corpus, word_path)
    )
    plan = get_executed_plan(
        decoded(encoded_df, word_table.broadcast_vocabulary(spark, word_path))
    )
    assert plan.count("ArrowEvalPython") == plan.count("assemble(") == 1


def test_encoding_raises_on_word_missing_from_table(spark, word_path):
    table = word_table.build_word_table(documents(spark, [(1, "known")]), word_path)
    with pytest.raises(PythonException, match="word table lacks"):
        word_table.encode(documents(spark, [(1, "unknown")]), table).collect()


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(50, 1), (61, 24), (4000, 128)])
def test_chunked_token_counts_match_reference_tokenizer(
    spark, byte_path, chunk_chars, overlap_chars
):
    rows = make_edge_case_rows()
    counts_df = count_tokens(
        documents(spark, rows), byte_path, chunk_chars, overlap_chars
    )
    assert to_multiset(counts_df.collect()) == to_multiset(
        (doc_id, size, len(ids))
        for doc_id, size, ids, _ in reference_tokenize(byte_path, rows)
    )


def test_short_texts_are_split_only_at_token_boundaries(spark, byte_path):
    rng = random.Random(2)
    fragments = [
        *"   \n\t's1é.語\x00\x1c\x85\xa0\u180e\u2028\u200b",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(9)))) for n in range(20_000)
    ]
    assert to_multiset(
        count_tokens(documents(spark, rows), byte_path).collect()
    ) == to_multiset(
        (doc_id, size, len(ids))
        for doc_id, size, ids, _ in reference_tokenize(byte_path, rows)
    )


def test_rejects_unsupported_tokenizers(spark, word_path, byte_path):
    with pytest.raises(ValueError, match="white space"):
        word_table.build_word_table(documents(spark, []), byte_path)
    with pytest.raises(ValueError, match="decoder"):
        word_table.broadcast_vocabulary(spark, byte_path)
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), word_path)


def test_empty_input(spark, word_path, byte_path):
    empty_df = documents(spark, [])
    encoded_df = word_table.encode(
        empty_df, word_table.build_word_table(empty_df, word_path)
    )
    assert (
        decoded(encoded_df, word_table.broadcast_vocabulary(spark, word_path)).collect()
        == []
    )
    assert count_tokens(empty_df, byte_path).collect() == []


def test_reports_on_sample_corpus(spark, small_dir, word_path, byte_path):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert to_multiset(
        queries.encoding_digests(spark, small_dir).collect()
    ) == to_multiset(
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, _, ids, text in reference_tokenize(word_path, rows)
    )
    assert to_multiset(queries.token_counts(spark, small_dir).collect()) == to_multiset(
        (doc_id, size, len(ids), len(ids) > 512)
        for doc_id, size, ids, _ in reference_tokenize(byte_path, rows)
    )
