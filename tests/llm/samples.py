"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names of the intermediate columns that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row owner variant count rows size copies copy chance lane weight target score label ids word
    words position rare piece start lead runs kept spans cut fingerprint first leader root digest
    n_bytes n_tokens shard block cell rank query_id host path token rule verdict payload content
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  It's ÉTÉ,  isn't it?\n\nWe'll see\t42 + 1337 ",
    "ΟΔΟΣ İstanbul ǅ e\u0301 \u0301x ß ﬁ",
    "no\u00a0break\u2003em\u3000wide\u0085next\u2028line\x1c\x00end",
    "日本語のテキスト、空白なし。🙂👩‍👩‍👧",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
]


def generate_text(words: int, seed: int) -> str:
    """Generate random pseudo-word text with no long repeated passages."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vé or an il de po zü".split()
    pseudo_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", ",", "."]) for word in pseudo_words
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that must not affect an operator."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows)
    ).coalesce(3)


def read_table_rows(source_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))
