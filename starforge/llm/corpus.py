"""Shared helpers for corpus operators: document keys and materialization of intermediate tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import materialize, materialized

DOCUMENT_KEY = ["owner", "variant"]
WHITE_SPACE = r"\x20\x09-\x0D"

_MAX_ID = 2**63 - 1
_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_with_document_key(
    documents: DataFrame, *columns: Column | str, also_by: Sequence[str] = ()
) -> DataFrame:
    """Select `DOCUMENT_KEY` and `columns`.

    The key is never null and distinguishes documents even if their ids are duplicated or null. Rows
    with the same id, text and `also_by` values share a key. It sorts by id, with null ids last.
    """
    return documents.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("owner"),
        F.xxhash64("doc_id", text_or_empty(), *also_by).alias("variant"),
        *columns,
    )


def whole_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def materialize_and_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and immediately clean up the upstream shuffle files."""
    with _use_materialize_conf(rows.sparkSession):
        return materialize(rows)


@contextmanager
def materialize_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_and_cleanup`, but delete the table when the context exits."""
    with _use_materialize_conf(rows.sparkSession), materialized(rows) as table:
        yield table


def apply_in_batches(
    documents: DataFrame, job: Callable[[DataFrame], DataFrame], num_batches: int
) -> DataFrame:
    """Apply a per-document `job` to hash-partitioned batches sequentially and union the results.

    Each batch is materialized before the next starts, so executors hold shuffle files for only one
    batch at a time, and losing an executor causes recomputation of that batch only.
    """
    batch_col = F.pmod(F.xxhash64("doc_id"), F.lit(num_batches))
    results = [
        materialize_and_cleanup(job(documents.filter(batch_col == i)))
        for i in range(num_batches)
    ]
    return reduce(DataFrame.unionByName, results)


def compute_shard_count(rows: DataFrame, total_size: int, shard_size: int) -> int:
    """Return the shard count for a target `shard_size`, with at least one shard per core."""
    return max(
        -(-total_size // shard_size), rows.sparkSession.sparkContext.defaultParallelism
    )


@contextmanager
def _use_materialize_conf(spark: SparkSession) -> Iterator[None]:
    previous_conf = {name: spark.conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)
