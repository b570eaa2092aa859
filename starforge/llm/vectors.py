"""Shared vector search utilities: vector validation, blocked shard search and top-k merging."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 1 << 16
BLOCK_QUERIES = 1 << 12


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` where neither is null and no component is null or non-finite.

    Rows are deduplicated by id, keeping the lexicographically largest vector.
    """
    has_invalid_component = F.exists(
        "vector", lambda x: x.isNull() | ~(F.abs(x.cast("double")) < float("inf"))
    )
    return (
        df.filter(F.col("vec_id").isNotNull() & ~has_invalid_component)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("vector").alias("vector"))
    )


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    count, dimension = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return count, dimension or 0


def search_in_blocks(
    entries: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Apply `search_fn` to the entries of each `shard` and each block of queries routed to it.

    Both inputs to `search_fn` are bounded regardless of table size. It must return `query_id`,
    `vec_id` and `score`. In both DataFrames, `blocks` holds the shard's number of query blocks.
    """
    num_blocks = F.col("blocks")
    entries = entries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    queries = queries.withColumn("block", F.pmod(F.hash("vec_id"), num_blocks))
    return (
        entries.drop("blocks")
        .groupBy("shard", "block")
        .cogroup(queries.drop("blocks").groupBy("shard", "block"))
        .applyInArrow(search_fn, f"query_id long, vec_id long, score {score_type}")
    )


def top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` hits by score with their `rank`, breaking ties by smallest id.

    Spark keeps only `k` hits per query in each task before the shuffle.
    """
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    other_columns = [name for name in hits.columns if name != "query_id"]
    ranked = hits.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), *other_columns
    )
    return ranked.filter(F.col("rank") <= k)
