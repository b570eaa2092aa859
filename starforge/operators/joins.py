"""Join strategy hints and skew handling for the lookup side of a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A hash table can't spill, so cap the on-disk bytes that each task builds one from.
HASHED_BYTES_PER_TASK = 16 << 20
# Keys can compress to a few bytes each, but take over a hundred in a hash table.
MAX_BROADCAST_KEYS = 250_000
# Inputs up to this size on disk aren't worth a Spark job to count their rows.
TINY_BYTES = 1 << 20


def get_source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the source tables of `df`, including all their columns."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def reads_one_table(df: DataFrame) -> bool:
    """Return whether `df` reads a single table, so that recomputing it repeats no join."""
    return df._jdf.queryExecution().analyzed().collectLeaves().size() == 1


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return Spark's auto-broadcast threshold in bytes, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(members: DataFrame) -> bool:
    """Return whether the source tables of `members` together fit the broadcast threshold."""
    return get_source_bytes(members) <= get_broadcast_threshold(members.sparkSession)


def would_auto_broadcast(members: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast `members`, given its estimate for these columns."""
    estimated_bytes = (
        members._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return int(str(estimated_bytes)) <= get_broadcast_threshold(members.sparkSession)


def broadcast_if_small(members: DataFrame) -> DataFrame:
    """Add a broadcast hint if `is_broadcastable(members)`.

    Spark estimates a join's size as the product of its sides, so it would shuffle all line items
    to join even a tiny dimension built from joins. The caller must ensure that `members` has no
    more rows than its source tables, as after many-to-one joins. Above the threshold no hint is
    added: the join is shuffled, and adaptive query execution (AQE) splits its hot keys.
    """
    return members.hint("broadcast") if is_broadcastable(members) else members


def shuffle_if_large(members: DataFrame) -> DataFrame:
    """Hint a shuffle join unless `is_broadcastable(members)`. `members` must have no hot keys.

    Spark estimates a projection as its share of the compressed files, so it would broadcast
    millions of keys at many times its threshold. If the data per task is small enough, a shuffled
    hash join is used, which streams the other side and avoids sorting the rows of a hot key.
    """
    return members if is_broadcastable(members) else _hint_shuffle_join(members)


def shuffle_if_many_keys(keys_df: DataFrame) -> DataFrame:
    """Like `shuffle_if_large`, but also check the row count, as small files can hold many keys."""
    if is_broadcastable(keys_df) and (
        get_source_bytes(keys_df) <= TINY_BYTES or keys_df.count() <= MAX_BROADCAST_KEYS
    ):
        return keys_df
    return _hint_shuffle_join(keys_df)


def _hint_shuffle_join(members: DataFrame) -> DataFrame:
    num_partitions = (
        members.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    fits_in_memory = get_source_bytes(members) <= num_partitions * HASHED_BYTES_PER_TASK
    return members.hint("shuffle_hash" if fits_in_memory else "merge")


def prepare_skew_join(members: DataFrame, on: Sequence[str]) -> DataFrame:
    """Allow Spark to split the other side's skewed partitions when joining `members` on these keys.

    AQE only splits a skewed join whose sides both come directly from a shuffle, and Spark doesn't
    shuffle a side that is already partitioned by the join key. Recomputing the key hides that
    partitioning from the planner. This costs nothing if the side is broadcast or shuffled anyway.
    """
    return members.withColumns(
        {name: F.expr(f"greatest({name}, {name})") for name in on}
    )
