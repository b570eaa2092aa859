"""Mix sources to target weights by balanced sampling of whole documents.

A source upsampled to 1.3 times its word count contributes each document once, plus a second copy
with probability 0.3. The cube method draws this sample so that the source's word and document
counts match their expected values. Each source is hash-partitioned into buckets of bounded size
(the `lane` column) that run the flight phase independently. Undecided units are merged into
progressively fewer buckets, and the final bucket runs the landing phase.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm import cube
from starforge.llm.corpus import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    select_with_document_key,
    materialize_and_cleanup,
    text_or_empty,
)
from starforge.operators.keys import number_rows

MAX_COPIES = 3
UNITS_PER_BUCKET = 4096
# Relative deviation from a source's target that the landing phase allows to preserve randomness.
_LANDING_TOLERANCE = 1e-3


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = documents.select("source").distinct()
    sources = number_rows(sources, "nth", [F.asc_nulls_last("source")])
    cycle_idx = ((F.col("nth") - 1) % len(weight_cycle)).cast("int")
    weight = F.lit([float(weight) for weight in weight_cycle])[cycle_idx]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    lane_units: int = UNITS_PER_BUCKET,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return each input `row` with its `size`, `source_size`, `target` and number of `copies`.

    Sizes are word counts. The budget, `fraction` of all words, is allocated to sources by `weight`.
    Each target is capped at `max_copies` times its source's size, and the excess is redistributed
    by weight. The plan is deterministic for the same rows and `seed`, regardless of partitioning or
    row order. The `row` struct holds the given `columns`; texts are shuffled only if included.

    Null is treated as a regular source, and a source without a positive weight is not sampled. A
    null text has size 0. Duplicate rows are each counted, and their copies are split evenly among
    them. Ids may be null or non-unique.
    """
    if lane_units < 4 * cube.LANDING_UNITS:
        raise ValueError(f"A lane needs at least {4 * cube.LANDING_UNITS} units")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("source")
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+"))
        .cast("long")
        .alias("size")
    )
    units = select_with_document_key(
        documents, source_key, word_count, also_by=["source"]
    )
    units = materialize_and_cleanup(
        units.groupBy(units.columns).agg(F.count("*").alias("rows"))
    )
    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.ceil(F.count("*") / lane_units).alias("lanes"),
    )
    weights = weights.groupBy(source_key).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = _with_targets(
        materialize_and_cleanup(sources.join(weights, "source", "left")),
        fraction,
        max_copies,
    )

    expected_copies = F.col("rows") * F.coalesce(
        F.try_divide("target", "source_size"), F.lit(0)
    )
    units = units.join(sources, "source")
    units = units.withColumns(
        {
            "sure": F.floor(expected_copies),
            "chance": expected_copies - F.floor(expected_copies),
        }
    )
    sampled_units = _sample_units(units, seed, lane_units)

    row_number = F.row_number().over(
        Window.partitionBy(DOCUMENT_KEY).orderBy(DOCUMENT_KEY)
    )
    total_copies = F.col("sure") + F.col("chance").cast("long")
    copies = F.floor((total_copies + F.col("rows") - row_number) / F.col("rows")).cast(
        "int"
    )
    row_struct = F.struct(*columns).alias("row")
    plan = select_with_document_key(documents, row_struct, also_by=["source"]).join(
        sampled_units, DOCUMENT_KEY
    )
    return plan.select("row", "size", "source_size", "target", copies.alias("copies"))


def mix(documents: DataFrame, weights: DataFrame, **plan_kwargs) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged by its `copies` from `plan_mix`."""
    plan = plan_mix(documents, weights, **plan_kwargs)
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _with_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Add a `target` word count to each source by water-filling.

    The words per unit of weight increase until sources below their caps cover the remaining budget.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_copies)
    budget = fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        capped_count, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            # Sum the weights as decimals so the total is independent of row order.
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = max(
            words_per_weight,
            (budget - max_copies * capped_size) / float(uncapped_weight),
        )
        prev_capped_count = capped_count


def _sample_units(units: DataFrame, seed: int, lane_units: int) -> DataFrame:
    """Resolve each unit's inclusion probability (`chance`) to 0 or 1 with the cube method."""

    def sample_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("variant", "ascending"), ("owner", "ascending")])
        first_row = bucket.slice(0, 1).to_pylist()[0]
        rng = np.random.default_rng(
            [seed, first_row["lanes"], first_row["variant"] % 2**64]
        )
        sizes = bucket["size"].to_numpy()
        probabilities = cube.run_flight_phase(sizes, bucket["chance"].to_numpy(), rng)
        if first_row["lanes"] == 1:
            probabilities = cube.land(
                sizes, probabilities, _LANDING_TOLERANCE * first_row["target"], rng
            )
        return bucket.set_column(
            bucket.column_names.index("chance"), "chance", [probabilities]
        )

    decided_dfs = []
    is_decided = F.col("chance").isin(0.0, 1.0)
    while True:
        units = units.withColumn("lane", F.pmod("variant", "lanes"))
        units = materialize_and_cleanup(
            units.groupBy("source", "lane").applyInArrow(sample_bucket, units.schema)
        )
        decided_dfs.append(units.filter(is_decided))
        units = units.filter(~is_decided)
        if units.isEmpty():
            return reduce(DataFrame.unionByName, decided_dfs)
        units = units.withColumn(
            "lanes", F.ceil(F.col("lanes") * cube.LANDING_UNITS / lane_units)
        )
