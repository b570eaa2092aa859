"""Aggregate tables derived from facts: revenue by category and daily store snapshots."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starforge.functions.money import average, sum_where, total
from starforge.functions.text import same_prefix
from starforge.functions.types import AVERAGE, BIGINT, TEXT, TOTAL, required_fields
from starforge.operators.mutations import sum_by

# The snapshot grain, as surrogate keys and as natural keys.
STORE_DAY = ("store_key", "calendar_key")
STORE_AND_DATE = ("store_id", "tdate")

CATEGORY_GRAIN = ("calendar_key", "customer_key", "store_key", "category_key")

BASIC_MEASURES = {
    "total_revenue": TOTAL,
    "num_transactions": BIGINT,
    "avg_revenue_per_transaction": AVERAGE,
}
EXTRA_MEASURES = {
    "category_units": BIGINT,
    "category_revenue": TOTAL,
    "local_revenue": TOTAL,
    "expensive_transactions": BIGINT,
}


@dataclass(frozen=True)
class SnapshotRules:
    """Business rules for the full snapshot's featured, expensive and local measures.

    A transaction is expensive if it totals strictly more than `expensive_over`. A customer is
    local if their zip starts with the same `zip_prefix_length` characters as the store's.
    """

    featured_category: str = "Footwear"
    expensive_over: Decimal = Decimal(100)
    zip_prefix_length: int = 2

    def is_featured(self) -> Column:
        """Return whether a fact belongs to the featured category."""
        return F.col("category_name") == self.featured_category

    def is_local(
        self, customer_zip: str = "customer_zip", store_zip: str = "store_zip"
    ) -> Column:
        """Return whether a fact's customer and store share a zip prefix."""
        return same_prefix(customer_zip, store_zip, self.zip_prefix_length)

    def is_expensive(self) -> Column:
        """Return whether a transaction's total `cents` exceeds the threshold."""
        return F.col("cents") > math.floor(self.expensive_over * 100)


DEFAULT_RULES = SnapshotRules()


def units_and_revenue(facts: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Sum units and revenue at the given grain."""
    return facts.groupBy(*grain).agg(
        F.sum("units_sold").alias("units_sold"), total().alias("revenue")
    )


def line_counts(facts: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Sum revenue and count fact rows at the given grain."""
    return facts.groupBy(*grain).agg(
        total().alias("total_revenue"), F.count("*").alias("num_lines")
    )


def featured_totals(
    facts: DataFrame, grain: Sequence[str], rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Sum units and revenue for the featured category, omitting groups with no matching facts."""
    totals = units_and_revenue(facts.filter(rules.is_featured()), grain)
    return totals.toDF(*grain, "category_units", "category_revenue")


def local_totals(
    facts: DataFrame, grain: Sequence[str], rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Sum revenue from local customers, omitting groups with no matching facts."""
    return (
        facts.filter(rules.is_local())
        .groupBy(*grain)
        .agg(total().alias("local_revenue"))
    )


def count_expensive_transactions(
    facts: DataFrame, grain: Sequence[str], rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Count expensive transactions, omitting groups that have none."""
    expensive_df = sum_by(facts, [*grain, "tid"], "cents").filter(rules.is_expensive())
    return expensive_df.groupBy(*grain).agg(
        F.count("*").alias("expensive_transactions")
    )


def build_basic_snapshot(facts: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Compute revenue, distinct transaction count and average revenue per transaction.

    A sale and a rental with the same `tid` count as one transaction.
    """
    transactions = sum_by(facts, [*grain, "tid"], "cents")
    return with_avg_transaction_revenue(
        transactions.groupBy(*grain).agg(*_basic_agg_exprs())
    )


def build_full_snapshot(
    facts: DataFrame, grain: Sequence[str], rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the basic snapshot plus the featured, local and expensive measures in one pass.

    Conditional sums avoid a scan and an outer join per measure. Pre-aggregating by transaction
    spreads skewed stores across all tasks and turns the distinct count into a plain count.
    """
    transactions = facts.groupBy(*grain, "tid").agg(
        F.sum("cents").alias("cents"),
        sum_where(rules.is_featured(), "units_sold").alias("featured_units"),
        sum_where(rules.is_featured()).alias("featured_cents"),
        sum_where(rules.is_local()).alias("local_cents"),
    )
    totals = transactions.groupBy(*grain).agg(
        *_basic_agg_exprs(),
        F.sum("featured_units").alias("category_units"),
        total("featured_cents").alias("category_revenue"),
        total("local_cents").alias("local_revenue"),
        F.count_if(rules.is_expensive()).alias("expensive_transactions"),
    )
    return with_avg_transaction_revenue(totals).select(
        *grain, *BASIC_MEASURES, *EXTRA_MEASURES
    )


def _basic_agg_exprs() -> list[Column]:
    return [total().alias("total_revenue"), F.count("*").alias("num_transactions")]


def with_avg_transaction_revenue(totals: DataFrame) -> DataFrame:
    """Add average revenue per transaction, from `total_revenue` and `num_transactions`."""
    avg_revenue = average("total_revenue", "num_transactions")
    return totals.withColumn("avg_revenue_per_transaction", avg_revenue)


@dataclass(frozen=True)
class Aggregate:
    """An aggregate table that `summarise` computes from facts enriched with `attributes`.

    If it is `additive`, results from two batches of facts can be merged by summing their measures.
    """

    name: str
    grain: tuple[str, ...]
    measures: dict[str, DataType]
    summarise: Callable[[DataFrame, Sequence[str]], DataFrame]
    attributes: tuple[str, ...] = ()
    additive: bool = False

    @property
    def foreign_keys(self) -> list[str]:
        """The grain columns that reference dimensions."""
        return [name for name in self.grain if name.endswith("_key")]

    @property
    def schema(self) -> StructType:
        """The schema of the published table."""
        grain_types = {
            name: BIGINT if name in self.foreign_keys else TEXT for name in self.grain
        }
        return StructType(required_fields(**grain_types, **self.measures))

    def compute(self, facts: DataFrame) -> DataFrame:
        """Aggregate `facts` into this table's rows."""
        return self.summarise(facts, self.grain).select(*self.schema.names)


CATEGORY_TOTALS = Aggregate(
    name="category_aggregate",
    grain=CATEGORY_GRAIN,
    measures={"units_sold": BIGINT, "revenue": TOTAL},
    summarise=units_and_revenue,
    attributes=("category_id", "category_key"),
    additive=True,
)
CATEGORY_REVENUE_BY_TYPE = Aggregate(
    name="category_revenue_by_type",
    grain=(*CATEGORY_GRAIN, "revenue_type"),
    measures={"revenue": TOTAL},
    summarise=units_and_revenue,
    attributes=("category_id", "category_key"),
    additive=True,
)
DAILY_SNAPSHOT = Aggregate(
    name="daily_store_snapshot",
    grain=STORE_DAY,
    measures=BASIC_MEASURES,
    summarise=build_basic_snapshot,
)


def define_full_snapshot_table(rules: SnapshotRules = DEFAULT_RULES) -> Aggregate:
    """Return the full daily snapshot's table definition for the given rules."""
    return Aggregate(
        name="full_daily_snapshot",
        grain=STORE_DAY,
        measures={**BASIC_MEASURES, **EXTRA_MEASURES},
        summarise=partial(build_full_snapshot, rules=rules),
        attributes=("category_name", "customer_zip", "store_zip"),
    )


def get_aggregate_tables(rules: SnapshotRules = DEFAULT_RULES) -> dict[str, Aggregate]:
    """Return all aggregate table definitions, keyed by name."""
    tables = (
        CATEGORY_TOTALS,
        CATEGORY_REVENUE_BY_TYPE,
        DAILY_SNAPSHOT,
        define_full_snapshot_table(rules),
    )
    return {table.name: table for table in tables}
