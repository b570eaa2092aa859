"""Running totals over streaming sale and rental lines. Headers and master tables are static."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starforge.functions.dates import month_label
from starforge.functions.money import from_cents, total
from starforge.functions.types import BIGINT, DATE, TEXT, TOTAL, required_fields
from starforge.operators.mutations import upsert_increments, union_all
from starforge.session import materialized
from starforge.sources.extracts import Sources
from starforge.sources.naming import union_sales_and_rentals, lines
from starforge.sources.schemas import HEADERS
from starforge.sources.tables import MicroBatch, Table
from starforge.sources.upserts import UpsertTable
from starforge.star.aggregates import (
    BASIC_MEASURES,
    DEFAULT_RULES,
    STORE_AND_DATE,
    SnapshotRules,
    with_avg_transaction_revenue,
)
from starforge.star.calendar import DEFAULT_CALENDAR, Calendar
from starforge.star.facts import build_source_facts, extract_source_members
from starforge.streaming.feeds import StreamJob
from starforge.streaming.ledgers import add_to_totals, append_unseen, read_nearby

STORE_TRANSACTION_KEY = ["tid", *STORE_AND_DATE]


class FactAggregationJob(StreamJob):
    """Base job that aggregates incoming facts into month-partitioned tables under `output_dir`."""

    def __init__(
        self, sources: Sources, output_dir: str, calendar: Calendar = DEFAULT_CALENDAR
    ):
        super().__init__(sources)
        self.folder = output_dir
        self.calendar = calendar

    def select(self, stream_sources: Sources) -> DataFrame:
        return lines(stream_sources)

    def _facts(self, new_lines: DataFrame) -> DataFrame:
        pruned_sources = self.sources.narrowed_to(new_lines)
        members = extract_source_members(pruned_sources, self.calendar)
        members = members.for_batch(
            new_lines, union_sales_and_rentals(pruned_sources, HEADERS)
        )
        return build_source_facts(pruned_sources, members, new_lines)

    def _transactions(self, new_lines: DataFrame) -> DataFrame:
        by_transaction = self._facts(new_lines).groupBy(*STORE_TRANSACTION_KEY)
        return by_transaction.agg(
            F.count("*").alias("num_lines"), F.sum("cents").alias("cents")
        )

    def _ledger(self, name: str, **columns: DataType) -> Table:
        schema = StructType(required_fields(**columns))
        return Table(
            self.sources.spark, f"{self.folder}/{name}", schema, month_label("tdate")
        )

    def _summary(
        self, name: str, key: Sequence[str], **columns: DataType
    ) -> UpsertTable:
        path = f"{self.folder}/{name}"
        schema = StructType(required_fields(**columns))
        return UpsertTable(self.sources.spark, path, schema, key, month_label("tdate"))


class CategoryRevenue(FactAggregationJob):
    """Aggregate fact counts, units and revenue by day, category and revenue type."""

    @cached_property
    def table(self) -> UpsertTable:
        """Output table of running totals."""
        grain = {"tdate": DATE, "category_id": TEXT, "revenue_type": TEXT}
        measures = {"facts": BIGINT, "units_sold": BIGINT, "revenue": TOTAL}
        return self._summary("totals", list(grain), **grain, **measures)

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        grouped_facts = self._facts(batch_df).groupBy(*self.table.key)
        increments = grouped_facts.agg(
            F.count("*").alias("facts"),
            F.sum("units_sold").alias("units_sold"),
            total().alias("revenue"),
        )
        add_to_totals(self.table, increments, batch)


class DailySnapshot(FactAggregationJob):
    """Maintain the daily store snapshot. A state table deduplicates tids across micro-batches."""

    @cached_property
    def table(self) -> UpsertTable:
        """Output table for the daily store snapshot."""
        grain = {"store_id": TEXT, "tdate": DATE}
        return self._summary("snapshot", STORE_AND_DATE, **grain, **BASIC_MEASURES)

    @cached_property
    def counted(self) -> Table:
        """State table of the transactions already counted in the snapshot."""
        return self._ledger("counted", store_id=TEXT, tdate=DATE, tid=TEXT)

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        with materialized(self._transactions(batch_df)) as transactions:
            transaction_keys = transactions.select(*STORE_TRANSACTION_KEY)
            new_keys = append_unseen(
                self.counted, transaction_keys, STORE_TRANSACTION_KEY, batch
            )
            increments = (
                union_all([transactions, new_keys.withColumn("is_new", F.lit(True))])
                .groupBy(*STORE_AND_DATE)
                .agg(
                    total().alias("total_revenue"),
                    F.count("is_new").alias("num_transactions"),
                )
            )
            add_to_totals(
                self.table, increments, batch, finish=with_avg_transaction_revenue
            )


class ExpensiveTransactions(FactAggregationJob):
    """Maintain a table of transactions whose running total exceeds the threshold.

    Each batch appends its subtotals to a state table. Affected transactions are re-aggregated from
    that table and upserted, or deleted if a return brings their total back under the threshold.
    """

    def __init__(
        self,
        sources: Sources,
        output_dir: str,
        calendar: Calendar = DEFAULT_CALENDAR,
        rules: SnapshotRules = DEFAULT_RULES,
    ):
        super().__init__(sources, output_dir, calendar)
        self.rules = rules
        columns = dict(store_id=TEXT, tdate=DATE, tid=TEXT, num_lines=BIGINT)
        self.table = self._summary(
            "listed", STORE_TRANSACTION_KEY, **columns, revenue=TOTAL
        )
        self.subtotals = self._ledger("subtotals", **columns, cents=BIGINT)

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.subtotals.append(self._transactions(batch_df), batch)
        new_subtotals = self.subtotals.read(batches=[batch])
        with materialized(
            read_nearby(self.subtotals, new_subtotals, STORE_TRANSACTION_KEY, batch)
        ) as prior_subtotals:
            expensive_transactions = upsert_increments(
                prior_subtotals, new_subtotals, STORE_TRANSACTION_KEY
            ).filter(self.rules.is_expensive())
            revenue = from_cents(F.col("cents")).alias("revenue")
            updates = expensive_transactions.select(
                *STORE_TRANSACTION_KEY, "num_lines", revenue
            )
            # Only transactions with prior subtotals can already be in the output table.
            self.table.upsert(updates, batch, withdrawing=prior_subtotals)
