"""Streaming header ingestion: deduplication, ingestion metrics, and joining lines to headers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.dates import month_label, start_of_hour
from starforge.functions.logic import any_of
from starforge.functions.types import (
    BIGINT,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    WIDE_LINE_REVENUE,
    nullable_fields,
    required_fields,
)
from starforge.operators.joins import shuffle_if_large
from starforge.operators.mutations import union_all
from starforge.operators.sieves import for_batch, build_id_filter
from starforge.session import materialized
from starforge.sources.extracts import Sources
from starforge.sources.naming import (
    union_sales_and_rentals,
    with_warehouse_names,
    source_table,
)
from starforge.sources.schemas import HEADERS, SALES
from starforge.sources.tables import MicroBatch, Table
from starforge.sources.upserts import UpsertTable
from starforge.streaming.feeds import StreamJob
from starforge.streaming.ledgers import add_to_totals, append_unseen

HEADER_SCHEMA = StructType(
    required_fields(source_table=TEXT, tid=TEXT)
    + nullable_fields(customer_id=TEXT, store_id=TEXT, tdate=DATE)
    + required_fields(posted_at=TIMESTAMP)
)
HOURLY_SCHEMA = StructType(
    required_fields(
        hour_start=TIMESTAMP,
        store_id=TEXT,
        rows_received=BIGINT,
        transactions=BIGINT,
        late_transactions=BIGINT,
        incomplete_transactions=BIGINT,
    )
)
PENDING_LINES_SCHEMA = StructType(
    required_fields(tid=TEXT, product_id=TEXT, line_posted_at=TIMESTAMP)
    + nullable_fields(quantity=INT)
)
MATCHED_SCHEMA = StructType(
    required_fields(tid=TEXT)
    + nullable_fields(tdate=DATE, store_id=TEXT, customer_id=TEXT, product_id=TEXT)
    + nullable_fields(units_sold=INT, revenue=WIDE_LINE_REVENUE)
)


class HeaderIngestion(StreamJob):
    """Ingest sale and rental headers, dropping duplicates regardless of how late they arrive."""

    def __init__(self, sources: Sources, output_dir: str):
        super().__init__(sources)
        month_partition = month_label("posted_at")
        self.table = Table(
            sources.spark, f"{output_dir}/headers", HEADER_SCHEMA, month_partition
        )

    def select(self, stream_sources: Sources) -> DataFrame:
        headers = union_sales_and_rentals(stream_sources, HEADERS).withColumn(
            "source_table", source_table(HEADERS)
        )
        return headers.select(*HEADER_SCHEMA.names)

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.land(batch_df, batch)

    def land(self, batch_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Append and return the first occurrence of each header that isn't already stored."""
        return append_unseen(self.table, batch_df, ["tid", "source_table"], batch)


class HourlyIngestionMetrics(StreamJob):
    """Count received headers and distinct, late and incomplete transactions by hour and store."""

    def __init__(self, sources: Sources, output_dir: str):
        super().__init__(sources)
        self.landing = HeaderIngestion(sources, output_dir)
        key = ["hour_start", "store_id"]
        month_partition = month_label("hour_start")
        self.table = UpsertTable(
            sources.spark, f"{output_dir}/hours", HOURLY_SCHEMA, key, month_partition
        )

    def select(self, stream_sources: Sources) -> DataFrame:
        return self.landing.select(stream_sources)

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        new_headers = self.landing.land(batch_df, batch).withColumn(
            "is_first", F.lit(True)
        )
        is_first = F.col("is_first")
        is_late = F.to_date("posted_at") > F.col("tdate")
        is_incomplete = any_of(map(F.isnull, ("customer_id", "store_id", "tdate")))
        increments = (
            union_all([batch_df, new_headers])
            .groupBy(
                start_of_hour("posted_at").alias("hour_start"),
                F.coalesce("store_id", F.lit("")).alias("store_id"),
            )
            .agg(
                F.count_if(is_first.isNull()).alias("rows_received"),
                F.count_if(is_first).alias("transactions"),
                F.count_if(is_first & is_late).alias("late_transactions"),
                F.count_if(is_first & is_incomplete).alias("incomplete_transactions"),
            )
        )
        add_to_totals(self.table, increments, batch)


class LineMatcher(StreamJob):
    """Join sale lines to headers posted within `max_gap`, in any arrival order, and price them.

    A stream-stream join would drop late rows with a watermark, or keep every line in state without
    one. This job buffers only the lines that have no header yet, in a persisted table.
    """

    def __init__(
        self,
        sources: Sources,
        output_dir: str,
        max_gap: timedelta = timedelta(hours=24),
    ):
        super().__init__(sources)
        spark = sources.spark
        self.max_gap = max_gap
        self.landing = HeaderIngestion(sources, output_dir)
        key = ["tid", "line_posted_at"]
        month_partition = month_label("line_posted_at")
        self.waiting = UpsertTable(
            spark, f"{output_dir}/waiting", PENDING_LINES_SCHEMA, key, month_partition
        )
        business_month_partition = F.coalesce(month_label("tdate"), F.lit("undated"))
        self.table = Table(
            spark, f"{output_dir}/matched", MATCHED_SCHEMA, business_month_partition
        )

    def select(self, stream_sources: Sources) -> DataFrame:
        sale_lines = with_warehouse_names(stream_sources["soldvia"]).withColumnRenamed(
            "posted_at", "line_posted_at"
        )
        sale_headers = with_warehouse_names(stream_sources[HEADERS[SALES]]).withColumn(
            "source_table", F.lit(HEADERS[SALES])
        )
        return union_all([sale_lines, sale_headers])

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        is_header = F.col("source_table").isNotNull()
        self.landing.land(
            batch_df.filter(is_header).select(*HEADER_SCHEMA.names), batch
        )
        months = self._months_within_reach(batch_df)
        id_filter = build_id_filter(batch_df, "tid")
        new_lines = batch_df.filter(~is_header).selectExpr(
            *PENDING_LINES_SCHEMA.names, "false AS waited"
        )
        pending_lines = self.waiting.read_sifted(id_filter, months).selectExpr(
            "*", "true AS waited"
        )
        stored_headers = shuffle_if_large(id_filter(self.landing.table.read(months)))
        with materialized(
            new_lines.union(pending_lines).join(stored_headers, "tid", "left")
        ) as joined_lines:
            within_max_gap = (
                F.abs(F.col("posted_at") - F.col("line_posted_at")) <= self._gap()
            )
            self.table.append(self.priced(joined_lines.filter(within_max_gap)), batch)
            unmatched_lines = joined_lines.filter(~is_header).select(
                *PENDING_LINES_SCHEMA.names
            )
            self.waiting.upsert(
                unmatched_lines, batch, withdrawing=joined_lines.filter("waited")
            )

    def _gap(self) -> Column:
        return F.make_dt_interval(secs=F.lit(self.max_gap.total_seconds()))

    def _months_within_reach(self, batch_df: DataFrame) -> list[str]:
        """Return the month partitions that may hold a matching header or line for this batch."""
        posted_at = F.coalesce("posted_at", "line_posted_at")
        month_bounds = [
            F.trunc(posted_at - self._gap(), "month"),
            F.trunc(posted_at + self._gap(), "month"),
        ]
        months = F.explode(
            F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))
        ).alias("month")
        candidate_months = (
            batch_df.select(*month_bounds)
            .toDF("first", "last")
            .distinct()
            .select(months)
        )
        return sorted(
            {row[0] for row in candidate_months.select(month_label("month")).collect()}
        )

    def priced(self, matched_lines: DataFrame) -> DataFrame:
        """Add revenue to lines matched to a header. Revenue is null for unknown products."""
        measures = {
            "units_sold": F.col("quantity"),
            "revenue": F.col("quantity") * F.col("price"),
        }
        products = for_batch(
            with_warehouse_names(self.sources["product"]), matched_lines, ["product_id"]
        )
        with_price = matched_lines.join(
            shuffle_if_large(products), "product_id", "left"
        )
        return with_price.withColumns(measures).select(*MATCHED_SCHEMA.names)
