"""Warehouse storage: a staging layer that assigns keys, and a published layer for readers."""

import logging
from collections.abc import Collection, Sequence
from datetime import date, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.dates import month_label, timestamp_ntz_lit
from starforge.functions.money import to_cents
from starforge.functions.types import (
    BIGINT,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    nullable_fields,
    required_fields,
)
from starforge.operators.favourites import select_hot_members, split_by_hot_keys
from starforge.operators.joins import (
    would_auto_broadcast,
    reads_one_table,
    shuffle_if_large,
)
from starforge.operators.mutations import add_missing_columns, union_all, update_from
from starforge.operators.sieves import for_batch
from starforge.operators.versions import CLOSED
from starforge.session import scratch_folder
from starforge.sources.tables import Batch, Table
from starforge.sources.upserts import UpsertTable
from starforge.star.aggregates import Aggregate
from starforge.star.calendar import CALENDAR_SCHEMA, DEFAULT_CALENDAR, Calendar
from starforge.star.dimensions import (
    CATEGORY_SCHEMA,
    CUSTOMERS,
    DIMENSIONS,
    PRICE_KEY,
    PRICE_SCHEMA,
    PRODUCTS,
    Dimension,
)
from starforge.star.facts import FACT_SCHEMA, READABLE_FACT_COLUMNS, REJECTION_REASONS

logger = logging.getLogger(__name__)


class PlainTable(NamedTuple):
    """A table that is neither a dimension nor an aggregate. Rows are upserted if `key` is set."""

    name: str
    schema: StructType
    key: Sequence[str] = ()


StarTable = PlainTable | Dimension | Aggregate

CALENDAR = PlainTable("dim_calendar", CALENDAR_SCHEMA)
CATEGORIES = PlainTable("dim_category", CATEGORY_SCHEMA)
PRICES = PlainTable("dim_product_price", PRICE_SCHEMA, PRICE_KEY)
FACTS = PlainTable("fact_revenue", FACT_SCHEMA)

# Maps each surrogate key to the table it identifies. In any other table it is a foreign key.
TABLES_BY_SURROGATE_KEY: dict[str, StarTable] = {
    "calendar_key": CALENDAR,
    **{dimension.key: dimension for dimension in DIMENSIONS},
    "category_key": CATEGORIES,
}

# A line is quarantined if it was rejected or arrived after its transaction was loaded.
LATE_LINE = "late_line"
QUARANTINE_REASONS = (*REJECTION_REASONS, LATE_LINE)

# Fields staged for every line, along with its tid and type, so that later runs can identify it.
LINE_FIELDS = nullable_fields(
    product_id=TEXT, rental_type=TEXT, quantity=INT, line_posted_at=TIMESTAMP
)
# Quarantined lines also keep their header values, so that they can be reprocessed.
REJECT_FIELDS = LINE_FIELDS + nullable_fields(
    tdate=DATE, store_id=TEXT, customer_id=TEXT, reason=TEXT
)

# Columns whose values are usually constant within a transaction and rarely repeat outside it.
_TRANSACTION_LEVEL_COLUMNS = ("tid", "customer_key", "line_posted_at")


class StagingTable(Table):
    """A table whose rows carry a batch number and load time, and are pending until published.

    Load status is tracked per batch, so updating it does not rewrite any rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, **layout_options
    ):
        audited_schema = StructType(
            schema.fields + required_fields(batch_no=INT, loaded_at=TIMESTAMP)
        )
        super().__init__(spark, path, audited_schema, **layout_options)

    @property
    def pending(self) -> dict[str, dict]:
        """The batches that are staged but not yet marked loaded, oldest first."""
        return {
            batch_id: metadata
            for batch_id, metadata in self.batches.items()
            if metadata["pending"]
        }

    @property
    def next_batch_no(self) -> int:
        """The next batch number."""
        return max(map(int, self.batches), default=0) + 1

    def stamp(self, df: DataFrame, loaded_at: datetime) -> DataFrame:
        """Add the audit columns for the next batch."""
        audit_columns = {
            "batch_no": F.lit(self.next_batch_no),
            "loaded_at": timestamp_ntz_lit(loaded_at),
        }
        return df.withColumns(audit_columns)

    def next_batch(self, loaded_at: datetime, **metadata) -> dict[str, dict]:
        """Return the ID and commit metadata for the next batch, which is pending by default."""
        metadata = {"loaded_at": loaded_at.isoformat(), "pending": True, **metadata}
        return {str(self.next_batch_no): metadata}

    def mark_loaded(self, published_batches: Collection[str] | None = None) -> None:
        """Mark pending batches as loaded, limited to `published_batches` if given."""
        loaded_batches = {
            batch_id: {**metadata, "pending": False}
            for batch_id, metadata in self.pending.items()
            if published_batches is None or batch_id in published_batches
        }
        if loaded_batches:
            self.note(loaded_batches)

    def read(
        self,
        partitions: Collection[str] | None = None,
        batches: Collection[Batch] | None = None,
    ) -> DataFrame:
        """Read the staged rows and add a `loaded` flag."""
        is_pending = F.col("batch_no").isin(
            [int(batch_id) for batch_id in self.pending]
        )
        return super().read(partitions, batches).withColumn("loaded", ~is_pending)


class VersionedStagingTable(StagingTable, UpsertTable):
    """A staging table for SCD Type 2 rows. Each batch holds only the rows it opens or closes."""

    def start_with(self, df: DataFrame, loaded_at: datetime) -> None:
        """Overwrite the table with `df`, as a batch already marked loaded."""
        draft = self.write(self.stamp(df, loaded_at))
        self.commit_anew(draft, self.next_batch(loaded_at, pending=False))

    def stage(
        self, changes_df: DataFrame, run_time: datetime, is_refresh: bool = True
    ) -> None:
        """Commit opened and closed rows as one pending batch, if there are any."""
        draft = self.write(self.stamp(changes_df, run_time))
        counts_df = self.read_draft(draft).selectExpr(
            "count(*)", f"count_if(status = '{CLOSED}')"
        )
        changed_count, closed_count = counts_df.first()
        if changed_count:
            batch = self.next_batch(
                run_time, closes=closed_count > 0, is_refresh=is_refresh
            )
            self.commit(draft, batches=batch)
            logger.info(
                "Staged %d rows, %d of them closed, in %s",
                changed_count,
                closed_count,
                self.path,
            )

    def last_refreshed_at(self) -> datetime:
        """Return the run time of the latest full-source refresh that changed the table."""
        refreshes = (
            metadata
            for metadata in self.batches.values()
            if metadata.get("is_refresh", True)
        )
        refresh_times = (
            datetime.fromisoformat(metadata["loaded_at"]) for metadata in refreshes
        )
        return max(refresh_times, default=datetime.min)


class Warehouse:
    """Provides access to the tables in the staging and published folders.

    All state lives in storage, so a restarted job sees only what was persisted. The initial load
    requires a `calendar` and may set `rental_units`, the units sold recorded per rental (zero by
    default). Later runs use the stored settings unless they are overridden.
    """

    def __init__(
        self,
        spark: SparkSession,
        staging_folder: str,
        published_folder: str,
        calendar: Calendar | None = None,
        rental_units: int | None = None,
    ):
        self.spark = spark
        self.staging_folder = staging_folder
        self.published_folder = published_folder
        self.calendar, default_rental_units = (
            (calendar, 0) if calendar else self._stored_settings()
        )
        self.rental_units = (
            default_rental_units if rental_units is None else rental_units
        )

    @classmethod
    def temporary(cls, spark: SparkSession, rental_units: int = 0) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space, for dry runs."""
        folder = scratch_folder(spark, "warehouse")
        layer_paths = (f"{folder}/staging", f"{folder}/published")
        return cls(spark, *layer_paths, DEFAULT_CALENDAR, rental_units)

    @cached_property
    def month(self) -> Column:
        """The business month derived from `calendar_key`, used to partition facts and aggregates."""
        return month_label(self.calendar.day_of("calendar_key"))

    @property
    def settings(self) -> dict:
        """The settings persisted in the staged calendar's batch metadata for later runs."""
        calendar_range = {
            "first_day": self.calendar.first_day.isoformat(),
            "days": self.calendar.days,
        }
        return {**calendar_range, "rental_units": self.rental_units}

    def published(self, table: StarTable) -> Table:
        """Return the published copy of a table, which has no audit columns."""
        path = f"{self.published_folder}/{table.name}"
        partition = (
            self.month if table is FACTS or isinstance(table, Aggregate) else None
        )
        if key := _key_columns(table):
            return UpsertTable(self.spark, path, table.schema, key, partition)
        clustered_columns = _TRANSACTION_LEVEL_COLUMNS if table is FACTS else ()
        return Table(
            self.spark, path, table.schema, partition, in_runs=clustered_columns
        )

    def staged(self, table: PlainTable) -> Table:
        """Return the staging copy of a table that is stored without audit columns."""
        return Table(self.spark, f"{self.staging_folder}/{table.name}", table.schema)

    def staged_versions(self, table: Dimension | PlainTable) -> VersionedStagingTable:
        """Return the staging copy of a versioned dimension or of the price table."""
        path = f"{self.staging_folder}/{table.name}"
        return VersionedStagingTable(
            self.spark, path, table.schema, key=_key_columns(table)
        )

    def staged_aggregate(self, aggregate: Aggregate) -> UpsertTable:
        """Return an aggregate's staging table. Each row records the last fact batch to update it."""
        path = f"{self.staging_folder}/{aggregate.name}"
        schema = StructType(
            aggregate.schema.fields + nullable_fields(last_batch_no=INT)
        )
        return UpsertTable(self.spark, path, schema, aggregate.grain, self.month)

    @cached_property
    def staged_lines(self) -> StagingTable:
        """All processed lines, with facts partitioned by month and rejected lines by reason.

        Sharing one table lets a load write both in a single pass and commit them atomically, so a
        failure cannot lose a line or leave it in both the facts and the quarantine.
        """
        fields = (
            FACT_SCHEMA.toNullable().fields
            + nullable_fields(product_type=TEXT)
            + REJECT_FIELDS
        )
        schema = StructType(fields + required_fields(entries=BIGINT))
        path = f"{self.staging_folder}/{FACTS.name}"
        partition = F.coalesce("reason", self.month)
        return StagingTable(
            self.spark,
            path,
            schema,
            partition=partition,
            order=["tid"],
            in_runs=_TRANSACTION_LEVEL_COLUMNS,
        )

    def staged_months(self) -> list[str]:
        """Return the business months that have staged facts, in order."""
        return [
            partition
            for partition in self.staged_lines.partitions
            if partition not in QUARANTINE_REASONS
        ]

    def staged_facts(self, batches: Collection[str] | None = None) -> DataFrame:
        """Read the staged facts with their audit columns, limited to `batches` if given."""
        facts_df = self.staged_lines.read(self.staged_months(), batches)
        return facts_df.drop(*(field.name for field in REJECT_FIELDS), "entries")

    def describe(
        self, df: DataFrame, *attributes: str, is_increment: bool = False
    ) -> DataFrame:
        """Enrich `df` with attributes, joining only the published dimensions that are needed.

        The calendar date is exposed as `tdate`. Callers can also request `category_key` for rows
        with a `category_id`, and revenue in `cents` for facts. For an incremental batch,
        dimensions are filtered to the members it references before joining.
        """
        input_df, hot_products_df = df, None
        if "cents" in attributes:
            df = add_missing_columns(df, {"cents": to_cents("revenue")})
        # Run the joins that may shuffle first, while the rows are still narrow.
        # Products come first so they take precedence for shared attributes such as `version_no`.
        tables_by_join_key = {
            PRODUCTS.key: PRODUCTS,
            CUSTOMERS.key: CUSTOMERS,
        } | TABLES_BY_SURROGATE_KEY
        for join_key, table in [
            *tables_by_join_key.items(),
            ("category_id", CATEGORIES),
        ]:
            dim_columns = [
                "tdate" if name == "full_date" else name for name in table.schema.names
            ]
            columns_to_add = [
                name
                for name in attributes
                if name in dim_columns and name not in df.columns
            ]
            if columns_to_add and join_key in df.columns:
                dim_df = (
                    self.published(table)
                    .read()
                    .toDF(*dim_columns)
                    .select(join_key, *columns_to_add)
                )
                if is_increment and join_key in input_df.columns:
                    dim_df = for_batch(dim_df, input_df, [join_key])
                elif (
                    table is PRODUCTS
                    and reads_one_table(df)
                    and not would_auto_broadcast(dim_df)
                ):
                    hot_products_df = select_hot_members(dim_df, df, [join_key])
                if table is PRODUCTS and hot_products_df is not None:
                    hot_df, cold_df = split_by_hot_keys(df, hot_products_df, [join_key])
                    df = union_all(
                        [cold_df.join(shuffle_if_large(dim_df), join_key), hot_df]
                    )
                elif (
                    table is CUSTOMERS
                    and not is_increment
                    and not would_auto_broadcast(dim_df)
                ):
                    # A sort-merge join would sort every row, with a skewed customer's in one task.
                    df = df.join(shuffle_if_large(dim_df), join_key)
                else:
                    # Only the calendar has a fixed size; let Spark pick the strategy for the rest.
                    df = df.join(
                        F.broadcast(dim_df) if table is CALENDAR else dim_df, join_key
                    )
            # Hot-key rows bypass the product shuffle and stay narrow through the customer shuffle.
            if table is CUSTOMERS and hot_products_df is not None:
                df = update_from(df, F.broadcast(hot_products_df), [PRODUCTS.key])
        return df

    def read_back(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select columns from `df` and its dimensions; by default, fact columns with natural keys."""
        columns = columns or READABLE_FACT_COLUMNS
        return self.describe(df, *columns).select(*columns)

    def _stored_settings(self) -> tuple[Calendar, int]:
        metadata = next(reversed(self.staged(CALENDAR).batches.values()), None)
        if metadata is None:
            raise FileNotFoundError(
                f"No warehouse has been loaded at {self.staging_folder}"
            )
        calendar = Calendar(date.fromisoformat(metadata["first_day"]), metadata["days"])
        return calendar, metadata.get("rental_units", 0)


def _key_columns(table: StarTable) -> Sequence[str]:
    if isinstance(table, Aggregate):
        return table.grain
    return [table.key] if isinstance(table, Dimension) else table.key
