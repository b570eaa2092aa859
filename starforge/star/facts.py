"""Revenue facts: price sale and rental lines and validate them for loading into the warehouse."""

from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.dates import timestamp_ntz_lit
from starforge.functions.logic import all_of
from starforge.functions.money import fits_revenue_type, from_cents, to_cents
from starforge.functions.types import (
    BIGINT,
    INT,
    LINE_REVENUE,
    TEXT,
    WIDE_LINE_REVENUE,
    required_fields,
)
from starforge.operators.favourites import select_hot_members, split_by_hot_keys
from starforge.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    shuffle_if_large,
)
from starforge.operators.mutations import union_all, update_from
from starforge.operators.sieves import batch_size, for_batch
from starforge.operators.spans import point_in_time_join
from starforge.session import Materializer, materialize
from starforge.sources.extracts import Sources
from starforge.sources.naming import (
    PRODUCT_ID_COLUMNS,
    TRANSACTION_ID_COLUMNS,
    catalogue,
    headers,
    lines,
)
from starforge.sources.schemas import SALES
from starforge.star.calendar import DEFAULT_CALENDAR, Calendar
from starforge.star.dimensions import (
    extract_customer_members,
    extract_product_members,
    extract_store_members,
)

# Revenue types for rentals. Sales use `SALES`.
DAILY_RENTAL = "Rental, Daily"
WEEKLY_RENTAL = "Rental, Weekly"

# Reasons for rejecting a line, in the order they are checked.
REJECTION_REASONS = (
    "no_header",
    "bad_rental_type",
    "no_product",
    "no_customer",
    "no_store",
    "no_date",
    "bad_revenue",
)

FACT_SCHEMA = StructType(
    required_fields(
        calendar_key=BIGINT,
        store_key=BIGINT,
        customer_key=BIGINT,
        product_key=BIGINT,
        tid=TEXT,
        revenue_type=TEXT,
        units_sold=INT,
        revenue=LINE_REVENUE,
    )
)

# Human-readable columns of a fact or priced line, with natural keys instead of surrogate keys.
READABLE_FACT_COLUMNS = (
    "tid",
    "revenue_type",
    "tdate",
    "store_id",
    "customer_id",
    "product_id",
    "units_sold",
    "revenue",
)


@dataclass(frozen=True)
class Members:
    """Dimension lookup tables used to enrich lines. Products include their prices.

    Each table has one row per natural key, or one per natural key and business date range.
    All of its columns are joined onto the lines; Spark prunes those that a job doesn't use.
    Setting `long_histories` to False allows simpler lookups. Each rental counts as `rental_units`
    units sold. `best_sellers` holds the hot-key products, which are broadcast.
    """

    products: DataFrame
    customers: DataFrame
    stores: DataFrame
    calendar: Calendar = DEFAULT_CALENDAR
    long_histories: bool = True
    rental_units: int = 0
    best_sellers: DataFrame | None = None

    def with_best_sellers(
        self, offered: DataFrame, materializer: Materializer = materialize
    ) -> "Members":
        """Select the most frequent products in `offered`, if both inputs are large."""
        return replace(
            self,
            best_sellers=select_hot_members(
                self.products, offered, PRODUCT_ID_COLUMNS, materializer
            ),
        )

    def for_batch(self, offered: DataFrame, transactions: DataFrame) -> "Members":
        """Prune products and customers that this batch doesn't reference, skipping small tables."""
        size = batch_size(offered)
        products = for_batch(self.products, offered, PRODUCT_ID_COLUMNS, size)
        customers = for_batch(self.customers, transactions, ["customer_id"], size)
        return replace(self, products=products, customers=customers)


def extract_source_members(
    sources: Sources, calendar: Calendar = DEFAULT_CALENDAR
) -> Members:
    """Extract dimension members directly from the sources, without surrogate keys or versions."""
    products = broadcast_if_small(extract_product_members(sources))
    stores = broadcast_if_small(extract_store_members(sources))
    return Members(products, extract_customer_members(sources), stores, calendar)


def convert_prices_to_cents(products: DataFrame) -> DataFrame:
    """Add the cents columns used by `unit_price_cents`, once per product rather than per line."""
    price_columns = ("price", "weekly_price")
    return products.withColumns(
        {f"{name}_cents": to_cents(name) for name in price_columns}
    )


def unit_price_cents() -> Column:
    """Return a line's sale, daily or weekly unit price in cents, or null for other types."""
    return F.expr(
        f"""CASE WHEN product_type = '{SALES}' OR rental_type = 'D' THEN price_cents
            WHEN rental_type = 'W' THEN weekly_price_cents END"""
    )


def price_lines(
    offered: DataFrame,
    products: DataFrame,
    rental_units: int = 0,
    long_histories: bool = True,
    best_sellers: DataFrame | None = None,
) -> DataFrame:
    """Join each line to its product in the sale or rental catalogue and compute its revenue.

    Adds `has_product`, `revenue_type`, `units_sold` and the revenue in `cents`, each null if it
    can't be determined. Each rental counts as `rental_units` units sold.
    """
    hot_products = (
        None if best_sellers is None else _prepare_product_lookup(best_sellers)
    )
    with_product = point_in_time_join(
        offered,
        _prepare_product_lookup(products),
        PRODUCT_ID_COLUMNS,
        "tdate",
        long_histories,
        hot_products,
    )
    return _with_revenue(with_product, rental_units)


def _prepare_product_lookup(products: DataFrame) -> DataFrame:
    return convert_prices_to_cents(products).selectExpr("*", "true AS has_product")


def _with_revenue(df: DataFrame, rental_units: int) -> DataFrame:
    revenue_type = f"""CASE WHEN product_type = '{SALES}' THEN '{SALES}'
        WHEN rental_type = 'D' THEN '{DAILY_RENTAL}'
        WHEN rental_type = 'W' THEN '{WEEKLY_RENTAL}' END"""
    return df.withColumns(
        {
            "revenue_type": F.expr(revenue_type),
            "units_sold": F.expr(
                f"if(product_type = '{SALES}', quantity, {rental_units:d})"
            ),
            "cents": F.col("quantity") * unit_price_cents(),
        }
    )


def extract_priced_lines(
    sources: Sources, rental_units: int = 0, best_sellers: DataFrame | None = None
) -> DataFrame:
    """Price sale, daily and weekly lines with a header and catalogue row, skipping other checks."""
    return (
        price_lines(
            lines(sources), catalogue(sources), rental_units, best_sellers=best_sellers
        )
        .filter("has_product AND revenue_type IS NOT NULL")
        .join(headers(sources), TRANSACTION_ID_COLUMNS)
        .withColumn("revenue", from_cents(F.col("cents"), WIDE_LINE_REVENUE))
    )


def get_last_load_date(transactions: DataFrame, before: datetime) -> date | None:
    """Return the posting date of the latest header before the cutoff, or None if there is none."""
    prior_transactions = transactions.filter(
        F.col("posted_at") < timestamp_ntz_lit(before)
    )
    return prior_transactions.agg(F.to_date(F.max("posted_at"))).first()[0]


def is_after_high_water_mark(high_water_mark: date | None) -> Column:
    """Check that the business date is after the high-water mark, or non-null if no mark is set."""
    return (
        F.col("tdate").isNotNull()
        if high_water_mark is None
        else F.col("tdate") > high_water_mark
    )


def enrich_headers(transactions: DataFrame, members: Members) -> DataFrame:
    """Look up each header's customer and store, once per transaction rather than once per line."""
    with_store = _lookup_stores(_lookup_customers(transactions, members), members)
    return with_store.selectExpr("*", "true AS has_header")


def _lookup_customers(df: DataFrame, members: Members) -> DataFrame:
    customers = members.customers.selectExpr("*", "true AS has_customer")
    return point_in_time_join(
        df, customers, ["customer_id"], "tdate", members.long_histories
    )


def _lookup_stores(df: DataFrame, members: Members) -> DataFrame:
    stores = members.stores.selectExpr("*", "true AS has_store")
    return point_in_time_join(df, stores, ["store_id"], "tdate", members.long_histories)


def lookup_products(offered: DataFrame, members: Members) -> DataFrame:
    """Look up each line's product, and price the line."""
    return price_lines(
        offered,
        members.products,
        members.rental_units,
        members.long_histories,
        members.best_sellers,
    )


def enrich_lines(
    offered: DataFrame, transactions: DataFrame, members: Members
) -> DataFrame:
    """Add header, dimension and revenue columns to each line, with nulls for unmatched lookups."""
    can_broadcast_stores = "since" not in members.stores.columns and is_broadcastable(
        members.stores
    )
    if members.best_sellers is None or not can_broadcast_stores:
        return _join_lines_to_headers(
            offered, enrich_headers(transactions, members), members
        )
    # Stores are broadcast, so join them last to keep their columns out of the large header shuffle.
    enriched_headers = _lookup_customers(transactions, members).selectExpr(
        "*", "true AS has_header"
    )
    return _lookup_stores(
        _join_lines_to_headers(offered, enriched_headers, members), members
    )


def _join_lines_to_headers(
    offered: DataFrame, enriched_headers: DataFrame, members: Members
) -> DataFrame:
    enriched_headers = shuffle_if_large(enriched_headers)
    if "since" in members.products.columns:
        return lookup_products(
            offered.join(enriched_headers, TRANSACTION_ID_COLUMNS, "left"), members
        )
    # Look up products first unless that needs the header's date. Lines then stay partitioned by
    # transaction, so partial aggregation per transaction reduces the size of the next shuffle.
    if members.best_sellers is None:
        return lookup_products(offered, members).join(
            enriched_headers, TRANSACTION_ID_COLUMNS, "left"
        )
    # Join hot-key products last so that their lines are still narrow during the shuffle.
    hot_lines, cold_lines = split_by_hot_keys(
        offered, members.best_sellers, PRODUCT_ID_COLUMNS
    )
    partially_enriched = union_all(
        [
            point_in_time_join(
                cold_lines,
                _prepare_product_lookup(members.products),
                PRODUCT_ID_COLUMNS,
                "tdate",
            ),
            hot_lines,
        ]
    )
    with_header = partially_enriched.join(
        enriched_headers, TRANSACTION_ID_COLUMNS, "left"
    )
    enriched_lines = update_from(
        with_header,
        F.broadcast(_prepare_product_lookup(members.best_sellers)),
        PRODUCT_ID_COLUMNS,
    )
    return _with_revenue(enriched_lines, members.rental_units)


def with_rejection_reason(enriched_lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Add a `reason` column naming each line's first failed check, or null if the line is valid."""
    checks = zip(REJECTION_REASONS, _fact_validation_checks(calendar), strict=True)
    reason = F.coalesce(
        *(F.when(passed, None).otherwise(reason) for reason, passed in checks)
    )
    return enriched_lines.withColumns(
        {"reason": reason, **_derived_fact_columns(calendar)}
    )


def build_source_facts(
    sources: Sources, members: Members | None = None, offered: DataFrame | None = None
) -> DataFrame:
    """Build facts with all dimension attributes from the `offered` lines (default: all lines).

    Filtering directly on the validation predicates lets Spark turn the lookups into inner joins.
    """
    members = members or extract_source_members(sources)
    enriched_lines = enrich_lines(
        lines(sources) if offered is None else offered, headers(sources), members
    )
    is_valid = all_of(_fact_validation_checks(members.calendar))
    return enriched_lines.filter(is_valid).withColumns(
        _derived_fact_columns(members.calendar)
    )


def get_rejected_lines(
    sources: Sources, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the lines that `build_source_facts` rejects, each with its `reason`."""
    enriched_lines = enrich_lines(
        lines(sources), headers(sources), extract_source_members(sources, calendar)
    )
    return with_rejection_reason(enriched_lines, calendar).filter(
        F.col("reason").isNotNull()
    )


def _fact_validation_checks(calendar: Calendar) -> list[Column]:
    """Return one validation predicate per entry in `REJECTION_REASONS`. Null counts as failed."""
    required_columns = (
        "has_header",
        "revenue_type",
        "has_product",
        "has_customer",
        "has_store",
    )
    return [
        *map(F.isnotnull, required_columns),
        calendar.covers("tdate"),
        fits_revenue_type("cents"),
    ]


def _derived_fact_columns(calendar: Calendar) -> dict[str, Column]:
    return {
        "revenue": F.when(
            fits_revenue_type("cents"), from_cents(F.col("cents"), LINE_REVENUE)
        ),
        "calendar_key": calendar.key_of("tdate"),
    }
