"""Map source columns to warehouse names and union the sales and rental tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import TINY_BYTES, is_broadcastable, get_source_bytes
from starforge.operators.mutations import union_all
from starforge.operators.sieves import split_by_bloom_filter
from starforge.sources.extracts import Sources
from starforge.sources.schemas import CATALOGUES, HEADERS, LINES, RENTAL, SALES

# Sales and rental ids are assigned independently, so keys must include the product type.
PRODUCT_ID_COLUMNS = ["product_id", "product_type"]
TRANSACTION_ID_COLUMNS = ["tid", "product_type"]

# The header columns required by a load, and the full set of line columns.
HEADER_COLUMNS = [*TRANSACTION_ID_COLUMNS, "customer_id", "store_id", "tdate"]
LINE_COLUMNS = [
    *TRANSACTION_ID_COLUMNS,
    "product_id",
    "rental_type",
    "quantity",
    "line_posted_at",
]

# The Bloom filter is sized for one duplicate tid per this many bytes of stored header data.
_BYTES_PER_DUPLICATE = 256

WAREHOUSE_NAMES = {
    "regionid": "region_id",
    "regionname": "region_name",
    "storeid": "store_id",
    "storezip": "store_zip",
    "customerid": "customer_id",
    "customername": "customer_name",
    "customerzip": "customer_zip",
    "vendorid": "vendor_id",
    "vendorname": "vendor_name",
    "categoryid": "category_id",
    "categoryname": "category_name",
    "productid": "product_id",
    "productname": "product_name",
    "productprice": "price",
    "productpricedaily": "price",
    "productpriceweekly": "weekly_price",
    "noofitems": "quantity",
    "duration": "quantity",
    "rentaltype": "rental_type",
}


def with_warehouse_names(source_df: DataFrame) -> DataFrame:
    """Rename a source table's columns to their warehouse names."""
    return source_df.toDF(
        *(WAREHOUSE_NAMES.get(name, name) for name in source_df.columns)
    )


def catalogue(sources: Sources) -> DataFrame:
    """Union both catalogues. `price` is per item for sales and per day for rentals."""
    return union_sales_and_rentals(sources, CATALOGUES)


def headers(sources: Sources) -> DataFrame:
    """Return deduplicated headers, one row per sale or rental."""
    return deduplicate_headers(union_sales_and_rentals(sources, HEADERS))


def deduplicate_headers(headers_df: DataFrame) -> DataFrame:
    """Drop redelivered headers, which are exact duplicates.

    Grouping by tid alone would make this step share a shuffle with a downstream join to the lines,
    preventing Spark from splitting the skewed partition of a transaction with very many lines.
    """
    return headers_df.dropDuplicates(HEADER_COLUMNS)


def drop_rare_duplicate_headers(headers_df: DataFrame) -> DataFrame:
    """Like `deduplicate_headers`, for large inputs that are needed in full and cheap to rescan.

    Shuffles only the tids to find duplicate keys, then only the headers that match a Bloom filter
    of those keys.
    """
    size_bytes = get_source_bytes(headers_df)
    if size_bytes <= TINY_BYTES or is_broadcastable(headers_df):
        return deduplicate_headers(headers_df)
    duplicate_keys = (
        headers_df.groupBy(*TRANSACTION_ID_COLUMNS).count().filter("count > 1")
    )
    candidates_df, unique_df = split_by_bloom_filter(
        headers_df,
        duplicate_keys,
        TRANSACTION_ID_COLUMNS,
        size_bytes // _BYTES_PER_DUPLICATE,
    )
    return unique_df.unionByName(deduplicate_headers(candidates_df))


def lines(sources: Sources) -> DataFrame:
    """Return all sale and rental lines. `quantity` is items sold, or days or weeks rented."""
    return union_sales_and_rentals(sources, LINES).withColumnRenamed(
        "posted_at", "line_posted_at"
    )


def union_sales_and_rentals(sources: Sources, tables: Mapping[str, str]) -> DataFrame:
    """Union a sales table with its rental counterpart, tagging each row with `product_type`."""
    return union_all(
        with_warehouse_names(sources[name]).selectExpr(
            "*", f"'{product_type}' AS product_type"
        )
        for product_type, name in tables.items()
    )


def source_table(tables: Mapping[str, str]) -> Column:
    """Return a column with the source table name for each row of `union_sales_and_rentals`."""
    is_sale = F.col("product_type") == SALES
    return (
        F.when(is_sale, tables[SALES]).otherwise(tables[RENTAL]).alias("source_table")
    )
