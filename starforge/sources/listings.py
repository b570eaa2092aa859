"""Sale line listings for inspecting imported or manually entered data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources.extracts import Sources


def sale_line_details(sources: Sources) -> DataFrame:
    """Return every sale line with its date, product name and price, or nulls where unmatched."""
    transaction_dates = sources["salestransaction"].select("tid", "tdate").distinct()
    return (
        sources["soldvia"]
        .join(transaction_dates, "tid", "left")
        .join(sources["product"], "productid", "left")
        .selectExpr(
            "tid",
            "productid AS product_id",
            "noofitems",
            "posted_at",
            "tdate",
            "productname AS product_name",
            "productprice AS product_price",
        )
    )


def lines_per_product(sources: Sources) -> DataFrame:
    """Aggregate sale lines by product id into line count, units sold and latest posting time."""
    by_product = sources["soldvia"].groupBy(F.col("productid").alias("product_id"))
    return by_product.agg(
        F.count("*").alias("num_lines"),
        F.sum("noofitems").alias("units_sold"),
        F.max("posted_at").alias("last_posted_at"),
    )
