"""Temporary views for querying a warehouse with `spark.sql`.

Views are session-scoped. Recreating one replaces it, and `spark.catalog.dropTempView` drops it.
Each view reads a snapshot of the data that was committed when the view was created.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.warehouse import FACTS, TABLES_BY_SURROGATE_KEY, PRICES, Warehouse
from starforge.star.aggregates import get_aggregate_tables
from starforge.star.dimensions import PRODUCTS

MULTI_VERSION_VIEW = "multi_version_products"


def create_views(warehouse: Warehouse) -> None:
    """Register a temp view named after each published table, plus the multi-version view."""
    for table in [
        *TABLES_BY_SURROGATE_KEY.values(),
        PRICES,
        FACTS,
        *get_aggregate_tables().values(),
    ]:
        warehouse.published(table).read().createOrReplaceTempView(table.name)
    # A version with only its expiry pending counts as loaded, since its key is already published.
    published_df = (
        warehouse.published(PRODUCTS).read().selectExpr(PRODUCTS.key, "true AS loaded")
    )
    staged_df = warehouse.staged_versions(PRODUCTS).read().drop("loaded")
    create_multi_version_view(
        staged_df.join(published_df, PRODUCTS.key, "left").fillna(False)
    )


def create_multi_version_view(
    versions_df: DataFrame, name: str = MULTI_VERSION_VIEW
) -> None:
    """Register a temp view of the sales products that have more than one version.

    `needs_expiry` is true when a product has both a loaded and a pending version, meaning that
    publishing will expire the currently published version.
    """
    products_df = (
        versions_df.filter(F.col("product_type").startswith("S"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("versions"),
            F.count_if(~F.col("loaded")).alias("pending_versions"),
            F.min("valid_from").alias("first_valid_from"),
            F.max("valid_from").alias("last_valid_from"),
            (F.bool_or("loaded") & ~F.bool_and("loaded")).alias("needs_expiry"),
        )
    )
    products_df.filter(F.col("versions") > 1).createOrReplaceTempView(name)
