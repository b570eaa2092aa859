"""Dry runs of the landing jobs over a folder of extracts, using a temporary landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.mutations import get_latest_records
from starforge.session import scratch_folder
from starforge.sources.edits import EDIT_ORDER, get_table_edits
from starforge.sources.extracts import Sources, open_extracts
from starforge.sources.landing import LandingZone, land_edited_masters, land_extracts
from starforge.sources.naming import PRODUCT_ID_COLUMNS, catalogue
from starforge.sources.schemas import CATALOGUES, EDIT_LOG


def land_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all extracts and return the read, duplicate, quarantined and landed counts per table."""
    return land_extracts(
        source_dir, LandingZone(spark, scratch_folder(spark, "landing"))
    )


def apply_catalogue_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write both catalogues with all edits applied; return each product with its upsert outcome."""
    sources = open_extracts(spark, source_dir)
    zone = LandingZone(spark, scratch_folder(spark, "landing"))
    land_edited_masters(sources, zone, list(CATALOGUES.values()))

    edits = catalogue(
        Sources(spark, lambda name: get_table_edits(sources[EDIT_LOG], name))
    )
    latest_edits = get_latest_records(
        edits.select(*PRODUCT_ID_COLUMNS, *EDIT_ORDER), PRODUCT_ID_COLUMNS, EDIT_ORDER
    )
    original_keys = catalogue(sources).select(
        *PRODUCT_ID_COLUMNS, F.lit(True).alias("existed")
    )
    outcome = (
        F.when(F.col("existed").isNull(), "inserted")
        .when(F.col("editid").isNotNull(), "updated")
        .otherwise("kept")
    )
    return (
        catalogue(zone.sources())
        .join(latest_edits, PRODUCT_ID_COLUMNS, "left")
        .join(original_keys, PRODUCT_ID_COLUMNS, "left")
        .select(
            *PRODUCT_ID_COLUMNS,
            "product_name",
            "vendor_id",
            "category_id",
            "price",
            "weekly_price",
            F.col("editid").alias("last_editid"),
            outcome.alias("outcome"),
        )
    )
