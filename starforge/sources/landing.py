"""Load raw extracts into typed landing tables and quarantine incomplete rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.types import TEXT, required_fields
from starforge.operators.counting import count_grid
from starforge.session import run_concurrently
from starforge.sources.edits import as_of
from starforge.sources.extracts import (
    OPERATIONAL_TABLES,
    Sources,
    check_extracts,
    open_extracts,
)
from starforge.sources.schemas import HEADERS, SCHEMAS
from starforge.sources.tables import Table

# These columns and all id columns must be non-null. Names, zip codes and prices are nullable.
REQUIRED_COLUMNS = ("tdate", "noofitems", "rentaltype", "duration")


class LandingZone:
    """A folder with one typed table and one quarantine table for each source."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> Table:
        """Return a source's landing table, with its declared schema."""
        return Table(self.spark, f"{self.folder}/{name}", SCHEMAS[name])

    def quarantine(self, name: str) -> Table:
        """Return a source's quarantine table, which has an additional `reason` column."""
        schema = StructType(SCHEMAS[name].fields + required_fields(reason=TEXT))
        return Table(self.spark, f"{self.folder}/quarantine/{name}", schema)

    def sources(self) -> Sources:
        """Return the landing tables as the sources for a warehouse job."""
        return Sources(self.spark, lambda name: self.table(name).read())


def land_extracts(extract_folder: str, zone: LandingZone) -> DataFrame:
    """Overwrite the landing tables with the extracts and return a row count reconciliation.

    Headers are deduplicated; identical lines are valid and are kept. Nothing is written if any
    extract has a missing column or a type mismatch.
    """
    check_extracts(zone.spark, extract_folder)
    extracts = open_extracts(zone.spark, extract_folder)
    write_jobs = []
    for name in OPERATIONAL_TABLES:
        df = extracts[name].distinct() if name in HEADERS.values() else extracts[name]
        reason = _first_null_reason(df.columns)
        invalid_df = df.filter(reason.isNotNull()).withColumn("reason", reason)
        write_jobs.append(partial(zone.table(name).replace, df.filter(reason.isNull())))
        write_jobs.append(partial(zone.quarantine(name).replace, invalid_df))
    run_concurrently(zone.spark, write_jobs)
    return _reconcile_row_counts(extracts, zone)


def land_edited_masters(
    sources: Sources, zone: LandingZone, table_names: list[str]
) -> None:
    """Write master tables to the landing zone with all edits applied. Sources are not modified."""
    edited_sources = as_of(sources)
    run_concurrently(
        zone.spark,
        [
            partial(zone.table(name).replace, edited_sources[name])
            for name in table_names
        ],
    )


def _first_null_reason(columns: list[str]) -> Column:
    required_cols = [
        name for name in columns if name.endswith("id") or name in REQUIRED_COLUMNS
    ]
    return F.coalesce(
        *(F.when(F.col(name).isNull(), f"null_{name}") for name in required_cols)
    )


def _reconcile_row_counts(extracts: Sources, zone: LandingZone) -> DataFrame:
    """Compute each row count independently, so lost rows show up as a mismatch in the totals."""

    def get_duplicates(name: str) -> DataFrame:
        df = extracts[name]
        return df.exceptAll(df.distinct()) if name in HEADERS.values() else df.limit(0)

    dfs_by_table = {
        name: {
            "rows_read": extracts[name],
            "repeats": get_duplicates(name),
            "quarantined": zone.quarantine(name).read(),
            "landed": zone.table(name).read(),
        }
        for name in OPERATIONAL_TABLES
    }
    return count_grid("table_name", dfs_by_table)
