"""Data quality checks over a directory of extracts, using a temporary warehouse where needed."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.mutations import union_all
from starforge.plans import dimension_loads, fact_loads
from starforge.plans.queries import (
    LAST_RUN,
    RUN_TIMES,
    build_temp_warehouse,
    build_temp_dimension_warehouse,
)
from starforge.plans.warehouse import REJECT_FIELDS, Warehouse
from starforge.quality import source_checks, timeliness
from starforge.session import run_concurrently, scratch_folder
from starforge.sources.edits import as_of, materialized_as_of
from starforge.sources.extracts import open_extracts
from starforge.sources.naming import headers, source_table
from starforge.sources.schemas import LINES
from starforge.sources.tables import Table
from starforge.star.aggregates import CATEGORY_TOTALS, DAILY_SNAPSHOT
from starforge.star.dimensions import DIMENSIONS, PRODUCTS, Dimension
from starforge.star.facts import get_rejected_lines


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate primary keys in the headers, the lines and the edit log."""
    return source_checks.find_duplicate_keys(open_extracts(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find values with no parent row for each foreign key that the star schema relies on."""
    return source_checks.missing_parents(open_extracts(spark, source_dir))


def check_column_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the source values that violate each not-null, length and precision rule."""
    return source_checks.count_rule_violations(open_extracts(spark, source_dir))


def unreferenced_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the customers, stores and products that no transaction references."""
    return source_checks.find_unreferenced_members(open_extracts(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the arrival lag of each day's transactions and how many the lookback window recovers."""
    return timeliness.arrival_lags(headers(open_extracts(spark, source_dir)))


def calendar_month_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the calendar months in order, with the transaction count for each."""
    return timeliness.month_coverage(headers(open_extracts(spark, source_dir)))


def quarantine_rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine rejected lines with all their columns and the rejection reason, then list them."""
    rejected_df = get_rejected_lines(open_extracts(spark, source_dir))
    quarantine = Table(spark, scratch_folder(spark, "quarantine"))
    reject_columns = [field.name for field in REJECT_FIELDS]
    quarantine.replace(rejected_df.select(source_table(LINES), "tid", *reject_columns))
    return quarantine.read().drop("rental_type", "line_posted_at")
