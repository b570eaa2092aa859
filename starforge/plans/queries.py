"""Dry runs of the load plans over a directory of source extracts.

Each runs a real job against a temporary warehouse at the given run times and returns the stored
rows with their natural keys. Use them to preview a job before running it against a production
warehouse.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.dates import timestamp_ntz_lit
from starforge.functions.money import total, sum_amount_where
from starforge.functions.types import BIGINT, INT, TEXT, required_fields
from starforge.operators.joins import shuffle_if_large
from starforge.operators.mutations import add_missing_columns, union_all
from starforge.operators.versions import VALIDITY_COLUMNS
from starforge.plans import (
    dimension_loads,
    fact_loads,
)
from starforge.plans.warehouse import CALENDAR, FACTS, PRICES, Warehouse
from starforge.session import scratch_folder
from starforge.sources.edits import as_of, get_table_edits, materialized_as_of
from starforge.sources.extracts import Sources, check_extracts, open_extracts
from starforge.sources.naming import PRODUCT_ID_COLUMNS, with_warehouse_names
from starforge.sources.schemas import EDIT_LOG, SALES
from starforge.sources.tables import Table
from starforge.star.aggregates import (
    BASIC_MEASURES,
    CATEGORY_REVENUE_BY_TYPE,
    CATEGORY_TOTALS,
    DAILY_SNAPSHOT,
    DEFAULT_RULES,
    STORE_DAY,
    Aggregate,
    SnapshotRules,
    define_full_snapshot_table,
)
from starforge.star.dimensions import CUSTOMERS, DIMENSIONS, PRODUCTS, STORES, Dimension
from starforge.star.facts import (
    FACT_SCHEMA,
    READABLE_FACT_COLUMNS,
    build_source_facts,
    extract_source_members,
)

# Default nightly run times for dry runs: a year end and the last two days of a quarter.
RUN_TIMES = (
    datetime(2022, 12, 31, 23, 59, 59),
    datetime(2023, 3, 30, 23, 59, 59),
    datetime(2023, 3, 31, 23, 59, 59),
)
LAST_RUN = RUN_TIMES[-1]
NEW_YEAR = datetime(2023, 1, 1)
LAST_DAY = datetime(2023, 3, 31)

CATEGORY_IDS = ("tdate", "customer_id", "store_id", "category_id")


def build_temp_dimension_warehouse(
    sources: Sources,
    run_time: datetime,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    rental_units: int = 0,
) -> Warehouse:
    """Build a temporary warehouse with the calendar and the given dimensions, but no facts."""
    warehouse = Warehouse.temporary(sources.spark, rental_units)
    dimension_loads.load_dimensions(sources, warehouse, run_time, dimensions)
    return warehouse


def build_temp_warehouse(sources: Sources, run_time: datetime = LAST_RUN) -> Warehouse:
    """Build a temporary warehouse with the full star schema loaded."""
    warehouse = Warehouse.temporary(sources.spark)
    fact_loads.load_warehouse(sources, warehouse, run_time)
    return warehouse


def initial_load(
    spark: SparkSession, source_dir: str, run_time: datetime = LAST_RUN
) -> DataFrame:
    """Build and publish the full star schema; return the facts with dimension attributes."""
    check_extracts(spark, source_dir)
    warehouse = build_temp_warehouse(open_extracts(spark, source_dir), run_time)
    attributes = ("calendar_key", "region_name", "product_type", "category_name")
    return warehouse.read_back(
        warehouse.published(FACTS).read(), *READABLE_FACT_COLUMNS, *attributes
    )


def refresh_sales_facts(
    spark: SparkSession, source_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Load sales incrementally at each run time; return the staged facts with their load dates."""
    return _run_fact_refreshes(open_extracts(spark, source_dir).only(SALES), run_times)


def refresh_revenue_facts(
    spark: SparkSession, source_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Load sales and rentals incrementally; return the staged facts with their load dates."""
    return _run_fact_refreshes(open_extracts(spark, source_dir), run_times)


def refresh_new_products(
    spark: SparkSession, source_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Append new products at each run time; return the published dimension."""
    sources = open_extracts(spark, source_dir)
    warehouse = build_temp_dimension_warehouse(sources, run_times[0], [PRODUCTS])
    for run_time in run_times:
        dimension_loads.append_new_members(
            as_of(sources, run_time), warehouse, run_time
        )
    return warehouse.published(PRODUCTS).read().drop("version_no")


def refresh_product_history(
    spark: SparkSession, source_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Refresh SCD Type 2 product history at each run time; return the published versions."""
    return _run_history_refreshes(open_extracts(spark, source_dir), PRODUCTS, run_times)


def refresh_customer_history(
    spark: SparkSession, source_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Refresh SCD Type 2 customer history at each run time; return the published versions."""
    return _run_history_refreshes(
        open_extracts(spark, source_dir), CUSTOMERS, run_times
    )


def upsert_product_dimension(
    spark: SparkSession, source_dir: str, run_time: datetime = LAST_RUN
) -> DataFrame:
    """Apply all edits in a single upsert; return each published row with its outcome."""
    sources = open_extracts(spark, source_dir)
    warehouse = build_temp_dimension_warehouse(sources, run_time, [PRODUCTS])
    published_table = warehouse.published(PRODUCTS)
    before_df = published_table.read().select(
        "product_key", F.col("status").alias("old_status")
    )
    dimension_loads.refresh_history(as_of(sources), warehouse, run_time)
    after_df = published_table.read().drop("version_no")
    outcome = (
        F.when(F.col("old_status").isNull(), "inserted")
        .when(F.col("old_status") != F.col("status"), "replaced")
        .otherwise("kept")
    )
    joined_df = after_df.join(before_df, "product_key", "left")
    return joined_df.select(*after_df.columns, outcome.alias("outcome"))


def backfill_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and validate the full product history from the edit log; return the stored rows."""
    table = Warehouse.temporary(spark).published(PRODUCTS)
    dimension_loads.rebuild_history(open_extracts(spark, source_dir), table, PRODUCTS)
    return table.read()


def assign_customer_keys(
    spark: SparkSession, source_dir: str, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Assign consecutive surrogate keys to customers in three batches.

    Customers in the source table come first, then those added before `cutoff`, then the rest.
    """
    sources = open_extracts(spark, source_dir)
    schema = StructType(
        required_fields(customer_id=TEXT, customer_key=BIGINT, batch_no=INT)
    )
    registry = Table(spark, scratch_folder(spark, "keys"), schema)
    edits_df = get_table_edits(sources[EDIT_LOG], "retail_customer")
    pre_cutoff_edits_df = edits_df.filter(
        F.col("edited_at") < timestamp_ntz_lit(cutoff)
    )
    batch_dfs = [sources["retail_customer"], pre_cutoff_edits_df, edits_df]
    for batch_no, batch_df in enumerate(batch_dfs, start=1):
        ids_df = with_warehouse_names(batch_df).select("customer_id")
        dimension_loads.register_keys(registry, ids_df, "customer_key", batch_no)
    return registry.read()


def _run_fact_refreshes(sources: Sources, run_times: Sequence[datetime]) -> DataFrame:
    warehouse = build_temp_dimension_warehouse(sources, run_times[0])
    for run_time in run_times:
        fact_loads.refresh_facts(sources, warehouse, run_time)
    return _read_staged_with_load_date(warehouse)


def _read_staged_with_load_date(warehouse: Warehouse, *attributes: str) -> DataFrame:
    facts_df = warehouse.staged_facts().withColumn("load_date", F.to_date("loaded_at"))
    return warehouse.read_back(
        facts_df, *READABLE_FACT_COLUMNS, "load_date", *attributes
    )


def _run_history_refreshes(
    sources: Sources, dimension: Dimension, run_times: Sequence[datetime]
) -> DataFrame:
    warehouse = build_temp_dimension_warehouse(sources, run_times[0], [dimension])
    for run_time in run_times:
        dimension_loads.refresh_history(
            as_of(sources, run_time), warehouse, run_time, dimension
        )
    return warehouse.published(dimension).read()


def _list_aggregate_rows(
    warehouse: Warehouse, name: str, aggregate: Aggregate
) -> DataFrame:
    keys = (*CATEGORY_IDS, "revenue_type")
    df = warehouse.describe(warehouse.published(aggregate).read(), *keys)
    df = add_missing_columns(df, dict.fromkeys(keys, F.lit("ALL")))
    label = F.lit(name).alias("aggregate_name")
    result_df = df.select(
        label, "tdate", "store_id", "customer_id", *keys[3:], *aggregate.measures
    )
    return result_df.withColumnRenamed("total_revenue", "revenue")


def _posting_period_predicates(cutoffs: Sequence[datetime]) -> list[Column]:
    """Return `posted_at` predicates: before the first cutoff, between each pair, from the last on."""
    before_cutoff = [
        F.col("posted_at") < timestamp_ntz_lit(cutoff) for cutoff in cutoffs
    ]
    return [
        before_cutoff[0],
        *(~start & end for start, end in pairwise(before_cutoff)),
        ~before_cutoff[-1],
    ]
