"""Initial dimension loads and incremental refreshes with new members and SCD Type 2 versions.

A refresh has three steps: stage the changes as pending, publish them, and mark them loaded. Each
step commits independently and is idempotent, so an interrupted run can simply be restarted.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.errors import ValidationError
from starforge.operators.constraints import (
    find_primary_key_violations,
    assert_no_violations,
    find_invalid_histories,
)
from starforge.operators.keys import assign_consecutive_keys, assign_surrogate_keys
from starforge.operators.mutations import upsert
from starforge.operators.versions import (
    join_current_version,
    differs_from_current,
    extend_history,
    include_closed_versions,
)
from starforge.plans.publishing import (
    PublishCandidate,
    overwrite_published_tables,
    publish_pending,
)
from starforge.plans.warehouse import CALENDAR, CATEGORIES, PlainTable, Warehouse
from starforge.session import run_concurrently
from starforge.sources.extracts import Sources
from starforge.sources.tables import Table
from starforge.star.dimensions import (
    DIMENSIONS,
    PRODUCTS,
    Dimension,
    build_category_dimension,
)

logger = logging.getLogger(__name__)

# Initial loads are backdated by this offset so that the first refresh looks further back.
BACKDATE_OFFSET = timedelta(days=10)


def load_dimensions(
    sources: Sources,
    warehouse: Warehouse,
    run_time: datetime,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> None:
    """Load the calendar and dimensions into a warehouse that has no facts yet."""
    if warehouse.staged_months():
        raise ValidationError(
            "New dimensions would take the keys that stored facts point to"
        )
    overwrite_published_tables(
        warehouse, stage_dimensions(sources, warehouse, run_time, dimensions)
    )


def stage_dimensions(
    sources: Sources,
    warehouse: Warehouse,
    run_time: datetime,
    dimensions: Sequence[Dimension],
) -> list[PublishCandidate]:
    """Stage the calendar and dimensions with surrogate keys, overwriting any existing data."""

    def stage_calendar() -> PublishCandidate:
        table = warehouse.staged(CALENDAR)
        calendar_df = warehouse.calendar.table(warehouse.spark)
        table.commit_anew(table.write(calendar_df), {"initial": warehouse.settings})
        return PublishCandidate(CALENDAR, table.read(), table.batches)

    def stage_dimension(dimension: Dimension) -> PublishCandidate:
        table = warehouse.staged_versions(dimension)
        table.start_with(dimension.build(sources), run_time - BACKDATE_OFFSET)
        return PublishCandidate(dimension, table.read())

    jobs = [
        stage_calendar,
        *(partial(stage_dimension, dimension) for dimension in dimensions),
    ]
    return run_concurrently(warehouse.spark, jobs)


def extend_calendar(warehouse: Warehouse, last_day: date) -> None:
    """Extend the staged and published calendars through `last_day`, preserving existing keys."""
    staged_table = warehouse.staged(CALENDAR)
    published_table = warehouse.published(CALENDAR)
    current = warehouse.calendar
    if last_day > current.last_day:
        extended = replace(current, days=(last_day - current.first_day).days + 1)
        draft = staged_table.write(
            extended.table(warehouse.spark).filter(F.col("calendar_key") > current.days)
        )
        staged_table.commit(
            draft,
            batches={str(last_day): {**warehouse.settings, "days": extended.days}},
        )
        warehouse.calendar = extended
    for batch_id in staged_table.batches:
        published_table.append(staged_table.read(batches=[batch_id]), batch_id)


def append_new_members(
    sources: Sources,
    warehouse: Warehouse,
    run_time: datetime,
    dimension: Dimension = PRODUCTS,
) -> None:
    """Insert members that are not yet in the dimension, leaving existing rows unchanged."""
    members_df = take_snapshot(sources, warehouse, dimension)
    stage_versions(warehouse, dimension, members_df, run_time, new_only=True)
    publish_versions(warehouse, dimension)


def refresh_history(
    sources: Sources,
    warehouse: Warehouse,
    run_time: datetime,
    dimension: Dimension = PRODUCTS,
) -> None:
    """Insert new members and apply SCD Type 2 updates to changed ones, effective on the run date."""
    members_df = take_snapshot(sources, warehouse, dimension)
    stage_versions(warehouse, dimension, members_df, run_time)
    publish_versions(warehouse, dimension)


def source_snapshot(warehouse: Warehouse, dimension: Dimension) -> Table:
    """Return the staging table that holds the source members as of the last refresh."""
    columns = (*dimension.natural_key, *dimension.attributes)
    schema = StructType([dimension.schema[name] for name in columns])
    return warehouse.staged(PlainTable(f"{dimension.name}_source", schema))


def take_snapshot(
    sources: Sources, warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    """Overwrite the source snapshot and return its rows."""
    snapshot = source_snapshot(warehouse, dimension)
    snapshot.replace(dimension.members(sources))
    return snapshot.read()


def stage_versions(
    warehouse: Warehouse,
    dimension: Dimension,
    members_df: DataFrame,
    run_time: datetime,
    new_only: bool = False,
) -> None:
    """Stage new and closed versions from `members_df`, a source snapshot as of `run_time`.

    A join detects the changed members, and only those are processed. Newer data is never
    overwritten, whether it comes from a later refresh or a version with a later start date.
    """
    table = warehouse.staged_versions(dimension)
    if run_time < table.last_refreshed_at():
        logger.info("%s has already been refreshed past %s", dimension.name, run_time)
        return
    is_changed = (
        F.isnull("current") if new_only else differs_from_current(dimension.tracked)
    )
    changed_df = join_current_version(
        members_df, table.read(), dimension.natural_key
    ).filter(is_changed)
    run_date_sql = f"DATE '{run_time.date()}'"
    states_df = changed_df.selectExpr(
        "*", f"{run_date_sql} AS since", f"date_add({run_date_sql}, 1) AS until"
    )
    table.stage(_build_keyed_changes(table, dimension, states_df), run_time)


def stage_dated_versions(
    warehouse: Warehouse, dimension: Dimension, spans_df: DataFrame, run_time: datetime
) -> None:
    """Stage versions from a small set of effective-dated states, reading only affected members."""
    table = warehouse.staged_versions(dimension)
    existing_df = table.read_matching(spans_df, dimension.natural_key)
    states_df = join_current_version(spans_df, existing_df, dimension.natural_key)
    table.stage(
        _build_keyed_changes(table, dimension, states_df), run_time, is_refresh=False
    )


def _build_keyed_changes(
    table: Table, dimension: Dimension, states_df: DataFrame
) -> DataFrame:
    versions_df = extend_history(states_df, dimension.natural_key, dimension.tracked)
    # Every write adds a version or rewrites the table, so the latest slice holds the maximum key.
    latest_slice_df = table.read_draft(
        replace(table.contents, slices=table.contents.slices[-1:])
    )
    keyed_df = assign_surrogate_keys(
        versions_df,
        dimension.key,
        [*dimension.natural_key, "version_no"],
        latest_slice_df,
    )
    return include_closed_versions(keyed_df, dimension.schema.names)


def publish_versions(warehouse: Warehouse, dimension: Dimension) -> None:
    """Upsert the pending rows into the published dimension by key, then mark them loaded.

    The published dimension is left unchanged if the pending rows have duplicate keys, or if a member
    would end up without exactly one current version, with overlapping versions or with a gap.
    """
    published_table = warehouse.published(dimension)
    natural_key = dimension.natural_key

    def find_violations(changes_df: DataFrame) -> dict[str, DataFrame]:
        merged_df = upsert(
            published_table.read_matching(changes_df, natural_key),
            changes_df,
            [dimension.key],
        )
        return {
            f"key pending twice in {dimension.name}": find_primary_key_violations(
                changes_df, [dimension.key]
            ),
            f"history of {dimension.name}": find_invalid_histories(
                merged_df.repartition(*natural_key), natural_key
            ),
        }

    publish_pending(
        warehouse.staged_versions(dimension), published_table, find_violations
    )


def rebuild_history(sources: Sources, table: Table, dimension: Dimension) -> None:
    """Rebuild a dimension's full history from the edit log, committing only if it is valid.

    All surrogate keys are reassigned, so `table` must not be referenced by existing facts.
    """
    version_key = [*dimension.natural_key, "version_no"]
    draft = table.write(
        assign_surrogate_keys(dimension.history(sources), dimension.key, version_key)
    )
    invalid_df = find_invalid_histories(table.read_draft(draft), dimension.natural_key)
    assert_no_violations({f"history of {dimension.name}": invalid_df})
    table.commit_anew(draft, {"rebuild": {"closes": True}})


def refresh_categories(warehouse: Warehouse) -> None:
    """Derive the category dimension from the products and publish it, preserving existing keys."""
    table = warehouse.staged(CATEGORIES)
    products_table = warehouse.published(PRODUCTS)
    batch_id = f"products-{products_table.version}"
    if not warehouse.published(CATEGORIES).has_applied(batch_id):
        existing_df = table.read() if table.partitions else None
        table.replace(
            build_category_dimension(
                products_table.read(), ["valid_from", PRODUCTS.key], existing_df
            )
        )
        overwrite_published_tables(
            warehouse, [PublishCandidate(CATEGORIES, table.read(), {batch_id: {}})]
        )


def register_keys(
    registry: Table, ids_df: DataFrame, key_column: str, batch_no: int
) -> None:
    """Assign the next consecutive keys, in ID order, to IDs missing from the key registry."""
    if str(batch_no) in registry.batches:
        return
    existing_df = registry.read()
    new_ids_df = ids_df.distinct().join(
        existing_df.select(*ids_df.columns), ids_df.columns, "left_anti"
    )
    keyed_df = assign_consecutive_keys(
        new_ids_df, key_column, ids_df.columns, existing_df
    )
    registry.append(keyed_df.withColumn("batch_no", F.lit(batch_no)), str(batch_no))
