"""Fact loads: the initial load, the incremental refresh, and the steps shared by all loads.

A load stages a batch as pending, publishes it, and marks it loaded. The published table tracks
its applied batches, so a load interrupted after any step can be restarted without losing or
duplicating facts.
"""

import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.errors import ValidationError
from starforge.functions.dates import timestamp_ntz_lit
from starforge.operators.constraints import find_checksum_mismatch, assert_no_violations
from starforge.operators.joins import broadcast_if_small, get_broadcast_threshold
from starforge.operators.mutations import update_where
from starforge.operators.sieves import for_batch, bloom_semi_join
from starforge.operators.spans import prune_spans_before
from starforge.operators.versions import validity_to_spans
from starforge.plans.dimension_loads import BACKDATE_OFFSET, stage_dimensions
from starforge.plans.line_records import Review, to_staging_records, unaccounted_copies
from starforge.plans.price_loads import stage_prices
from starforge.plans.publishing import (
    PublishCandidate,
    overwrite_published_tables,
    validate_keys,
)
from starforge.plans.warehouse import FACTS, LATE_LINE, QUARANTINE_REASONS, Warehouse
from starforge.session import materialize, run_concurrently, temporary_materializer
from starforge.sources.extracts import Sources
from starforge.sources.naming import (
    TRANSACTION_ID_COLUMNS,
    union_sales_and_rentals,
    lines,
    drop_rare_duplicate_headers,
)
from starforge.sources.schemas import CATALOGUES, HEADERS, LINES
from starforge.sources.tables import Contents, MicroBatch, Table
from starforge.star.calendar import Calendar
from starforge.star.dimensions import DIMENSIONS, PRODUCTS, Dimension, with_prices
from starforge.star.facts import (
    FACT_SCHEMA,
    Members,
    is_after_high_water_mark,
    enrich_lines,
    with_rejection_reason,
)

logger = logging.getLogger(__name__)

# How many days late a transaction may be posted and still be picked up by the next refresh.
LOOKBACK_DAYS = 3

# Load kinds that process all new data and may therefore advance the high-water mark.
WATERMARK_LOAD_KINDS = ("initial", "refresh", "backfill")
# High-frequency batch kinds, whose metadata is dropped once their files have been compacted.
_TRANSIENT_BATCH_KINDS = ("stream", "merge")


class Increment(NamedTuple):
    """The input to a refresh: transactions with a new header or line since the watermark `mark`."""

    mark: date | None
    review: Review


def load_warehouse(sources: Sources, warehouse: Warehouse, run_time: datetime) -> None:
    """Build the full star schema in staging and publish it, overwriting any existing data."""
    dimension_candidates = stage_dimensions(sources, warehouse, run_time, DIMENSIONS)

    def stage_facts() -> PublishCandidate:
        enriched_df = match_all_lines(sources, read_staged_members(sources, warehouse))
        table = warehouse.staged_lines
        loaded_at = run_time - BACKDATE_OFFSET
        draft = _write_lines(
            warehouse, with_rejection_reason(enriched_df, warehouse.calendar), loaded_at
        )
        metadata = {
            "kind": "initial",
            "months": _month_partitions(draft),
            "replaces": [],
            "pending": False,
        }
        table.commit_anew(draft, table.next_batch(loaded_at, **metadata))
        return PublishCandidate(FACTS, warehouse.staged_facts(), table.batches)

    jobs = [partial(stage_prices, sources, warehouse, run_time), stage_facts]
    overwrite_published_tables(
        warehouse, dimension_candidates + run_concurrently(warehouse.spark, jobs)
    )


def refresh_facts(
    sources: Sources,
    warehouse: Warehouse,
    run_time: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Load transactions posted by `run_time` that are dated after the watermark and have no facts.

    Each transaction is loaded once. Lines that arrive afterwards are quarantined as `late_line`.
    """
    stage_new_transactions(sources, warehouse, run_time, lookback_days)
    finish_load(warehouse)


def stage_new_transactions(
    sources: Sources,
    warehouse: Warehouse,
    run_time: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Stage new facts and rejected lines as pending. This is the first phase of `refresh_facts`."""
    increment = find_increment(sources, warehouse, run_time, lookback_days)
    stage_increment(sources, warehouse, run_time, increment)


def find_increment(
    sources: Sources, warehouse: Warehouse, run_time: datetime, lookback_days: int
) -> Increment:
    """Compute the watermark and filter the headers, lines and staged lines to the increment."""
    watermark = high_water_mark(warehouse, lookback_days)
    if watermark is None:
        return Increment(None, Review.of(sources, warehouse).begun_by(run_time))
    tids_df = (
        _find_new_transactions(sources, warehouse.calendar, watermark, run_time)
        .select("tid")
        .distinct()
    )
    return Increment(watermark, Review.of(sources, warehouse, materialize(tids_df)))


@contextmanager
def materialized_backlog(
    sources: Sources, warehouse: Warehouse, until: datetime, lookback_days: int
) -> Iterator[Sources]:
    """Yield the sources filtered to whole transactions that are new to refreshes up to `until`.

    Refreshes never move the watermark back, so the data after the current one covers them all.
    History is scanned once, however many refreshes run in the block. Without a watermark, the
    sources are yielded unfiltered.
    """
    watermark = high_water_mark(warehouse, lookback_days)
    if watermark is None:
        yield sources
        return
    with temporary_materializer() as materialize_temp:
        new_ids_df = materialize_temp(
            _find_new_transactions(
                sources, warehouse.calendar, watermark, until
            ).distinct()
        )
        # Match exactly: a single old false-positive header makes each refresh read its staged month.
        feeds = {
            name: bloom_semi_join(
                sources[name],
                new_ids_df.filter(F.col("product_type") == product_type),
                ["tid"],
            )
            for product_type, name in [*HEADERS.items(), *LINES.items()]
        }
        materialized_dfs = run_concurrently(
            warehouse.spark, [partial(materialize_temp, df) for df in feeds.values()]
        )
        yield sources.replacing(dict(zip(feeds, materialized_dfs, strict=True)))


def _find_new_transactions(
    sources: Sources, calendar: Calendar, watermark: date, posted_by: datetime
) -> DataFrame:
    """Return the transaction ID of every header and line that is new to a load."""
    is_new_header, is_new_line = _incremental_predicates(calendar, watermark, posted_by)
    header_ids_df = (
        union_sales_and_rentals(sources, HEADERS)
        .filter(is_new_header)
        .select(*TRANSACTION_ID_COLUMNS)
    )
    return header_ids_df.union(
        lines(sources).filter(is_new_line).select(*TRANSACTION_ID_COLUMNS)
    )


def stage_increment(
    sources: Sources, warehouse: Warehouse, run_time: datetime, increment: Increment
) -> str:
    """Enrich an increment with published dimension keys and source prices, then stage it."""
    watermark, review = increment
    enriched_df = match_reviewed_lines(review, sources, warehouse, watermark)
    classified_df = classify_increment(
        enriched_df, warehouse.calendar, watermark, posted_by=run_time
    )
    return stage_classified_lines(
        warehouse,
        classified_df,
        run_time,
        "refresh",
        mark=watermark and watermark.isoformat(),
    )


def high_water_mark(warehouse: Warehouse, lookback_days: int) -> date | None:
    """Return the last business date that a refresh can skip, or None if there are no facts yet.

    The watermark lags both the latest business date and the latest load, so that neither a
    future-dated transaction nor a period of inactivity causes a refresh to miss data.
    """
    months = warehouse.staged_months()
    table = warehouse.staged_lines
    load_dates = [
        datetime.fromisoformat(metadata["loaded_at"]).date()
        for metadata in table.batches.values()
        if metadata["months"] and metadata["kind"] in WATERMARK_LOAD_KINDS
    ]
    if not months or not load_dates:
        return None
    business_date = warehouse.calendar.day_of("calendar_key")
    latest_business_date = table.read(months[-1:]).agg(F.max(business_date)).first()[0]
    return min(latest_business_date, max(load_dates)) - timedelta(days=lookback_days)


def classify_increment(
    enriched_df: DataFrame,
    calendar: Calendar,
    watermark: date | None,
    posted_by: datetime | None,
) -> DataFrame:
    """Set `reason` on all lines of new transactions and on late-arriving lines of loaded ones.

    Transactions with no header or no valid date are selected by posting time instead of business
    date, so that their lines are still reported.
    """
    is_new_header, is_new_line = _incremental_predicates(calendar, watermark, posted_by)
    is_loaded = F.col("is_loaded")
    late_copies = unaccounted_copies()
    is_new = F.when(F.col("has_header"), is_new_header).otherwise(is_new_line)
    is_late = (late_copies > 0) & _is_posted_by("line_posted_at", posted_by)
    classified_df = with_rejection_reason(
        enriched_df.filter(F.when(is_loaded, is_late).otherwise(is_new)), calendar
    )
    late_line_updates = {"reason": F.lit(LATE_LINE), "copies": late_copies}
    return update_where(
        classified_df,
        is_loaded,
        late_line_updates | dict.fromkeys(QUARANTINE_REASONS, F.lit(0)),
    )


def _incremental_predicates(
    calendar: Calendar, watermark: date | None, posted_by: datetime | None
) -> tuple[Column, Column]:
    """Return the predicates that select a load's new headers and new lines."""
    is_header_posted = _is_posted_by("posted_at", posted_by)
    is_line_posted = _is_posted_by("line_posted_at", posted_by)
    if watermark is None:
        return is_header_posted, is_line_posted
    watermark_end = timestamp_ntz_lit(datetime.combine(watermark, time.max))
    has_invalid_date = F.col("tdate").isNull() | ~calendar.covers("tdate")
    is_dated_after_watermark = calendar.covers("tdate") & is_after_high_water_mark(
        watermark
    )
    is_after_watermark = is_dated_after_watermark | has_invalid_date & (
        F.col("posted_at") > watermark_end
    )
    return is_header_posted & is_after_watermark, is_line_posted & (
        F.col("line_posted_at") > watermark_end
    )


def _is_posted_by(timestamp_column: str, cutoff: datetime | None) -> Column:
    return (
        F.lit(True)
        if cutoff is None
        else F.col(timestamp_column) <= timestamp_ntz_lit(cutoff)
    )


def read_key_spans(
    table: Table, dimension: Dimension, after: date | None = None
) -> DataFrame:
    """Read a dimension's keys, each with the range of business dates for which it is valid.

    Versions that ended before `after` are pruned, since a load of later dates doesn't need them.
    The date ranges are omitted if the dimension has never closed a version.
    """
    columns = [*dimension.natural_key, dimension.key]
    if not _has_closed_versions(table):
        return table.read().select(*columns)
    keys_df = validity_to_spans(table.read()).select(*columns, "since", "until")
    return keys_df if after is None else prune_spans_before(keys_df, after)


def _has_closed_versions(table: Table) -> bool:
    return any(metadata.get("closes") for metadata in table.batches.values())


def read_published_members(
    sources: Sources, warehouse: Warehouse, after: date | None = None
) -> Members:
    """Read all published dimensions with `read_key_spans`, adding source prices to the products."""
    return _read_members(sources, warehouse, warehouse.published, after)


def read_batch_members(
    sources: Sources,
    warehouse: Warehouse,
    lines_df: DataFrame,
    headers_df: DataFrame,
    after: date | None = None,
) -> Members:
    """Like `read_published_members`, but for one batch, avoiding full shuffles of large tables."""
    product_ids_df = lines_df.select(F.col("product_id").alias("productid"))
    catalogues = {
        name: for_batch(sources[name], product_ids_df, product_ids_df.columns)
        for name in CATALOGUES.values()
    }
    members = read_published_members(sources.replacing(catalogues), warehouse, after)
    return members.for_batch(lines_df, headers_df)


def match_all_lines(sources: Sources, members: Members) -> DataFrame:
    """Join all source lines to their headers and the given dimension members."""
    lines_df = lines(sources)
    transactions_df = drop_rare_duplicate_headers(
        union_sales_and_rentals(sources, HEADERS)
    )
    return enrich_lines(lines_df, transactions_df, members.with_best_sellers(lines_df))


def match_reviewed_lines(
    review: Review, sources: Sources, warehouse: Warehouse, after: date | None = None
) -> DataFrame:
    """Join the lines in `review` to the published members, using prices from `sources`."""
    if review.is_increment:
        members = read_batch_members(
            sources, warehouse, review.lines, review.header_rows, after
        )
    else:
        members = read_published_members(sources, warehouse, after)
    return review.matched(members.with_best_sellers(review.lines))


def read_staged_members(sources: Sources, warehouse: Warehouse) -> Members:
    """Like `read_published_members`, but including staged members that are not yet published."""
    return _read_members(sources, warehouse, warehouse.staged_versions, after=None)


def _read_members(
    sources: Sources,
    warehouse: Warehouse,
    get_table: Callable[[Dimension], Table],
    after: date | None,
) -> Members:
    products_df, customers_df, stores_df = (
        read_key_spans(get_table(dim), dim, after) for dim in DIMENSIONS
    )
    priced_products_df = broadcast_if_small(with_prices(products_df, sources))
    calendar = warehouse.calendar
    return Members(
        priced_products_df,
        customers_df,
        stores_df,
        calendar,
        after is None,
        warehouse.rental_units,
    )


def stage_lines(
    warehouse: Warehouse,
    enriched_df: DataFrame,
    run_time: datetime,
    kind: str,
    **options,
) -> str:
    """Validate enriched lines and stage the facts and rejects with `stage_classified_lines`."""
    classified_df = with_rejection_reason(enriched_df, warehouse.calendar)
    return stage_classified_lines(warehouse, classified_df, run_time, kind, **options)


def stage_classified_lines(
    warehouse: Warehouse,
    classified_df: DataFrame,
    run_time: datetime,
    kind: str,
    replacing: Collection[str] = (),
    micro_batch: MicroBatch | None = None,
    **metadata,
) -> str:
    """Stage lines as one pending batch, overwriting the month or reason partitions in `replacing`.

    Returns the batch ID. Partitions fragmented by many writes are compacted first, in a separate
    batch, to keep the file count and manifest size bounded in both layers.
    """
    table = warehouse.staged_lines
    if (fragmented_partitions := table.crowded_partitions) and not table.pending:
        compacted_draft = table.write(table.read(fragmented_partitions).drop("loaded"))
        _commit_batch(
            warehouse,
            compacted_draft,
            run_time,
            fragmented_partitions,
            None,
            kind="merge",
        )
    draft = _write_lines(warehouse, classified_df, run_time)
    return _commit_batch(
        warehouse, draft, run_time, replacing, micro_batch, kind=kind, **metadata
    )


def publish_batch(warehouse: Warehouse, batch_id: str) -> bool:
    """Append a staged batch to the published facts. Returns False if it was already applied.

    Raises ValidationError, and leaves the whole batch pending, if a fact references a key missing
    from the published dimensions or if the copy differs from the staged rows.
    """
    published_table = warehouse.published(FACTS)
    staged_batches = warehouse.staged_lines.batches
    if published_table.has_applied(batch_id):
        return False
    facts_df = warehouse.staged_facts([batch_id]).select(*FACT_SCHEMA.names)

    def write_and_verify() -> Contents:
        draft = published_table.write(facts_df, arranged=True)
        assert_no_violations(
            {
                "published facts": find_checksum_mismatch(
                    facts_df, published_table.read_draft(draft)
                )
            }
        )
        return draft

    check_keys = partial(
        validate_keys, warehouse, {FACTS.name: facts_df}, is_increment=True
    )
    _, draft = run_concurrently(warehouse.spark, [check_keys, write_and_verify])
    metadata = staged_batches[batch_id]
    expired_ids = _transient_batch_ids(published_table) - staged_batches.keys()
    published_table.commit(
        draft,
        metadata["replaces"],
        {batch_id: {**metadata, "pending": False}},
        expired_ids,
    )
    return True


def publish_facts(warehouse: Warehouse) -> None:
    """Publish the pending batches in order, then verify that both layers hold the same batches."""
    staged_table = warehouse.staged_lines
    for batch_id in staged_table.pending:
        publish_batch(warehouse, batch_id)
    if (
        mismatched_ids := staged_table.batches.keys()
        ^ warehouse.published(FACTS).batches.keys()
    ):
        raise ValidationError(
            f"Only one layer holds the fact batches {sorted(mismatched_ids)}"
        )


def finish_load(warehouse: Warehouse) -> None:
    """Publish all pending batches, including any from an interrupted run, and mark them loaded."""
    publish_facts(warehouse)
    warehouse.staged_lines.mark_loaded()


def _write_lines(
    warehouse: Warehouse, classified_df: DataFrame, loaded_at: datetime
) -> Contents:
    table = warehouse.staged_lines
    # Enriched lines are evenly partitioned by transaction and written as is. The only later join is
    # the product version lookup, which sends a hot product's lines to one task unless broadcast.
    is_versioned = _has_closed_versions(warehouse.staged_versions(PRODUCTS))
    is_balanced = not is_versioned or get_broadcast_threshold(warehouse.spark) > 0
    draft = table.write(
        table.stamp(to_staging_records(classified_df), loaded_at), arranged=is_balanced
    )
    reasons = [
        partition for partition in draft.partitions if partition in QUARANTINE_REASONS
    ]
    logger.info(
        "Wrote facts for %s and quarantine entries for %s",
        _month_partitions(draft),
        reasons,
    )
    return draft


def _commit_batch(
    warehouse: Warehouse,
    draft: Contents,
    run_time: datetime,
    replacing: Collection[str],
    micro_batch: MicroBatch | None,
    **metadata,
) -> str:
    table = warehouse.staged_lines
    replaced_months = [
        partition for partition in replacing if partition not in QUARANTINE_REASONS
    ]
    batch = table.next_batch(
        run_time, months=_month_partitions(draft), replaces=replaced_months, **metadata
    )
    expired_ids = (
        _transient_batch_ids(table)
        - table.pending.keys()
        - {slice_.batch for slice_ in table.contents.slices}
    )
    table.commit(
        draft,
        replacing,
        batch | ({micro_batch: {}} if micro_batch else {}),
        expired_ids,
    )
    return next(iter(batch))


def _transient_batch_ids(table: Table) -> set[str]:
    return {
        batch_id
        for batch_id, metadata in table.batches.items()
        if metadata["kind"] in _TRANSIENT_BATCH_KINDS
    }


def _month_partitions(draft: Contents) -> list[str]:
    return [
        partition
        for partition in draft.partitions
        if partition not in QUARANTINE_REASONS
    ]
