"""Staging records that track the outcome of each source line: a fact or a quarantine entry.

Lines have no primary key and duplicates are valid, so they are tracked by count. The quarantine is
a ledger of these counts: a load adds entries for a reason, and reverses them with negative entries
when the lines become facts or fail for another reason. Failing for the same reason adds nothing.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import month_label, timestamp_ntz_lit
from starforge.functions.logic import any_of
from starforge.operators.joins import (
    prepare_skew_join,
    is_broadcastable,
    shuffle_if_many_keys,
)
from starforge.operators.mutations import union_all
from starforge.operators.sieves import (
    RowFilter,
    batch_size,
    build_id_filter,
    split_by_bloom_filter,
)
from starforge.plans.warehouse import (
    LINE_FIELDS,
    QUARANTINE_REASONS,
    REJECT_FIELDS,
    Warehouse,
)
from starforge.session import materialize, run_concurrently
from starforge.sources.extracts import Sources
from starforge.sources.naming import (
    LINE_COLUMNS,
    TRANSACTION_ID_COLUMNS,
    union_sales_and_rentals,
    lines,
    drop_rare_duplicate_headers,
)
from starforge.sources.schemas import HEADERS
from starforge.star.facts import FACT_SCHEMA, Members, enrich_lines

_HEADER_VALUES = ("tdate", "store_id", "customer_id")
_UNSTAGED_COUNTS = (
    "1 AS copies",
    *(f"0 AS {name}" for name in ("facts", *QUARANTINE_REASONS)),
)


@dataclass(frozen=True)
class Review:
    """The source `lines` and `header_rows` for a set of transactions, with their `staged` records."""

    lines: DataFrame
    header_rows: DataFrame
    staged: DataFrame | None
    is_increment: bool = False

    @classmethod
    def of(
        cls, sources: Sources, warehouse: Warehouse, tids_df: DataFrame | None = None
    ) -> "Review":
        """Select whole transactions: all of them, or those in `tids_df` plus a few false positives.

        With `tids_df`, each table is scanned once, and staged facts are pruned to the matching
        business months. The results are materialized, so later steps never read the rest of history.
        """
        table = warehouse.staged_lines
        headers_df = union_sales_and_rentals(sources, HEADERS)
        if tids_df is None:
            return cls(
                lines(sources), headers_df, table.read() if table.partitions else None
            )
        filter_by_tid = build_id_filter(tids_df, "tid")

        def read_headers_and_staged() -> tuple[DataFrame, DataFrame]:
            batch_headers_df = materialize(filter_by_tid(headers_df))
            months = batch_headers_df.select(month_label("tdate")).distinct().collect()
            pruned_df = table.read(
                [*QUARANTINE_REASONS, *(month for (month,) in months)]
            )
            return batch_headers_df, materialize(
                filter_by_tid(pruned_df.select(*LINE_COLUMNS, "reason", "entries"))
            )

        jobs = [
            partial(materialize, filter_by_tid(lines(sources))),
            read_headers_and_staged,
        ]
        lines_df, (batch_headers_df, staged_df) = run_concurrently(
            warehouse.spark, jobs
        )
        return cls(lines_df, batch_headers_df, staged_df, is_increment=True)

    @classmethod
    def in_all_months(
        cls, sources: Sources, warehouse: Warehouse, tids_df: DataFrame
    ) -> "Review":
        """Like `of` with `tids_df`, but also finds facts whose header date has since changed."""
        filter_by_tid = build_id_filter(
            materialize(tids_df.select("tid")), "tid", with_null=True
        )
        staged_df = warehouse.staged_lines.read().select(
            *LINE_COLUMNS, "reason", "entries"
        )
        input_dfs = (
            lines(sources),
            union_sales_and_rentals(sources, HEADERS),
            staged_df,
        )
        jobs = [partial(materialize, filter_by_tid(df)) for df in input_dfs]
        return cls(*run_concurrently(warehouse.spark, jobs), is_increment=True)

    def begun_by(self, run_time: datetime) -> "Review":
        """Filter out lines ineligible for an initial load at `run_time`, ahead of the shuffle.

        These are lines posted later whose tid exceeds that of every posted header. The load only
        checks whether a header is posted, so earlier times are set to `run_time` to compress better.
        """
        if self.staged is not None or is_broadcastable(self.lines):
            return self
        type_filters = [
            F.col("product_type") == product_type for product_type in HEADERS
        ]
        cutoff = timestamp_ntz_lit(run_time)
        is_posted = F.col("posted_at") <= cutoff
        posted_df = self.header_rows.filter(is_posted)
        max_tids = posted_df.agg(
            *(F.max(F.when(is_type, F.col("tid"))) for is_type in type_filters)
        ).first()
        tid_filters = (
            is_type & (F.col("tid") <= max_tid)
            for is_type, max_tid in zip(type_filters, max_tids, strict=True)
        )
        is_eligible = (F.col("line_posted_at") <= cutoff) | any_of(tid_filters)
        headers_df = self.header_rows.withColumn(
            "posted_at", F.when(is_posted, cutoff).otherwise(F.col("posted_at"))
        )
        return replace(
            self, lines=self.lines.filter(is_eligible), header_rows=headers_df
        )

    def matched(self, members: Members) -> DataFrame:
        """Return the enriched lines with their counts and their transaction's `is_loaded` flag.

        The counts are source `copies`, staged `facts`, and quarantine entries in one column per
        reason. Duplicate lines may remain separate rows if their tid has no staged records.
        """
        transactions_df = drop_rare_duplicate_headers(self.header_rows)
        if self.staged is None:
            enriched_df = enrich_lines(self.lines, transactions_df, members)
            return enriched_df.selectExpr("*", *_UNSTAGED_COUNTS, "false AS is_loaded")

        loaded_df = self.staged.filter("reason IS NULL").selectExpr(
            *TRANSACTION_ID_COLUMNS, "true AS has_facts"
        )
        loaded_df = shuffle_if_many_keys(
            prepare_skew_join(loaded_df.distinct(), TRANSACTION_ID_COLUMNS)
        )
        transactions_df = prepare_skew_join(
            transactions_df.join(loaded_df, TRANSACTION_ID_COLUMNS, "left"),
            TRANSACTION_ID_COLUMNS,
        )
        enriched_df = enrich_lines(self._counted_lines(), transactions_df, members)
        return enriched_df.selectExpr("*", "has_facts IS NOT NULL AS is_loaded")

    def _counted_lines(self) -> DataFrame:
        """Return the lines with their source, fact and quarantine counts.

        Duplicates are rare, so an aggregation task holds nearly all of its input. If most lines are
        new, only those whose transaction may already be staged are aggregated.
        """
        line_count = batch_size(self.lines)
        if not line_count or line_count <= 2 * (
            staged_count := batch_size(self.staged)
        ):
            return _count_copies(self.lines, self.staged)
        maybe_staged_df, new_df = split_by_bloom_filter(
            self.lines, self.staged, TRANSACTION_ID_COLUMNS, staged_count
        )
        new_counts_df = new_df.selectExpr(*LINE_COLUMNS, *_UNSTAGED_COUNTS)
        return _count_copies(maybe_staged_df, self.staged).unionByName(new_counts_df)


def _count_copies(lines_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    count_exprs = [
        "count_if(entries IS NULL) AS copies",
        "count_if(entries IS NOT NULL AND reason IS NULL) AS facts",
        *(
            f"sum(if(reason = '{reason}', entries, 0)) AS {reason}"
            for reason in QUARANTINE_REASONS
        ),
    ]
    combined_df = union_all(
        [lines_df, staged_df.select(*LINE_COLUMNS, "reason", "entries")]
    )
    return combined_df.groupBy(*LINE_COLUMNS).agg(*map(F.expr, count_exprs))


def reconcile_transactions(
    sources: Sources,
    warehouse: Warehouse,
    reasons: Collection[str] = QUARANTINE_REASONS,
) -> DataFrame:
    """Reconcile source lines with staging, returning `is_loaded` and `differ` per transaction.

    Lines are compared with the facts and the quarantine entries for `reasons` by row count and a
    64-bit checksum, so a full-history scan shuffles one small row per transaction, not every line.
    """
    staged_df = warehouse.staged_lines.read([*warehouse.staged_months(), *reasons])
    combined_df = union_all(
        [lines(sources), staged_df.select(*LINE_COLUMNS, "reason", "entries")]
    )
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_args = ", ".join(
        f"{field.name}, {field.name} IS NULL" for field in LINE_FIELDS
    )
    checksums_df = combined_df.selectExpr(
        *TRANSACTION_ID_COLUMNS,
        "coalesce(-entries, 1) AS surplus",
        f"xxhash64({hash_args}) AS checksum",
        "entries IS NOT NULL AND reason IS NULL AS is_fact",
    )
    sum_terms = (
        "1",
        "shiftright(checksum, 32)",
        "shiftright(shiftleft(checksum, 32), 32)",
    )
    mismatch_expr = " OR ".join(f"sum(surplus * {term}) <> 0" for term in sum_terms)
    agg_exprs = ("bool_or(is_fact) AS is_loaded", f"{mismatch_expr} AS differ")
    return checksums_df.groupBy(*TRANSACTION_ID_COLUMNS).agg(*map(F.expr, agg_exprs))


def unaccounted_copies(reasons: Collection[str] = QUARANTINE_REASONS) -> Column:
    """Return the number of copies of a line that are neither facts nor quarantined for `reasons`."""
    return F.expr(" - ".join(["copies", "facts", *reasons]))


def to_staging_records(classified_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert classified lines to staging records. A null `reason` denotes a fact.

    If there is a `copies` column, each row represents that many lines. They supersede the line's
    previous quarantine entries, which are counted in the columns named after each reason.
    """
    if "copies" in classified_df.columns:
        previous_counts = {
            reason: reason if reason in classified_df.columns else "0"
            for reason in QUARANTINE_REASONS
        }
        delta_structs = ", ".join(
            f"struct('{reason}' AS outcome, if(reason = '{reason}', copies, 0L) - {count} AS entries)"
            for reason, count in previous_counts.items()
        )
        is_fact_only = " AND ".join(
            ["reason IS NULL", *(f"{count} = 0" for count in previous_counts.values())]
        )
        fact_struct = "struct(CAST(NULL AS STRING) AS outcome, 1L AS entries)"
        fact_array = (
            f"array_repeat({fact_struct}, if(reason IS NULL, CAST(copies AS INT), 0))"
        )
        outcomes_expr = f"inline(if({is_fact_only}, {fact_array}, concat({fact_array}, array({delta_structs}))))"
        classified_df = classified_df.selectExpr("*", outcomes_expr).filter(
            "entries <> 0"
        )
    else:
        classified_df = classified_df.selectExpr(
            "*", "reason AS outcome", "1L AS entries"
        )
    return classified_df.selectExpr(
        *FACT_SCHEMA.names,
        "product_type",
        *(field.name for field in LINE_FIELDS),
        *(f"if(outcome IS NULL, NULL, {name}) AS {name}" for name in _HEADER_VALUES),
        "outcome AS reason",
        "entries",
        *extra_columns,
    )


def count_quarantined_copies(
    warehouse: Warehouse,
    reasons: Collection[str],
    row_filter: RowFilter = lambda df: df,
) -> DataFrame:
    """Return the distinct lines quarantined for `reasons`, each with its number of `copies`."""
    ledger_df = row_filter(warehouse.staged_lines.read(reasons))
    detail_exprs = (F.max(name).alias(name) for name in (*_HEADER_VALUES, "loaded_at"))
    grouped = ledger_df.groupBy(*LINE_COLUMNS, "reason")
    return grouped.agg(F.sum("entries").alias("copies"), *detail_exprs).filter(
        "copies > 0"
    )


def quarantined_lines(
    warehouse: Warehouse, reasons: Collection[str] = QUARANTINE_REASONS
) -> DataFrame:
    """Return one row per line that is still quarantined, with its latest rejection reason."""
    explode_copies_expr = "explode(array_repeat(0, CAST(copies AS INT)))"
    quarantined_df = count_quarantined_copies(warehouse, reasons).selectExpr(
        "*", explode_copies_expr
    )
    return quarantined_df.select(
        *TRANSACTION_ID_COLUMNS, *(field.name for field in REJECT_FIELDS), "loaded_at"
    )
