"""Write-audit-publish for staged tables: write the data, validate the keys, and only then commit."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.constraints import (
    find_primary_key_violations,
    assert_no_violations,
)
from starforge.operators.mutations import union_all
from starforge.operators.sieves import for_batch
from starforge.plans.warehouse import (
    TABLES_BY_SURROGATE_KEY,
    PRICES,
    VersionedStagingTable,
    StarTable,
    Warehouse,
)
from starforge.session import run_concurrently
from starforge.sources.upserts import UpsertTable


class PublishCandidate(NamedTuple):
    """Staged rows that will overwrite a published table, and the batches that they cover."""

    table: StarTable
    rows: DataFrame
    batches: Mapping[str, dict] | None = None


def overwrite_published_tables(
    warehouse: Warehouse, candidates: Sequence[PublishCandidate]
) -> None:
    """Overwrite published tables, preserving the staged keys and dropping the audit columns.

    No table is overwritten unless all pass primary and foreign key validation. Tables are committed
    in the given order, so dimensions should come first.
    """
    targets = [warehouse.published(candidate.table) for candidate in candidates]
    write_jobs = [
        partial(
            target.write,
            candidate.rows.select(*candidate.table.schema.names),
            arranged=True,
        )
        for target, candidate in zip(targets, candidates, strict=True)
    ]
    dfs_by_table = {candidate.table.name: candidate.rows for candidate in candidates}
    check_keys = partial(validate_keys, warehouse, dfs_by_table)
    _, *drafts = run_concurrently(warehouse.spark, [check_keys, *write_jobs])
    for candidate, target, draft in zip(candidates, targets, drafts, strict=True):
        target.commit_anew(draft, candidate.batches)


def publish_pending(
    staged_table: VersionedStagingTable,
    published_table: UpsertTable,
    find_violations: Callable[[DataFrame], Mapping[str, DataFrame]],
) -> None:
    """Validate the pending rows with `find_violations`, upsert them by key, and mark them loaded."""
    batches = {
        batch_id: {"closes": metadata["closes"]}
        for batch_id, metadata in staged_table.pending.items()
        if not published_table.has_applied(batch_id)
    }
    if batches:
        changes_df = staged_table.read(batches=batches).select(
            *published_table.schema.names
        )
        jobs = [
            lambda: assert_no_violations(find_violations(changes_df)),
            partial(published_table.write, changes_df),
        ]
        _, draft = run_concurrently(staged_table.spark, jobs)
        published_table.commit(draft, batches=batches)
    staged_table.mark_loaded()
    staged_table.tidy()
    published_table.tidy()


def validate_keys(
    warehouse: Warehouse, offered: Mapping[str, DataFrame], is_increment: bool = False
) -> None:
    """Raise if the `offered` DataFrames, keyed by table name, violate a primary or foreign key."""
    violations = {"broken key": find_key_violations(warehouse, offered, is_increment)}
    if PRICES.name in offered:
        violations[f"primary key of {PRICES.name}"] = find_primary_key_violations(
            offered[PRICES.name], PRICES.key
        )
    assert_no_violations(violations)


def find_key_violations(
    warehouse: Warehouse, offered: Mapping[str, DataFrame], is_increment: bool = False
) -> DataFrame:
    """Return duplicate and orphaned surrogate keys as rows of `column`, `key`, `members`, `uses`.

    Members are looked up in the `offered` tables, falling back to the published ones. Each table is
    scanned once and all keys are checked in one aggregation, with hot keys pre-aggregated before the
    shuffle. For an increment, large dimensions are first filtered to the members that it references.
    """
    dfs_by_table = dict(offered)
    for key, parent_table in TABLES_BY_SURROGATE_KEY.items():
        referencing_dfs = [
            df.select(key) for df in offered.values() if key in df.columns
        ]
        if referencing_dfs and parent_table.name not in dfs_by_table:
            members_df = warehouse.published(parent_table).read().select(key)
            if is_increment:
                members_df = for_batch(members_df, union_all(referencing_dfs), [key])
            dfs_by_table[parent_table.name] = members_df

    key_columns, unpivoted_dfs = [], []
    for table_name, df in dfs_by_table.items():
        stack_rows = []
        for parent_index, (key, parent_table) in enumerate(
            TABLES_BY_SURROGATE_KEY.items()
        ):
            if key in df.columns:
                stack_rows.append(
                    f"{parent_index}, bigint({key}), {len(key_columns)}, {parent_table.name == table_name}"
                )
                key_columns.append(f"{table_name}.{key}")
        stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
        unpivoted_dfs.append(
            df.selectExpr(f"{stack_expr} AS (owner_no, key, column_no, is_member)")
        )
    key_counts = union_all(unpivoted_dfs).groupBy("owner_no", "key")
    key_counts = key_counts.agg(
        F.lit(key_columns)[F.min("column_no")].alias("column"),
        F.expr("count_if(is_member) AS members"),
        F.expr("count_if(NOT is_member) AS uses"),
    )
    return key_counts.filter("members <> 1").select("column", "key", "members", "uses")
