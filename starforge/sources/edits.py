"""Replay the edit log onto the master tables.

Each edit is a full after-image of the row, so nulls overwrite existing values and an unknown id is
an insert. The state of an id at any time is its latest edit up to then, or its master table row if
there is none.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import timestamp_ntz_lit
from starforge.operators.mutations import get_latest_records, union_all, upsert
from starforge.operators.spans import states_to_spans
from starforge.session import materialized
from starforge.sources.extracts import Sources
from starforge.sources.schemas import EDIT_LOG, SCHEMAS

EDIT_ORDER = ("edited_at", "editid")

# For each editable table, maps its non-key columns to the corresponding edit log columns.
EDITED_COLUMNS = {
    "product": {
        "productname": "newname",
        "productprice": "newprice",
        "vendorid": "newvendorid",
        "categoryid": "newcategoryid",
    },
    "rentalproducts": {
        "productname": "newname",
        "vendorid": "newvendorid",
        "categoryid": "newcategoryid",
        "productpricedaily": "newprice",
        "productpriceweekly": "newweeklyprice",
    },
    "retail_customer": {"customername": "newname", "customerzip": "newzip"},
    "vendor": {"vendorname": "newname"},
    "category": {"categoryname": "newname"},
    "store": {"storezip": "newzip", "regionid": "newregionid"},
}


def id_column(table: str) -> str:
    """Return the name of a master table's primary key column."""
    return SCHEMAS[table].names[0]


def get_table_edits(edit_log: DataFrame, table: str) -> DataFrame:
    """Return a table's edits mapped to its column names, plus `edited_at` and `editid`."""
    column_mapping = {id_column(table): "sourceid", **EDITED_COLUMNS[table]}
    return edit_log.filter(F.col("sourcetable") == table).selectExpr(
        *(f"{log_col} AS {table_col}" for table_col, log_col in column_mapping.items()),
        *EDIT_ORDER,
    )


def as_of(sources: Sources, moment: datetime | None = None) -> Sources:
    """Return the sources with master tables as of `moment`, or with all edits applied if None."""
    return _apply_edits(sources, _get_latest_edits(sources, moment))


@contextmanager
def materialized_as_of(sources: Sources, moment: datetime) -> Iterator[Sources]:
    """Like `as_of`, but materialize the latest edits to avoid replaying the log on every read."""
    with materialized(_get_latest_edits(sources, moment)) as latest_edits:
        yield _apply_edits(sources, latest_edits)


def _get_latest_edits(sources: Sources, moment: datetime | None) -> DataFrame:
    edit_log = sources[EDIT_LOG]
    if moment is not None:
        edit_log = edit_log.filter(F.col("edited_at") <= timestamp_ntz_lit(moment))
    return get_latest_records(edit_log, ["sourcetable", "sourceid"], EDIT_ORDER)


def _apply_edits(sources: Sources, latest_edits: DataFrame) -> Sources:
    def load_table(name: str) -> DataFrame:
        if name not in EDITED_COLUMNS:
            return sources[name]
        return upsert(
            sources[name], get_table_edits(latest_edits, name), [id_column(name)]
        )

    return Sources(sources.spark, load_table)


def with_daily_history(sources: Sources) -> Sources:
    """Return the sources with each master row's end-of-day versions as validity intervals.

    `since` is null for the original version, and `until` is null for the current version.
    """

    def load_table(name: str) -> DataFrame:
        if name not in EDITED_COLUMNS:
            return sources[name]
        edits = get_table_edits(sources[EDIT_LOG], name).withColumn(
            "since", F.to_date("edited_at")
        )
        end_of_day_states = get_latest_records(
            edits, [id_column(name), "since"], EDIT_ORDER
        ).drop(*EDIT_ORDER)
        return states_to_spans(
            union_all([sources[name], end_of_day_states]), [id_column(name)]
        )

    return Sources(sources.spark, load_table)
