"""Validate and ingest manually entered rows of string values."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.errors import SchemaMismatch
from starforge.functions.types import TEXT, nullable_fields
from starforge.operators.constraints import find_primary_key_violations
from starforge.operators.sieves import bloom_filter
from starforge.sources.landing import LandingZone
from starforge.sources.schemas import MASTER_IDS, SCHEMAS
from starforge.sources.tables import Table

logger = logging.getLogger(__name__)

Entry = Sequence[str | None] | Mapping[str, str | None]


def create_text_rows(
    spark: SparkSession, columns: Sequence[str], entries: Sequence[Entry]
) -> DataFrame:
    """Create an all-string DataFrame from positional or named values. Omitted columns are null."""

    def to_ordered_values(entry: Entry) -> list[str | None]:
        is_mapping = isinstance(entry, Mapping)
        if not (
            entry.keys() <= set(columns) if is_mapping else len(entry) == len(columns)
        ):
            raise SchemaMismatch(f"{entry} doesn't match the columns {list(columns)}")
        return [entry.get(name) for name in columns] if is_mapping else list(entry)

    schema = StructType(nullable_fields(**dict.fromkeys(columns, TEXT)))
    return spark.createDataFrame(
        [to_ordered_values(entry) for entry in entries], schema
    )


def append_text_rows(
    raw_df: DataFrame, zone: LandingZone, name: str, batch_id: str
) -> int:
    """Cast string rows to a source's schema and append them to its table, once per `batch_id`.

    Rows that fail a cast go to `rejected_rows_table` instead, as do master rows whose primary key
    is null, already in the table or duplicated in the batch. Returns the number of rejected rows.
    """
    casts = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in SCHEMAS[name]
    }
    failures = [
        F.when(F.col(column).isNotNull() & casts[column].isNull(), column)
        for column in casts
    ]
    if key := MASTER_IDS.get(name):
        existing_df = bloom_filter(zone.table(name).read(), raw_df, [key])
        ids = existing_df.select(key).union(raw_df.select(key))
        raw_df = raw_df.join(find_primary_key_violations(ids, [key]), key, "left")
        failures.append(F.when(F.isnull(key) | F.isnotnull("row_count"), key))
    bad_columns = F.concat_ws(", ", *failures).alias("bad_columns")
    checked_df = raw_df.select("*", bad_columns).drop("row_count").hint("rebalance")
    is_valid = F.col("bad_columns") == ""
    rejected_table = rejected_rows_table(zone, name)
    rejected_table.append(checked_df.filter(~is_valid), batch_id)
    zone.table(name).append(
        checked_df.filter(is_valid).withColumns(casts).drop("bad_columns"), batch_id
    )
    if rejected_count := rejected_table.read(batches=[batch_id]).count():
        logger.warning(
            "Refused %d row(s) for %s; see %s",
            rejected_count,
            name,
            rejected_table.path,
        )
    return rejected_count


def rejected_rows_table(zone: LandingZone, name: str) -> Table:
    """Return the table of a source's rejected rows, with their raw values and `bad_columns`."""
    schema = StructType(
        nullable_fields(**dict.fromkeys(SCHEMAS[name].names, TEXT), bad_columns=TEXT)
    )
    return Table(zone.spark, f"{zone.folder}/refused/{name}", schema)
