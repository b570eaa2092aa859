"""Read and validate the operational source tables used by every job."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession

from starforge.errors import SchemaMismatch
from starforge.operators.mutations import union_all
from starforge.operators.sieves import build_id_filter
from starforge.session import run_concurrently
from starforge.sources.schemas import CATALOGUES, EDIT_LOG, HEADERS, LINES, SCHEMAS
from starforge.sources.tables import empty_dataframe

OPERATIONAL_TABLES = tuple(name for name in SCHEMAS if name != EDIT_LOG)


class Sources:
    """Source tables keyed by name, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, overrides: Mapping[str, DataFrame]) -> "Sources":
        """Return a copy with the named tables replaced by `overrides`."""
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def where_headers(self, condition: Column) -> "Sources":
        """Return a copy with the sale and rental headers filtered by `condition`."""
        return self.replacing(
            {name: self[name].filter(condition) for name in HEADERS.values()}
        )

    def batch_where(self, condition: Column) -> "Sources":
        """Like `where_headers`, but also prefilter the lines by `tid` before any shuffle.

        The line filter is approximate, so a few lines of other headers may remain.
        """
        batch = self.where_headers(condition)
        tids = union_all(batch[name].select("tid") for name in HEADERS.values())
        tid_filter = build_id_filter(tids, "tid")
        return batch.replacing(
            {name: tid_filter(self[name]) for name in LINES.values()}
        )

    def narrowed_to(self, df: DataFrame) -> "Sources":
        """Prefilter headers and lines to the `tid` values in `df` before any shuffle.

        The filter is approximate, so a few non-matching rows may remain.
        """
        tid_filter = build_id_filter(df, "tid")
        transaction_tables = [*HEADERS.values(), *LINES.values()]
        return Sources(
            self.spark,
            lambda name: (
                tid_filter(self[name]) if name in transaction_tables else self[name]
            ),
        )

    def only(self, product_type: str) -> "Sources":
        """Restrict the sources to sales or rentals. The other type's tables don't need to exist."""
        tables_by_type = [*CATALOGUES.items(), *HEADERS.items(), *LINES.items()]
        excluded_tables = [
            name for table_type, name in tables_by_type if table_type != product_type
        ]
        return self.replacing(
            {
                name: empty_dataframe(self.spark, SCHEMAS[name])
                for name in excluded_tables
            }
        )


def open_extracts(spark: SparkSession, folder: str) -> Sources:
    """Read each table with its declared schema from the file or folder `<table>.parquet`."""
    return Sources(
        spark,
        lambda name: spark.read.schema(SCHEMAS[name]).parquet(
            _extract_path(folder, name)
        ),
    )


def check_extracts(
    spark: SparkSession, folder: str, table_names: Iterable[str] = OPERATIONAL_TABLES
) -> None:
    """Raise `SchemaMismatch` if an extract has a missing column or a type mismatch.

    Extra columns are allowed. Without this check, reading with the declared schema would silently
    fill a missing column with nulls.
    """
    run_concurrently(
        spark, [partial(_check_extract, spark, folder, name) for name in table_names]
    )


def _check_extract(spark: SparkSession, folder: str, name: str) -> None:
    actual_types = dict(spark.read.parquet(_extract_path(folder, name)).dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"In the extract of {name}, {'; '.join(mismatches)}")


def _extract_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"
