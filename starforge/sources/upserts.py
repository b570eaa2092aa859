"""Merge-on-read tables whose upsert cost scales with batch size rather than table size."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.types import BOOLEAN, INT, nullable_fields
from starforge.operators.joins import shuffle_if_many_keys
from starforge.operators.mutations import conform_to_schema, union_all
from starforge.operators.sieves import RowFilter, bloom_semi_join
from starforge.sources.tables import Batch, Contents, Table


class UpsertTable(Table):
    """A table where a write supersedes all earlier rows with the same `key` without rewriting them.

    Superseded rows are filtered out on read and periodically dropped by compaction (`tidy`).
    Keys must be non-null, and `partition` must be determined by the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition: Column | None = None,
    ):
        storage_fields = schema.toNullable().fields + nullable_fields(
            write_no=INT, withdrawn=BOOLEAN
        )
        super().__init__(spark, path, StructType(storage_fields), partition)
        self.schema = schema
        self.key = list(key)

    def write(
        self,
        df: DataFrame,
        arranged: bool = False,
        withdrawing: DataFrame | None = None,
    ) -> Contents:
        """Stage `df`, plus tombstones that delete earlier rows with the keys in `withdrawing`."""
        dfs = [conform_to_schema(df, self.schema).selectExpr("*", "false AS withdrawn")]
        if withdrawing is not None:
            dfs.append(
                withdrawing.selectExpr(*self.key, "true AS withdrawn").distinct()
            )
        versioned_df = union_all(dfs).selectExpr("*", f"{self.version + 1} AS write_no")
        return super().write(versioned_df, arranged)

    def upsert(
        self, df: DataFrame, batch: Batch, withdrawing: DataFrame | None = None
    ) -> None:
        """Write and commit upserts and deletes, unless the batch is already committed."""
        if not self.has_applied(batch):
            self.tidy()
            self.commit(self.write(df, withdrawing=withdrawing), batches={batch: {}})

    def read_draft(self, contents: Contents) -> DataFrame:
        """Read the rows that remain after applying the writes in `contents` in order."""
        return self._visible(contents, lambda df: df)

    def read_matching(
        self, keys_df: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Read rows matching `keys_df` on the table key, or on columns determined by that key.

        Only the partitions of `keys_df` are read, and other rows are filtered before any shuffle.
        """
        partitions = None if self.partition is None else self.partitions_of(keys_df)
        return self.read_sifted(
            lambda df: bloom_semi_join(df, keys_df, on or self.key), partitions
        )

    def read_sifted(
        self, row_filter: RowFilter, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read rows that pass `row_filter`, which must keep or drop all rows of a key together."""
        return self._visible(self.contents.only(partitions), row_filter)

    def _visible(self, contents: Contents, row_filter: RowFilter) -> DataFrame:
        # A partition with a single write has no superseded rows, so it skips the anti join.
        multi_write_partitions = contents.written_more_than(1)
        df = row_filter(
            super().read_draft(
                contents.only(multi_write_partitions)
                if multi_write_partitions
                else contents
            )
        )
        base_segments = {
            segment.partition: segment for segment in reversed(contents.slices)
        }
        if delta_segments := [
            segment
            for segment in contents.slices
            if segment != base_segments[segment.partition]
        ]:
            columns = [*self.key, "write_no"]
            newer_df = row_filter(
                super().read_draft(Contents(contents.schema, delta_segments))
            )
            newer_df = newer_df.selectExpr(
                *(f"{name} AS newer_{name}" for name in columns)
            )
            join_conditions = [
                *(f"{name} = newer_{name}" for name in self.key),
                "write_no < newer_write_no",
            ]
            df = df.join(
                shuffle_if_many_keys(newer_df),
                F.expr(" AND ".join(join_conditions)),
                "left_anti",
            )
            if single_write_partitions := base_segments.keys() - multi_write_partitions:
                df = df.unionByName(
                    row_filter(
                        super().read_draft(contents.only(single_write_partitions))
                    )
                )
        return df.filter("NOT withdrawn").select(*self.schema.names)
