"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes its rows before the new ones exist. A `Table` therefore
stages every write in a new folder and then commits a small versioned manifest that lists the
folders to read. A job can validate a write before readers see it, and a failed job leaves the
table unchanged. Files are never deleted. A table supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.errors import SchemaMismatch
from starforge.files import Folder
from starforge.operators.mutations import conform_to_schema

PARTITION_COLUMN = "part"

MAX_WRITES_PER_PARTITION = 64

# Parquet v2 delta encodings work well for increasing ids, timestamps and keys.
_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class MicroBatch(NamedTuple):
    """A micro-batch id. Batches arrive in order, so a table stores only the latest per stream."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number}"


Batch = str | MicroBatch


class Segment(NamedTuple):
    """A folder of Parquet files produced by one write to one partition."""

    folder: str
    partition: str = ""
    batch: str | None = None


@dataclass(frozen=True)
class Contents:
    """Metadata for either a staged write (a draft) or a committed table version."""

    schema: StructType | None
    slices: list[Segment] = field(default_factory=list)
    batches: dict[str, dict] = field(default_factory=dict)
    streams: dict[str, int] = field(default_factory=dict)

    @property
    def partitions(self) -> list[str]:
        """The sorted partition values that have data files."""
        return sorted({segment.partition for segment in self.slices})

    def written_more_than(self, threshold: int) -> list[str]:
        """Return the partitions that have files from more than `threshold` writes."""
        write_counts = Counter(segment.partition for segment in self.slices)
        return [
            partition for partition, count in write_counts.items() if count > threshold
        ]

    def only(
        self,
        partitions: Collection[str] | None = None,
        batches: Collection[Batch] | None = None,
    ) -> "Contents":
        """Return a copy with its segments filtered to the given partitions and batches."""
        batch_ids = None if batches is None else set(map(str, batches))
        segments = [
            segment
            for segment in self.slices
            if (partitions is None or segment.partition in partitions)
            and (batch_ids is None or segment.batch in batch_ids)
        ]
        return replace(self, slices=segments)


class Table:
    """A Parquet table at `path`.

    Rows must conform to `schema` if one is declared. `partition` is an expression that yields a
    short, non-null partition value, such as a month; partitions can be read and overwritten
    independently. Their files are sorted by the columns in `order` to improve compression.
    `in_runs` lists high-cardinality columns whose values repeat in short runs of adjacent rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition: Column | None = None,
        order: Sequence[str] = (),
        in_runs: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition = partition
        self.order = order
        self._file_options = _file_options(in_runs)
        self._declared = schema
        self._manifests = Folder(spark, f"{path}/manifests")
        self._version = 0
        self._contents = Contents(schema)

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        if not self._version:
            names = self._manifests.names("*.json")
            return int(names[-1].removesuffix(".json")) if names else 0
        version = self._version
        while self._manifests.has(_manifest_name(version + 1)):
            version += 1
        return version

    @property
    def contents(self) -> Contents:
        """The latest committed state."""
        version = self.version
        if version != self._version:
            manifest = json.loads(self._manifests.read_text(_manifest_name(version)))
            segments = [Segment(*entry) for entry in manifest.pop("slices")]
            schema = StructType.fromJson(manifest.pop("schema"))
            self._contents, self._version = (
                Contents(schema, segments, **manifest),
                version,
            )
        return self._contents

    @property
    def batches(self) -> dict[str, dict]:
        """The named batches committed so far, in order, with the metadata their jobs recorded."""
        return self.contents.batches

    @property
    def partitions(self) -> list[str]:
        """The sorted values of the committed partitions."""
        return self.contents.partitions

    @property
    def crowded_partitions(self) -> list[str]:
        """The partitions that exceed `MAX_WRITES_PER_PARTITION` and need compaction."""
        return self.contents.written_more_than(MAX_WRITES_PER_PARTITION)

    def has_applied(self, batch: Batch) -> bool:
        """Return whether a batch has already been committed, regardless of its age."""
        if isinstance(batch, MicroBatch):
            return batch.number <= self.contents.streams.get(batch.stream, -1)
        return batch in self.batches

    def read(
        self,
        partitions: Collection[str] | None = None,
        batches: Collection[Batch] | None = None,
    ) -> DataFrame:
        """Read committed rows, optionally by partition or batch. Later commits aren't visible."""
        return self.read_draft(self.contents.only(partitions, batches))

    def read_draft(self, contents: Contents) -> DataFrame:
        """Read the rows in `contents`, for example to validate a staged write before committing."""
        if contents.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        if not contents.slices:
            return empty_dataframe(self.spark, contents.schema)
        folders = [f"{self.path}/{segment.folder}" for segment in contents.slices]
        return self.spark.read.schema(contents.schema).parquet(*folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of `df`."""
        partitions_df = df.select(self.partition.cast("string")).distinct()
        return sorted(row[0] for row in partitions_df.collect())

    def write(self, df: DataFrame, arranged: bool = False) -> Contents:
        """Stage a write, which is not visible to readers until it is committed.

        Unless the rows are already `arranged` by partition, they are rebalanced, so that a small
        partition gets one file and a large one is split over many tasks.
        """
        if self._declared is not None:
            df = conform_to_schema(df, self._declared)
        schema = self._declared or df.schema.toNullable()
        folder = f"data/{uuid.uuid4().hex}"
        path = f"{self.path}/{folder}"
        if self.partition is None:
            df.write.options(**_COMPRESSION_OPTIONS).parquet(path)
            return Contents(schema, [Segment(folder)])
        output_df = df.withColumn(PARTITION_COLUMN, self.partition)
        if not arranged:
            output_df = output_df.hint("rebalance", PARTITION_COLUMN)
        if self.order:
            output_df = output_df.sortWithinPartitions(PARTITION_COLUMN, *self.order)
        output_df.write.options(**self._file_options).partitionBy(
            PARTITION_COLUMN
        ).parquet(path)
        names = Folder(self.spark, path).names(f"{PARTITION_COLUMN}=*")
        return Contents(
            schema, [Segment(f"{folder}/{name}", name.split("=")[1]) for name in names]
        )

    def commit(
        self,
        staged: Contents,
        replacing: Collection[str] = (),
        batches: Mapping[Batch, dict] | None = None,
        expired_batches: Collection[str] = (),
    ) -> None:
        """Commit a staged write, overwriting the partitions in `replacing` and recording `batches`.

        New segments are tagged with the first batch. Metadata for `expired_batches` is dropped.
        """
        contents = self.contents
        retained = [
            segment for segment in contents.slices if segment.partition not in replacing
        ]
        if retained and staged.schema != contents.schema:
            raise SchemaMismatch(
                f"The new rows of {self.path} are unlike those that it keeps"
            )
        metadata = {
            name: meta
            for name, meta in contents.batches.items()
            if name not in expired_batches
        }
        if batches:
            batch_id = str(next(iter(batches)))
            staged = replace(
                staged,
                slices=[segment._replace(batch=batch_id) for segment in staged.slices],
            )
        self._switch_to(
            staged, batches or {}, replace(contents, slices=retained, batches=metadata)
        )

    def commit_anew(
        self, staged: Contents, batches: Mapping[Batch, dict] | None = None
    ) -> None:
        """Commit a staged write as a full overwrite, discarding earlier rows and batch history."""
        self._switch_to(staged, batches or {}, Contents(staged.schema))

    def note(self, batches: Mapping[str, dict]) -> None:
        """Add or update batch metadata without changing any rows."""
        self.commit(Contents(self.contents.schema), batches=batches)

    def declare(self) -> None:
        """Create an empty table with the declared schema if it doesn't exist."""
        if not self.version:
            self.commit_anew(Contents(self._declared))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self.commit_anew(self.write(df))

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append `df`, matching columns by name, unless the batch is already committed."""
        if not self.has_applied(batch):
            self.tidy()
            self.replace_partitions(df, (), batch)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], batch: Batch
    ) -> None:
        """Overwrite the given partitions with `df`, unless the batch is already committed."""
        if self.has_applied(batch):
            return
        if self._declared is None and self.contents.schema is not None:
            df = conform_to_schema(df, self.contents.schema)
        self.commit(self.write(df), partitions, {batch: {}})

    def tidy(self) -> None:
        """Compact partitions that have too many writes, to bound file count and manifest size."""
        if to_compact := self.crowded_partitions:
            self.commit(
                self.write(self.read_draft(self.contents.only(to_compact))), to_compact
            )

    def unused_folders(self) -> list[str]:
        """List folders the current version doesn't reference, for a retention policy to delete.

        A recent folder may still belong to a running job or be read by a running query.
        """
        referenced = {segment.folder.split("/")[1] for segment in self.contents.slices}
        data_folder = Folder(self.spark, f"{self.path}/data")
        return [
            f"{data_folder.path}/{name}"
            for name in data_folder.names()
            if name not in referenced
        ]

    def _switch_to(
        self, staged: Contents, batches: Mapping[Batch, dict], retained: Contents
    ) -> None:
        named_batches = {
            batch: meta for batch, meta in batches.items() if isinstance(batch, str)
        }
        manifest = {
            "schema": staged.schema.jsonValue(),
            "slices": retained.slices + staged.slices,
            "batches": retained.batches | named_batches,
            "streams": retained.streams
            | dict(batch for batch in batches if batch not in named_batches),
        }
        self._manifests.create_text(
            _manifest_name(self.version + 1), json.dumps(manifest)
        )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = (
        f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
        for column in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _file_options(in_runs: Sequence[str]) -> dict[str, str]:
    # Use plain encoding: bit-packed dictionary and delta encodings hide short runs from the codec.
    plain_options = {f"parquet.enable.dictionary#{name}": "false" for name in in_runs}
    return (
        {**_COMPRESSION_OPTIONS, "parquet.writer.version": "v1", **plain_options}
        if plain_options
        else _COMPRESSION_OPTIONS
    )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
