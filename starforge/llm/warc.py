"""Write pages to a sharded WARC archive and read them back.

Output is deterministic: the same pages always produce byte-identical files. Each file is written
to a temporary path and then renamed to include its content hash, so task retries are idempotent.
The archive is visible once its manifest is committed, and readers open only the files it lists.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starforge.files import Folder
from starforge.llm.corpus import materialize_and_cleanup
from starforge.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from starforge.operators.joins import prepare_skew_join

_COMMIT_MARKER = "_COMMITTED"
_SAMPLES_PER_SHARD = 32
_MAX_SHARDS = 1 << 17
_RECORDS_PER_BATCH = 128
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive layout settings. Other factors, such as cluster size, do not affect the output.

    A shard is an id range with about `shard_bytes` of payload data. It rolls over to a new file
    before the compressed size exceeds `file_bytes`; only a single-record file can be larger.
    Payloads smaller than `revisit_bytes` are not deduplicated.
    """

    date: str = "1970-01-01T00:00:00Z"
    file_bytes: int = 100 << 20
    shard_bytes: int = 1 << 30
    fewest_shards: int = 32
    revisit_bytes: int = 0


def write_archive(
    pages: DataFrame, archive_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row in id order and return the manifest.

    Payloads are deduplicated: one row with the largest id becomes the response, and the rest,
    including duplicate rows, become revisits. Null html is treated as empty, a null or empty URL
    becomes `about:blank`, and null ids sort first. Empty input produces an archive with no files.
    `archive_dir` must be an absolute path or URI accessible to all executors. Raises
    FileExistsError if it already contains a committed archive.
    """
    spark = pages.sparkSession
    if Folder(spark, archive_dir).has(_COMMIT_MARKER):
        raise FileExistsError(f"{archive_dir} already holds an archive")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            entries = list(_write_shard(archive_dir, shard, rows, settings))
            yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)

    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    manifest_path = f"_manifest-{uuid.uuid4().hex}/files"
    manifest = _partition_and_sort_records(pages, settings).mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    manifest.write.json(f"{archive_dir}/{manifest_path}")
    Folder(spark, archive_dir).create_text(_COMMIT_MARKER, manifest_path)
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the files of a committed archive with their sizes, checksums and id ranges."""
    if not Folder(spark, archive_dir).has(_COMMIT_MARKER):
        raise FileNotFoundError(f"{archive_dir} holds no committed archive")
    manifest_path = Folder(spark, archive_dir).read_text(_COMMIT_MARKER)
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{archive_dir}/{manifest_path}"
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream all records from an archive, one file per task, verifying digests and record counts.

    A revisit has the full payload's size and digest, a null `payload`, and the page id of its
    response in `refers_to`.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(archive_dir)
        for entry in _iter_rows(batches):
            record_count = 0
            with fs.open_input_stream(
                f"{root}/{entry['file']}", compression=None
            ) as compressed:
                for records in batched(
                    read_pages(gzip.open(compressed)), _RECORDS_PER_BATCH
                ):
                    record_count += len(records)
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
            if record_count != entry["records"]:
                raise ValueError(
                    f"{entry['file']} has {record_count} of its {entry['records']} records"
                )

    manifest = read_manifest(spark, archive_dir)
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _partition_and_sort_records(
    pages: DataFrame, settings: ArchiveSettings
) -> DataFrame:
    """Partition pages by `shard`, sort them by id, and attach the `original` of each revisit.

    Duplicates are detected from metadata alone. The references to their originals are unioned in
    as extra rows and propagated to the pages by a window, so payloads are shuffled only once.
    """
    metadata = materialize_and_cleanup(
        pages.withColumn("size", F.length("payload")).drop("payload")
    )
    originals = (
        metadata.where(F.col("size") >= settings.revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("rows"),
        )
        .where("rows > 1")
    )
    boundaries = _compute_shard_boundaries(metadata, settings)

    @F.arrow_udf("int")
    def assign_shard(ids: pa.Array) -> pa.Array:
        shard_ids = np.searchsorted(
            boundaries, ids.fill_null(-(2**63)).to_numpy(), "right"
        )
        return pa.array(shard_ids, pa.int32())

    references = metadata.join(prepare_skew_join(originals, ["content"]), "content")
    references = references.select("page_id", "content", "original")
    page_key = ["shard", "page_id", "content"]
    order_columns = ["is_page", "url"]
    window = Window.partitionBy(page_key).orderBy(order_columns)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copy_number = F.count("payload").over(window)
    original = F.first("original").over(window)
    is_original = F.col("original.page_id").eqNullSafe(F.col("page_id")) & (
        F.col("copy") == 1
    )
    return (
        pages.unionByName(references, allowMissingColumns=True)
        .withColumns(
            {"shard": assign_shard("page_id"), "is_page": F.col("payload").isNotNull()}
        )
        .repartitionById(len(boundaries) + 1, "shard")
        .withColumns({"copy": copy_number, "original": original})
        .where("is_page")
        .withColumn("original", F.when(~is_original, F.col("original")))
        .sortWithinPartitions(*page_key, *order_columns)
        .drop("content", "is_page")
    )


def _compute_shard_boundaries(
    metadata: DataFrame, settings: ArchiveSettings
) -> np.ndarray:
    """Return the starting id of every shard except the first.

    Spark's range partitioning draws a different sample on each run. For deterministic boundaries,
    ids are sampled by hash and weighted by payload size, with a fixed number of samples per shard
    and a capped shard count.
    """
    sizes = metadata.where("page_id IS NOT NULL").withColumn(
        "size", F.col("size") + F.lit(1)
    )
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    num_shards = min(
        max(settings.fewest_shards, -(-total_bytes // settings.shard_bytes)),
        _MAX_SHARDS,
    )
    bytes_per_sample = max(1, total_bytes // (num_shards * _SAMPLES_PER_SHARD))
    sampled = sizes.where(
        F.pmod(F.xxhash64("page_id"), F.lit(bytes_per_sample)) < F.col("size")
    )
    sampled_ids = np.sort(
        sampled.select("page_id").distinct().toArrow()["page_id"].to_numpy()
    )
    return np.unique(
        sampled_ids[np.arange(1, num_shards) * len(sampled_ids) // num_shards]
        if len(sampled_ids)
        else []
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _RECORDS_PER_BATCH):
            yield from batch.slice(offset, _RECORDS_PER_BATCH).to_pylist()


def _write_shard(
    archive_dir: str, shard: int, pages: Iterable[dict], settings: ArchiveSettings
) -> Iterator[dict]:
    """Write a shard's files with one gzip member per record, yielding a manifest entry per file."""

    def format_stem(file_index: int) -> str:
        return f"pages-{shard:06d}-{file_index:05d}"

    def build_header(file_index: int) -> bytes:
        return _compress_record(
            build_warcinfo_record(format_stem(file_index), settings.date)
        )

    def assign_records_to_files() -> Iterator[tuple[int, int | None, bytes]]:
        file_index, remaining_bytes = -1, 0
        for page in pages:
            member = _compress_record(build_page_record(page, settings.date))
            if len(member) > remaining_bytes:
                file_index += 1
                remaining_bytes = settings.file_bytes - len(build_header(file_index))
            remaining_bytes -= len(member)
            yield file_index, page["page_id"], member

    for file_index, members in groupby(assign_records_to_files(), itemgetter(0)):
        yield _write_file(
            archive_dir,
            format_stem(file_index),
            build_header(file_index),
            (row[1:] for row in members),
        )


def _write_file(
    archive_dir: str,
    stem: str,
    header: bytes,
    members: Iterable[tuple[int | None, bytes]],
) -> dict:
    fs, root = FileSystem.from_uri(archive_dir)
    fs.create_dir(root)
    temp_path = f"{root}/_{stem}-{uuid.uuid4().hex}.open"
    checksum = hashlib.sha256()
    ids = []
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        for page_id, member in chain([(None, header)], members):
            stream.write(member)
            checksum.update(member)
            ids.append(page_id)
        size = stream.tell()
    filename = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
    fs.move(temp_path, f"{root}/{filename}")
    return {
        "file": filename,
        "records": len(ids) - 1,
        "bytes": size,
        "sha256": checksum.hexdigest(),
        "first_page_id": ids[1],
        "last_page_id": ids[-1],
    }


def _compress_record(record: bytes) -> bytes:
    return gzip.compress(record, compresslevel=6, mtime=0)
