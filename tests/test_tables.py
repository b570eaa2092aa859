"""Tables commit atomically, apply each batch exactly once and enforce their schema."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.errors import SchemaMismatch
from starforge.files import Folder
from starforge.functions.types import INT, TEXT, required_fields
from starforge.session import materialize, materialized, scratch_folder
from starforge.sources import tables
from starforge.sources.tables import Table
from starforge.sources.upserts import UpsertTable
from tests.support import to_multiset, create_df

SCHEMA = StructType(required_fields(month=TEXT, amount=INT))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA, F.col("month"))


def rows(spark, *values):
    return create_df(spark, "month string, amount bigint", values)


def test_declared_table_starts_empty(spark, table):
    table.declare()
    reopened_df = Table(spark, table.path).read()
    assert (reopened_df.dtypes, reopened_df.count()) == (
        [("month", "string"), ("amount", "int")],
        0,
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_append_is_idempotent_and_matches_columns_by_name(spark, table):
    table.append(rows(spark, ("01", 1), ("01", 1)), "first")
    for _ in range(2):
        table.append(rows(spark, ("02", 2)).select("amount", "month"), "second")
    assert to_multiset(table.read()) == to_multiset([("01", 1), ("01", 1), ("02", 2)])
    assert to_multiset(table.read(batches=["second"])) == to_multiset([("02", 2)])


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    table.replace(rows(spark, ("01", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", F.col("amount") + 1))
    assert (to_multiset(snapshot_df), to_multiset(table.read())) == (
        to_multiset([("01", 1)]),
        to_multiset([("01", 2)]),
    )


def test_replace_partitions_preserves_other_files_and_can_clear_a_partition(
    spark, table
):
    table.replace(rows(spark, ("01", 1), ("02", 2), ("03", 3)))
    january_files = table.read(["01"]).inputFiles()
    table.replace_partitions(rows(spark, ("02", 20)), ["02", "03"], "correction")
    assert to_multiset(table.read()) == to_multiset([("01", 1), ("02", 20)])
    assert table.read(["01"]).inputFiles() == january_files


def test_write_is_not_visible_until_committed(spark, table):
    table.replace(rows(spark, ("01", 1)))
    reader = Table(spark, table.path)
    pending_write = table.write(rows(spark, ("01", 2)))
    assert to_multiset(reader.read()) == to_multiset([("01", 1)])
    table.commit(pending_write, replacing=["01"])
    assert to_multiset(reader.read()) == to_multiset([("01", 2)])


@pytest.mark.parametrize(
    "amount, problem", [(2**40, "does not fit int"), (None, "not be null")]
)
def test_invalid_value_leaves_table_unchanged(spark, table, amount, problem):
    table.replace(rows(spark, ("01", 1)))
    with pytest.raises(PySparkException, match=problem):
        table.replace(rows(spark, ("01", 2), ("02", amount)))
    assert to_multiset(table.read()) == to_multiset([("01", 1)])


def test_append_rejects_missing_and_extra_columns(spark, table):
    valid_df = rows(spark, ("01", 1))
    for invalid_df in (
        valid_df.drop("amount"),
        valid_df.withColumn("note", F.lit("x")),
    ):
        with pytest.raises(SchemaMismatch):
            table.append(invalid_df, "batch")


def test_superseded_writes_are_listed_but_never_deleted(spark, table):
    table.replace(rows(spark, ("01", 1)))
    assert table.unused_folders() == []
    table.replace(rows(spark, ("01", 2)))
    (folder,) = table.unused_folders()
    assert spark.read.parquet(folder).first().amount == 1


def test_creating_existing_file_or_folder_raises(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    with pytest.raises(FileExistsError):
        folder.make_temporary()
    assert folder.read_text("note") == "first"


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(scratch_folder(spark, "test")).parent == Path(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialized_context_deletes_files_on_exit(spark):
    checkpoint_dir = Path(scratch_folder(spark, "test")).parent
    initial_paths = set(checkpoint_dir.iterdir())
    with materialized(spark.range(3)) as df:
        assert df.count() == 3
        assert set(checkpoint_dir.iterdir()) > initial_paths
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_upsert_supersedes_rows_by_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_WRITES_PER_PARTITION", 2)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["month"])
    table.upsert(rows(spark, ("01", 1), ("01", 2), ("02", 3), ("03", 4)), "a")
    table.upsert(
        rows(spark, ("01", 5)), "b", withdrawing=rows(spark, ("01", 0), ("02", 0))
    )
    table.upsert(rows(spark, ("01", 6), ("01", 6)), "c")
    for expected_slice_count in (3, 1):
        table.upsert(rows(spark, ("02", 3)), "a")
        assert to_multiset(table.read()) == to_multiset(
            [("01", 6), ("01", 6), ("03", 4)]
        )
        assert to_multiset(
            table.read_matching(rows(spark, ("02", 0), ("03", 0)))
        ) == to_multiset([("03", 4)])
        assert len(table.contents.slices) == expected_slice_count
        table.tidy()
