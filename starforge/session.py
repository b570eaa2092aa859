"""Spark session setup, shared scratch storage and job execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starforge.files import Folder

Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A join side is broadcast only after a size check. Otherwise Spark uses a shuffle join and
    # splits skewed partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A nightly run compiles more than the default of 100 generated classes and reuses most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive execution regenerates the full plan description after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    # No job adds JARs to its session, and per-session class loaders slow down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended `SETTINGS`, overridden by `settings`."""
    builder = SparkSession.builder.appName("starforge").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that all executors can access until the application ends."""
    folder = _unique_folder(spark, label)
    folder.make_temporary()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` by writing to shared storage, which survives executor loss."""
    return _write_and_read(rows, scratch_folder(rows.sparkSession, "step"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on exit so long-running jobs don't accumulate files."""
    with _unique_folder(rows.sparkSession, "step").for_a_while() as path:
        yield _write_and_read(rows, path)


@contextmanager
def temporary_materializer() -> Iterator[Materializer]:
    """Yield a drop-in replacement for `materialize` whose tables are deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs don't leave cores idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _unique_folder(spark: SparkSession, label: str) -> Folder:
    return Folder(
        spark, f"{_shared_folder(spark)}/starforge-{label}-{uuid.uuid4().hex}"
    )


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-"))
    return sc.getCheckpointDir()
