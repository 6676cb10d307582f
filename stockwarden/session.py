"""The Spark session, and intermediate results that outlive a lost executor."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from stockwarden.sources import files

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, this type has min/max statistics, which enable predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single micro-batch or iteration can generate more classes than the default 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_folder_lock = threading.Lock()
_scoped_scratch: ContextVar[list[files.ScratchFolder] | None] = ContextVar(
    "scoped_scratch", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("stockwarden").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session without that setting falls back on a temporary folder, which ends with it.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            folder = files.ScratchFolder(
                spark, Path(tempfile.gettempdir()).resolve().as_uri()
            ).location
        if checkpoint_dir is None:
            sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return files.child(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, preserving its partitions."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _write_scratch(
    rows: DataFrame, spark: SparkSession, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, files.ScratchFolder]:
    scratch = files.ScratchFolder(spark, get_shared_folder(spark))
    if (scoped_folders := _scoped_scratch.get()) is not None:
        scoped_folders.append(scratch)
    rows.write.mode("append").partitionBy(*partition_by).parquet(scratch.location)
    return spark.read.schema(rows.schema).parquet(scratch.location), scratch


def materialize(
    rows: DataFrame,
    read_with: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write `rows` to a scratch table in the shared folder, which by default is deleted when the application exits.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics and supports column pruning.
    """
    materialized_df, _ = _write_scratch(
        rows, read_with or rows.sparkSession, partition_by
    )
    return materialized_df


class IterationState:
    """State for an iterative job. Only the latest iteration is retained, which bounds scratch space usage."""

    def __init__(self) -> None:
        self._scratch: files.ScratchFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, which may depend on the previous state. That state is then deleted and cannot be read."""
        materialized_df, scratch = _write_scratch(rows, rows.sparkSession)
        if self._scratch:
            self._scratch.remove()
        self._scratch = scratch
        return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created inside the block on exit, so long-running jobs do not accumulate them."""
    scoped_folders: list[files.ScratchFolder] = []
    token = _scoped_scratch.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for scratch in scoped_folders:
            scratch.remove()


def collect_aggregates(rows: DataFrame, /, **aggregates: Column) -> dict:
    """Compute global aggregates and collect them into a dict keyed by name."""
    return (
        rows.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
