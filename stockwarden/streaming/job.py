"""Base class and helpers for reading feeds and applying each micro-batch exactly once."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockwarden.session import SHUFFLE_PARTITIONS, materialize, scratch_scope
from stockwarden.sources import files
from stockwarden.sources.keyed_table import KeyedTable
from stockwarden.sources.schemas import get_schema_ddl

log = logging.getLogger(__name__)

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Spark skips files older than `maxFileAge` relative to the newest file seen. This value disables that limit.
_UNLIMITED_FILE_AGE = f"{2**62}ms"


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` with the declared schema of `table`, regardless of file age."""
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def get_state_store_defaults(master: str, cores: int) -> dict[str, str]:
    """Return the default state store settings, which are fixed for the lifetime of a query.

    On a cluster, use RocksDB so state is not limited by executor heap size. In local mode, use one partition
    per core, since committing Spark's default 200 state partitions would dominate each batch's runtime.
    """
    if master.startswith("local"):
        return {SHUFFLE_PARTITIONS: str(cores)}
    return {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any `settings` not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming query that maintains `table`. Its checkpoint and all its tables are stored under `out`.

    Micro-batch n writes version n + 1 of each table and reads only earlier versions. On restart, Spark replays
    the unfinished batch with the same rows against the same state and commits the same version, so no data is
    lost or duplicated. To resume, recreate the job with the same `out`.
    """

    # Maps each streaming input table to its required columns.
    feeds: Mapping[str, Sequence[str]]
    output_mode = "append"
    table: KeyedTable

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.spark = spark
        self.out = out

    @abstractmethod
    def transform(self, *feeds: DataFrame) -> DataFrame:
        """Build the streaming plan from one input stream per entry in `self.feeds`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch of `transform` output to the job's tables as `version`."""

    def result(self) -> DataFrame:
        """Return the output table as of the last completed batch."""
        return self.table.read()

    def start(self, *feeds: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`. If omitted, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        projected_feeds = (
            feed.select(*columns)
            for feed, columns in zip(feeds, self.feeds.values(), strict=True)
        )
        writer = (
            self.transform(*projected_feeds)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        sc = self.spark.sparkContext
        with _temporary_conf_defaults(
            self.spark, get_state_store_defaults(sc.master, sc.defaultParallelism)
        ):
            return writer.start()

    def has_run(self) -> bool:
        """Return whether `out` contains a checkpoint from a previous run."""
        return files.exists(self.spark, self.path("checkpoint"))

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_id + 1)
        log.info("Applied batch %d to %s", batch_id, self.table.folder)

    def path(self, name: str) -> str:
        """Return the path of `name` under the job's output directory."""
        return files.child(self.out, name)

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return a `KeyedTable` stored under the job's output directory."""
        return KeyedTable(self.spark, self.path(name), schema, keys)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize `df` for reuse within the current batch.

        Spark requires a stateful batch to be fully consumed, even if its version has already been committed.
        Reading it back in the job's session also enables adaptive query execution, which stateful queries lack.
        """
        return materialize(df, read_with=self.spark)
