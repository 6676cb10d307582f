"""An append-only log of a feed's rows, used to deduplicate them regardless of how late they arrive."""

from collections.abc import Container, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, unix_date, xxhash64

from stockwarden.functions.dates import utc_day
from stockwarden.operators.joins import broadcast_if_small
from stockwarden.sources import files
from stockwarden.sources.schemas import get_schema_ddl

_DAY_PARTITION_PREFIX = "day_no="
_ROWS_PER_FILE = 1_000_000
# Predicate pushdown can only skip whole Parquet pages, so smaller pages mean fewer non-matching rows are read.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# Each stored row takes at least eight bytes for its hash, however well the other columns compress.
_MIN_ROW_BYTES = 8


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(utc_day(timestamp_col)).alias("day_no")


def count_rows_per_day(df: DataFrame, timestamp_col: str) -> dict[int, int]:
    """Return the row count for each UTC day of `timestamp_col`, keyed by days since the Unix epoch."""
    return dict(df.groupBy(_epoch_day(timestamp_col)).count().collect())


class Journal:
    """Store selected `columns` of the feed `table`, partitioned by the day of the non-null `timestamp_col`.

    Deduplicating in the state store without a watermark would cause unbounded state growth on the executors,
    so history is kept in Parquet instead. Each batch reads only the day partitions it has rows for and, if they
    are larger than the batch, shuffles only candidate duplicates. Cost scales with batch size, not total history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: str,
        timestamp_col: str,
        columns: Sequence[str],
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._instant = timestamp_col
        self._columns = list(columns)
        self._schema = f"{get_schema_ddl(table, columns)}, row_hash long, flagged boolean, day_no int, version long"

    def read(self, before: int, days: Container[int]) -> DataFrame:
        """Return the rows for `days` that were written by versions earlier than `before`."""
        return (
            self._open(self._paths(days))
            .filter(col("version") < before)
            .select(*self._columns)
        )

    def append_unseen(
        self,
        version: int,
        df: DataFrame,
        daily_counts: dict[int, int],
        flag: Column | None = None,
    ) -> DataFrame:
        """Append and return the distinct rows not present in any earlier version, using null-safe equality.

        `daily_counts` is the result of `count_rows_per_day` for `df`. Retrying a version overwrites it.
        If given, the `flag` condition is returned as the column `flagged`. Each file is sorted by that column
        so that filters on it can skip non-matching rows.
        """
        row_hash = xxhash64(*self._columns)
        row_count = sum(daily_counts.values())
        paths = self._paths(daily_counts)
        incoming_df = df.select(*self._columns)
        hashes_df = broadcast_if_small(
            incoming_df.select(row_hash.alias("row_hash")).distinct(), row_count
        )
        history_df = self._open(paths).filter(col("version") < version)
        # Pre-filtering by hash costs an extra pass over the batch, so only do it if the history may be larger.
        if self._may_hold_more(paths, row_count):
            history_df = history_df.join(hashes_df, "row_hash", "left_semi")
        new_rows_df = (
            history_df.unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(*self._columns)
            .agg(count("version").alias("seen"))
            .filter("seen = 0")
            .select(
                *self._columns, _epoch_day(self._instant), lit(version).alias("version")
            )
        )
        # Repartition so that each task does not write a file for every day. Large days still span several tasks.
        files_per_day = max(daily_counts.values(), default=0) // _ROWS_PER_FILE + 1
        output_df = new_rows_df.repartition(
            "day_no", pmod(row_hash, lit(files_per_day))
        )
        result_columns, options = self._columns, {}
        if flag is not None:
            output_df = output_df.withColumn("flagged", flag).sortWithinPartitions(
                "day_no", "version", "flagged"
            )
            result_columns = [*self._columns, "flagged"]
            options = _SMALL_PAGE_OPTIONS
        writer = output_df.withColumn("row_hash", row_hash).write.options(
            partitionOverwriteMode="dynamic", **options
        )
        writer.mode("overwrite").partitionBy("day_no", "version").parquet(self._folder)
        return (
            self._open(self._paths(daily_counts))
            .filter(col("version") == version)
            .select(*result_columns)
        )

    def _paths(self, days: Container[int]) -> list[str]:
        names = (
            name
            for name in files.list_child_names(self._spark, self._folder)
            if name.startswith(_DAY_PARTITION_PREFIX)
        )
        return [
            files.child(self._folder, name)
            for name in names
            if int(name.removeprefix(_DAY_PARTITION_PREFIX)) in days
        ]

    def _may_hold_more(self, paths: Sequence[str], row_count: int) -> bool:
        """Return whether `paths` could contain more than `row_count` rows, based on file sizes alone."""
        cumulative_sizes = accumulate(
            files.get_folder_size_bytes(self._spark, path) for path in paths
        )
        return any(size > row_count * _MIN_ROW_BYTES for size in cumulative_sizes)

    def _open(self, paths: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        return (
            reader.option("basePath", self._folder).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )
