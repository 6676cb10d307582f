"""Output writers. Each output has its own path under the destination; other paths are left untouched."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwarden.session import run_concurrently
from stockwarden.sources import files
from stockwarden.sources.tables import table_path

log = logging.getLogger(__name__)


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table `name` in `folder` and return a DataFrame that reads the written files."""
    path = table_path(folder, name)
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **files.SUCCESS_MARKER_OPTIONS
    )
    writer.partitionBy(*partition_by).parquet(path)
    log.info("Published %s", path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite several tables concurrently and return the written tables, keyed by name."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, *(partial(write_table, df, folder, name) for name, df in tables.items())
    )
    return dict(zip(tables, written_dfs))


def build_tables(
    spark: SparkSession, folder: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Like `write_tables`, but take builder functions so any Spark jobs they trigger also run concurrently."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), folder, name)

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *(partial(build_and_write, name) for name in builders)
            ),
        )
    )


def write_text(
    lines_df: DataFrame, order_by: Sequence[str], folder: str, name: str
) -> str:
    """Overwrite the document `name` with the `text` column sorted by `order_by`, and return its path.

    The output is a directory of UTF-8 part files ordered by file name, which avoids a single-task write.
    """
    path = files.child(folder, f"{name}.txt")
    lines_df.orderBy(*order_by).select("text").write.mode("overwrite").text(path)
    log.info("Published %s", path)
    return path
