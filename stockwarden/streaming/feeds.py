"""Read a source table as a stream, so that a resumed job processes exactly the new rows."""

import math
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from stockwarden.session import materialize, scratch_scope
from stockwarden.sources import files
from stockwarden.sources.tables import (
    SourceError,
    qualified_table_name,
    is_catalog_source,
    load_table,
    table_path,
)
from stockwarden.streaming.job import StreamJob, read_feed

_MIN_ROWS_PER_TASK = 100_000


def _find_landing_folder(spark: SparkSession, source: str, table: str) -> str | None:
    """Return the directory containing all of a table's Parquet files, or None if there is no such directory."""
    if not is_catalog_source(source):
        return (
            path if files.is_folder(spark, path := table_path(source, table)) else None
        )
    name = qualified_table_name(source, table)
    metadata_df = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
    metadata = {row.col_name: row.data_type for row in metadata_df.collect()}
    if metadata.get("Provider", "").lower() != "parquet":
        return None
    prefix = files.child(unquote(urlsplit(metadata["Location"]).path), "")
    has_all_files = all(
        unquote(urlsplit(file).path).startswith(prefix)
        for file in spark.table(name).inputFiles()
    )
    return (
        metadata["Location"]
        if has_all_files and files.is_folder(spark, metadata["Location"])
        else None
    )


def _write_batch_files(df: DataFrame, folder: str, batches: int) -> int:
    """Write `df` in stored order to enough files for `batches` parallelized batches, and return the file count."""
    spark = df.sparkSession
    rows_per_batch = math.ceil(df.count() / batches)
    num_tasks = min(
        spark.sparkContext.defaultParallelism,
        max(rows_per_batch // _MIN_ROWS_PER_TASK, 1),
    )
    writer = df.write.mode("overwrite").options(**files.SUCCESS_MARKER_OPTIONS)
    writer.option("maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)).parquet(
        folder
    )
    files.set_mtimes_in_name_order(spark, folder)
    return files.count_data_files(spark, folder)


def _append_new_rows(df: DataFrame, table: str, folder: str, batches: int) -> int:
    """Write the rows of `df` not yet staged in `folder` to a new subdirectory, and return its file count."""
    spark = df.sparkSession
    paths = (
        files.child(folder, name) for name in files.list_child_names(spark, folder)
    )
    committed_paths = [path for path in paths if files.is_complete(spark, path)]
    next_path = files.child(folder, f"{len(committed_paths):06d}")
    if not committed_paths:
        return _write_batch_files(df, next_path, batches)
    staged_df = spark.read.schema(df.schema).parquet(*committed_paths)
    signed_df = df.withColumn("surplus", lit(1)).union(
        staged_df.withColumn("surplus", lit(-1))
    )
    count_diff_df = signed_df.groupBy(*df.columns).agg(
        F.sum("surplus").alias("surplus")
    )
    with scratch_scope():
        changes_df = materialize(count_diff_df.filter("surplus != 0"))
        if not changes_df.filter("surplus < 0").isEmpty():
            raise SourceError(
                f"Rows of {table} that this job has already counted were changed or removed. "
                "A feed may only grow; to start afresh, give the job a new output folder."
            )
        if changes_df.isEmpty():
            return 0
        new_rows_df = changes_df.withColumn(
            "copy_no", expr("explode(sequence(1, surplus))")
        ).select(*df.columns)
        return _write_batch_files(new_rows_df, next_path, batches)


def open_feed(job: StreamJob, source: str, table: str, batches: int) -> DataFrame:
    """Stream one of a job's feeds in approximately `batches` micro-batches.

    A Parquet directory is streamed in place, including one that backs a catalog table. Other sources, such as a
    single file or a view, are streamed from a staging copy of the required columns. Staging needs a full scan
    on every run, and raises `SourceError` if previously staged rows are no longer in the source.
    """
    spark = job.spark
    staging_path = job.path(f"replayed_{table}")
    df = load_table(spark, source, table)
    is_staged = files.exists(spark, staging_path)
    if not is_staged and (folder := _find_landing_folder(spark, source, table)):
        num_files = files.count_data_files(spark, folder)
    elif is_staged or not job.has_run():
        num_files = _append_new_rows(
            df.select(*job.feeds[table]), table, staging_path, batches
        )
        folder = files.child(staging_path, "*")
    else:
        raise SourceError(
            f"{table} is no longer the folder of files that this job has followed."
        )
    return read_feed(spark, folder, table, max(round(num_files / batches), 1))
