"""Load input tables and enforce their declared schemas.

A source is either a directory with one `NAME.parquet` per table, or `catalog:DATABASE` for tables in
Spark's catalog (plain `catalog:` for the current database and temporary views).
"""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, raise_error, when

from stockwarden.session import run_concurrently
from stockwarden.sources import files
from stockwarden.sources.schemas import ALTERNATIVE_TYPES, SCHEMAS

CATALOG_PREFIX = "catalog:"
_NOT_FOUND_ERRORS = {
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
}
_EXACT_NUMERIC_TYPES = ("int", "bigint", "decimal")
# Source types that can be safely upcast to each target type. A plain cast preserves predicate pushdown.
_NARROWER_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
    "timestamp": ("timestamp_ntz", "date"),
}
# Relative tolerance for numeric casts, to allow for floating-point representation error.
_CAST_TOLERANCE = {"float": 1e-7}
_DEFAULT_CAST_TOLERANCE = 1e-14


class SourceError(ValueError):
    """Raised when an input table or a declared column is missing, or rows have been removed from a feed."""


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of the table `name` in `folder`."""
    return files.child(folder, f"{name}.parquet")


def is_catalog_source(source: str) -> bool:
    """Return whether `source` refers to a catalog database rather than a directory."""
    return str(source).startswith(CATALOG_PREFIX)


def lossless_cast(column: str, source_type: str, target_type: str) -> Column:
    """Cast a column to `target_type`, failing the job if a value would be nulled, truncated or rounded."""
    value = col(column)
    if source_type in (target_type, *_NARROWER_TYPES.get(target_type, ())):
        return value.cast(target_type).alias(column)
    cast_value = value.try_cast(target_type)
    is_lossy = value.isNotNull() & cast_value.isNull()
    if target_type.startswith(_EXACT_NUMERIC_TYPES):
        double_value = value.try_cast("double")
        tolerance = _CAST_TOLERANCE.get(source_type, _DEFAULT_CAST_TOLERANCE)
        is_lossy |= F.abs(cast_value - double_value) > tolerance * F.abs(double_value)
    cast_error = raise_error(
        format_string(
            f"{column} holds %s, which is not a value of type {target_type}", value
        )
    )
    return when(is_lossy, cast_error).otherwise(cast_value).alias(column)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of `df` to match the declared schema of the table `name`."""
    schema = SCHEMAS[name]
    dtypes = {column.lower(): dtype for column, dtype in df.dtypes}
    missing_columns = [column for column in schema if column not in dtypes]
    if missing_columns:
        raise SourceError(
            f"Table {name} is missing the column(s): {', '.join(missing_columns)}"
        )
    if df.dtypes == list(schema.items()):
        return df
    widened_types = {
        column: "double" if dtype.startswith(("float", "decimal")) else dtype
        for column, dtype in dtypes.items()
    }
    type_overrides = {
        column: dtype
        for column, dtype in ALTERNATIVE_TYPES.items()
        if widened_types.get(column) == dtype
    }
    return df.select(
        *(
            lossless_cast(column, dtypes[column], type_overrides.get(column, dtype))
            for column, dtype in schema.items()
        )
    )


def qualified_table_name(source: str, name: str) -> str:
    """Return the table name, qualified with the catalog source's database if it specifies one."""
    database = source.removeprefix(CATALOG_PREFIX)
    return f"{database}.{name}" if database else name


def open_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read any table without schema enforcement. Fail fast with `SourceError` if it is missing."""
    try:
        if is_catalog_source(source):
            return spark.table(qualified_table_name(source, name))
        return spark.read.parquet(table_path(source, name))
    except AnalysisException as error:
        if error.getCondition() in _NOT_FOUND_ERRORS:
            raise SourceError(f"Table {name} is missing from {source}") from error
        raise


def load_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table and enforce its schema. Fail fast with `SourceError` if it or a declared column is missing."""
    return conform_to_schema(open_table(spark, source, name), name)


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether a table exists in `source`. Use this to check for optional inputs."""
    if is_catalog_source(source):
        return spark.catalog.tableExists(qualified_table_name(source, name))
    return files.exists(spark, table_path(source, name))


def load_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Load several tables, listing their files concurrently, and return them in the order of `names`."""
    return run_concurrently(
        spark, *(partial(load_table, spark, source, name) for name in names)
    )
