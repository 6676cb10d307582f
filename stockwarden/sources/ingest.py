"""Ingest raw extract files and trusted full-table exports into the declared schemas."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exists,
    json_object_keys,
    lower,
    monotonically_increasing_id,
    regexp_replace,
)

from stockwarden.operators.ordering import with_row_number
from stockwarden.sources import files
from stockwarden.sources.extracts import FIELDS, complete_columns
from stockwarden.sources.schemas import ALTERNATIVE_TYPES, SCHEMAS, TABLE_ALIASES
from stockwarden.sources.tables import SourceError, lossless_cast

# Text formats are read as strings and cast afterwards, so that an invalid value fails the load.
EXPORT_FORMATS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "orc": {},
    "parquet": {},
}
_OPTIONAL_FIELDS = {"lead_time_days", "reliability_score"}
_JSON_SCAN_BATCH_LINES = 1000


def read_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of `TARGET.csv` or `TARGET_<digits>.csv` files as `extract_lines`.

    Lines are numbered by file name and then by position, so later files take precedence over earlier ones.
    """
    lines = spark.read.text(files.child(folder, "*.csv")).select(
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("raw_line"),
    )
    return with_row_number(
        lines, ["file_name", "split_start", "place"], "line_id"
    ).select(
        "line_id",
        regexp_replace("file_name", r"(_[0-9]+)?\.csv$", "").alias("target"),
        "file_name",
        "raw_line",
    )


def _find_export(spark: SparkSession, folder: str, table: str, file_format: str) -> str:
    for name in filter(None, (table, TABLE_ALIASES.get(table))):
        if files.exists(spark, path := files.child(folder, f"{name}.{file_format}")):
            return path
    raise SourceError(f"Export {table}.{file_format} is missing from {folder}")


def _find_json_fields(
    spark: SparkSession, path: str, expected_fields: Collection[str]
) -> list[str]:
    """Return the `expected_fields` present in a JSON export, in the export's casing. Stop once all are found."""
    keys_df = spark.read.text(path).select(json_object_keys("value").alias("names"))
    source_names: dict[str, str] = {}
    while missing := [name for name in expected_fields if name not in source_names]:
        matches = keys_df.filter(
            exists("names", lambda name: lower(name).isin(missing))
        ).take(_JSON_SCAN_BATCH_LINES)
        source_names |= {
            name.lower(): name
            for row in matches
            for name in row.names
            if name.lower() in missing
        }
        if len(matches) < _JSON_SCAN_BATCH_LINES:
            break
    return list(source_names.values())


def _open_export(
    spark: SparkSession, path: str, table: str, file_format: str
) -> DataFrame:
    reader = spark.read.format(file_format).options(**EXPORT_FORMATS[file_format])
    if file_format == "json" and (
        field_names := _find_json_fields(spark, path, SCHEMAS[table])
    ):
        reader = reader.schema(", ".join(f"{name} string" for name in field_names))
    return reader.load(path)


def _resolve_column_type(
    df: DataFrame, column: str, declared_type: str, text_ids: bool
) -> str:
    """Return the column's alternative type for string IDs or fractional values, otherwise its declared type."""
    alternative_type = ALTERNATIVE_TYPES.get(column)
    if alternative_type == "double":
        is_integral = (
            col(column)
            .try_cast(declared_type)
            .eqNullSafe(col(column).try_cast("double"))
        )
        return declared_type if df.filter(~is_integral).isEmpty() else alternative_type
    return alternative_type if alternative_type and text_ids else declared_type


def read_export(
    spark: SparkSession,
    folder: str,
    table: str,
    file_format: str,
    text_ids: bool = False,
) -> DataFrame:
    """Read `folder/TABLE.FORMAT`, a core table exported from another system, and cast it to the declared schema.

    Columns are matched by name. `days_of_supply` and `days_late` are preserved if present and derived
    otherwise. `text_ids` keeps IDs such as `P-001` as strings. Weekly demand may be fractional; any
    other value that cannot be cast losslessly to its column's type fails the load.
    """
    if file_format not in EXPORT_FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {sorted(EXPORT_FORMATS)}"
        )
    path = _find_export(spark, folder, table, file_format)
    raw_df = _open_export(spark, path, table, file_format)
    source_types = {name.lower(): dtype for name, dtype in raw_df.dtypes}
    missing = [
        name
        for name in FIELDS[table]
        if name not in source_types.keys() | _OPTIONAL_FIELDS
    ]
    if missing:
        raise SourceError(
            f"Export {path} is missing the column(s): {', '.join(missing)}"
        )
    target_types = {
        name: _resolve_column_type(raw_df, name, dtype, text_ids)
        for name, dtype in SCHEMAS[table].items()
        if name in source_types
    }
    typed_df = raw_df.select(
        *(
            lossless_cast(name, source_types[name], dtype)
            for name, dtype in target_types.items()
        )
    )
    return complete_columns(typed_df, table).select(*SCHEMAS[table])
