"""Helpers for building small synthetic corpora, including edge cases for text operators."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "!!! ... 123",
    "x",
    "Ünï ÇÖDÉ 🙂 漢字\u00a0\u2003 e\u0301",
    "a\x00b",
    "y" * 70_000,
]
# Names that the operators use for their own output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "doc",
    "row",
    "overlap",
    "digest",
    "size",
    "shard",
    "block",
    "score",
    "kept",
    "spans",
    "place",
    "a.b",
)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with at most three partitions and an extra column for each colliding name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = (lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    return spark.createDataFrame(table).coalesce(3).select("*", *extra_columns)


def generate_words(
    rng: random.Random,
    num_words: int,
    syllables: str = "ba ko mi tu re sa lon vi da pe",
) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def read_table_rows(source: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{source}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)
