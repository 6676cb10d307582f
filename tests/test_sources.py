"""Table loading, external file ingestion and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from stockwarden.session import (
    IterationState,
    run_concurrently,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from stockwarden.sources import files
from stockwarden.sources.ingest import EXPORT_FORMATS, read_export
from stockwarden.sources.schemas import SCHEMAS
from stockwarden.sources.tables import SourceError, load_table
from tests.support import collect_rows


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="Table inventory is missing"):
        load_table(spark, str(tmp_path), "inventory")
    with pytest.raises(SourceError, match="Table inventory is missing"):
        load_table(spark.newSession(), "catalog:", "inventory")


def test_missing_columns_error_includes_column_names(spark, tmp_path):
    pq.write_table(
        pa.table({"product_id": [1], "weekly_demand_avg": [2]}),
        tmp_path / "inventory.parquet",
    )
    with pytest.raises(SourceError, match="current_stock, days_of_supply"):
        load_table(spark, str(tmp_path), "inventory")


def test_load_table_conforms_column_order_and_types_to_schema(spark, tmp_path):
    raw_data = {
        "shelf": ["top"],
        "Days_Of_Supply": [7],
        "current_stock": pa.array([5], pa.int16()),
        "weekly_demand_avg": [4.5],
        "product_id": ["P-1"],
    }
    pq.write_table(pa.table(raw_data), tmp_path / "inventory.parquet")
    inventory_df = load_table(spark, str(tmp_path), "inventory")
    assert inventory_df.dtypes == list(
        zip(SCHEMAS["inventory"], ["string", "bigint", "double", "double"])
    )
    assert collect_rows(inventory_df) == [("P-1", 5, 4.5, 7.0)]


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
def test_read_export_preserves_fractional_demand_and_rejects_fractional_stock(
    spark, tmp_path, file_format
):
    def round_trip_export(stock_expr: str, demand_expr: str) -> list[tuple]:
        df = spark.sql(
            f"SELECT 1L AS product_id, {stock_expr} AS Current_Stock, {demand_expr} AS weekly_demand_avg"
        )
        df.write.save(
            str(tmp_path / f"inventory.{file_format}"),
            file_format,
            "overwrite",
            header=True,
        )
        return list(
            map(
                tuple,
                read_export(spark, str(tmp_path), "inventory", file_format).collect(),
            )
        )

    assert (
        round_trip_export("10", "3.9D")
        == round_trip_export("10", "3.9BD")
        == [(1, 10, 3.9, 17.9)]
    )
    assert repr(round_trip_export("10", "4")) == "[(1, 10, 4, 17.5)]"
    with pytest.raises(PySparkException, match="current_stock holds 10.5"):
        round_trip_export("10.5D", "4")


def test_load_table_raises_instead_of_truncating_fractional_values(spark, tmp_path):
    raw_data = {
        "product_id": [1],
        "current_stock": [2.5],
        "weekly_demand_avg": [1],
        "days_of_supply": [1.0],
    }
    pq.write_table(pa.table(raw_data), tmp_path / "inventory.parquet")
    with pytest.raises(PySparkException, match="current_stock holds 2.5"):
        load_table(spark, str(tmp_path), "inventory").collect()


def test_materialize_writes_to_shared_folder(spark):
    part_file, *_ = materialize(spark.range(3)).inputFiles()
    assert Path(get_shared_folder(spark)).name in Path(part_file).parts


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, *[lambda: materialize(outer_df)] * 2),
        ]
    assert not any(files.exists(spark, df.inputFiles()[0]) for df in scoped_dfs)
    assert outer_df.count() == 3


def test_iteration_state_retains_only_latest_iteration(spark):
    state = IterationState()
    first_df = state.replace(spark.range(3))
    second_df = state.replace(first_df.selectExpr("id + 1 AS id"))
    assert sorted(collect_rows(second_df)) == [(1,), (2,), (3,)]
    assert not files.exists(spark, first_df.inputFiles()[0])


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)
