"""KeyedTable versioning: upserts, deletes, idempotent commits, interrupted writes and snapshots."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from stockwarden.sources.keyed_table import KeyedTable
from tests.support import collect_rows


@pytest.fixture
def table(spark, out):
    return KeyedTable(spark, out, "key bigint, value string", ["key"], snapshot_every=3)


@pytest.fixture
def rows(spark):
    return lambda start, end, value_expr: spark.range(start, end).selectExpr(
        "id AS key", f"{value_expr} AS value"
    )


def test_table_without_versions_is_empty(table, rows):
    assert table.next_version() == 0
    assert (
        collect_rows(table.read())
        == collect_rows(table.find(rows(0, 2, "''").select("key")))
        == []
    )


def test_every_version_can_be_read_across_snapshots(table, rows, out):
    table.seed(rows(0, 4, "'seed'"))
    expected_states = [dict.fromkeys(range(4), "seed")]
    for version in range(1, 5):
        table.commit(
            version,
            rows(version + 1, version + 3, f"'v{version}'"),
            deletes=rows(version, version + 2, "''"),
        )
        state = {
            key: value for key, value in expected_states[-1].items() if key != version
        }
        expected_states.append(
            state | dict.fromkeys([version + 1, version + 2], f"v{version}")
        )
    for version, state in enumerate(expected_states):
        assert sorted(collect_rows(table.read(before=version + 1))) == sorted(
            state.items()
        )
    assert sorted(collect_rows(table.find(rows(0, 6, "''").select("key")))) == [
        (0, "seed"),
        (5, "v4"),
    ]
    input_dirs = {
        Path(part_file).parent.name for part_file in table.read().inputFiles()
    }
    assert input_dirs == {"0000000003-snapshot", "0000000004-changes"}


def test_version_gaps_do_not_delay_snapshot(table, rows):
    for version in (1, 2, 4):
        table.commit(version, rows(version, version + 1, "'new'"))
    assert sorted(collect_rows(table.read(), "key")) == [(1,), (2,), (4,)]
    assert {Path(part_file).parent.name for part_file in table.read().inputFiles()} == {
        "0000000004-snapshot"
    }


def test_commit_upserts_and_deletes_from_single_dataframe(table, rows):
    table.seed(rows(0, 3, "'seed'"))
    assert collect_rows(table.commit(1, rows(1, 3, "'new'"), keep=col("key") == 2)) == [
        (2, "new")
    ]
    assert sorted(collect_rows(table.read())) == [(0, "seed"), (2, "new")]
    assert collect_rows(table.find(rows(1, 9, "''").select("key"), columns=[])) == [
        (2,)
    ]


def test_seed_and_commit_are_idempotent(table, rows):
    table.seed(rows(0, 1, "'seed'"))
    table.commit(1, rows(1, 2, "string(NULL)"))
    table.seed(rows(0, 9, "'again'"))
    table.commit(1, rows(0, 9, "'again'"))
    assert sorted(collect_rows(table.read())) == [(0, "seed"), (1, None)]


def test_failed_write_leaves_the_last_version_readable(table, rows):
    table.seed(rows(0, 2, "'seed'"))
    with pytest.raises(PySparkException, match="lost executor"):
        table.commit(
            1, rows(0, 50, "IF(id = 49, raise_error('lost executor'), 'half')")
        )
    assert sorted(collect_rows(table.read())) == [(0, "seed"), (1, "seed")]
    table.commit(table.next_version(), rows(1, 2, "'whole'"))
    assert sorted(collect_rows(table.read())) == [(0, "seed"), (1, "whole")]


def test_ignores_files_without_success_marker(table, rows, out):
    table.seed(rows(0, 1, "'seed'"))
    writer = (
        rows(0, 5, "'half'").selectExpr("*", "1L AS _version", "true AS _live").write
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{out}/0000000/0000000001-changes")
    assert collect_rows(table.read()) == [(0, "seed")]
    table.commit(1, rows(1, 2, "'whole'"))
    assert sorted(collect_rows(table.read())) == [(0, "seed"), (1, "whole")]


def test_cleanup_deletes_own_expired_versions_and_lists_those_from_other_runs(
    spark, table, rows, out
):
    KeyedTable(spark, out, "key bigint, value string", ["key"]).seed(
        rows(0, 2, "'earlier run'")
    )
    for version in range(997, 1003):
        table.commit(version, rows(1, 2, f"'v{version}'"))
    assert sorted(collect_rows(table.read())) == [(0, "earlier run"), (1, "v1002")]
    assert sorted(collect_rows(table.read(before=1002))) == [
        (0, "earlier run"),
        (1, "v1001"),
    ]
    assert {path.name for path in Path(out, "0000000").iterdir()} == {
        "0000000000-snapshot",
        "0000000999-snapshot",
    }
    assert table.expired() == [f"{out}/0000000/0000000000-snapshot"]


def test_small_changes_avoid_full_table_rewrite_and_scan(table, rows, out, work_of):
    table.seed(rows(0, 400_000, "md5(string(id))"))
    for version in range(1, 5):
        table.commit(version, rows(version, version + 1, "'new'"))
    assert len(list(Path(out).glob("*/*-snapshot"))) == 1
    metrics = work_of(lambda: table.find(rows(3, 6, "''").select("key")).collect())
    assert metrics.read < 50_000 and metrics.shuffled < 50
