"""Test that streaming jobs produce the same output regardless of arrival order and across restarts."""

import os
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from stockwarden.cli import discover_commands
from stockwarden.sources.tables import SourceError, load_table
from stockwarden.streaming import runs
from stockwarden.streaming.job import get_state_store_defaults
from stockwarden.streaming.journal import Journal, count_rows_per_day
from tests.support import (
    assert_same_rows,
    collect_rows,
    create_isolated_session,
    write_rows,
)

FEEDS = ("customer_orders", "po_updates", "stock_movements")
JOBS = {
    name: job
    for name, job in discover_commands().items()
    if job.__module__ == runs.__name__
}
MONDAY = datetime(2026, 4, 20)
TWO_PARTITION_CONF = {"spark.sql.shuffle.partitions": "2"}


def land_rows(source: Path, **tables) -> str:
    """Write rows to a source and return its path. Feeds get a new file appended; other tables are overwritten."""
    for name, rows in tables.items():
        path = source / f"{name}.parquet"
        write_rows(
            path / f"{len(list(path.glob('*')))}.parquet" if name in FEEDS else path,
            name,
            rows,
        )
    return str(source)


@pytest.fixture
def land(tmp_path):
    return partial(land_rows, tmp_path / "source")


@pytest.fixture
def small_spark(spark):
    return create_isolated_session(spark, TWO_PARTITION_CONF)


def make_order_line(
    day_offset: float, fulfilled: int = 0, received: timedelta = timedelta()
) -> tuple:
    ordered_at = MONDAY + timedelta(days=day_offset)
    return (1, 1, 10, fulfilled, "Backorder", 1, 1, ordered_at, ordered_at + received)


def test_single_file_is_replayed_in_its_stored_order(small_spark, make_source, out):
    source = make_source(
        products=[(i,) for i in range(6)],
        customer_orders=[(1, i, 1, 1) for i in range(6)],
    )
    runs.stream_fill_rates(small_spark, source, out)
    changes_df = small_spark.read.parquet(f"{out}/fill_rates/*/*-changes").orderBy(
        "product_id"
    )
    assert [version for (version,) in collect_rows(changes_df, "_version")] == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]


def test_file_is_processed_regardless_of_modification_time(small_spark, land, out):
    source = land(products=[(1,)], customer_orders=[make_order_line(0)])
    runs.stream_fill_rates(small_spark, source, out)
    land(customer_orders=[make_order_line(1)])
    os.utime(Path(source, "customer_orders.parquet", "1.parquet"), (0, 0))
    assert collect_rows(
        runs.stream_fill_rates(small_spark, source, out), "total_orders"
    ) == [(2,)]


@pytest.mark.parametrize("kind", ["table", "view"])
def test_catalog_feed_picks_up_appended_rows(
    small_spark, make_source, tmp_path, out, kind
):
    file_source = make_source(products=[(1,)], customer_orders=[make_order_line(0)])
    database = f"growing_{kind}"
    target_table = f"{database}.{'customer_orders' if kind == 'table' else 'all_lines'}"
    small_spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path / 'database'}'")
    load_table(small_spark, file_source, "products").write.saveAsTable(
        f"{database}.products"
    )
    for count in (1, 2):
        load_table(small_spark, file_source, "customer_orders").write.mode(
            "append"
        ).saveAsTable(target_table)
        small_spark.sql(
            f"CREATE VIEW IF NOT EXISTS {database}.customer_orders AS SELECT * FROM {target_table}"
        )
        assert collect_rows(
            runs.stream_fill_rates(small_spark, f"catalog:{database}", out),
            "total_orders",
        ) == [(count,)]
    assert Path(out, "replayed_customer_orders").exists() == (kind == "view")


def test_overwritten_single_file_may_add_rows_but_not_remove_them(
    small_spark, make_source, out
):
    def overwrite_and_count_orders(*fulfilled: int) -> list[tuple]:
        write_rows(
            Path(source, "customer_orders.parquet"),
            "customer_orders",
            [make_order_line(0, units) for units in fulfilled],
        )
        return collect_rows(
            runs.stream_fill_rates(small_spark, source, out), "total_orders"
        )

    source = make_source(products=[(1,)])
    assert overwrite_and_count_orders(0) == [(1,)]
    assert overwrite_and_count_orders(1, 0, 0, 1) == [(4,)]
    with pytest.raises(SourceError, match="changed or removed"):
        overwrite_and_count_orders(0, 1, 1, 2, 3)


def test_switching_feed_between_file_and_directory_does_not_double_count(
    small_spark, make_source, land, out
):
    tables = {"products": [(1,)], "customer_orders": [make_order_line(0)]}
    file_source = make_source(**tables)
    directory_source = land(**tables)
    for source in (file_source, directory_source):
        assert collect_rows(
            runs.stream_fill_rates(small_spark, source, f"{out}/copied"), "total_orders"
        ) == [(1,)]
    runs.stream_fill_rates(small_spark, directory_source, f"{out}/followed")
    with pytest.raises(SourceError, match="no longer the folder"):
        runs.stream_fill_rates(small_spark, file_source, f"{out}/followed")


def test_job_resumes_from_the_state_store_used_on_clusters(spark, land, out):
    session = create_isolated_session(
        spark, TWO_PARTITION_CONF | get_state_store_defaults("yarn", 2)
    )
    runs.stream_fill_rates(
        session,
        land(products=[(1,)], customer_orders=[make_order_line(0, fulfilled=10)]),
        out,
    )
    rates_df = runs.stream_fill_rates(
        session, land(customer_orders=[make_order_line(1, fulfilled=5)]), out
    )
    assert collect_rows(rates_df, "total_orders", "fill_rate_pct") == [(2, 75.0)]
    assert list(Path(out, "checkpoint/state").rglob("*.changelog"))


def test_journal_reads_only_requested_day_partitions(small_spark, out):
    journal = Journal(
        small_spark, out, "stock_movements", "moved_at", ["movement_id", "moved_at"]
    )

    def make_movements(*day_range: int):
        return small_spark.range(*day_range).selectExpr(
            "id AS movement_id", "timestamp(id * 86400) AS moved_at"
        )

    for version, (batch_df, unseen_count) in enumerate(
        [
            (make_movements(-1, 3), 4),
            (make_movements(2, 6), 3),
            (make_movements(-1, 8), 2),
        ],
        start=1,
    ):
        for _ in range(2):
            assert (
                journal.append_unseen(
                    version, batch_df, count_rows_per_day(batch_df, "moved_at")
                ).count()
                == unseen_count
            )
    pruned_df = journal.read(
        4, count_rows_per_day(make_movements(-1, 20, 8), "moved_at")
    )
    assert sorted(collect_rows(pruned_df, "movement_id")) == [(-1,), (7,)]
    assert {Path(part).parents[1].name for part in pruned_df.inputFiles()} == {
        "day_no=-1",
        "day_no=7",
    }


def record_lines(spark, source: str, out: str, version: int):
    """Append the source's unseen order lines to the journal in `out` and return them."""
    lines_df = load_table(spark, source, "customer_orders")
    journal = Journal(spark, out, "customer_orders", "received_at", lines_df.columns)
    return journal.append_unseen(
        version, lines_df, count_rows_per_day(lines_df, "received_at")
    )


def test_batch_larger_than_history_is_not_rescanned_for_hashes(
    small_spark, make_source, out, work_of
):
    lines = [make_order_line(0, fulfilled) for fulfilled in range(5000)]
    record_lines(small_spark, make_source(customer_orders=lines[:10]), out, 1)
    metrics = work_of(
        partial(record_lines, small_spark, make_source(customer_orders=lines), out, 2)
    )
    assert metrics.read == 2 * len(lines) + 10


@pytest.mark.parametrize("copies", [2, 2000], ids=["small batch", "large batch"])
def test_journal_distinguishes_duplicates_from_rows_that_differ_in_nulls(
    small_spark, make_source, out, copies
):
    # Hashing skips nulls, so the first two rows collide.
    prefixes = [
        (1, None, None, None, None),
        (None, 1, None, None, None),
        (None,) * 5,
        (None, None, None, None, ""),
    ]
    lines = [(*prefix, None, None, None, MONDAY) for prefix in prefixes]
    record_lines(
        small_spark,
        make_source(customer_orders=[*lines[::2], make_order_line(0)]),
        out,
        1,
    )
    unseen_df = record_lines(
        small_spark, make_source(customer_orders=lines * copies), out, 2
    )
    assert_same_rows(collect_rows(unseen_df), lines[1::2])


def make_feed_records(record_id: int) -> dict:
    """Build an order line, delivery update and receipt for one product and order, dated within a 31-day window."""
    event_time = MONDAY + timedelta(days=record_id % 31)
    common_fields = {
        "product_id": record_id,
        "po_id": f"PO-{record_id}",
        "warehouse_id": 1,
        "received_at": event_time,
    }
    delivery_fields = {
        "is_delete": False,
        "status": "Delivered",
        "actual_delivery": event_time.date(),
        "quantity_ordered": 5,
    }
    return {
        "customer_orders": common_fields
        | {"order_id": record_id, "ordered_at": event_time},
        "po_updates": common_fields
        | delivery_fields
        | {"update_id": record_id, "changed_at": event_time},
        "stock_movements": common_fields
        | {
            "movement_id": record_id,
            "kind": "receipt",
            "quantity": 5,
            "moved_at": event_time,
        },
    }


@pytest.mark.parametrize(
    "name",
    ["stream_daily_service", "stream_safety_stock_alerts", "stream_receipt_matching"],
)
def test_small_batch_shuffle_does_not_grow_with_history(spark, tmp_path, work_of, name):
    session = create_isolated_session(
        spark, TWO_PARTITION_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )

    def measure_shuffle(history_size: int) -> int:
        def ingest_batch(record_ids: range) -> None:
            land(
                **{
                    feed: [
                        make_feed_records(record_id)[feed] for record_id in record_ids
                    ]
                    for feed in FEEDS
                }
            )
            JOBS[name](
                session, source, str(tmp_path / f"out-{history_size}"), batches=1
            )

        land = partial(land_rows, tmp_path / f"source-{history_size}")
        source = land(
            warehouses=[(1,)], products=[(-1, "Lamp", None, 3)], inventory=[(-1, 0)]
        )
        ingest_batch(range(history_size))
        return work_of(partial(ingest_batch, range(-31, 0, 30))).shuffled

    assert measure_shuffle(3100) <= measure_shuffle(310) < 100


def test_local_session_defaults_to_one_shuffle_partition_per_core(
    small_spark, land, out
):
    small_spark.conf.unset("spark.sql.shuffle.partitions")
    runs.stream_fill_alerts(
        small_spark, land(customer_orders=[make_order_line(0)]), out
    )
    assert (
        len(list(Path(out, "checkpoint/state/0").glob("[0-9]*")))
        == small_spark.sparkContext.defaultParallelism
    )
    assert small_spark.conf.get("spark.sql.shuffle.partitions", None) is None


def test_late_line_merges_two_bursts(small_spark, land, out):
    source = land(
        customer_orders=[
            make_order_line(0),
            make_order_line(1),
            make_order_line(15),
            make_order_line(16),
        ]
    )
    assert collect_rows(
        runs.stream_backorder_bursts(small_spark, source, out), "line_count"
    ) == [(2,), (2,)]
    land(customer_orders=[make_order_line(8)])
    merged_df = runs.stream_backorder_bursts(small_spark, source, out)
    assert collect_rows(merged_df) == [(1, MONDAY, MONDAY + timedelta(days=16), 5, 50)]


def test_alert_is_retracted_when_later_lines_raise_fill_rate(small_spark, land, out):
    source = land(customer_orders=[make_order_line(0, fulfilled=8)] * 5)
    assert (
        collect_rows(runs.stream_fill_alerts(small_spark, source, out), "fill_rate_pct")
        == [(80.0,)] * 4
    )
    land(customer_orders=[make_order_line(6.9, fulfilled=10)] * 5)
    assert collect_rows(runs.stream_fill_alerts(small_spark, source, out)) == []


def test_closed_windows_keep_their_alerts_and_ignore_later_lines(
    small_spark, land, out
):
    source = land(
        customer_orders=[make_order_line(0, fulfilled=8)] * 5 + [make_order_line(70)]
    )
    assert (
        len(
            collect_rows(
                runs.stream_fill_alerts(small_spark, source, out, close_after_days=30)
            )
        )
        == 4
    )
    land(
        customer_orders=[make_order_line(0, fulfilled=10)] * 5
        + [make_order_line(70)] * 4
    )
    alerts_df = runs.stream_fill_alerts(small_spark, source, out, close_after_days=30)
    assert (
        sorted(collect_rows(alerts_df, "fill_rate_pct")) == [(0.0,)] * 4 + [(80.0,)] * 4
    )


def test_line_past_lateness_threshold_is_quarantined_once(small_spark, land, out):
    lines = [
        make_order_line(0, received=timedelta(hours=72)),
        make_order_line(0, received=timedelta(hours=72, microseconds=1)),
    ]
    land(warehouses=[(1, "Quay", "Coast")], customer_orders=lines)
    source = land(customer_orders=lines)
    assert collect_rows(
        runs.stream_daily_service(small_spark, source, out), "line_count"
    ) == [(1,)]
    assert (
        collect_rows(small_spark.read.parquet(f"{out}/set_aside_lines").drop("version"))
        == lines[1:]
    )


def test_quarantining_does_not_rescan_on_time_lines(small_spark, land, out, work_of):
    lines = [
        make_order_line(0, units, received=timedelta(days=0 if units % 100 else 4))
        for units in range(15_000)
    ]
    source = land(warehouses=[(1, "Quay", "Coast")], customer_orders=lines)
    metrics = work_of(partial(runs.stream_daily_service, small_spark, source, out))
    # Expect three scans: one to find the days, one to write the journal, and one shared by both output tables.
    assert metrics.read < 3.1 * len(lines)
    assert_same_rows(
        collect_rows(
            small_spark.read.parquet(f"{out}/set_aside_lines").drop("version")
        ),
        lines[::100],
    )


def test_lines_with_nulls_are_counted_or_quarantined_unchanged(small_spark, land, out):
    late_received_at = MONDAY + timedelta(days=9)
    on_time_lines = [make_order_line(0, fulfilled=5), (*[None] * 6, 2, MONDAY, MONDAY)]
    unknown_warehouse_lines = [
        (*[None] * 6, warehouse_id, MONDAY, MONDAY) for warehouse_id in (None, 9)
    ]
    quarantined_lines = [
        make_order_line(0, fulfilled=1, received=timedelta(days=4)),
        make_order_line(0, fulfilled=2, received=timedelta(days=4)),
        make_order_line(1, received=timedelta(days=4)),
        (*[None] * 6, 9, MONDAY, late_received_at),
        (*[None] * 6, 1, None, late_received_at),
        (*[None] * 8, late_received_at),
    ]
    source = land(warehouses=[(1, "Quay", "Coast"), (2,)])
    for batch in (
        quarantined_lines[:1],
        on_time_lines * 2,
        [],
        (unknown_warehouse_lines + quarantined_lines) * 2,
        on_time_lines,
    ):
        land(customer_orders=batch)
        daily_service_df = runs.stream_daily_service(small_spark, source, out)
    expected = [
        (1, MONDAY.date(), "Coast", 1, 10, 5, 50.0, 1),
        (2, MONDAY.date(), None, 1, 0, 0, None, 0),
    ]
    assert_same_rows(collect_rows(daily_service_df), expected)
    assert_same_rows(
        collect_rows(
            small_spark.read.parquet(f"{out}/set_aside_lines").drop("version")
        ),
        quarantined_lines,
    )
