"""Tests for batch job output after an initial run, a rerun and an interrupted run."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockwarden import Thresholds, cli
from stockwarden.plans import quality, updates, warehouses, weekly
from stockwarden.sources.tables import SourceError
from tests.support import collect_rows


def stop(*_):
    raise RuntimeError("stopped")


def test_compare_runs_reports_outcome_per_action(spark, make_source, out):
    def publish_run(week: str, inventory: list, **tables) -> str:
        products = [(product_id, "Lamp", None, 10, 50) for product_id in range(1, 5)]
        weekly.weekly_run(
            spark,
            make_source(products=products, inventory=inventory, **tables),
            f"{out}/{week}",
        )
        return f"{out}/{week}"

    underfilled_orders = [(1, 1, 10, 5)]
    previous_path = publish_run(
        "first", [(1, 5), (2, 40), (3, 40), (4, 99)], customer_orders=underfilled_orders
    )
    latest_path = publish_run(
        "second",
        [(1, 40), (2, 5), (3, 99), (4, 40)],
        customer_orders=underfilled_orders,
    )
    assert sorted(
        collect_rows(
            weekly.compare_runs(spark, latest_path, previous_path),
            "subject",
            "entity_id",
            "outcome",
        )
    ) == [
        ("fill", 1, "open"),
        ("stock", 1, "eased"),
        ("stock", 2, "escalated"),
        ("stock", 3, "resolved"),
        ("stock", 4, "new"),
    ]


def test_weekly_run_writes_nothing_if_a_column_is_missing(spark, make_source, out):
    source = make_source()
    pq.write_table(pa.table({"order_id": [1]}), f"{source}/customer_orders.parquet")
    with pytest.raises(SourceError, match="customer_orders"):
        weekly.weekly_run(spark, source, out)
    assert not Path(out).exists()


def test_cleaning_rerun_removes_stale_month_partitions(
    harsh_spark, sample_source, make_source, out
):
    harsh_spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    quality.clean_customer_orders(harsh_spark, sample_source, out)
    line = (1, 1, 5, 5, "Fulfilled", 1, 1, datetime(2026, 3, 1), datetime(2026, 3, 2))
    source = make_source(
        products=[(1,)], customer_orders=[line, line, (1, 2, *line[2:])]
    )
    assert collect_rows(quality.clean_customer_orders(harsh_spark, source, out)) == [
        (date(2026, 3, 1), 3, 1, 1, 1, 5, 5)
    ]
    output_path = Path(out, "checked_customer_orders.parquet")
    assert [path.name for path in output_path.glob("outcome=clean/month*")] == [
        "month_start=2026-03-01"
    ]
    assert collect_rows(
        harsh_spark.read.parquet(f"{output_path}/outcome=quarantined"), "reason"
    ) == [("unknown product",)]


def test_scorecard_refresh_matches_full_recompute_after_orders_or_grace_period_change(
    spark, make_source, out
):
    due_date = date(2026, 4, 20)
    base_order = {"vendor_id": 1, "status": "Delivered", "expected_delivery": due_date}
    on_time_order = base_order | {
        "po_id": "PO-1",
        "actual_delivery": due_date,
        "days_late": 0,
    }
    late_order = base_order | {
        "po_id": "PO-2",
        "actual_delivery": date(2026, 4, 22),
        "days_late": 2,
    }
    po_update = late_order | {
        "update_id": 1,
        "is_delete": False,
        "changed_at": datetime(2026, 4, 22),
    }

    def refresh_scorecard(*orders: dict, grace_days: int = 0) -> list[tuple]:
        source = make_source(
            vendor_profiles=[(1,), (2,)],
            purchase_orders=list(orders),
            po_updates=[po_update],
        )
        thresholds = Thresholds(vendor_grace_days=grace_days)
        return sorted(
            collect_rows(
                updates.refresh_vendor_scorecard(spark, source, out, thresholds)
            )
        )

    assert refresh_scorecard(
        on_time_order,
        late_order | {"status": "In Transit"},
        on_time_order | {"po_id": "PO-3", "vendor_id": 2},
    ) == [
        (1, 1, 0, 100.0, 2, 1, 50.0, "newly flagged"),
        (2, 1, 0, 100.0, 1, 0, 100.0, "not flagged"),
    ]
    assert refresh_scorecard(on_time_order, late_order) == [
        (1, 2, 1, 50.0, 2, 1, 50.0, "still flagged")
    ]
    assert refresh_scorecard(on_time_order, late_order, grace_days=2) == [
        (1, 2, 0, 100.0, 2, 0, 100.0, "not flagged")
    ]


def test_backfill_overwrites_only_requested_weeks(spark, make_source, out):
    def make_sales_source(units: int, *days: int) -> str:
        return make_source(
            customer_orders=[
                (1, 1, units, units, None, 1, 1, datetime(2026, 3, day)) for day in days
            ]
        )

    updates.backfill_weekly_kpis(spark, make_sales_source(1, 2, 9, 16, 23), out)
    history_df = updates.backfill_weekly_kpis(
        spark,
        make_sales_source(5, 8, 9, 15, 23),
        out,
        date(2026, 3, 11),
        date(2026, 3, 16),
    )
    assert sorted(collect_rows(history_df, "week_start", "units_requested")) == [
        (date(2026, 3, 2), 1),
        (date(2026, 3, 9), 10),
        (date(2026, 3, 23), 1),
    ]


def test_cli_forwards_spark_conf(spark, empty_source, capsys):
    cli.main(
        ["table-counts", "--source", empty_source, "--conf", "spark.example.label=a=b"]
    )
    assert spark.conf.get("spark.example.label") == "a=b"
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            ["table-counts", "--source", empty_source, "--conf", "spark.example.label"]
        )
    assert "expected KEY=VALUE" in capsys.readouterr().err


def test_cli_reports_missing_table(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["table-counts", "--source", str(tmp_path)])
    assert "Table products is missing" in capsys.readouterr().err


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_commands():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name.replace("_", "-"), "--help"])
        assert "--source" in capsys.readouterr().out
    assert "weekly-run" in parser.format_help()
