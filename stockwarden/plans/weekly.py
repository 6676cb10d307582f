"""The weekly pipeline and the individual outputs that combine multiple analyses."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockwarden.config import (
    DEFAULT_ANALYST,
    DEFAULT_REPORT_DATE,
    DEFAULT_THRESHOLDS,
    Thresholds,
)
from stockwarden.operators import (
    actions,
    dashboard,
    fulfillment,
    inventory,
    kpis,
    purchasing,
    report,
    vendors,
)
from stockwarden.operators.quality import row_counts
from stockwarden.session import checkpoint, run_concurrently, new_scratch_path
from stockwarden.sources import files
from stockwarden.sources.schemas import CORE_TABLES
from stockwarden.sources.sinks import build_tables, write_table, write_text
from stockwarden.sources.tables import SourceError, load_tables, table_path

REPORT_NAME = "weekly_exception_report"
MANIFEST_TABLE = "run_manifest"
_EMPTY_MANIFEST_SQL = (
    "SELECT '' AS output_name, 0L AS row_count, date(NULL) AS report_date LIMIT 0"
)


class Analyses(NamedTuple):
    """The four base analyses from which all weekly outputs are derived."""

    risk: DataFrame
    scorecard: DataFrame
    late: DataFrame
    fill: DataFrame

    def findings(self, thresholds: Thresholds) -> DataFrame:
        """Return the unsorted actions from all six rules."""
        return actions.all_findings(self.risk, self.scorecard, self.fill, thresholds)


def build_analyses(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Analyses:
    """Validate the five core tables and build the four analyses as lazy DataFrames."""
    products, profiles, stock, orders, order_lines = load_tables(
        spark, source, *CORE_TABLES
    )
    return Analyses(
        risk=inventory.inventory_risk(products, stock, thresholds),
        scorecard=vendors.vendor_performance(orders, profiles, thresholds),
        late=purchasing.late_orders(orders, products, profiles, thresholds),
        fill=fulfillment.fulfillment_rate(order_lines, products),
    )


def publish_report(
    analyses: Analyses,
    out: str,
    report_date: date,
    analyst: str,
    thresholds: Thresholds,
) -> DataFrame:
    """Write the report as a table of entries and as text, and return the entries read back from storage."""
    entries = write_table(
        report.report_entries(*analyses, report_date, analyst, thresholds),
        out,
        REPORT_NAME,
    )
    write_text(report.report_lines(entries), report.READING_ORDER, out, REPORT_NAME)
    return entries


def checkpoint_analyses(analyses: Analyses) -> Analyses:
    """Checkpoint the three analyses that the report reads several times."""
    reused_dfs = (analyses.risk, analyses.scorecard, analyses.fill)
    risk, scorecard, fill = run_concurrently(
        analyses.risk.sparkSession, *(partial(checkpoint, df) for df in reused_dfs)
    )
    return Analyses(risk, scorecard, analyses.late, fill)


def _publish_analyses(analyses: Analyses, out: str) -> dict[str, DataFrame]:
    return build_tables(
        analyses.risk.sparkSession,
        out,
        inventory_risk=partial(inventory.fewest_days_first, analyses.risk),
        vendor_performance=partial(vendors.worst_vendors_first, analyses.scorecard),
        late_orders=partial(purchasing.longest_delay_first, analyses.late),
        fulfillment_rate=partial(fulfillment.worst_fill_first, analyses.fill),
    )


def _publish_summary_tables(
    analyses: Analyses, out: str, thresholds: Thresholds
) -> dict[str, DataFrame]:
    risk, scorecard, _, fill = analyses
    return build_tables(
        risk.sparkSession,
        out,
        recommendations=partial(actions.number_actions, analyses.findings(thresholds)),
        executive_summary=partial(
            kpis.executive_summary, risk, scorecard, fill, thresholds
        ),
        dashboard_panels=partial(
            dashboard.dashboard_panels, risk, scorecard, fill, thresholds
        ),
    )


def weekly_run(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    analyst: str = DEFAULT_ANALYST,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish the four analyses, the action list, the summary, the dashboard data and the report.

    All outputs are overwritten, so an interrupted run can be recovered by rerunning it. The returned
    manifest of row counts is truncated first and populated last, so a non-empty manifest means all outputs
    come from the same completed run. `report_date` only labels the run and does not filter the data.
    """
    lazy_analyses = build_analyses(spark, source, thresholds)
    out = out or new_scratch_path(spark, "weekly_run")
    write_table(spark.sql(_EMPTY_MANIFEST_SQL), out, MANIFEST_TABLE)
    analysis_tables = _publish_analyses(lazy_analyses, out)
    # Downstream steps read the published analyses to avoid rescanning the large inputs.
    published_analyses = Analyses(
        *(table.drop("row_no") for table in analysis_tables.values())
    )
    summary_tables, entries = run_concurrently(
        spark,
        partial(_publish_summary_tables, published_analyses, out, thresholds),
        partial(
            publish_report, published_analyses, out, report_date, analyst, thresholds
        ),
    )
    counts = row_counts(
        {**analysis_tables, **summary_tables, REPORT_NAME: entries}, "output_name"
    )
    return write_table(
        counts.withColumn("report_date", lit(report_date)), out, MANIFEST_TABLE
    )


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an output table from the weekly run in `folder`. Raise `SourceError` if the run has not completed."""
    manifest_path = table_path(folder, MANIFEST_TABLE)
    if (
        not files.is_complete(spark, manifest_path)
        or spark.read.parquet(manifest_path).isEmpty()
    ):
        raise SourceError(f"There is no finished weekly run in {folder}")
    return spark.read.parquet(table_path(folder, name))


def compare_runs(spark: SparkSession, source: str, previous: str) -> DataFrame:
    """Compare the weekly runs in `previous` and `source` to find new, worsened, improved and resolved actions."""
    return actions.action_changes(
        *(
            read_output(spark, folder, "recommendations")
            for folder in (previous, source)
        )
    )


def weekly_exception_report(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    analyst: str = DEFAULT_ANALYST,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write only the exception report, overwriting the previous one, and return its entries."""
    analyses = checkpoint_analyses(build_analyses(spark, source, thresholds))
    return publish_report(
        analyses,
        out or new_scratch_path(spark, REPORT_NAME),
        report_date,
        analyst,
        thresholds,
    )


def report_lines(
    spark: SparkSession,
    source: str,
    report_date: date = DEFAULT_REPORT_DATE,
    analyst: str = DEFAULT_ANALYST,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the report lines in reading order, including section titles, without publishing the report."""
    analyses = checkpoint_analyses(build_analyses(spark, source, thresholds))
    entries = report.report_entries(*analyses, report_date, analyst, thresholds)
    return report.report_lines(entries).orderBy(*report.READING_ORDER)


def recommendations(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the numbered action list from all stock, vendor and fill rate findings."""
    return actions.number_actions(
        build_analyses(spark, source, thresholds).findings(thresholds)
    )


def action_digest(
    spark: SparkSession,
    source: str,
    keep: Sequence[int] = actions.CARDS_PER_RULE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Summarize the action list as dashboard cards."""
    return actions.action_digest(
        build_analyses(spark, source, thresholds).findings(thresholds), keep
    )


def executive_summary(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the week's five headline KPIs as a single row."""
    risk, scorecard, _, fill = build_analyses(spark, source, thresholds)
    return kpis.executive_summary(risk, scorecard, fill, thresholds)


def dashboard_panels(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write the data for the four dashboard charts as one table partitioned by `panel`, and return it."""
    risk, scorecard, _, fill = build_analyses(spark, source, thresholds)
    panels = dashboard.dashboard_panels(risk, scorecard, fill, thresholds)
    return write_table(
        panels,
        out or new_scratch_path(spark, "dashboard"),
        "dashboard_charts",
        partition_by=["panel"],
    )


def threshold_sensitivity(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Measure how exception and action counts change as each threshold varies."""
    return kpis.threshold_sensitivity(
        *load_tables(spark, source, *CORE_TABLES), thresholds=thresholds
    )
