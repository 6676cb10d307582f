"""Data quality: table profiling, referential integrity checks and record validation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    when,
)

from stockwarden.functions.dates import month_start, utc_day
from stockwarden.functions.numbers import sum_or_zero
from stockwarden.functions.supply import (
    CANCELLED,
    DELIVERED,
    IN_TRANSIT,
    days_late,
    has_positive_amounts,
    is_delivered,
)
from stockwarden.operators.joins import is_broadcastable, lookup, union_by_name
from stockwarden.session import materialize

# Orders that match on all of these columns are most likely duplicate entries.
_ORDER_DEDUP_KEYS = [
    "product_id",
    "vendor_id",
    "order_date",
    "quantity_ordered",
    "unit_cost",
]
_NUMERIC_CAST_TEMPLATES = {
    "int": "{}",
    "bigint": "{}",
    "date": "unix_date({})",
    "timestamp": "unix_micros({})",
}


def row_counts(
    tables: Mapping[str, DataFrame], name_col: str = "table_name"
) -> DataFrame:
    """Return the row count of each table, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    table_names = spark.range(1, numPartitions=1).select(
        explode(lit(list(tables))).alias(name_col)
    )
    tagged_tables = [
        table.select(lit(name).alias(name_col), lit(True).alias("found"))
        for name, table in tables.items()
    ]
    return (
        union_by_name([table_names, *tagged_tables])
        .groupBy(name_col)
        .agg(count("found").alias("row_count"))
    )


def _encode_cell_sql(column_no: int, column: str, dtype: str) -> str:
    """Build SQL that encodes a value in a common struct: as a bigint if its type allows, otherwise as a string."""
    number_sql = _NUMERIC_CAST_TEMPLATES.get(dtype, "NULL").format(f"`{column}`")
    # Adding zero normalizes -0.0 to 0.0; the two are equal but cast to different strings.
    text_sql = (
        "NULL"
        if dtype in _NUMERIC_CAST_TEMPLATES
        else f"`{column}` + 0" if dtype == "double" else f"`{column}`"
    )
    return f"struct({column_no} AS column_no, bigint({number_sql}) AS number, string({text_sql}) AS text)"


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, scanning each table once.

    Values are unpivoted into narrow rows, since multiple `count(DISTINCT)` would copy a full-width row per column.
    """
    columns = [
        (name, column) for name, table in tables.items() for column in table.columns
    ]

    def unpivot_table(name: str) -> DataFrame:
        cell_exprs = (
            _encode_cell_sql(columns.index((name, column)), column, dtype)
            for column, dtype in tables[name].dtypes
        )
        return tables[name].selectExpr(f"inline(array({', '.join(cell_exprs)}))")

    is_null = isnull("number") & isnull("text")
    column_stats = (
        union_by_name(map(unpivot_table, tables))
        .groupBy("column_no", "number", "text")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )
    indexed_columns = posexplode(lit([list(names) for names in columns])).alias(
        "column_no", "names"
    )
    return (
        column_stats.sparkSession.range(1, numPartitions=1)
        .select(indexed_columns)
        .join(column_stats, "column_no", "left")
        .fillna(0)
        .selectExpr(
            "names[0] AS table_name",
            "names[1] AS column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "distinct_count = row_count AS is_unique",
        )
    )


def find_unmatched_ids(
    df: DataFrame, reference: DataFrame, key: str, units_sql: str = "NULL"
) -> DataFrame:
    """Return the row count and total units of each `key` in `df` with no match in `reference`, including null."""
    key_totals = df.groupBy(key).agg(
        expr("count(*) AS row_count"), expr(f"sum(bigint({units_sql})) AS units")
    )
    # Use an outer join, which stays above the aggregate; Spark would push an anti join down to the raw rows.
    return (
        key_totals.join(reference.selectExpr(key, "true AS listed"), key, "left")
        .filter("listed IS NULL")
        .drop("listed")
    )


def orphan_keys(
    products: DataFrame,
    vendors: DataFrame,
    inventory: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Return the orphan keys that downstream inner joins drop, with their row counts and units."""
    orphans_by_link = {
        "inventory.product_id": find_unmatched_ids(
            inventory, products, "product_id", "current_stock"
        ),
        "purchase_orders.product_id": find_unmatched_ids(
            orders, products, "product_id", "quantity_ordered"
        ),
        "purchase_orders.vendor_id": find_unmatched_ids(
            orders, vendors, "vendor_id", "quantity_ordered"
        ),
        "customer_orders.product_id": find_unmatched_ids(
            lines, products, "product_id", "quantity_requested"
        ),
        "products.product_id": find_unmatched_ids(products, inventory, "product_id"),
    }
    return union_by_name(
        orphans.toDF("missing_id", "row_count", "units").select(
            lit(link).alias("link"), "*"
        )
        for link, orphans in orphans_by_link.items()
    )


def _is_false_or_null(condition: Column) -> Column:
    """Return whether `condition` is false or null."""
    return ~condition.eqNullSafe(True)


def _with_orphan_flag(
    df: DataFrame, reference: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is true where `key` is null or missing from `reference`.

    If `reference` is too large to broadcast, it is first joined to the distinct keys of `df`. The unmatched
    keys are usually few enough to broadcast, which still avoids shuffling full rows.
    """
    if is_broadcastable(reference):
        reference_keys = broadcast(reference.select(key, lit(False).alias(flag_col)))
        return df.join(reference_keys, key, "left").selectExpr(
            *df.columns, f"{flag_col} IS NULL AS {flag_col}"
        )
    unmatched_keys = materialize(
        find_unmatched_ids(df, reference, key).select(key, lit(True).alias(flag_col))
    )
    return lookup(df, unmatched_keys, [key], "left").selectExpr(
        *df.columns, f"{key} IS NULL OR {flag_col} IS TRUE AS {flag_col}"
    )


def _find_duplicate_order_groups(orders: DataFrame) -> DataFrame:
    return materialize(
        orders.dropna(subset=_ORDER_DEDUP_KEYS)
        .groupBy(*_ORDER_DEDUP_KEYS)
        .agg(F.min("po_id").alias("first_po_id"), count("*").alias("entries"))
        .filter("entries > 1")
    )


def check_purchase_orders(
    orders: DataFrame, products: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Validate orders and add `checks`, an array of failed check names that is empty for valid orders."""
    enriched = _with_orphan_flag(orders, products, "product_id", "unknown_product")
    enriched = _with_orphan_flag(enriched, vendors, "vendor_id", "unknown_vendor")
    enriched = enriched.join(
        _find_duplicate_order_groups(orders), _ORDER_DEDUP_KEYS, "left"
    )
    failure_conditions = {
        "unknown_product": col("unknown_product"),
        "unknown_vendor": col("unknown_vendor"),
        "unknown_status": _is_false_or_null(
            col("status").isin(DELIVERED, IN_TRANSIT, CANCELLED)
        ),
        "bad_amount": _is_false_or_null(has_positive_amounts()),
        "missing_date": expr("order_date IS NULL OR expected_delivery IS NULL")
        | (is_delivered() & isnull("actual_delivery")),
        "date_order": expr(
            "expected_delivery < order_date OR actual_delivery < order_date"
        ),
        "stale_delay": days_late().isNotNull()
        & _is_false_or_null(col("days_late") == days_late()),
        "double_entry": expr("first_po_id < po_id"),
    }
    failed_checks = array_remove(
        array(
            *(
                when(failed, name).otherwise("")
                for name, failed in failure_conditions.items()
            )
        ),
        "",
    )
    return enriched.select(*orders.columns, failed_checks.alias("checks"))


def explode_failed_checks(checked_orders: DataFrame) -> DataFrame:
    """Return one row per order and failed check."""
    return checked_orders.selectExpr(
        "po_id", "explode(checks) AS check_name", "size(checks) AS failed_checks"
    )


def check_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate order lines, adding a `copies` count, the order month and a rejection `reason` if invalid."""
    reason_sql = """
        CASE
            WHEN order_id IS NULL THEN 'missing order id'
            WHEN ordered_at IS NULL THEN 'missing order time'
            WHEN quantity_requested IS NULL OR quantity_fulfilled IS NULL THEN 'missing quantity'
            WHEN quantity_requested < 0 OR quantity_fulfilled < 0 THEN 'negative quantity'
            WHEN unlisted THEN 'unknown product'
        END
    """
    return (
        _with_orphan_flag(lines, products, "product_id", "unlisted")
        .groupBy(*lines.columns, expr(reason_sql).alias("reason"))
        .agg(count("*").alias("copies"))
        .withColumn("month_start", month_start(utc_day("ordered_at")))
    )


def summarize_line_outcomes(checked_lines: DataFrame) -> DataFrame:
    """Summarize duplicate, quarantined and valid order lines by month."""
    return checked_lines.groupBy("month_start").agg(
        F.sum("copies").alias("line_count"),
        expr("sum(copies - 1) AS repeats"),
        count("reason").alias("quarantined"),
        expr("count_if(reason IS NULL) AS kept"),
        sum_or_zero(expr("IF(reason IS NULL, quantity_requested, 0)")).alias(
            "kept_requested"
        ),
        sum_or_zero(expr("IF(reason IS NULL, quantity_fulfilled, 0)")).alias(
            "kept_fulfilled"
        ),
    )
