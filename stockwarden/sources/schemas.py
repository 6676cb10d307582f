"""Column names and data types for all input tables."""

from collections.abc import Iterable

SCHEMAS: dict[str, dict[str, str]] = {
    "products": {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "safety_stock": "bigint",
        "reorder_point": "bigint",
    },
    "vendor_profiles": {
        "vendor_id": "bigint",
        "vendor_name": "string",
        "country": "string",
        "lead_time_days": "int",
        "reliability_score": "double",
    },
    "inventory": {
        "product_id": "bigint",
        "current_stock": "bigint",
        "weekly_demand_avg": "bigint",
        "days_of_supply": "double",
    },
    "purchase_orders": {
        "po_id": "string",
        "product_id": "bigint",
        "vendor_id": "bigint",
        "order_date": "date",
        "expected_delivery": "date",
        "actual_delivery": "date",
        "days_late": "int",
        "quantity_ordered": "bigint",
        "unit_cost": "decimal(18,4)",
        "status": "string",
    },
    "customer_orders": {
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity_requested": "bigint",
        "quantity_fulfilled": "bigint",
        "fulfillment_status": "string",
        "customer_id": "bigint",
        "warehouse_id": "bigint",
        "ordered_at": "timestamp",
        "received_at": "timestamp",
    },
    "po_updates": {
        "update_id": "bigint",
        "po_id": "string",
        "is_delete": "boolean",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        "product_id": "bigint",
        "vendor_id": "bigint",
        "order_date": "date",
        "expected_delivery": "date",
        "actual_delivery": "date",
        "quantity_ordered": "bigint",
        "unit_cost": "decimal(18,4)",
        "status": "string",
        "note": "string",
    },
    "stock_movements": {
        "movement_id": "bigint",
        "product_id": "bigint",
        "warehouse_id": "bigint",
        "kind": "string",
        "quantity": "bigint",
        "po_id": "string",
        "moved_at": "timestamp",
        "received_at": "timestamp",
    },
    "stock_counts": {
        "count_id": "bigint",
        "product_id": "bigint",
        "warehouse_id": "bigint",
        "counted_at": "timestamp",
        "counted_units": "bigint",
    },
    "warehouses": {
        "warehouse_id": "bigint",
        "warehouse_name": "string",
        "territory": "string",
    },
    "vendor_capacity": {"vendor_id": "bigint", "capacity_units": "bigint"},
    "extract_lines": {
        "line_id": "bigint",
        "target": "string",
        "file_name": "string",
        "raw_line": "string",
    },
}

# Input tables for the weekly report.
CORE_TABLES = (
    "products",
    "vendor_profiles",
    "inventory",
    "purchase_orders",
    "customer_orders",
)

# Alternative table names that exports and SQL may use.
TABLE_ALIASES = {"vendor_profiles": "vendors"}

# Columns stored in these types are not converted: IDs are opaque, and average demand may be fractional.
ALTERNATIVE_TYPES = {
    "product_id": "string",
    "vendor_id": "string",
    "order_id": "string",
    "weekly_demand_avg": "double",
}


def get_schema_ddl(table: str, columns: Iterable[str] | None = None) -> str:
    """Return a table's schema as a DDL string, optionally limited to `columns`."""
    column_types = SCHEMAS[table]
    return ", ".join(f"{name} {column_types[name]}" for name in columns or column_types)
