"""Table and column definitions for the star schema."""

from __future__ import annotations

ORDERS = "fact_orders"
ITEMS = "fact_order_items"
QUALITY = "dq_checks"
FACTS = (ORDERS, ITEMS)
REVENUE_COLUMNS = {ORDERS: "order_value_brl", ITEMS: "price_brl"}

STAR_TABLES = {
    ORDERS: {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "purchase_date": "date",
        "estimated_delivery_date": "date",
        "delivered_date": "date",
        "is_delivered": "int",
        "is_canceled": "int",
        "delivery_on_time": "int",
        "lead_time_days": "int",
        "days_late": "int",
        "review_score_min": "int",
        "is_complaint": "int",
        "item_count": "bigint",
        "order_value_brl": "decimal(22,2)",
        "freight_brl": "decimal(22,2)",
        "approved_ts": "timestamp_ntz",
        "delivered_carrier_ts": "timestamp_ntz",
    },
    ITEMS: {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "purchase_date": "date",
        "price_brl": "decimal(12,2)",
        "freight_brl": "decimal(12,2)",
        "handover_on_time": "int",
        "seller_processing_days": "int",
        "delivery_on_time": "int",
        "review_score_min": "int",
        "is_complaint": "int",
        "approved_ts": "timestamp_ntz",
        "delivered_carrier_ts": "timestamp_ntz",
    },
    "dim_customer": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "city": "string",
        "state": "string",
        "zip_prefix": "string",
    },
    "dim_seller": {
        "seller_id": "string",
        "city": "string",
        "state": "string",
        "abc_segment": "string",
        "otd_segment": "string",
    },
    "dim_product": {"product_id": "string", "category": "string", "weight_g": "int"},
    "dim_date": {
        "calendar_date": "date",
        "year": "int",
        "quarter": "string",
        "month_no": "int",
        "month_label": "string",
        "year_month": "string",
        "iso_week": "int",
        "is_analysis_period": "boolean",
    },
    QUALITY: {
        "check_id": "int",
        "dimension": "string",
        "table_name": "string",
        "check_name": "string",
        "failed_rows": "bigint",
        "total_rows": "bigint",
    },
}

SEGMENT_COLUMNS = ("abc_segment", "otd_segment")

# There are as many customers as orders, and most reports only need the customer's state. The mart
# denormalizes it onto both fact tables so that role filters and grouping by state avoid a join.
CUSTOMER_STATE = "customer_state"
EXTRA_FACT_COLUMNS = {CUSTOMER_STATE: "string", "purchase_year": "int"}

# Stored in the mart so that every analysis can run on it, but excluded from the published tables.
SUPPORTING_COLUMNS = (
    "approved_ts",
    "delivered_carrier_ts",
    "zip_prefix",
    *EXTRA_FACT_COLUMNS,
)


def get_table_columns(table: str) -> list[str]:
    return list(STAR_TABLES[table])
