"""Schemas of the fifteen warehouse tables. The first column of a dimension or fact is its key."""

from __future__ import annotations

ORDER_FACT = "fact_order_performance"
LEAD_FACT = "fact_lead_conversion"
QUALITY_TABLE = "etl_quality_report"

TABLES = {
    "dim_date": {
        "date_key": "int",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "week_of_year": "int",
    },
    "dim_customer": {
        "customer_key": "bigint",
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "int",
        "customer_city": "string",
        "customer_state": "string",
    },
    "dim_seller": {
        "seller_key": "bigint",
        "seller_id": "string",
        "seller_zip_code_prefix": "int",
        "seller_city": "string",
        "seller_state": "string",
    },
    "dim_product_category": {
        "category_key": "bigint",
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "dim_product": {
        "product_key": "bigint",
        "product_id": "string",
        "category_key": "bigint",
        "product_name_length": "double",
        "product_description_length": "double",
        "product_photos_qty": "double",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "dim_payment_type": {"payment_type_key": "bigint", "payment_type": "string"},
    "dim_order_status": {"order_status_key": "bigint", "order_status": "string"},
    "dim_lead_origin": {"origin_key": "bigint", "origin": "string"},
    "dim_business_segment": {
        "business_segment_key": "bigint",
        "business_segment": "string",
    },
    "dim_lead_type": {"lead_type_key": "bigint", "lead_type": "string"},
    "dim_lead_profile": {
        "lead_profile_key": "bigint",
        "lead_behaviour_profile": "string",
    },
    "dim_sales_team": {
        "sales_team_key": "bigint",
        "sdr_id": "string",
        "sr_id": "string",
    },
    ORDER_FACT: {
        "order_item_key": "bigint",
        "order_id": "string",
        "order_item_id": "int",
        "customer_key": "bigint",
        "seller_key": "bigint",
        "product_key": "bigint",
        "category_key": "bigint",
        "payment_type_key": "bigint",
        "order_status_key": "bigint",
        "purchase_date_key": "int",
        "approved_date_key": "int",
        "delivered_carrier_date_key": "int",
        "delivered_customer_date_key": "int",
        "estimated_delivery_date_key": "int",
        "shipping_limit_date_key": "int",
        "price": "decimal(18,2)",
        "freight_value": "decimal(18,2)",
        "item_total_value": "decimal(19,2)",
        "payment_value_total": "decimal(28,2)",
        "allocated_payment_value": "double",
        "payment_installments_max": "int",
        "payment_method_count": "bigint",
        "review_score_avg": "double",
        "review_score_min": "int",
        "review_score_max": "int",
        "review_count": "bigint",
        "delivery_delay_days": "double",
        "delivery_difference_days": "double",
        "is_late_delivery": "int",
        "approval_delay_hours": "double",
    },
    LEAD_FACT: {
        "lead_key": "bigint",
        "mql_id": "string",
        "seller_key": "bigint",
        "origin_key": "bigint",
        "business_segment_key": "bigint",
        "lead_type_key": "bigint",
        "lead_profile_key": "bigint",
        "sales_team_key": "bigint",
        "first_contact_date_key": "int",
        "won_date_key": "int",
        "is_converted": "int",
        "conversion_delay_days": "double",
        "declared_monthly_revenue": "decimal(18,2)",
        "declared_product_catalog_size": "double",
        "average_stock": "string",
        "has_company": "string",
        "has_gtin": "string",
    },
    QUALITY_TABLE: {"area": "string", "check_name": "string", "value": "string"},
}


def column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return list(TABLES[table])


def key_columns(table: str) -> list[str]:
    """Return a table's primary key columns."""
    return column_names(table)[: 2 if table == QUALITY_TABLE else 1]


def ddl(table: str) -> str:
    """Return a table's schema as a Spark DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in TABLES[table].items())
