"""Source table schemas. Any column may contain nulls, duplicates or unmatched keys."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
TIMESTAMP = TimestampNTZType()

# Row position within an export: unique and increasing, but not necessarily consecutive.
LINE_NO = "line_no"


@dataclass(frozen=True)
class Source:
    """Definition of a source export. `table` is its file or folder name, without the extension."""

    table: str
    schema: StructType
    required: bool = True

    @property
    def time_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == TIMESTAMP]


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SOURCES = {
    "orders": Source(
        "market_orders",
        _build_schema(
            order_id=TEXT,
            customer_id=TEXT,
            order_status=TEXT,
            order_purchase_timestamp=TIMESTAMP,
            order_approved_at=TIMESTAMP,
            order_delivered_carrier_date=TIMESTAMP,
            order_delivered_customer_date=TIMESTAMP,
            order_estimated_delivery_date=TIMESTAMP,
        ),
    ),
    "order_items": Source(
        "order_items",
        _build_schema(
            order_id=TEXT,
            order_item_id=INT,
            product_id=TEXT,
            seller_id=TEXT,
            shipping_limit_date=TIMESTAMP,
            price=MONEY,
            freight_value=MONEY,
        ),
    ),
    "payments": Source(
        "order_payments",
        _build_schema(
            order_id=TEXT,
            payment_sequential=INT,
            payment_type=TEXT,
            payment_installments=INT,
            payment_value=MONEY,
        ),
    ),
    "reviews": Source(
        "order_reviews",
        _build_schema(
            review_id=TEXT,
            order_id=TEXT,
            review_score=INT,
            review_comment_title=TEXT,
            review_comment_message=TEXT,
            review_creation_date=TIMESTAMP,
            review_answer_timestamp=TIMESTAMP,
        ),
    ),
    "customers": Source(
        "customers",
        _build_schema(
            line_no=LONG,
            customer_id=TEXT,
            customer_unique_id=TEXT,
            customer_zip_code_prefix=INT,
            customer_city=TEXT,
            customer_state=TEXT,
        ),
    ),
    "products": Source(
        "products",
        _build_schema(
            line_no=LONG,
            product_id=TEXT,
            product_category_name=TEXT,
            product_name_lenght=DOUBLE,
            product_description_lenght=DOUBLE,
            product_photos_qty=DOUBLE,
            product_weight_g=DOUBLE,
            product_length_cm=DOUBLE,
            product_height_cm=DOUBLE,
            product_width_cm=DOUBLE,
        ),
    ),
    "sellers": Source(
        "sellers",
        _build_schema(
            line_no=LONG,
            seller_id=TEXT,
            seller_zip_code_prefix=INT,
            seller_city=TEXT,
            seller_state=TEXT,
        ),
    ),
    "mql": Source(
        "marketing_leads",
        _build_schema(
            mql_id=TEXT, first_contact_date=TIMESTAMP, landing_page_id=TEXT, origin=TEXT
        ),
    ),
    "closed_deals": Source(
        "closed_deals",
        _build_schema(
            mql_id=TEXT,
            seller_id=TEXT,
            sdr_id=TEXT,
            sr_id=TEXT,
            won_date=TIMESTAMP,
            business_segment=TEXT,
            lead_type=TEXT,
            lead_behaviour_profile=TEXT,
            declared_monthly_revenue=MONEY,
            declared_product_catalog_size=DOUBLE,
            average_stock=TEXT,
            has_company=TEXT,
            has_gtin=TEXT,
        ),
    ),
    "categories": Source(
        "category_translations",
        _build_schema(
            line_no=LONG, product_category_name=TEXT, product_category_name_english=TEXT
        ),
        required=False,
    ),
}

# Files received after the main export, with one file's full CSV contents per row.
CSV_DROPS = Source(
    "csv_drops",
    _build_schema(
        file_name=TEXT, source_name=TEXT, received_at=TIMESTAMP, csv_text=TEXT
    ),
)

# Late-arriving rows received after the main export, ordered by `line_no`. `source_name` identifies
# the table each row belongs to; columns from the other tables are null.
LATE_ROWS = Source(
    "late_rows",
    _build_schema(
        source_name=TEXT,
        **{
            field.name: field.dataType
            for source in SOURCES.values()
            for field in source.schema
        },
    ),
)


class UnknownSourceError(ValueError):
    """Raised when a source name is not defined in `SOURCES`."""


def require_source_names(names: Iterable[str]) -> None:
    """Raise `UnknownSourceError` if any name is not defined in `SOURCES`."""
    if unknown := sorted(set(names) - SOURCES.keys()):
        raise UnknownSourceError(
            f"Unknown sources {unknown}; choose from {', '.join(SOURCES)}"
        )
