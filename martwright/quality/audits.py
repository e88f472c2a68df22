"""Audits of individual sources: label spellings, translations and order timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, isnull, lit, when

from martwright.functions.labels import clean_label, label_or_unknown
from martwright.operators.combine import union_all
from martwright.quality.checks import source_notes
from martwright.sources.tables import Sources
from martwright.warehouse.dimensions import build_dimension
from martwright.warehouse.summaries import APPROVED, DELIVERED, PURCHASED, SHIPPED

LABEL_COLUMNS = {
    "orders": ["order_status"],
    "payments": ["payment_type"],
    "products": ["product_category_name"],
    "mql": ["origin"],
    "closed_deals": ["business_segment", "lead_type", "lead_behaviour_profile"],
}


def count_label_spellings(sources: Sources) -> DataFrame:
    """Count rows per label column and raw spelling, alongside the normalized label."""
    raw_labels_df = union_all(
        sources[name].unpivot([], columns, "column_name", "raw_label")
        for name, columns in LABEL_COLUMNS.items()
    )
    return raw_labels_df.groupBy("column_name", "raw_label").agg(
        clean_label("raw_label").alias("label"),
        label_or_unknown("raw_label").alias("label_or_unknown"),
        count("*").alias("row_count"),
    )


def categories_with_translation_status(sources: Sources) -> DataFrame:
    """Return the category dimension with its translation status in `source_note`."""
    status = lit(source_notes(sources).first().value)
    return build_dimension(sources, "dim_product_category").withColumn(
        "source_note", status
    )


def find_timeline_issues(orders_df: DataFrame) -> DataFrame:
    """Count rows whose timestamps conflict with each other or the status, per order and `issue`."""
    is_delivered = clean_label("order_status") == "delivered"
    issue_conditions = {
        "approved_before_purchase": col(APPROVED) < col(PURCHASED),
        "carrier_before_purchase": col(SHIPPED) < col(PURCHASED),
        "delivered_before_purchase": col(DELIVERED) < col(PURCHASED),
        "delivered_before_carrier": col(DELIVERED) < col(SHIPPED),
        "delivered_without_date": is_delivered & isnull(DELIVERED),
    }
    issues = array(
        *[when(condition, name) for name, condition in issue_conditions.items()]
    )
    return (
        orders_df.select("order_id", explode(issues).alias("issue"))
        .filter("issue IS NOT NULL")
        .groupBy("order_id", "issue")
        .agg(count("*").alias("row_count"))
    )
