"""Order-level aggregates of items, payments and reviews, plus delivery measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr, when

from martwright.functions.labels import MIXED, label_or_unknown
from martwright.functions.measures import item_total_value
from martwright.functions.times import after_flag, days_between, hours_between

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
SHIPPED = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"


def item_summary(items: DataFrame) -> DataFrame:
    """Aggregate items per order into a count (`units`) and a summed `item_total_value`."""
    return (
        items.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            count("*").alias("units"),
            F.sum(item_total_value()).alias("item_total_value"),
        )
    )


def payment_summary(payments: DataFrame) -> DataFrame:
    """Aggregate payments to one row per order.

    `main_payment_type` is the type of the largest payment, with ties going to the earliest. For
    reporting, `payment_type_group` is 'mixed' when an order has more than one payment type.
    """
    sort_key = expr(
        "struct(payment_value IS NULL, -payment_value,"
        " payment_sequential IS NULL, payment_sequential, payment_type)"
    )
    return (
        clean_payments(payments)
        .groupBy("order_id")
        .agg(
            amount_paid().alias("payment_value_total"),
            F.max("payment_installments").alias("payment_installments_max"),
            count_distinct("payment_type").alias("payment_method_count"),
            count("payment_sequential").alias("payment_records_count"),
            F.min(sort_key)["payment_type"].alias("main_payment_type"),
            payment_type_group().alias("payment_type_group"),
        )
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Drop payments with a null `order_id` and normalize `payment_type`."""
    valid_df = payments.filter("order_id IS NOT NULL")
    return valid_df.withColumn("payment_type", label_or_unknown("payment_type"))


def amount_paid() -> Column:
    """Sum a group's payment values, treating nulls as 0."""
    return expr("sum(coalesce(payment_value, 0))")


def payment_type_group() -> Column:
    """Return a group's payment type, or 'mixed' if it has more than one."""
    min_type = F.min("payment_type")
    return when(min_type == F.max("payment_type"), min_type).otherwise(MIXED)


def review_summary(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews to one row per order. Scores outside 1 to 5 are not filtered out."""
    return (
        reviews.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            avg("review_score").alias("review_score_avg"),
            F.min("review_score").alias("review_score_min"),
            F.max("review_score").alias("review_score_max"),
            count("review_id").alias("review_count"),
        )
    )


def delivery_measures() -> dict[str, Column]:
    """Return the delivery and approval measures for an order row, keyed by column name.

    Lateness compares timestamps: a noon delivery is late if the estimate was 00:00 that day.
    """
    return {
        "delivery_delay_days": days_between(PURCHASED, DELIVERED),
        "delivery_difference_days": days_between(ESTIMATED_DELIVERY, DELIVERED),
        "is_late_delivery": after_flag(DELIVERED, ESTIMATED_DELIVERY),
        "approval_delay_hours": hours_between(PURCHASED, APPROVED),
    }
