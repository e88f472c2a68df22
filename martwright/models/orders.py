"""Order-level predictions: late delivery, delivery time and low review scores.

Each model is trained on labelled orders purchased before a cutoff date and scores all orders from
that date onwards. The output includes the true label where it is known.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, count, exp, isnotnull, ln

from martwright.functions.labels import clean_label
from martwright.functions.times import days_between, midnight
from martwright.models.linear import (
    predict_probability,
    predict_value,
    with_target_encoding,
)
from martwright.operators.dedup import keep_first
from martwright.operators.skew import lookup_join
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize
from martwright.warehouse.members import CATEGORY
from martwright.warehouse.sales import item_rows, order_rows
from martwright.warehouse.summaries import (
    APPROVED,
    DELIVERED,
    ESTIMATED_DELIVERY,
    PURCHASED,
    SHIPPED,
    delivery_measures,
    review_summary,
)

LOW_SCORE = 2

# Training rows, scoring rows and feature column names.
_Examples = tuple[DataFrame, DataFrame, list[str]]

# Features available at purchase time.
_PURCHASE_FEATURES = {
    "promised_time": "ln(promised_days / 20)",
    "heaviest_weight": "ln(heaviest_g / 1000)",
    "typical_weight": "ln(typical_g / 1000)",
    "size": "ln(units)",
    "freight_per_unit": "ln(freight / units / 15)",
    "same_state": "local_share - 0.5",
    "destination": "customer_state",
    "season": f"string(weekofyear({PURCHASED}))",
}

# Features available once the delivery is complete or overdue.
_DELIVERY_FEATURES = {
    "late": "is_late_delivery",
    "undelivered": f"int({DELIVERED} IS NULL)",
    "delivery_time": "ln(delivery_delay_days / 12)",
    "time_overdue": "ln(1 + greatest(delivery_difference_days, 0))",
    "size": "ln(units)",
    "status": "order_status",
}


def late_delivery(sources: Sources, cutoff: date) -> DataFrame:
    """Predict, as of purchase, the probability that each order misses its estimated delivery date."""
    training, scoring, feature_cols = _build_shipment_examples(
        sources, "is_late_delivery", cutoff
    )
    scored = predict_probability(training, scoring, "label", feature_cols)
    return scored.selectExpr(
        "order_id", "label AS is_late", "probability AS late_probability"
    )


def delivery_days(sources: Sources, cutoff: date) -> DataFrame:
    """Predict, as of purchase, each order's delivery time in days.

    The label is asinh-transformed (a signed log scale), so the model targets the typical delivery
    time and is robust to outliers.
    """
    training, scoring, feature_cols = _build_shipment_examples(
        sources, "delivery_delay_days", cutoff
    )
    scored = predict_value(training, scoring, asinh("label"), feature_cols)
    prediction_expr = "greatest(sinh(prediction), 0) AS predicted_days"
    return scored.selectExpr("order_id", "label AS delivery_days", prediction_expr)


def low_review(sources: Sources, cutoff: date) -> DataFrame:
    """Predict each order's probability of a mean review score of 2 or less, given its delivery."""
    is_low = (col("review_score_avg") <= LOW_SCORE).cast("int")
    orders = (
        _orders(sources["orders"], clean_label("order_status").alias("order_status"))
        .join(review_summary(sources["reviews"]), "order_id", "left")
        .withColumns({"label": is_low, "outcome": is_low})
    )
    encoding_priors = {"seller_id": 30, "category": 30}
    training, scoring, feature_cols = _build_examples(
        sources, orders, _DELIVERY_FEATURES, encoding_priors, cutoff
    )
    scored = predict_probability(training, scoring, "label", feature_cols)
    return scored.selectExpr(
        "order_id", "label AS is_low", "probability AS low_probability"
    )


def _build_shipment_examples(sources: Sources, label: str, cutoff: date) -> _Examples:
    """Build examples from purchase-time features, with sellers target-encoded on handling time."""
    orders = _orders(order_rows(sources, {"customer_state"}), col("customer_state"))
    handling_time = asinh(days_between(PURCHASED, SHIPPED))
    orders = orders.withColumns({"label": col(label), "outcome": handling_time})
    return _build_examples(
        sources, orders, _PURCHASE_FEATURES, {"seller_id": 3}, cutoff
    )


def _orders(df: DataFrame, attribute: Column) -> DataFrame:
    """Deduplicate by order id, taking the maximum of each column, and add delivery measures."""
    selected = df.select(
        "order_id",
        attribute,
        PURCHASED,
        APPROVED,
        SHIPPED,
        DELIVERED,
        ESTIMATED_DELIVERY,
    )
    max_exprs = [F.max(name).alias(name) for name in selected.columns[1:]]
    orders = selected.filter("order_id IS NOT NULL").groupBy("order_id").agg(*max_exprs)
    promised_days = days_between(PURCHASED, ESTIMATED_DELIVERY)
    return orders.withColumns({**delivery_measures(), "promised_days": promised_days})


def _build_examples(
    sources: Sources,
    orders: DataFrame,
    feature_exprs: Mapping[str, str],
    encoding_priors: Mapping[str, int],
    cutoff: date,
) -> _Examples:
    """Build features over each order's items and split into training and scoring sets.

    `encoding_priors` maps each item column to target-encode on `outcome` to its `prior_rows`.
    """
    before_cutoff = col(PURCHASED) < midnight(cutoff)
    orders = orders.filter(~before_cutoff | isnotnull("label")).withColumn(
        "is_training", before_cutoff
    )
    orders = materialize(orders)
    items = materialize(_get_enriched_items(sources, orders))
    item_stats = items.groupBy("order_id").agg(
        count("*").alias("units"),
        F.sum("freight_value").cast("double").alias("freight"),
        F.max("product_weight_g").alias("heaviest_g"),
        exp(avg(ln("product_weight_g"))).alias("typical_g"),
        avg("is_local").alias("local_share"),
    )
    features = [F.expr(expr).alias(name) for name, expr in feature_exprs.items()]
    examples = orders.join(item_stats, "order_id", "left")
    examples = examples.select("order_id", "label", "is_training", *features)
    for key, prior_rows in encoding_priors.items():
        order_keys = materialize(
            items.select("order_id", key, "is_training", "outcome").distinct()
        )
        order_keys = with_target_encoding(order_keys, key, col("outcome"), prior_rows)
        encodings = order_keys.groupBy("order_id").agg(
            avg("track_record").alias(f"{key}_record")
        )
        examples = examples.join(encodings, "order_id", "left")
    examples = materialize(examples)
    feature_cols = [*feature_exprs, *(f"{key}_record" for key in encoding_priors)]
    return (
        examples.filter("is_training"),
        examples.filter("NOT is_training"),
        feature_cols,
    )


def _get_enriched_items(sources: Sources, orders: DataFrame) -> DataFrame:
    """Return the orders' items, enriched with product, shipping route and order attributes."""
    products = keep_first(
        sources["products"], "product_id", CATEGORY, "product_weight_g"
    )
    has_customer_state = "customer_state" in orders.columns
    items = item_rows(sources, {"seller_state"} if has_customer_state else ())
    items = lookup_join(
        items, products, "product_id", sources.hot_keys("order_items", "product_id")
    )
    items = lookup_join(
        items, orders, "order_id", sources.hot_keys("order_items", "order_id"), "inner"
    )
    return items.select(
        *(
            "order_id",
            "is_training",
            "outcome",
            "seller_id",
            "freight_value",
            "product_weight_g",
        ),
        clean_label(CATEGORY).alias("category"),
        F.expr(
            "int(seller_state = customer_state)" if has_customer_state else "int(NULL)"
        ).alias("is_local"),
    )
