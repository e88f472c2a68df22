"""Evaluate models on holdout data and check that they handle messy input."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from martwright.functions.times import midnight
from martwright.models import orders
from martwright.models.forecast import revenue_forecast
from martwright.models.leads import lead_conversion
from martwright.models.recommendations import recommend_products
from martwright.models.segments import seller_segments
from martwright.plans import models
from martwright.plans.sql import with_shared_relations
from martwright.sources.tables import Sources
from martwright.warehouse.summaries import APPROVED, DELIVERED, PURCHASED, SHIPPED
from tests.support import assert_same_rows, connect_duckdb, make_sources, rows

LABELS_SQL = """
    SELECT order_id, max(bought_at) >= '2024-07-01' AS held_out,
           (max(order_delivered_customer_date) > max(order_estimated_delivery_date))::INT
               AS is_late,
           epoch(max(order_delivered_customer_date) - max(bought_at)) / 86400 AS delivery_days,
           (max(review_score_avg) <= 2)::INT AS is_low
    FROM order_row LEFT JOIN reviewed USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
"""
HOLDOUT_QUERIES = {
    models.late_delivery_model: f"SELECT order_id, is_late FROM ({LABELS_SQL}) WHERE held_out",
    models.delivery_days_model: f"SELECT order_id, delivery_days FROM ({LABELS_SQL}) WHERE held_out",
    models.low_review_model: f"SELECT order_id, is_low FROM ({LABELS_SQL}) WHERE held_out",
    models.lead_conversion_model: """
        SELECT mql_id, max(is_converted) FROM lead WHERE mql_id IS NOT NULL
        GROUP BY mql_id HAVING min(first_contact_date) >= '2024-07-01'
    """,
}


def run_duckdb_query(folder, query):
    return connect_duckdb(folder).sql(with_shared_relations(query)).fetchall()


def compute_auc(predictions_df):
    labelled_pdf = predictions_df.toDF("id", "label", "score").toPandas().dropna()
    ranks = labelled_pdf.score.rank()[labelled_pdf.label == 1]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(labelled_pdf) - len(ranks))


@pytest.mark.parametrize(
    ("model", "floor"),
    [
        (models.late_delivery_model, 0.75),
        (models.low_review_model, 0.75),
        (models.lead_conversion_model, 0.70),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(spark, full_folder, model, floor):
    assert compute_auc(model(spark, full_folder)) >= floor


def test_delivery_days_model_beats_median_baseline(spark, full_folder):
    training_median_sql = (
        f"SELECT median(delivery_days) FROM ({LABELS_SQL}) WHERE NOT held_out"
    )
    ((median,),) = run_duckdb_query(full_folder, training_median_sql)
    predictions_pdf = models.delivery_days_model(spark, full_folder).toPandas().dropna()
    mae = (predictions_pdf.delivery_days - predictions_pdf.predicted_days).abs().mean()
    assert mae <= 0.7 * (predictions_pdf.delivery_days - median).abs().mean()


@pytest.mark.parametrize("model", HOLDOUT_QUERIES)
def test_messy_input_yields_correct_labels_and_valid_predictions(
    spark, messy_folder, model
):
    predictions = rows(model(spark, messy_folder))
    assert_same_rows(
        [row[:2] for row in predictions],
        run_duckdb_query(messy_folder, HOLDOUT_QUERIES[model]),
    )
    upper_bound = math.inf if model is models.delivery_days_model else 1
    assert all(
        math.isfinite(value) and 0 <= value <= upper_bound
        for _, _, value in predictions
    )


def test_post_purchase_columns_do_not_leak_into_predictions(spark, sample_folder):
    sources = Sources.from_parquet(spark, sample_folder)
    cutoff = models.DEFAULT_CUTOFF
    is_holdout = col(PURCHASED) >= midnight(cutoff)
    outcome_columns = ("order_status", APPROVED, SHIPPED, DELIVERED)
    masked_df = sources["orders"].withColumns(
        {
            column: when(is_holdout, None).otherwise(col(column))
            for column in outcome_columns
        }
    )
    original_predictions, masked_predictions = (
        dict(rows(orders.delivery_days(inputs, cutoff), "order_id", "predicted_days"))
        for inputs in (sources, sources.replace(orders=masked_df))
    )
    assert masked_predictions == pytest.approx(original_predictions)


@pytest.mark.parametrize("earlier_leads", [0, 1, 3])
def test_leads_are_scored_without_training_data_or_positive_labels(
    spark, earlier_leads
):
    history = [
        {"mql_id": str(n), "first_contact_date": "2023-01-01"}
        for n in range(earlier_leads)
    ]
    new_lead = {"mql_id": "new", "first_contact_date": "2024-07-01"}
    sources = make_sources(spark, mql=[*history, new_lead])
    ((mql_id, label, probability),) = rows(
        lead_conversion(sources, models.DEFAULT_CUTOFF)
    )
    assert (mql_id, label) == ("new", 0) and 0 <= probability <= 0.5


def test_seller_segments_form_compact_clusters(spark, full_folder):
    sellers = models.seller_segments(spark, full_folder).toPandas()
    sellers["size"] = np.log(sellers.orders_count)
    features = sellers[["size", "avg_review_score", "late_rate_pct"]]
    features = features.fillna(features.mean())
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(sellers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == sellers.segment).mean() >= 0.95
    assert (
        distances[sellers.index, sellers.segment].sum()
        <= 0.5 * (features**2).to_numpy().sum()
    )


def test_messy_input_yields_metrics_and_segment_for_every_seller(spark, messy_folder):
    sellers = rows(models.seller_segments(spark, messy_folder))
    metrics_sql = """
        SELECT seller_id, count(DISTINCT order_id), avg(review_score_avg),
               avg(100 * is_late_delivery)
        FROM sale WHERE seller_id IS NOT NULL GROUP BY seller_id
    """
    assert_same_rows(
        [row[:-1] for row in sellers], run_duckdb_query(messy_folder, metrics_sql)
    )
    assert {row[-1] for row in sellers} <= set(range(5))


@pytest.mark.parametrize("sellers", [1, 2, 4])
def test_fewer_sellers_than_segments(spark, sellers):
    sources = make_sources(
        spark,
        orders=[{"order_id": str(order)} for order in range(sellers)],
        order_items=[
            {"order_id": str(order), "seller_id": str(seller)}
            for seller in range(sellers)
            for order in range(seller + 1)
        ],
    )
    assert len(set(rows(seller_segments(sources), "segment"))) == sellers


def forecast_from_history(spark, daily_revenue):
    """Return the revenue forecast for the 28 days immediately after the given daily history."""
    start = models.DEFAULT_FORECAST_START
    days = [
        str(start - timedelta(offset)) for offset in range(len(daily_revenue), 0, -1)
    ]
    items = [
        {"order_id": day, "price": price}
        for day, price in zip(days, daily_revenue)
        if price
    ]
    order_rows = [{"order_id": day, PURCHASED: day} for day in days]
    forecast_df = revenue_forecast(
        make_sources(spark, orders=order_rows, order_items=items), start
    )
    return [
        value
        for (value,) in rows(forecast_df.orderBy("forecast_day"), "forecast_revenue")
    ]


def test_forecast_preserves_zero_revenue_days_of_week(spark):
    weekly_pattern = [100] * 5 + [0] * 2
    assert forecast_from_history(spark, weekly_pattern * 26) == pytest.approx(
        weekly_pattern * 4
    )


@pytest.mark.parametrize("history", [[100], [100, 300, 900]])
def test_forecast_does_not_extrapolate_short_history(spark, history):
    assert max(forecast_from_history(spark, history)) <= 1.01 * max(history)


def make_seasonal_history(num_days, is_peak):
    start = models.DEFAULT_FORECAST_START
    return [
        500 if is_peak(start - timedelta(offset)) else 100
        for offset in range(num_days, 0, -1)
    ]


def test_forecast_uses_seasonality_from_full_history(spark):
    history = make_seasonal_history(
        6 * 365, lambda day: day.month == 12 and day.year < 2021
    )
    assert sum(forecast_from_history(spark, history)) > 1.1 * 2800


def test_forecast_stays_positive_after_long_sales_gap(spark):
    assert min(forecast_from_history(spark, [100] * 365 + [0] * 200)) > 0


@pytest.mark.parametrize("days", [91, 365])
def test_forecast_is_stable_with_one_extra_day_of_history(spark, days):
    history = make_seasonal_history(days, lambda day: day.month in (10, 12))
    shorter, longer = (
        sum(forecast_from_history(spark, series)) for series in (history[1:], history)
    )
    assert shorter == pytest.approx(longer, rel=0.07)


def test_predictions_are_invariant_to_item_order(spark, sample_folder):
    sources = Sources.from_parquet(spark, sample_folder)
    reversed_items_df = sources["order_items"].withColumn(
        "order_item_id", -col("order_item_id")
    )
    original_predictions, reordered_predictions = (
        dict(
            rows(
                orders.delivery_days(inputs, models.DEFAULT_CUTOFF),
                "order_id",
                "predicted_days",
            )
        )
        for inputs in (sources, sources.replace(order_items=reversed_items_df))
    )
    assert reordered_predictions == pytest.approx(original_predictions)


def test_forecast_beats_trailing_four_week_mean_baseline(spark, full_folder):
    baseline_sql = """
        SELECT state, sum(amount)::DOUBLE / 28 FROM sale
        WHERE bought_at >= '2024-11-03' AND bought_at < '2024-12-01' GROUP BY state
    """
    forecast_pdf = models.revenue_forecast(spark, full_folder).toPandas()
    baseline = forecast_pdf.customer_state.map(
        dict(run_duckdb_query(full_folder, baseline_sql))
    ).fillna(0)
    absolute_error = (
        (forecast_pdf.actual_revenue - forecast_pdf.forecast_revenue).abs().sum()
    )
    assert absolute_error < 0.9 * (forecast_pdf.actual_revenue - baseline).abs().sum()


def test_forecast_covers_every_state_and_day_without_leakage(spark, messy_folder):
    actuals_sql = """
        SELECT state, day, coalesce(sum(amount) FILTER (bought_at::DATE = day), 0)::DOUBLE
        FROM (SELECT *, DATE '2024-12-01' + unnest(range(28))::INT AS day FROM sale)
        GROUP BY state, day HAVING min(bought_at) < '2024-12-01'
    """
    start = models.DEFAULT_FORECAST_START
    sources = Sources.from_parquet(spark, messy_folder)
    forecast = rows(revenue_forecast(sources, start))
    assert_same_rows(
        [row[:3] for row in forecast], run_duckdb_query(messy_folder, actuals_sql)
    )
    assert all(0 <= row[3] < math.inf for row in forecast)

    history = sources.replace(
        orders=sources["orders"].where(col(PURCHASED) < midnight(start))
    )
    history_only_forecast = {
        row[:2]: row[3] for row in rows(revenue_forecast(history, start))
    }
    assert history_only_forecast == pytest.approx({row[:2]: row[3] for row in forecast})


@pytest.mark.usefixtures("large_table_plans")
def test_recommendations_match_brute_force_scoring(spark, messy_folder):
    purchases_sql = """
        SELECT customer_unique_id, product_id,
               greatest(least(coalesce(avg(review_score_avg), 4), 5), 1)
        FROM sale WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
    """
    ratings_by_customer = defaultdict(dict)
    ratings_by_product = defaultdict(list)
    for customer, product, rating in run_duckdb_query(messy_folder, purchases_sql):
        ratings_by_customer[customer][product] = rating
        ratings_by_product[product].append(rating)
    baskets = run_duckdb_query(
        messy_folder, "SELECT list(product_id) FROM basket_line GROUP BY order_id"
    )
    product_counts = Counter(product for (basket,) in baskets for product in basket)
    pair_counts = Counter(
        pair for (basket,) in baskets for pair in permutations(basket, 2)
    )
    catalogue = {
        product
        for (product,) in run_duckdb_query(
            messy_folder, "SELECT product_id FROM products"
        )
    }

    def compute_score(ratings, product):
        weighted_confidences = [
            rating
            / 5
            * pair_counts[antecedent, product]
            / (product_counts[antecedent] + 5)
            for antecedent, rating in ratings.items()
            if pair_counts[antecedent, product] >= 2
        ]
        smoothed_rating = (sum(ratings_by_product[product]) + 20) / (
            len(ratings_by_product[product]) + 5
        )
        return (
            max([product_counts[product] / len(baskets), *weighted_confidences])
            * smoothed_rating
            / 5
        )

    expected = []
    for customer, ratings in ratings_by_customer.items():
        scores = [
            compute_score(ratings, product)
            for product in (catalogue & product_counts.keys()) - ratings.keys()
        ]
        expected += [
            (customer, *ranked)
            for ranked in enumerate(sorted(scores)[::-1][:5], start=1)
        ]

    actual = rows(models.product_recommendations(spark, messy_folder))
    assert_same_rows(
        [(customer, rank, score) for customer, rank, _, score, _ in actual], expected
    )
    for customer, _, product, score, _ in actual:
        assert product not in ratings_by_customer[customer]
        assert score == pytest.approx(
            compute_score(ratings_by_customer[customer], product)
        )


def test_recommendations_beat_best_seller_baseline_on_holdout_purchases(
    spark, full_folder
):
    sources = Sources.from_parquet(spark, full_folder)
    is_holdout = (
        "coalesce(order_item_id = 2 AND shipping_limit_date >= '2024-09-01', false)"
    )
    training = sources.replace(
        order_items=sources["order_items"].where(f"NOT {is_holdout}")
    )
    purchases_sql = "SELECT customer_unique_id, product_id FROM sale WHERE "
    holdout = set(
        run_duckdb_query(
            full_folder,
            f"{purchases_sql} {is_holdout} EXCEPT {purchases_sql} NOT {is_holdout}",
        )
    )
    top_five_sql = (
        "SELECT product_id FROM basket_line GROUP BY 1 ORDER BY count(*) DESC LIMIT 5"
    )
    best_sellers = {
        product for (product,) in run_duckdb_query(full_folder, top_five_sql)
    }

    hits = holdout & set(
        rows(recommend_products(training), "customer_unique_id", "product_id")
    )
    assert len(hits) > 2 * sum(product in best_sellers for _, product in holdout)
