"""Seller segmentation with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit

from martwright.analytics.sellers import service_metrics
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize
from martwright.warehouse.sales import sales

_FEATURE_EXPRESSIONS = ("ln(orders_count)", "avg_review_score", "late_rate_pct")
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def seller_segments(sources: Sources, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each seller's volume, review score and late rate, with a k-means `segment` on them."""
    sellers = materialize(
        sales(sources, "seller_id", "review_score_avg", "is_late_delivery")
        .filter("seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(*service_metrics())
    )
    if sellers.isEmpty():
        return sellers.withColumn("segment", lit(0))
    features_df = sellers.withColumn("features", _standardise_features(sellers))
    # The default solver fails when there are fewer sellers than features.
    estimator = KMeans(
        k=n_segments,
        predictionCol="segment",
        seed=seed,
        maxIter=100,
        tol=0.01,
        solver="row",
    )
    return estimator.fit(features_df).transform(features_df).drop("features")


def _standardise_features(sellers: DataFrame) -> Column:
    """Return a vector of feature z-scores, using 0 for missing values and constant features."""
    stats = sellers.selectExpr(
        *[f"array(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRESSIONS]
    )
    z_scores = [
        (
            coalesce((F.expr(expr) - mean) / stddev, lit(0.0))
            if (stddev or 0) > _MIN_STDDEV
            else lit(0.0)
        )
        for expr, (mean, stddev) in zip(
            _FEATURE_EXPRESSIONS, stats.first(), strict=True
        )
    ]
    return array_to_vector(array(*z_scores))
