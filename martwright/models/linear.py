"""Regularised linear models that tolerate missing and unseen values.

String features are treated as categorical and hashed, so no vocabulary is needed. All other
features are numeric; missing values are imputed as 0, so they should be centred on a typical value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, expr, lit, when

from martwright.operators.skew import HotKeys, lookup_join

_HASH_BUCKETS = 512
_MAX_ITERATIONS = 30


def predict_probability(
    training: DataFrame,
    scoring: DataFrame,
    label: str,
    feature_cols: Sequence[str],
    reg_param: float = 0.003,
) -> DataFrame:
    """Return `scoring` with the `probability` that the 0/1 `label` is 1 (0.5 without training rows)."""
    if training.isEmpty():
        return scoring.withColumn("probability", lit(0.5))
    estimator = LogisticRegression(
        labelCol=label,
        family="binomial",
        regParam=reg_param,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    scored = estimator.fit(_assemble_features(training, feature_cols)).transform(
        _assemble_features(scoring, feature_cols)
    )
    return scored.select(
        *scoring.columns, vector_to_array("probability")[1].alias("probability")
    )


def predict_value(
    training: DataFrame,
    scoring: DataFrame,
    label: Column,
    feature_cols: Sequence[str],
    reg_param: float = 0.003,
) -> DataFrame:
    """Return `scoring` with the ridge regression `prediction` of `label` (0 without training rows)."""
    if training.isEmpty():
        return scoring.withColumn("prediction", lit(0.0))
    estimator = LinearRegression(
        labelCol="_target", regParam=reg_param, solver="normal"
    )
    model = estimator.fit(
        _assemble_features(training.withColumn("_target", label), feature_cols)
    )
    return model.transform(_assemble_features(scoring, feature_cols)).drop("features")


def with_target_encoding(
    df: DataFrame, key: str, target: Column, prior_rows: int
) -> DataFrame:
    """Target-encode `key` as `track_record`: its mean target minus the global mean.

    Only `is_training` rows contribute. The encoding is leave-one-out to prevent target leakage, and
    is smoothed towards 0 as if each key had `prior_rows` extra rows at the global mean. This suits
    high-cardinality ids, where one coefficient per id is impractical.
    """
    training_target = when(col("is_training"), target.cast("double"))
    residual = training_target - (df.agg(avg(training_target)).first()[0] or 0.0)
    key_stats = df.groupBy(key).agg(
        F.sum(residual).alias("_gaps"), count(residual).alias("_rows")
    )
    leave_one_out_sum = col("_gaps") - coalesce(residual, lit(0))
    leave_one_out_count = col("_rows") - residual.isNotNull().cast("int")
    encoding = (leave_one_out_sum / (leave_one_out_count + prior_rows)).alias(
        "track_record"
    )
    return lookup_join(df, key_stats, key, HotKeys(df, key)).select(
        *df.columns, encoding
    )


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the vector column `features`."""
    dtypes = dict(df.dtypes)
    categorical_cols = [name for name in feature_cols if dtypes[name] == "string"]
    numeric_cols = [
        _finite_or_zero(name) for name in feature_cols if name not in categorical_cols
    ]
    vector = array_to_vector(array(*numeric_cols))
    if not categorical_cols:
        return df.withColumn("features", vector)
    # Set the vector size in metadata so that VectorAssembler does not run a job to infer it.
    size_metadata = {"ml_attr": {"num_attrs": len(numeric_cols)}}
    vector_df = df.select("*", vector.alias("_numbers", metadata=size_metadata))
    hasher = FeatureHasher(
        numFeatures=_HASH_BUCKETS, inputCols=categorical_cols, outputCol="_hashed"
    )
    assembler = VectorAssembler(inputCols=["_numbers", "_hashed"], outputCol="features")
    return assembler.transform(hasher.transform(vector_df)).select(
        *df.columns, "features"
    )


def _finite_or_zero(column: str) -> Column:
    """Cast the column to double, replacing null and non-finite values with 0."""
    return expr(f"if(abs(double({column})) < double('inf'), double({column}), 0)")
