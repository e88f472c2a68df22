"""Conversion scoring for new marketing leads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from martwright.functions.labels import label_or_unknown
from martwright.functions.times import midnight
from martwright.models.linear import predict_probability, with_target_encoding
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize


def lead_conversion(sources: Sources, cutoff: date) -> DataFrame:
    """Predict the conversion probability of each lead first contacted on or after `cutoff`.

    The model is trained on the origins and landing pages of earlier leads. Deal columns are not
    used as features because they would leak the label. A training lead counts as converted no
    matter when its deal was won, so a historical cutoff uses outcomes not yet known on that date.
    """
    contact = struct(
        "first_contact_date",
        label_or_unknown("origin").alias("origin"),
        "landing_page_id",
    )
    conversions = (
        sources["closed_deals"]
        .select("mql_id", lit(1).alias("is_converted"))
        .distinct()
    )
    leads = materialize(
        sources["mql"]
        .filter("mql_id IS NOT NULL AND first_contact_date IS NOT NULL")
        .groupBy("mql_id")
        .agg(F.min(contact).alias("contact"))
        .select("mql_id", "contact.*")
        .join(conversions, "mql_id", "left")
        .fillna({"is_converted": 0})
        .withColumn("is_training", col("first_contact_date") < midnight(cutoff))
    )
    leads = with_target_encoding(
        leads, "landing_page_id", col("is_converted"), prior_rows=30
    )
    training = leads.filter("is_training")
    scoring = leads.filter("NOT is_training")
    scored = predict_probability(
        training, scoring, "is_converted", ["origin", "track_record"]
    )
    return scored.selectExpr(
        "mql_id", "is_converted", "probability AS conversion_probability"
    )
