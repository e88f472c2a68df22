"""Dimension members, before surrogate keys are assigned.

Reports that query the sources directly need the members but not the keys, so they skip the sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_format,
    dayofmonth,
    explode,
    month,
    quarter,
    to_date,
    weekofyear,
    when,
    year,
)

from martwright.functions.labels import (
    MIXED,
    UNKNOWN,
    clean_label,
    label_or_unknown,
    or_unknown,
)
from martwright.functions.times import date_key
from martwright.operators.combine import union_all
from martwright.operators.dedup import keep_first
from martwright.sources.schemas import SOURCES
from martwright.sources.tables import Sources

CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"


def days(sources: Sources) -> DataFrame:
    """Return the distinct dates in all source timestamps, with calendar attributes and ISO week."""
    timestamps = union_all(
        sources[name].select(explode(array(*source.time_columns)).alias("time"))
        for name, source in SOURCES.items()
        if source.time_columns
    )
    dates = timestamps.dropna().select(to_date("time").alias("full_date")).distinct()
    return dates.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        dayofmonth("full_date").alias("day"),
        month("full_date").alias("month"),
        date_format("full_date", "MMMM").alias("month_name"),
        quarter("full_date").alias("quarter"),
        year("full_date").alias("year"),
        weekofyear("full_date").alias("week_of_year"),
    )


def customers(sources: Sources) -> DataFrame:
    """Deduplicate customers by id, keeping the first row unmodified."""
    return keep_first(sources["customers"], "customer_id")


def sellers(sources: Sources) -> DataFrame:
    """Return the first row per marketplace seller, plus id-only rows for sellers only in deals."""
    marketplace_sellers = keep_first(sources["sellers"], "seller_id")
    deal_seller_ids = sources["closed_deals"].select("seller_id").dropna().distinct()
    return marketplace_sellers.join(deal_seller_ids, "seller_id", "full")


def products(sources: Sources) -> DataFrame:
    """Return the first row per product, with a cleaned category and corrected column names."""
    return clean_products(keep_first(sources["products"], "product_id"))


def clean_products(df: DataFrame) -> DataFrame:
    """Clean the product category and rename misspelled columns."""
    return (
        df.withColumn(CATEGORY, clean_label(CATEGORY))
        .withColumnRenamed("product_name_lenght", "product_name_length")
        .withColumnRenamed("product_description_lenght", "product_description_length")
    )


def categories(sources: Sources) -> DataFrame:
    """Return each cleaned category in use, including null, with its English name or its own if none.

    Translations are joined on the raw category name; conflicts resolve to the minimum value.
    """
    translations = keep_first(sources["categories"], CATEGORY, ENGLISH_CATEGORY)
    raw_categories = sources["products"].select(CATEGORY).distinct()
    display_name = when(col(CATEGORY).isNotNull(), coalesce(ENGLISH_CATEGORY, CATEGORY))
    return (
        raw_categories.join(translations, CATEGORY, "left")
        .groupBy(clean_label(CATEGORY).alias(CATEGORY))
        .agg(F.min(clean_label(ENGLISH_CATEGORY)).alias(ENGLISH_CATEGORY))
        .withColumn(ENGLISH_CATEGORY, display_name)
    )


def payment_types(sources: Sources) -> DataFrame:
    """Return the distinct cleaned payment types, including null, plus 'mixed' and 'unknown'."""
    raw_types = sources["payments"].select("payment_type").distinct()
    cleaned_types = raw_types.select(clean_label("payment_type").alias("payment_type"))
    fixed_types = sources.spark.sql(
        "VALUES (?), (?) AS fixed(payment_type)", [MIXED, UNKNOWN]
    )
    return cleaned_types.union(fixed_types).distinct()


def order_statuses(sources: Sources) -> DataFrame:
    """Return the distinct cleaned order statuses, including null."""
    return (
        sources["orders"]
        .select(clean_label("order_status").alias("order_status"))
        .distinct()
    )


def lead_labels(sources: Sources, source: str, column: str) -> DataFrame:
    """Return the distinct cleaned labels of a lead or deal column; missing ones become 'unknown'."""
    return sources[source].select(label_or_unknown(column).alias(column)).distinct()


def sales_teams(sources: Sources) -> DataFrame:
    """Return the distinct pairs of staff who qualified and closed a deal, without cleaning ids."""
    team_columns = [or_unknown(role).alias(role) for role in ("sdr_id", "sr_id")]
    return sources["closed_deals"].select(*team_columns).distinct()
