"""Data quality checks that need only the sources, so they can run before a load.

The quality table and completeness reports also accept a stored warehouse as their folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.quality import audits, checks, ids
from martwright.reports import data_quality
from martwright.reports.marts import open_mart
from martwright.sources.tables import Sources
from martwright.storage.scratch import scratch_folder


def quality_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per source and report whether category translations are available."""
    return checks.count_source_rows(Sources.from_parquet(spark, folder))


def quality_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected row count of each dimension and fact table."""
    return checks.count_expected_model_rows(Sources.from_parquet(spark, folder))


def quality_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned rows that have no match in a related source."""
    return ids.count_violations(Sources.from_parquet(spark, folder), ids.ORPHAN_CHECKS)


def quality_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates in sources whose IDs should be unique."""
    return ids.count_violations(
        Sources.from_parquet(spark, folder), ids.DUPLICATE_CHECKS
    )


def quality_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing source values that affect the reports."""
    return checks.count_missing_values(Sources.from_parquet(spark, folder))


def etl_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full quality table that loading these sources would write."""
    return open_mart(spark, folder).quality()


def quality_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary of the quality table."""
    return data_quality.quality_kpis(open_mart(spark, folder))


def quality_checks_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Count the checks in each area of the quality table."""
    return data_quality.checks_by_area(open_mart(spark, folder))


def quality_area_values(
    spark: SparkSession, folder: str, areas: tuple[str, ...] = checks.AREAS
) -> DataFrame:
    """Return the check results for `areas` as numeric values for charts."""
    return data_quality.area_values(open_mart(spark, folder), areas)


def warehouse_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report on orders, products and converted leads with missing values in the warehouse."""
    return data_quality.completeness(open_mart(spark, folder))


def quality_offending_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List orphaned and duplicate IDs, and copy their rows to quarantine for repair."""
    path = output or scratch_folder(spark, "quarantine")
    return ids.quarantine(Sources.from_parquet(spark, folder), path)


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report which raw spellings map to each normalized label."""
    return audits.count_label_spellings(Sources.from_parquet(spark, folder))


def order_timeline_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose timestamps are inconsistent with each other or with the order status."""
    return audits.find_timeline_issues(Sources.from_parquet(spark, folder)["orders"])
