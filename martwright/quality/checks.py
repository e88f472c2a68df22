"""The data quality table: 39 check results in seven areas, as `area`, `check_name` and `value`."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.operators.combine import union_all
from martwright.quality.findings import Check, evaluate_checks
from martwright.quality.ids import (
    DUPLICATE_CHECKS,
    ID_CHECKS,
    ORPHAN_CHECKS,
    count_violations,
)
from martwright.sources.schemas import SOURCES
from martwright.sources.tables import Sources
from martwright.warehouse.dimensions import DIMENSIONS
from martwright.warehouse.leads import lead_totals
from martwright.warehouse.sales import sales
from martwright.warehouse.schemas import LEAD_FACT, ORDER_FACT
from martwright.warehouse.store import Warehouse

# Quality table areas, in report display order.
AREAS = (
    "raw_rows",
    "source_notes",
    "dimension_rows",
    "fact_rows",
    "relationships",
    "duplicates",
    "missing",
)

# Status values for the optional category translations.
TRANSLATIONS_AVAILABLE = "available"
TRANSLATIONS_MISSING = "missing_optional_using_original_category_names"

_ROW_COUNT_CHECKS = [Check("raw_rows", name, name) for name in SOURCES]
_TRANSLATION_CHECK = Check(
    "source_notes",
    "product_category_name_translation",
    "categories",
    f"if(count(*) > 0, '{TRANSLATIONS_AVAILABLE}', '{TRANSLATIONS_MISSING}')",
)
# Null checks on the source columns that reports depend on.
_MISSING_VALUE_CHECKS = [
    Check("missing", name, source, f"count_if({column} IS NULL)")
    for name, source, column in (
        (
            "orders_missing_delivered_customer_date",
            "orders",
            "order_delivered_customer_date",
        ),
        ("products_missing_category", "products", "product_category_name"),
        ("reviews_missing_score", "reviews", "review_score"),
        (
            "closed_deals_missing_declared_revenue",
            "closed_deals",
            "declared_monthly_revenue",
        ),
    )
]
_DIMENSION_ROW_CHECKS = [Check("dimension_rows", name, name) for name in DIMENSIONS]
_SOURCE_CHECKS = [*_ROW_COUNT_CHECKS, _TRANSLATION_CHECK, *_MISSING_VALUE_CHECKS]
_MODEL_ROW_CHECKS = _DIMENSION_ROW_CHECKS + [
    Check("fact_rows", name, name, "coalesce(sum(units), 0)")
    for name in (ORDER_FACT, LEAD_FACT)
]

# Every check produces exactly one row, regardless of the source data.
CHECKS_PER_AREA = Counter(
    check.area for check in (*_SOURCE_CHECKS, *_MODEL_ROW_CHECKS, *ID_CHECKS)
)


def quality_table(findings: DataFrame, model_rows: DataFrame) -> DataFrame:
    """Union the `run_source_checks` results with the dimension and fact row counts."""
    return findings.union(_cast_value_to_string(model_rows))


def expected_quality_table(
    sources: Sources, areas: Collection[str] = AREAS
) -> DataFrame:
    """Return the quality table that a load would write, computing only the given areas."""
    source_checks = [check for check in _SOURCE_CHECKS if check.area in areas] or [
        _TRANSLATION_CHECK
    ]
    result_dfs = [evaluate_checks(source_checks, sources.table, "string")]
    id_checks_by_area = {"relationships": ORPHAN_CHECKS, "duplicates": DUPLICATE_CHECKS}
    if id_checks := [
        check
        for area in id_checks_by_area
        if area in areas
        for check in id_checks_by_area[area]
    ]:
        result_dfs.append(_cast_value_to_string(count_violations(sources, id_checks)))
    if any(check.area in areas for check in _MODEL_ROW_CHECKS):
        result_dfs.append(
            _cast_value_to_string(count_expected_model_rows(sources, areas))
        )
    return union_all(result_dfs).filter(col("area").isin(*areas))


def run_source_checks(sources: Sources, **id_counts: DataFrame) -> DataFrame:
    """Run all source-only checks, with string values. See `count_violations` for `id_counts`."""
    violations_df = count_violations(sources, **id_counts)
    return evaluate_checks(_SOURCE_CHECKS, sources.table, "string").union(
        _cast_value_to_string(violations_df)
    )


def count_source_rows(sources: Sources) -> DataFrame:
    """Return the row count of each source and the translation status."""
    return evaluate_checks(
        [*_ROW_COUNT_CHECKS, _TRANSLATION_CHECK], sources.table, "string"
    )


def source_notes(sources: Sources) -> DataFrame:
    """Check whether English category translations are available."""
    return evaluate_checks([_TRANSLATION_CHECK], sources.table, "string")


def count_missing_values(sources: Sources) -> DataFrame:
    """Count nulls in the columns that reports depend on, before any cleaning."""
    return evaluate_checks(_MISSING_VALUE_CHECKS, sources.table)


def count_stored_model_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each stored dimension and fact table."""
    fact_row_checks = [
        Check("fact_rows", name, name) for name in (ORDER_FACT, LEAD_FACT)
    ]
    return evaluate_checks([*_DIMENSION_ROW_CHECKS, *fact_row_checks], warehouse.table)


def count_expected_model_rows(
    sources: Sources, areas: Collection[str] = AREAS
) -> DataFrame:
    """Compute the expected row count of each dimension and fact table without writing it."""
    builders = {name: dimension.members for name, dimension in DIMENSIONS.items()}
    builders |= {ORDER_FACT: sales, LEAD_FACT: lead_totals}
    selected_checks = [check for check in _MODEL_ROW_CHECKS if check.area in areas]
    return evaluate_checks(selected_checks, lambda name: builders[name](sources))


def _cast_value_to_string(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("value", col("value").cast("string"))
