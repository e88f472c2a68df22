"""Metrics for all five dashboard pages in long format, computed from the stored warehouse only."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, format_string, lit
from pyspark.sql.types import NumericType

from martwright.operators.combine import union_all
from martwright.operators.sizing import is_small
from martwright.reports import data_quality, delivery, executive, funnel, sales
from martwright.reports.marts import WarehouseMart
from martwright.storage.scratch import materialize
from martwright.warehouse.schemas import LEAD_FACT, ORDER_FACT, QUALITY_TABLE
from martwright.warehouse.store import Warehouse

DASHBOARD_TABLES = (
    "dim_customer",
    "dim_seller",
    "dim_product_category",
    "dim_product",
    "dim_payment_type",
    "dim_lead_origin",
    "dim_business_segment",
    "dim_sales_team",
    ORDER_FACT,
    LEAD_FACT,
    QUALITY_TABLE,
)

# Sales columns required by the reports that group or filter by state.
_STATE_REPORT_COLUMNS = (
    "purchase_year",
    "customer_state",
    "category",
    "payment_type_group",
    "seller_ref",
    "item_total_value",
    "payment_value_total",
    "review_score_avg",
    "delivery_delay_days",
    "is_late_delivery",
)


class _SharedJoinMart(WarehouseMart):
    """A mart that materializes the sales-customer join once for all reports that use the state."""

    def sales(
        self, *columns: str, year: int | None = None, state: str | None = None
    ) -> DataFrame:
        if state is None and "customer_state" not in columns:
            return super().sales(*columns, year=year)
        sales_df = self._with_states.withColumn("known_seller_id", col("seller_ref"))
        for column, filter_value in (
            ("purchase_year", year),
            ("customer_state", state),
        ):
            if filter_value is not None:
                sales_df = sales_df.filter(col(column) == filter_value)
        return sales_df.select("order_id", "units", *columns)

    @cached_property
    def _with_states(self) -> DataFrame:
        return materialize(super().sales(*_STATE_REPORT_COLUMNS))


def dashboard(
    warehouse: Warehouse,
    year: int | None = None,
    state: str | None = None,
    origin: str | None = None,
) -> DataFrame:
    """Return all reports as `report`, `row_label`, `measure` and `value`, with per-page filters.

    Raises `MissingTableError`, listing every missing table, if any required table is absent.
    """
    warehouse.require(DASHBOARD_TABLES)
    states_df = warehouse.table("dim_customer").select("customer_key", "customer_state")
    mart = (
        WarehouseMart(warehouse) if is_small(states_df) else _SharedJoinMart(warehouse)
    )
    total_label = lit("all")
    scores_df = delivery.review_score_distribution(mart, state)
    scores_df = scores_df.withColumn("bin_start", format_string("%.1f", "bin_start"))
    reports: dict[str, tuple[DataFrame, Column | str]] = {
        "executive_kpis": (executive.executive_kpis(mart), total_label),
        "vw_sales_monthly": (sales.monthly_sales(mart), "year_month"),
        "monthly_lead_conversion": (funnel.monthly_lead_conversion(mart), "year_month"),
        "sales_kpis": (sales.sales_kpis(mart, year, state), total_label),
        "top_categories": (sales.top_categories(mart, year, state), "category"),
        "top_sellers": (sales.top_sellers(mart, year, state), "seller_id"),
        "orders_by_state": (sales.orders_by_state(mart, year), "customer_state"),
        "payment_type_mix": (sales.payment_type_mix(mart, year, state), "payment_type"),
        "delivery_kpis": (delivery.delivery_kpis(mart, state), total_label),
        "late_vs_review": (delivery.late_vs_review(mart, state), "delivery_status"),
        "delivery_time_by_state": (
            delivery.delivery_time_by_state(mart),
            "customer_state",
        ),
        "late_rate_by_state": (delivery.late_rate_by_state(mart), "customer_state"),
        "review_score_distribution": (scores_df, "bin_start"),
        "lowest_rated_categories": (
            delivery.lowest_rated_categories(mart, state),
            "category",
        ),
        "funnel_kpis": (funnel.funnel_kpis(mart, origin), total_label),
        "vw_lead_funnel": (funnel.lead_funnel(mart, origin), "origin"),
        "conversion_by_segment": (
            funnel.conversion_by_segment(mart, origin),
            "business_segment",
        ),
        "top_sales_reps": (funnel.top_sales_reps(mart, origin), "sr_id"),
        "quality_kpis": (data_quality.quality_kpis(mart), total_label),
        "quality_area_values": (data_quality.area_values(mart), "check_name"),
        "warehouse_completeness": (data_quality.completeness(mart), "check_name"),
    }
    return union_all(
        _unpivot_metrics(name, *report) for name, report in reports.items()
    )


def _unpivot_metrics(
    report_name: str, report_df: DataFrame, label: Column | str
) -> DataFrame:
    numeric_columns = [
        field.name
        for field in report_df.schema
        if isinstance(field.dataType, NumericType)
    ]
    map_entries = ", ".join(
        f"'{column}', double({column})" for column in numeric_columns
    )
    return report_df.select(
        lit(report_name), label, expr(f"explode(map({map_entries}))")
    ).toDF("report", "row_label", "measure", "value")
