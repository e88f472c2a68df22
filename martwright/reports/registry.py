"""Registry of report functions by name. Each takes a mart followed by its filter arguments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.reports import data_quality, delivery, executive, filters, funnel, sales

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        executive.executive_kpis,
        executive.lead_kpis,
        sales.monthly_sales,
        sales.yearly_sales_by_state,
        sales.category_performance,
        sales.sales_kpis,
        sales.top_categories,
        sales.top_sellers,
        sales.orders_by_state,
        sales.payment_type_mix,
        sales.slice_sales,
        delivery.delivery_kpis,
        delivery.late_vs_review,
        delivery.delivery_time_by_state,
        delivery.late_rate_by_state,
        delivery.review_score_distribution,
        delivery.lowest_rated_categories,
        funnel.funnel_kpis,
        funnel.lead_funnel,
        funnel.leads_by_origin,
        funnel.conversion_by_origin,
        funnel.monthly_lead_conversion,
        funnel.conversion_by_segment,
        funnel.top_sales_reps,
        filters.purchase_years,
        filters.ordering_states,
        filters.customer_states,
        filters.lead_origins,
        filters.filter_values,
        filters.sales_kpis_for_every_filter,
        filters.top_sellers_for_every_filter,
        data_quality.quality_kpis,
        data_quality.checks_by_area,
        data_quality.area_values,
        data_quality.completeness,
    )
}
