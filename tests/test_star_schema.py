"""Check dimensions, order summaries and fact tables against hand-computed results."""

from datetime import date

from martwright.warehouse.dimensions import build_dimension, build_dimensions
from martwright.warehouse.facts import (
    LEAD_FACT_DIMENSIONS,
    ORDER_FACT_DIMENSIONS,
    lead_fact,
    order_fact,
)
from martwright.warehouse.members import CATEGORY, ENGLISH_CATEGORY
from martwright.warehouse.summaries import (
    DELIVERED,
    ESTIMATED_DELIVERY,
    delivery_measures,
    payment_summary,
    review_summary,
)
from tests.support import assert_same_rows, make_sources, rows, make_source_df


def lines(*records):
    return [{"line_no": 10 * i, **record} for i, record in enumerate(records)]


def make_payment(order_id, sequence_number, payment_type, value):
    return {
        "order_id": order_id,
        "payment_sequential": sequence_number,
        "payment_type": payment_type,
        "payment_value": value,
    }


def test_date_dimension_contains_only_observed_dates_with_iso_weeks(spark):
    sources = make_sources(
        spark,
        reviews=[{"review_answer_timestamp": "2023-01-03 23:59"}],
        closed_deals=[{"won_date": "2023-01-01 08:00"}, {"won_date": "2023-01-01"}, {}],
    )
    assert_same_rows(
        build_dimension(sources, "dim_date"),
        [
            (20230101, date(2023, 1, 1), 1, 1, "January", 1, 2023, 52),
            (20230103, date(2023, 1, 3), 3, 1, "January", 1, 2023, 1),
        ],
    )


def test_sellers_inferred_from_deals_get_last_surrogate_keys(spark):
    sources = make_sources(
        spark,
        sellers=lines(
            {"seller_id": "s2", "seller_state": "KAV"}, {"seller_state": "ORU"}
        ),
        closed_deals=[
            {"seller_id": seller} for seller in ("s2", "s1", "s1", "s0", None)
        ],
    )
    assert_same_rows(
        build_dimension(sources, "dim_seller").select(
            "seller_key", "seller_id", "seller_state"
        ),
        [(1, "s2", "KAV"), (2, None, "ORU"), (3, "s0", None), (4, "s1", None)],
    )


def test_category_variants_are_deduplicated_and_null_gets_last_key(spark):
    variants = ["B", "b ", "a", None]
    sources = make_sources(
        spark,
        products=lines(*[{"product_id": str(raw), CATEGORY: raw} for raw in variants]),
        categories=lines(
            {CATEGORY: "B", ENGLISH_CATEGORY: "Wasps"},
            {CATEGORY: "B", ENGLISH_CATEGORY: "ants"},
            {CATEGORY: "b ", ENGLISH_CATEGORY: " Bees"},
            {CATEGORY: "unused", ENGLISH_CATEGORY: "unused"},
        ),
    )
    dimensions = build_dimensions(sources, ["dim_product_category", "dim_product"])
    expected_categories = [(1, "a", "a"), (2, "b", "bees"), (3, None, None)]
    assert_same_rows(dimensions["dim_product_category"], expected_categories)
    keys_df = dimensions["dim_product"].select("product_key", "category_key")
    assert_same_rows(keys_df, [(1, 2), (2, 2), (3, 1), (4, 3)])


def test_payment_type_dimension_keeps_null_distinct_from_unknown(spark):
    sources = make_sources(spark, payments=[{"payment_type": "Voucher"}, {}])
    expected = [(1, "mixed"), (2, "unknown"), (3, "voucher"), (4, None)]
    assert_same_rows(build_dimension(sources, "dim_payment_type"), expected)


def test_main_payment_type_comes_from_largest_single_payment(spark):
    payments = [
        make_payment("largest", 1, "voucher", 40),
        make_payment("largest", 2, "Card", 60),
        make_payment("largest", 3, "voucher", 30),
        make_payment("tied", None, "a", -5),
        make_payment("tied", 2, "c", -5),
        make_payment("tied", 2, "b", -5),
        make_payment("tied", 1, "a", None),
        make_payment("blank", None, " ", None),
        make_payment(None, 1, "card", 1),
    ]
    assert_same_rows(
        payment_summary(make_source_df(spark, "payments", payments)).drop(
            "payment_installments_max"
        ),
        [
            ("largest", 130, 2, 3, "card", "mixed"),
            ("tied", -15, 3, 3, "b", "mixed"),
            ("blank", 0, 1, 0, "unknown", "unknown"),
        ],
    )


def test_review_summary_counts_non_null_ids_and_averages_non_null_scores(spark):
    reviews = [
        {"order_id": "o", "review_id": "r", "review_score": 5},
        {"order_id": "o", "review_id": "r"},
        {"order_id": "o", "review_score": 2},
    ]
    assert rows(review_summary(make_source_df(spark, "reviews", reviews))) == [
        ("o", 3.5, 2, 5, 2)
    ]


def test_late_flag_is_set_at_noon_on_estimated_date_and_null_if_undelivered(spark):
    delivery_times = ["2024-01-10", "2024-01-10 12:00", None]
    orders_df = make_source_df(
        spark,
        "orders",
        [{ESTIMATED_DELIVERY: "2024-01-10", DELIVERED: ts} for ts in delivery_times],
    )
    measures_df = orders_df.withColumns(delivery_measures())
    actual = rows(measures_df, "delivery_difference_days", "is_late_delivery")
    assert actual == [(0.0, 0), (0.5, 1), (None, None)]


def test_order_fact_grain_and_payment_allocation(spark):
    sources = make_sources(
        spark,
        orders=[
            {"order_id": order}
            for order in ("split", "twice", "twice", "free", "unpaid", "no items", None)
        ],
        order_items=[
            {"order_id": "split", "price": 20, "freight_value": 5},
            {"order_id": "split", "price": 75},
            {"order_id": "twice", "price": 10},
            {"order_id": "free"},
            {"order_id": "unpaid", "price": 1},
            {"order_id": "no order", "price": 1},
            {"price": 1},
        ],
        payments=[
            make_payment("split", 1, "card", 120),
            make_payment("twice", 1, "card", 10),
            make_payment("free", 1, None, None),
        ],
        customers=lines({}),
    )
    fact_df = order_fact(sources, build_dimensions(sources, ORDER_FACT_DIMENSIONS))
    payment_columns = (
        "payment_value_total",
        "allocated_payment_value",
        "payment_type_key",
    )
    assert_same_rows(
        fact_df.select("order_id", *payment_columns),
        [
            ("split", 120, 30.0, 1),
            ("split", 120, 90.0, 1),
            ("twice", 10, 5.0, 1),
            ("twice", 10, 5.0, 1),
            ("free", 0, None, 3),
            ("unpaid", None, None, None),
        ],
    )
    assert set(rows(fact_df, "customer_key", "order_status_key")) == {(None, 1)}


def test_any_deal_converts_lead_and_no_unknown_dimension_member_is_added(spark):
    sources = make_sources(
        spark,
        mql=[
            {"mql_id": lead, "first_contact_date": "2024-03-02"}
            for lead in (*"abc", None)
        ],
        closed_deals=[
            {"mql_id": "a", "business_segment": "toys"},
            {"mql_id": "b", "business_segment": "Toys", "won_date": "2024-03-01"},
            {"business_segment": "toys"},
        ],
    )
    fact_df = lead_fact(sources, build_dimensions(sources, LEAD_FACT_DIMENSIONS))
    key_columns = ("business_segment_key", "lead_type_key")
    assert_same_rows(
        fact_df.select("mql_id", "is_converted", "conversion_delay_days", *key_columns),
        [
            ("a", 1, None, 1, 1),
            ("b", 1, -1.0, 1, 1),
            ("c", 0, None, None, 1),
            (None, 0, None, None, 1),
        ],
    )
