"""Tests for label, time and rounding functions against hand-computed values."""

import sys

import pytest
from pyspark.sql.functions import lit

from martwright.functions.labels import WHITE_SPACE, clean_label, label_or_unknown
from martwright.functions.measures import round_measure
from martwright.functions.times import date_key, days_between, in_year
from martwright.warehouse.summaries import DELIVERED, PURCHASED
from tests.support import rows, settings, make_source_df


def test_clean_label_lowercases_and_trims_but_preserves_inner_whitespace(spark):
    expected = {
        " Credit_Card ": "credit_card",
        "\tA\N{NO-BREAK SPACE}": "a",
        "\N{EM SPACE}CAFÉ  Bar\r\n": "café  bar",
        "N/A": "n/a",
        "": None,
        " None ": None,
        "NaN": None,
        None: None,
    }
    leads_df = make_source_df(spark, "mql", [{"origin": raw} for raw in expected])
    cleaned_df = leads_df.select(
        clean_label("origin"),
        clean_label(clean_label("origin")),
        label_or_unknown("origin"),
    )
    assert rows(cleaned_df) == [
        (label, label, label or "unknown") for label in expected.values()
    ]


def test_whitespace_constant_covers_all_unicode_whitespace():
    information_separators = set("\x1c\x1d\x1e\x1f")
    spaces = {
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if chr(codepoint).isspace()
    }
    assert set(WHITE_SPACE) == spaces - information_separators


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_date_functions_ignore_session_time_zone_and_dst(spark, zone):
    orders_df = make_source_df(
        spark, "orders", [{PURCHASED: "2017-10-15", DELIVERED: "2017-10-16"}]
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = orders_df.select(
            date_key(PURCHASED),
            days_between(PURCHASED, DELIVERED),
            days_between(DELIVERED, PURCHASED),
        )
        assert rows(result_df) == [(20171015, 1.0, -1.0)]


def test_in_year_boundaries_have_microsecond_precision(spark):
    times = [
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-12-31 23:59:59.999999",
        "2025-01-01",
    ]
    orders_df = make_source_df(spark, "orders", [{PURCHASED: time} for time in times])
    assert rows(orders_df.select(in_year(PURCHASED, 2024))) == [
        (False,),
        (True,),
        (True,),
        (False,),
    ]


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    values = [1.005, -1.005, 4.124999999999999, 4.1249]
    result_df = spark.range(1).select(*[round_measure(lit(value)) for value in values])
    assert rows(result_df) == [(1.01, -1.01, 4.13, 4.12)]
