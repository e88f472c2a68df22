"""Tests for reading CSV folders and file drops. All malformed input is synthetic."""

import csv
import io
import random
import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id, transform

from martwright.plans import ingest
from martwright.quality.checks import TRANSLATIONS_MISSING, source_notes
from martwright.sources import csv_syntax
from martwright.sources.control_totals import compute_control_totals
from martwright.sources.csv_drops import read_drops
from martwright.sources.csv_files import (
    CsvFolder,
    MissingColumnsError,
    MissingSourcesError,
    UnreadableSourceError,
)
from martwright.sources.fields import NULL_MARKERS
from martwright.sources.schemas import INT, SOURCES, TIMESTAMP
from martwright.sources.tables import Sources
from martwright.warehouse.load import full_refresh
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    connect_duckdb,
    make_sources,
    rows,
    settings,
    make_source_df,
)

EDGE_CASE_FRAGMENTS = ['""', "\r\n", *',"\\\n\r \t\0#é\N{ROCKET}x']


def generate_edge_case_texts(count):
    rng = random.Random(3)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 8)))
        for _ in range(count)
    ]


def parse_in_python(text, source):
    """Parse CSV text into typed records using Python's csv module."""

    def cast_value(value, data_type):
        if value is None or value in NULL_MARKERS:
            return None
        if data_type == INT:
            return int(value) if re.fullmatch("[0-9]+", value) else None
        if data_type == TIMESTAMP:
            try:
                return datetime.fromisoformat(value) if len(value) in (10, 19) else None
            except ValueError:
                return None
        return value

    records = csv.DictReader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    return [
        tuple(
            cast_value(record.get(field.name), field.dataType)
            for field in SOURCES[source].schema
        )
        for record in records
    ]


def parse_drop(spark, text, source, *columns):
    drops_df = make_source_df(
        spark, "csv_drops", [{"source_name": source, "csv_text": text}]
    )
    return rows(read_drops(drops_df, source), *columns)


@pytest.mark.parametrize(
    ("source", "job"),
    [("orders", ingest.ingest_order_files), ("reviews", ingest.ingest_review_files)],
)
def test_ingested_drops_match_python_csv_reader(spark, full_folder, source, job):
    files = connect_duckdb(full_folder).sql(
        f"SELECT file_name, csv_text FROM csv_drops WHERE source_name = '{source}'"
    )
    expected = [
        (name, *record)
        for name, text in files.fetchall()
        for record in parse_in_python(text, source)
    ]
    assert_same_rows(job(spark, full_folder), expected)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_free_text_round_trips_across_quoting_and_line_endings(
    spark, tmp_path, ending, quoting
):
    texts = [*generate_edge_case_texts(300), 'long, "quoted"\n' * 20_000]
    records = [(text, str(i), text) for i, text in enumerate(texts)]
    columns = ("review_comment_title", "review_id", "review_comment_message")
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending, quoting=quoting).writerows(
        [columns, *records]
    )
    (tmp_path / "order_reviews.csv").write_bytes(buffer.getvalue().encode())

    assert parse_drop(spark, buffer.getvalue(), "reviews", *columns) == records
    folder_df = CsvFolder(spark, str(tmp_path)).read(["reviews"])["reviews"]
    assert_same_rows(folder_df.select(*columns), records)


@pytest.mark.usefixtures("large_table_plans")
def test_large_drop_is_parsed_across_multiple_partitions(spark):
    ids = [str(i) for i in range(10_000)]
    texts = ["\n".join(["order_id", *ids]), "order_id\nsmall"]
    files = [{"source_name": "orders", "csv_text": text} for text in texts]
    orders_df = read_drops(
        make_source_df(spark, "csv_drops", files), "orders", large_file_bytes=100
    )
    partition_by_order_id = dict(
        rows(orders_df.select("order_id", spark_partition_id()))
    )
    assert_same_rows(
        orders_df.select("order_id"), [(order_id,) for order_id in [*ids, "small"]]
    )
    assert len({partition_by_order_id[order_id] for order_id in ids}) > 1


def test_records_with_invalid_values_are_not_dropped(spark, tmp_path):
    text = (
        '\N{BYTE ORDER MARK}"review_score",extra,review_creation_date,review_id\r\n'
        "5,x,2025-01-07, Padded \r\n"
        "\r\n"
        'five,x,2025-02-30,"NA"\r\n'
        "2147483648,x,2025-01-07 09:30:00,na,surplus\r\n"
        "4.5,x,2025-01-07 25:00:00\r\n"
        ",,,\r\n"
        "3"
    )
    expected = [
        (" Padded ", None, 5, datetime(2025, 1, 7)),
        (None, None, None, None),
        ("na", None, None, datetime(2025, 1, 7, 9, 30)),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, 3, None),
    ]
    columns = ("review_id", "order_id", "review_score", "review_creation_date")
    (tmp_path / "order_reviews.csv").write_bytes(text.encode())

    assert parse_drop(spark, text, "reviews", *columns) == expected
    folder_df = CsvFolder(spark, str(tmp_path)).read(["reviews"])["reviews"]
    assert_same_rows(folder_df.select(*columns), expected)


def test_parses_unescaped_quotes_mixed_line_endings_and_unnamed_columns(
    spark, tmp_path
):
    text = ',review_id,review_comment_title,\r\n0,a,tv 32" ok\n1,b,fine\r\n2,c,tv 40" bad\n'
    columns = ("review_id", "review_comment_title")
    expected = [("a", 'tv 32" ok'), ("b", "fine"), ("c", 'tv 40" bad')]
    assert parse_drop(spark, text, "reviews", *columns) == expected

    exports = {"stray.csv": text.replace("\r", ""), "mixed.csv": text.replace('"', "")}
    expected_unquoted = [
        (review_id, title.replace('"', "")) for review_id, title in expected
    ]
    for (name, export), records in zip(exports.items(), (expected, expected_unquoted)):
        (tmp_path / name).write_bytes(export.encode())
        folder = CsvFolder(spark, str(tmp_path), {"reviews": name})
        assert rows(folder.read(["reviews"])["reviews"], *columns) == records


def test_lenient_integer_and_timestamp_parsing_applies_only_to_exports(spark, tmp_path):
    text = "review_score,review_creation_date\n4.0,2025-01-07T09:30\n"
    (tmp_path / "order_reviews.csv").write_text(text)
    columns = ("review_score", "review_creation_date")
    folder_df = CsvFolder(spark, str(tmp_path)).read(["reviews"])["reviews"]
    assert rows(folder_df, *columns) == [(4, datetime(2025, 1, 7, 9, 30))]
    assert parse_drop(spark, text, "reviews", *columns) == [(None, None)]


def test_rejects_export_with_wrong_delimiter(spark, tmp_path):
    (tmp_path / "market_orders.csv").write_text("order_id;customer_id\no;c")
    with pytest.raises(UnreadableSourceError, match="market_orders.csv"):
        CsvFolder(spark, str(tmp_path)).read(["orders"])


@pytest.mark.parametrize(
    "text", ["", "\n\n", "order_id,customer_id", "order_id\r\n\r\n"]
)
def test_empty_or_header_only_file_returns_no_rows(spark, tmp_path, text):
    (tmp_path / "market_orders.csv").write_bytes(text.encode())
    assert parse_drop(spark, text, "orders") == []
    assert rows(CsvFolder(spark, str(tmp_path)).read(["orders"])["orders"]) == []


def test_export_round_trips_except_for_null_markers(spark, messy_folder, tmp_path):
    comments = [
        {"review_id": text, "review_comment_message": text}
        for text in generate_edge_case_texts(200)
    ]
    sources = Sources.from_parquet(spark, messy_folder)
    reviews_df = sources["reviews"].union(make_source_df(spark, "reviews", comments))
    sources = sources.replace(reviews=reviews_df)
    folder = CsvFolder(spark, str(tmp_path))
    folder.write(sources)

    reloaded = folder.read()
    for name in SOURCES:
        expected = [
            tuple(None if value in NULL_MARKERS else value for value in row)
            for row in rows(sources[name])
        ]
        assert reloaded[name].dtypes == sources[name].dtypes
        assert_same_rows(reloaded[name], expected)


def test_error_lists_all_missing_required_sources(spark, tmp_path):
    for name in SOURCES.keys() - {"payments", "sellers", "categories"}:
        (tmp_path / f"{SOURCES[name].table}.csv").touch()
    with pytest.raises(MissingSourcesError) as exc_info:
        CsvFolder(spark, str(tmp_path)).read()
    assert exc_info.value.missing == [
        f"{tmp_path}/order_payments.csv",
        f"{tmp_path}/sellers.csv",
    ]


def test_missing_translations_load_as_empty_table_and_are_reported(spark, tmp_path):
    csv_sources = CsvFolder(spark, str(tmp_path)).read(["categories"])
    for sources in (csv_sources, Sources.from_parquet(spark, str(tmp_path))):
        assert sources["categories"].schema == SOURCES["categories"].schema
        assert rows(source_notes(sources), "value") == [(TRANSLATIONS_MISSING,)]


@pytest.mark.parametrize("message", ["one, line", "two\nlines", "\n", "a\n" * 20])
def test_large_file_is_partitioned_even_with_multiline_records(
    spark, tmp_path, message
):
    records = [f'{i},"{message}"' for i in range(100)]
    text = "\n".join(["\N{BYTE ORDER MARK}review_id,review_comment_message", *records])
    (tmp_path / "order_reviews.csv").write_bytes(text.encode())
    with settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.files.maxPartitionBytes": 500}
    ):
        reviews_df = CsvFolder(spark, str(tmp_path)).read(["reviews"])["reviews"]
        actual = rows(
            reviews_df.select(
                spark_partition_id(), "review_id", "review_comment_message"
            )
        )
    assert len({row[0] for row in actual}) > 1
    assert_same_rows(
        [row[1:] for row in actual], [(str(i), message) for i in range(100)]
    )


@pytest.mark.parametrize(("header_end", "record_end"), [("\r\n", "\n"), ("\n", "\r\n")])
@pytest.mark.parametrize(
    ("written", "read"), [('"a\nb"', "a\nb"), ('5" screen', '5" screen')]
)
def test_line_endings_may_differ(
    spark, tmp_path, header_end, record_end, written, read
):
    records = "".join(
        f"{text},{n}{record_end}" for n, text in enumerate(["x", written, "y"])
    )
    text = f"review_comment_message,review_score{header_end}{records}"
    (tmp_path / "order_reviews.csv").write_bytes(text.encode())
    reviews_df = CsvFolder(spark, str(tmp_path)).read(["reviews"])["reviews"]
    actual_df = reviews_df.select("review_score", "review_comment_message")
    assert_same_rows(actual_df, enumerate(["x", read, "y"]))


def test_records_stay_intact_across_split_boundaries(spark, tmp_path):
    cities = [
        *generate_edge_case_texts(400),
        'long, "quoted"\n' * 300,
        *generate_edge_case_texts(50),
        "seller_city",
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [["seller_city", "seller_id"], *([c, "seller_id"] for c in cities)]
    )
    (tmp_path / "sellers.csv").write_bytes(buffer.getvalue().encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 331}):
        sellers_df = CsvFolder(spark, str(tmp_path)).read(["sellers"])["sellers"]
    assert rows(sellers_df.orderBy("line_no"), "seller_city") == [
        (city,) for city in cities
    ]


def test_unclosed_quote_raises_instead_of_losing_records(spark, tmp_path):
    (tmp_path / "market_orders.csv").write_text('order_id\na\n"b\nc\nd\n')
    with pytest.raises(UnreadableSourceError, match="quoted"):
        CsvFolder(spark, str(tmp_path)).read(["orders"])


def test_full_refresh_reports_all_missing_columns_and_writes_nothing(spark, tmp_path):
    altered_names = {
        "order_id": "Order_ID",
        "won_date": " won_date",
        "review_comment_title": "title",
    }
    for name in SOURCES.keys() - {"categories"}:
        renames = altered_names if name in ("reviews", "closed_deals") else {}
        header = [renames.get(column, column) for column in SOURCES[name].schema.names]
        (tmp_path / f"{SOURCES[name].table}.csv").write_text(
            ",".join(["extra", *header[::-1]])
        )
    with pytest.raises(MissingColumnsError) as exc_info:
        full_refresh(
            CsvFolder(spark, str(tmp_path)), f"{tmp_path}/out", f"{tmp_path}/out/dq.md"
        )
    assert exc_info.value.missing == [
        ("order_reviews", "order_id"),
        ("closed_deals", "won_date"),
    ]
    assert not (tmp_path / "out").exists()


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "market_orders.csv").mkdir()
    (tmp_path / "market_orders.csv" / "a.csv").write_text("order_id,customer_id\no,c")
    (tmp_path / "market_orders.csv" / "b.csv").write_text("customer_id,order_id\nc,o")
    with pytest.raises(Exception, match="header"):
        rows(CsvFolder(spark, str(tmp_path)).read(["orders"])["orders"])


@pytest.mark.parametrize("task_bytes", [300, 10**6])
def test_missing_line_numbers_are_assigned_in_read_order(spark, tmp_path, task_bytes):
    ids = [f"seller{i * 37 % 200}" for i in range(200)]
    (tmp_path / "shops").mkdir()
    (tmp_path / "shops" / "a.csv").write_text("\n".join(["seller_id", *ids[:20]]))
    (tmp_path / "shops" / "b.csv").write_text("\n".join(["seller_id", *ids[20:]]))
    folder = CsvFolder(spark, str(tmp_path), {"sellers": "shops"})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        sellers_df = folder.read(["sellers"])["sellers"]
        assert rows(sellers_df.orderBy("line_no"), "seller_id") == [
            (seller_id,) for seller_id in ids
        ]


def test_control_totals_by_column_type(spark):
    items = [
        {"order_id": "é\N{ROCKET}", "price": 1.25, "shipping_limit_date": "2024-01-02"},
        {"order_id": "", "price": -0.25, "shipping_limit_date": "2024-01-01"},
        {},
    ]
    totals_df = compute_control_totals(make_sources(spark, order_items=items))
    actual = {row[:2]: row[2:] for row in rows(totals_df)}
    earliest = datetime(2024, 1, 1)
    latest = datetime(2024, 1, 2)
    assert actual["order_items", "order_id"] == (3, 1, 2, None, None, None)
    assert actual["order_items", "price"] == (3, 1, None, 1.0, None, None)
    assert actual["order_items", "shipping_limit_date"] == (
        3,
        1,
        None,
        None,
        earliest,
        latest,
    )
    assert actual["order_items", "freight_value"] == (3, 3, None, None, None, None)
    assert actual["sellers", "seller_id"] == (0, 0, None, None, None, None)


def test_split_fields_strips_quotes_when_line_has_no_escaped_quotes(spark):
    lines_df = spark.createDataFrame([('"a","","b,c"',), ('"a""","b"',)], "line string")
    assert rows(lines_df.select(csv_syntax.split_fields("line"))) == [
        (["a", "", "b,c"],),
        (['"a"""', '"b"'],),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_fields_containing_delimiters_and_quotes_round_trip(spark, quoting):
    records = []
    for fields in product(["", "é", ",", '"', '","', "\n", '",', ',"'], repeat=3):
        csv.writer(buffer := io.StringIO(), quoting=quoting).writerow(fields)
        records.append((buffer.getvalue().removesuffix("\r\n"), list(fields)))
    parsed_fields = transform(csv_syntax.split_fields("line"), csv_syntax.unquoted)
    lines_df = spark.createDataFrame(records, "line string, fields array<string>")
    assert rows(lines_df.select("line", parsed_fields)) == records
