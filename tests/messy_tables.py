"""Small synthetic source tables with the data quality issues that exports can contain.

Every column has nulls, and each ID column is skewed, with one hot key in a third of the rows. The
tables also have duplicate and orphaned IDs, duplicate rows, and edge-case labels, amounts and
timestamps.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from martwright.sources.schemas import DOUBLE, INT, LINE_NO, MONEY, SOURCES, TIMESTAMP
from tests.support import Record

_ROW_COUNTS = {
    "orders": 150,
    "order_items": 300,
    "payments": 150,
    "reviews": 150,
    "customers": 90,
    "products": 50,
    "sellers": 20,
    "mql": 80,
    "closed_deals": 40,
    "categories": 12,
}
_ID_CARDINALITIES = {
    "order_id": 110,
    "customer_id": 50,
    "customer_unique_id": 50,
    "product_id": 30,
    "seller_id": 20,
    "review_id": 100,
    "mql_id": 50,
    "landing_page_id": 5,
    "sdr_id": 3,
    "sr_id": 20,
}
_EDGE_CASE_IDS = ["", "unknown", "o'x", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
_LABELS = {
    "order_status": [
        "delivered",
        "delivered",
        "delivered",
        "shipped",
        "canceled",
        "sold_out",
    ],
    "payment_type": ["card", "voucher", "mixed"],
    "customer_state": ["KAV", "KAV", "KAV", "ORU"],
    "origin": ["search_ads", "social"],
}
_OTHER_LABELS = ["café bar", "toys", "zoo", "Ärmel"]
_BLANK_LABELS = ["", "  ", "None", " nan\t", "N/A", "unknown"]
_SPELLING_VARIANTS = [
    str.upper,
    " {} ".format,
    "\t{}\N{NO-BREAK SPACE}".format,
    "\N{EM SPACE}{}".format,
]


def generate_messy_tables(seed: int = 7) -> dict[str, list[Record]]:
    """Generate records for every source, keyed by source name."""
    rng = random.Random(seed)
    tables: dict[str, list[Record]] = {"csv_drops": []}
    for name, count in _ROW_COUNTS.items():
        schema = SOURCES[name].schema
        records = [
            {
                field.name: _generate_value(rng, field.name, field.dataType)
                for field in schema
            }
            for _ in range(count)
        ]
        records += [{}, *rng.sample(records, count // 10)]
        if LINE_NO in schema.names:
            line_numbers = rng.sample(range(1, 10**12), len(records))
            records = [
                {**record, LINE_NO: line_no}
                for record, line_no in zip(records, line_numbers)
            ]
        rng.shuffle(records)
        tables[name] = records
    return {**tables, "late_rows": _generate_late_rows(rng)}


def _generate_late_rows(rng: random.Random) -> list[Record]:
    """Generate late-arriving rows for every source, some with new IDs and labels.

    Two extra rows have a source name that matches no source table.
    """
    records: list[Record] = [
        {"source_name": name, "order_id": "hot"} for name in ("orders", "")
    ]
    for name, count in _ROW_COUNTS.items():
        source = SOURCES[name]
        for _ in range(10 + count // 10):
            record = {"source_name": source.table}
            for field in source.schema:
                value = _generate_value(rng, field.name, field.dataType)
                is_new = isinstance(value, str) and rng.random() < 0.25
                record[field.name] = f"New{rng.randrange(4)}" if is_new else value
            records.append(record)
    records += rng.sample(records, 20)
    line_numbers = rng.sample(range(-(10**6), 10**6), len(records))
    return [
        {**record, LINE_NO: line_no} for record, line_no in zip(records, line_numbers)
    ]


def _generate_value(rng: random.Random, column: str, data_type: object) -> object:
    if rng.random() < 0.08:
        return None
    if column in _ID_CARDINALITIES:
        regular_ids = [f"id{number}" for number in range(_ID_CARDINALITIES[column])]
        return (
            "hot" if rng.random() < 1 / 3 else rng.choice(regular_ids + _EDGE_CASE_IDS)
        )
    if data_type == TIMESTAMP:
        time_of_day_us = rng.choice([0, 0, rng.randrange(86400 * 10**6)])
        return datetime(2023, 9, 1) + timedelta(
            days=rng.randrange(490), microseconds=time_of_day_us
        )
    if data_type == MONEY:
        return rng.choice([0, 10, 10, -25.5, rng.randrange(10**6) / 100])
    if data_type == INT:
        return rng.choice([0, 1, 1, 2, 3, 4, 5, 5, 10])
    if data_type == DOUBLE:
        return rng.choice([0.0, -1.0, 12.5, 3000.0])
    if rng.random() < 0.15:
        return rng.choice(_BLANK_LABELS)
    label = rng.choice(_LABELS.get(column, _OTHER_LABELS))
    return rng.choice(_SPELLING_VARIANTS)(label) if rng.random() < 0.2 else label
