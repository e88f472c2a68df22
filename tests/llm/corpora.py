"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' temporary columns.
CONFLICTING_COLUMNS = (
    *(
        "block",
        "bytes",
        "check",
        "computed",
        "count",
        "cuts",
        "digest",
        "draw",
        "hash",
        "key",
    ),
    *("node", "place", "plan", "size", "tokens", "trace", "words", "_key", "Rank"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces   and a trailing one ",
    "\n\t\r\x0b\x0c",
    "line\nbreak \n and\r\nreturn",
    "▁marked▁ ▁▁word▁",
    "nul\x00inside <s> </s> <unk> <|endoftext|>",
    "ÄÖÜ ﬁ① 漢字かな \N{ROCKET} no\xa0break",
    "x" * 5000,
]

_DIGITS_TO_LETTERS = str.maketrans("0123456789", "abcdefghij")


def generate_text(seed, num_words, vocab_size=5000):
    """Generate seeded random text in eight-word sentences."""
    rng = random.Random(seed)
    words = (
        f"w{rng.randrange(vocab_size)}".translate(_DIGITS_TO_LETTERS)
        for _ in range(num_words)
    )
    return " ".join(word + "." * (index % 8 == 7) for index, word in enumerate(words))


def make_edge_case_rows():
    """Return rows with edge-case and very long texts, null ids, and duplicate ids and rows."""
    duplicate_row = (100, generate_text("repeated", 40))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text("long", 30_000)),
        duplicate_row,
        duplicate_row,
        (100, generate_text("same id", 40)),
        (None, generate_text("no id", 40)),
        (None, None),
    ]


def make_corpus_df(spark, records, schema=DOCUMENT_SCHEMA):
    """Build a DataFrame of `records` plus `CONFLICTING_COLUMNS`, coalesced to two partitions."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, record)) for record in records]
    table = pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type))
    docs = spark.createDataFrame(table, struct_type).coalesce(2)
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_extra_columns_unchanged(df):
    assert [
        tuple(row) for row in df.select(*CONFLICTING_COLUMNS).distinct().collect()
    ] == [CONFLICTING_COLUMNS]
