"""Parallel reader for CSV files of any size, with support for multiline quoted fields.

A task that starts mid-file cannot tell whether it is inside quotes. The ending quote state of each
line, and then each input split, is therefore computed for both possible starting states. Composing
these transitions in file order gives each split's actual starting state and record boundaries.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from martwright.sources.csv_syntax import has_unclosed_quote, split_fields, unquoted
from martwright.storage.scratch import materialize

_SPLIT_KEY_COLUMNS = ["file", "split"]
_NON_EMPTY_LINE_FILTER = r"line NOT IN ('', '\r')"


class UnreadableSourceError(ValueError):
    """Raised when an export cannot be parsed without losing or misaligning values."""


class CsvText:
    """Reader for a CSV file, or a folder of part files with the same header."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._text = spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "value AS line",
        )
        line = col("line")
        self._lines = self._text.withColumns(
            {
                "place": monotonically_increasing_id(),
                "opens": has_unclosed_quote(line),
                "stays": ~line.contains('"')
                | has_unclosed_quote(concat(lit('"'), line)),
            }
        )

    @cached_property
    def header(self) -> list[str]:
        """Column names exactly as they appear in the header, or an empty list for empty input."""
        first_row = (
            self._text.filter(f"split = 0 AND {_NON_EMPTY_LINE_FILTER}")
            .select(_parse_header("line"))
            .first()
        )
        return first_row[0] if first_row else []

    def records(self) -> DataFrame:
        """Return each record's raw `fields` and `read_at`, a sort key for the original file order.

        If no line ends inside a quoted field, each line is a record and no shuffle is needed.
        """
        is_header = when(
            _may_be_header(self.header), _parse_header("line") == lit(self.header)
        )
        is_header = coalesce(is_header, lit(False))
        file_checks = (
            self._lines.filter(_NON_EMPTY_LINE_FILTER)
            .groupBy("file")
            .agg(
                min_by(is_header, when(col("split") == 0, col("place"))).alias(
                    "headed"
                ),
                (bool_or("opens") | (count_if(is_header) > 1)).alias("ambiguous"),
            )
        )
        headers_match, is_ambiguous = file_checks.agg(
            bool_and("headed"), bool_or("ambiguous")
        ).first()
        if headers_match is False:
            raise UnreadableSourceError(
                f"The part files of {self._path} differ in their header"
            )

        lines = self._lines.withColumn("is_header", is_header)
        records = self._joined(lines) if is_ambiguous else lines
        return records.filter(f"NOT is_header AND {_NON_EMPTY_LINE_FILTER}").select(
            split_fields(_strip_carriage_return("line")).alias("fields"),
            struct(*_SPLIT_KEY_COLUMNS, "place").alias("read_at"),
        )

    def _joined(self, lines: DataFrame) -> DataFrame:
        """Merge lines into one `line` per record, setting `is_header` only on each file's first."""
        split_window = Window.partitionBy(*_SPLIT_KEY_COLUMNS).orderBy("place")
        lines = _with_quote_state(
            lines.join(self._splits(), _SPLIT_KEY_COLUMNS),
            split_window,
            "starts_quoted",
        )
        is_record_start = ~coalesce(lag("quoted").over(split_window), "starts_quoted")
        is_first_non_empty = (col("split") == 0) & (
            count_if(expr(_NON_EMPTY_LINE_FILTER)).over(split_window) == 1
        )
        lines = lines.withColumns(
            {"begins": is_record_start, "is_header": is_first_non_empty}
        )

        # Key each record by its starting split and the number of later records starting there.
        records_started = count_if("begins").over(split_window)
        records_remaining = (
            count_if("begins").over(Window.partitionBy(*_SPLIT_KEY_COLUMNS))
            - records_started
        )
        lines = lines.select(
            "file",
            when(records_started > 0, col("split"))
            .otherwise(col("continues"))
            .alias("first_split"),
            when(records_started > 0, records_remaining).otherwise(0).alias("later"),
            struct("split", "place", "is_header", "line").alias("part"),
        )
        parts = sort_array(collect_list("part")).alias("parts")
        return (
            lines.groupBy("file", "first_split", "later")
            .agg(parts)
            .select(
                "file",
                *(
                    col("parts")[0][name].alias(name)
                    for name in ("split", "place", "is_header")
                ),
                array_join("parts.line", "\n").alias("line"),
            )
        )

    def _splits(self) -> DataFrame:
        """Return the initial quote state of each input split.

        If `starts_quoted` is true, `continues` is the split where the unfinished record began.
        """
        split_window = Window.partitionBy(*_SPLIT_KEY_COLUMNS).orderBy("place")
        # Deduplicate lines that never change the quote state; one row keeps their split present.
        changes_state = col("opens") | ~col("stays")
        lines = self._lines.select(
            *_SPLIT_KEY_COLUMNS,
            "opens",
            "stays",
            when(changes_state, col("place")).alias("place"),
        ).distinct()
        for name, initial_state in (
            ("if_outside", lit(False)),
            ("if_inside", lit(True)),
        ):
            lines = _with_quote_state(
                lines, split_window, initial_state
            ).withColumnRenamed("quoted", name)
        line_position = coalesce("place", lit(-1))
        splits = lines.groupBy(*_SPLIT_KEY_COLUMNS).agg(
            max_by("if_outside", line_position).alias("opens"),
            max_by("if_inside", line_position).alias("stays"),
            bool_and("stays").alias("never_closes"),
        )

        # These windows process only one row per split.
        file_window = Window.partitionBy("file").orderBy("split")
        record_start_split = when(~expr("starts_quoted AND never_closes"), col("split"))
        preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
        splits = materialize(
            _with_quote_state(splits, file_window, lit(False))
            .withColumn("starts_quoted", lag("quoted", default=False).over(file_window))
            .withColumn("continues", F.max(record_start_split).over(preceding_window))
            .withColumn(
                "unclosed", col("quoted") & isnull(lead("split").over(file_window))
            )
        )
        if unclosed_split := splits.filter("unclosed").first():
            raise UnreadableSourceError(
                f"{unclosed_split.file} ends inside a quoted field"
            )
        return splits.select(*_SPLIT_KEY_COLUMNS, "starts_quoted", "continues")


def _with_quote_state(
    transitions: DataFrame, window: WindowSpec, initial_state: Column | str
) -> DataFrame:
    """Add `quoted`, the quote state after each transition, starting from `initial_state`.

    `opens` and `stays` give the resulting state when starting outside and inside quotes. Each row
    therefore sets, preserves or toggles the state, and only toggles since it was last set matter.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flipped = count_if(expr("opens AND NOT stays")).over(running_window) % 2 == 1
    base_state = last(expr("if(opens = stays, opens != flipped, NULL)"), True).over(
        running_window
    )
    quoted = coalesce(base_state, initial_state) != col("flipped")
    return (
        transitions.withColumn("flipped", flipped)
        .withColumn("quoted", quoted)
        .drop("flipped")
    )


def _strip_carriage_return(line: str) -> Column:
    return expr(
        rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    )


def _parse_header(line: str) -> Column:
    return transform(split_fields(_strip_carriage_return(line)), unquoted)


def _may_be_header(column_names: list[str]) -> Column:
    """Return a cheap prefilter that rejects nearly all non-header lines."""
    return col("line").contains(
        max(column_names, key=len, default="").partition('"')[0]
    )
