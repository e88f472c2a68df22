"""Read and write CSV exports, with one `<table>.csv` file or folder of part files per source."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from martwright.operators.combine import run_concurrently
from martwright.operators.ranking import with_row_number
from martwright.sources.csv_records import CsvText, UnreadableSourceError
from martwright.sources.csv_syntax import unquoted
from martwright.sources.fields import LENIENT, cast_field
from martwright.sources.schemas import LINE_NO, SOURCES, require_source_names
from martwright.sources.tables import Sources, empty_table
from martwright.storage import files

logger = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling; backslashes and surrounding whitespace are literal.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Source columns that no warehouse table depends on.
OPTIONAL_COLUMNS = (
    LINE_NO,
    "review_comment_title",
    "review_comment_message",
    "landing_page_id",
)


class MissingSourcesError(FileNotFoundError):
    """Raised when required exports are missing. `missing` lists their paths."""

    def __init__(self, missing: list[str]) -> None:
        super().__init__(f"Missing required sources: {', '.join(missing)}")
        self.missing = missing


class MissingColumnsError(ValueError):
    """Raised when exports lack required columns. `missing` lists the (table, column) pairs."""

    def __init__(self, missing: list[tuple[str, str]]) -> None:
        super().__init__(
            f"Missing required columns: {', '.join(map('.'.join, missing))}"
        )
        self.missing = missing


@dataclass(frozen=True)
class CsvFolder:
    """A folder of CSV exports. `file_names` overrides the default `<table>.csv` name per source."""

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_source_names(self.file_names)

    def path(self, name: str) -> str:
        """Return the path to a source's file or folder."""
        return (
            f"{self.folder}/{self.file_names.get(name, SOURCES[name].table + '.csv')}"
        )

    def read(
        self, names: Collection[str] = tuple(SOURCES), strict: bool = False
    ) -> Sources:
        """Read the named sources as typed tables. A missing optional source yields an empty table.

        Missing required sources are reported in a single error before any records are read. Missing
        columns are filled with null, but in `strict` mode required ones fail in the same way.
        Column names must match exactly.
        """
        exports = {
            name: CsvText(self.spark, self.path(name)) for name in self._present(names)
        }
        if strict:
            checks = {
                name: partial(_find_missing_columns, name, exports[name])
                for name in exports
            }
            if missing := list(
                chain.from_iterable(run_concurrently(self.spark, checks).values())
            ):
                raise MissingColumnsError(missing)
        readers = {
            name: partial(self._read_source, name, exports[name]) for name in exports
        }
        return Sources.from_frames(self.spark, run_concurrently(self.spark, readers))

    def write(self, sources: Sources, names: Collection[str] = tuple(SOURCES)) -> None:
        """Write the named sources in the format `read` expects. Never overwrites existing files."""

        def write_source(name: str) -> None:
            writer = sources[name].write.options(
                **_CSV_OPTIONS, timestampNTZFormat=_TIME_FORMAT
            )
            writer.csv(self.path(name), quoteAll=True)

        run_concurrently(
            self.spark, {name: partial(write_source, name) for name in names}
        )

    def _present(self, names: Collection[str]) -> list[str]:
        missing = [
            name for name in names if not files.exists(self.spark, self.path(name))
        ]
        if missing_required := [
            self.path(name) for name in missing if SOURCES[name].required
        ]:
            raise MissingSourcesError(missing_required)
        return [name for name in names if name not in missing]

    def _read_source(self, name: str, export: CsvText) -> DataFrame:
        schema = SOURCES[name].schema
        if not export.header:
            return empty_table(self.spark, schema)
        mapped_columns = [
            unquoted(get("fields", export.header.index(column))).alias(column)
            for column in schema.names
            if column in export.header
        ]
        if not mapped_columns:
            raise UnreadableSourceError(
                f"{self.path(name)} has none of {', '.join(schema.names)}"
            )
        raw_df = export.records().select("read_at", *mapped_columns)
        if LINE_NO in schema.names and LINE_NO not in raw_df.columns:
            raw_df = with_row_number(raw_df, LINE_NO, ["read_at"])
        if missing := [
            column for column in schema.names if column not in raw_df.columns
        ]:
            logger.warning(
                "%s lacks %s; reading null", self.path(name), ", ".join(missing)
            )
            raw_df = raw_df.withColumns(
                {column: lit(None).cast("string") for column in missing}
            )
        return raw_df.select(*[cast_field(column, LENIENT) for column in schema])


def _find_missing_columns(name: str, export: CsvText) -> list[tuple[str, str]]:
    source = SOURCES[name]
    present_or_optional = {*export.header, *OPTIONAL_COLUMNS}
    return [
        (source.table, column)
        for column in source.schema.names
        if column not in present_or_optional
    ]
