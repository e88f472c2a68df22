"""Render the quality table as a Markdown report."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame

from martwright.quality.checks import AREAS
from martwright.storage import files

# Report title and the header of each area's table.
_TITLE = "# Data Quality Report\n"
_TABLE_HEADER = "| Check | Value |\n|---|---:|\n"


def write_markdown(quality_df: DataFrame, path: str) -> None:
    """Write one section per area. The table has one row per check, so it is safe to collect."""
    results = sorted(
        quality_df.collect(), key=lambda row: (AREAS.index(row.area), row.check_name)
    )
    sections = [
        f"## {area}\n\n{_TABLE_HEADER}"
        + "".join(f"| {row.check_name} | {row.value} |\n" for row in rows)
        for area, rows in groupby(results, key=lambda row: row.area)
    ]
    files.write_text(quality_df.sparkSession, path, "\n".join([_TITLE, *sections]))
