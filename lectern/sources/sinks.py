"""Text sinks: unordered line folders and ordered reports.

An ordered report is written from a range-partitioned sort, so part files
read in name order give the lines in report order; no row passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, column: str = "report_line",
                mode: str = "overwrite") -> str:
    """Write one text line per row, in no particular order."""
    lines.select(column).write.mode(mode).text(path)
    return path


def write_ordered_report(rows: DataFrame, path: str, order: list, column: str = "report_line",
                         mode: str = "overwrite") -> str:
    """Write ``column`` sorted by ``order``; files in name order, lines in
    file order, give the sorted sequence."""
    rows.orderBy(*order).select(column).write.mode(mode).text(path)
    return path
