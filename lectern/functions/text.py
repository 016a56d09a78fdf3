"""Text column expressions: normalising, splitting, log-line fields.

All of these are JVM-side expressions, so they stay inside whole-stage code
generation and never move rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by normalisation: ASCII letters plus the six whitespace
# characters space, tab, line feed, vertical tab, form feed, carriage return.
NON_LETTER_PATTERN = r"[^a-zA-Z \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(line: Column | str, pattern: str = NON_LETTER_PATTERN) -> Column:
    """Delete every character matched by ``pattern`` (by default all but ASCII
    letters and whitespace), then lower-case. "Don't re-use Café" becomes
    "dont reuse caf"."""
    return F.lower(F.regexp_replace(_col(line), pattern, ""))


def split_tokens(line: Column | str, sep: str = " ") -> Column:
    """Split at every single ``sep`` the way a Java ``String.split`` does:
    all pieces kept, except trailing empty ones. An empty line gives one empty
    token, a line made only of separators gives none."""
    c = _col(line)
    trimmed = F.regexp_replace(c, "(" + _quote(sep) + ")+\\z", "")
    only_seps = c.rlike("^(" + _quote(sep) + ")+\\z")
    return F.when(only_seps, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, _quote(sep)))


def split_all(line: Column | str, sep: str = " ") -> Column:
    """Split at every single ``sep`` keeping every piece, empty ones included."""
    return F.split(_col(line), _quote(sep), -1)


def words(line: Column | str, pattern: str = NON_LETTER_PATTERN) -> Column:
    """Array of the non-empty pieces of the normalised line split at spaces."""
    return F.filter(F.split(normalize(line, pattern), " "), lambda w: w != "")


def log_level(line: Column | str) -> Column:
    """Text before the first colon, verbatim; the whole line if none."""
    return F.substring_index(_col(line), ":", 1)


def log_message(line: Column | str) -> Column:
    """Text between the first and second colon (to the end without a second
    colon), leading space kept; null when the line has no colon."""
    c = _col(line)
    return F.when(F.instr(c, ":") > 0,
                  F.substring_index(F.substring_index(c, ":", 2), ":", -1))


def _quote(sep: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
