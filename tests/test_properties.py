"""Property tests: the column expressions against plain-Python statements of
the same rules, over generated strings (spaces, tabs, colons, punctuation,
non-ASCII letters and emoji)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lectern.functions.text import log_level, log_message, normalize, split_tokens

ALPHABET = st.sampled_from(list("ab Z:,.'-\t\r\x0b\x0céİ😀") + ["  ", "WARN: "])
LINES = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=40)


def java_split(line: str) -> list[str]:
    """String.split(" "): all pieces, trailing empty ones removed; a line
    without any separator match is returned whole."""
    parts = line.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def py_normalize(line: str) -> str:
    return re.sub(r"[^a-zA-Z \t\n\x0b\x0c\r]", "", line).lower()


def py_level(line: str) -> str:
    return line.split(":", 1)[0]


def py_message(line: str):
    return line.split(":")[1] if ":" in line else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_expressions_match_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select("line", split_tokens("line").alias("t"), normalize("line").alias("n"),
                    log_level("line").alias("l"), log_message("line").alias("m")).collect()
    for r in got:
        assert r.t == java_split(r.line)
        assert r.n == py_normalize(r.line)
        assert r.l == py_level(r.line)
        assert r.m == py_message(r.line)
