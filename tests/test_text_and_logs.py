"""Tokenising, normalising, keywords, log-line fields and numbers on small
hand-built inputs."""

import datetime

import math

import pytest
from pyspark.sql import functions as F

from lectern.operators.logs import event_times
from lectern.sources.exports import parse_export_lines
from lectern.functions.text import log_level, log_message, normalize, split_tokens
from lectern.operators import logs as L
from lectern.operators import numeric as N
from lectern.operators import words as W


@pytest.mark.parametrize("line,tokens", [
    ("a b", ["a", "b"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]),
    ("", [""]), ("  ", []), ("a\tb", ["a\tb"]), ("a \n", ["a", "\n"]),
])
def test_split_like_java(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "line string").select(split_tokens("line")).first()[0]
    assert got == tokens


@pytest.mark.parametrize("line,level,message", [
    ("WARN: at 04:05", "WARN", " at 04"), ("warn: x", "warn", " x"), ("no colon", "no colon", None),
    ("", "", None), ("WARN:", "WARN", ""), (":", "", ""),
])
def test_log_fields(spark, line, level, message):
    r = spark.createDataFrame([(line,)], "line string").select(log_level("line"), log_message("line")).first()
    assert (r[0], r[1]) == (level, message)


def test_normalize_deletes_non_letters(spark):
    df = spark.createDataFrame([("Don't re-use Café",), ("İstanbul",), ("a\x0bb\x0cc",)], "line string")
    assert [r[0] for r in df.select(normalize("line")).collect()] == ["dont reuse caf", "stanbul", "a\x0bb\x0cc"]


def test_keyword_ranking_small(spark):
    lines = spark.createDataFrame([(x,) for x in [
        "1", "00:00:01,000 --> 00:00:03,000", "The Spark job, the SPARK stage.",
        "Don't re-use Café  spark", "", "job\tstage job"]], "line string")
    stop = spark.createDataFrame([("the",), ("dont",), ("Job",), ("the",)], "word string")
    top = W.top_words(W.word_counts(lines, stop), 10)
    assert [tuple(r) for r in top.collect()] == [
        ("spark", 3), ("job", 2), ("caf", 1), ("job\tstage", 1), ("reuse", 1), ("stage", 1)]


def test_stop_word_semi_and_anti_joins_partition_the_words(spark):
    lines = spark.createDataFrame([("the cat and the hat",), ("a cat",)], "line string")
    stop = spark.createDataFrame([("the",), ("a",), ("The",), (" a",), ("",)], "word string")
    rows = W.line_words(lines)
    kept = W.remove_stop_words(rows, stop).count()
    hits = W.keep_stop_words(rows, stop).count()
    assert kept + hits == rows.count() == 7 and hits == 3


def test_derive_stop_words(spark):
    lines = spark.createDataFrame([(1, "a b c"), (1, "d"), (2, "b d"), (3, "d b b")], "course_id bigint, line string")
    got = sorted(tuple(r) for r in W.derive_stop_words(lines).collect())
    assert got == [("b", 3), ("d", 3)]


def test_level_counts_and_report(spark):
    # made-up log lines for the test
    lines = ["INFO: Monday 2 March 0915", "ERROR: Monday 2 March 0917 disk full", "INFO: Thursday 12 March 2230"]
    logs = spark.createDataFrame([(x,) for x in lines], "line string")
    counts = {r.level: r.line_count for r in L.level_counts(logs).collect()}
    assert counts == {"INFO": 2, "ERROR": 1}
    report = sorted(r[0] for r in L.level_report_lines(L.level_counts(logs)).collect())
    assert report == ["ERROR has 1 instances", "INFO has 2 instances"]
    tokens = L.filtered_tokens(logs, [])
    assert tokens.count() == 15 and tokens.where(F.col("token") == "INFO:").count() == 2


def test_event_time_rolls_back_a_year(spark):
    import datetime as dt
    # made-up log rows for the test, one with a lower-case level
    logs = spark.createDataFrame([
        (dt.datetime(2026, 1, 1, 0, 5), "h", "INFO: Wednesday 31 December 2358 late"),
        (dt.datetime(2026, 1, 5, 0, 8), "h", "WARN: Monday 5 January 0008"),
        (dt.datetime(2026, 1, 5, 0, 8), "h", "warn: Monday 5 January 0008"),
    ], "received_at timestamp_ntz, host string, line string")
    got = [(r.level, r.day_of_month, r.event_time) for r in L.event_times(logs).collect()]
    assert got == [("INFO", 31, dt.datetime(2025, 12, 31, 23, 58)), ("WARN", 5, dt.datetime(2026, 1, 5, 0, 8))]


def test_numbers(spark):
    nums = spark.createDataFrame([(35,), (12,), (90,), (20,)], "number int")
    s = N.summarize(nums).first()
    assert (s.total, s.row_count, s.value_count) == (157, 4, 4)
    roots = [r.root for r in N.with_roots(nums).collect()]
    assert roots == [5.916079783099616, 3.4641016151377544, 9.486832980505138, 4.47213595499958]
    odd = spark.createDataFrame([(2147483647,), (2147483647,), (None,), (-4,)], "number int")
    s = N.summarize(odd).first()
    assert (s.total, s.row_count, s.value_count) == (4294967290, 4, 3)
    assert math.isnan(N.with_roots(odd).where("number = -4").first().root)
    assert N.summarize(spark.createDataFrame([(None,)], "number int")).first().total is None


def test_event_times_of_odd_lines(spark):
    at = datetime.datetime(2025, 3, 1, 12)
    lines = {"INFO: Saturday 29 February 1000": None,  # 2025 has no such day
             "WARN: Saturday 1 March 1000 two\rparts": datetime.datetime(2025, 3, 1, 10),
             "ERROR: Tuesday 31 December 2350": datetime.datetime(2024, 12, 31, 23, 50)}
    df = spark.createDataFrame([(at, line, "h") for line in lines],
                               "received_at timestamp_ntz, line string, host string")
    assert [r.event_time for r in event_times(df).collect()] == list(lines.values())


def test_export_times_need_seconds_below_sixty(spark):
    df = spark.createDataFrame([("f", 1, "1,2,2026-01-05 10:00:60"), ("f", 2, "1,2,2026-01-05 10:00:59")],
                               "file string, line_no long, line string")
    assert [r.viewed_at for r in parse_export_lines(df).collect()] == [
        None, datetime.datetime(2026, 1, 5, 10, 0, 59)]
