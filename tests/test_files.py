"""Plain-file readers and the file jobs: bare CSV rules and round trips."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from lectern.operators import engagement as eng
from lectern.plans import files, words
from lectern.sources.tables import Tables
from lectern.sources.text import read_delimited, read_stop_words, read_text_lines
from lectern.streaming.exports import ingest_export_files, ingested_views, quarantined_lines

from .helpers import rows_of

PAIRS = T.StructType([T.StructField("a", T.LongType(), False), T.StructField("b", T.LongType(), False)])
TITLES = T.StructType([T.StructField("course_id", T.LongType(), False),
                       T.StructField("title", T.StringType(), False)])


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_bare_csv_keeps_spaces_and_cuts_at_commas(spark, workdir):
    # made-up title lines for the test
    write(f"{workdir}/t.csv", '1,A \n2,"B, c"\n3,x,y\n')
    got = [tuple(r) for r in read_delimited(spark, f"{workdir}/t.csv", TITLES).collect()]
    assert got == [(1, "A "), (2, '"B'), (3, "x")]


@pytest.mark.parametrize("line", ["5,x", "6", " 7,1", "8,", "9,99999999999999999999"])
def test_bad_required_fields_fail(spark, workdir, line):
    # deliberately malformed lines, made up for the test
    write(f"{workdir}/p.csv", "1,2,2020\n" + line + "\n")
    with pytest.raises(PySparkException):
        read_delimited(spark, f"{workdir}/p.csv", PAIRS).collect()


def test_lenient_mode_reads_nulls(spark, workdir):
    write(f"{workdir}/p.csv", "1,2,2020\n5,x\n")
    lenient = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    assert [tuple(r) for r in read_delimited(spark, f"{workdir}/p.csv", lenient, strict=False).collect()] == \
        [(1, 2), (5, None)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_line_ends_of_any_system_read_alike(spark, workdir, end):
    # short files made up for the test
    write(f"{workdir}/l.txt", end.join(["a", "", "b  ", ""]))
    assert [r.line for r in read_text_lines(spark, f"{workdir}/l.txt").collect()] == ["a", "", "b  "]
    write(f"{workdir}/s.txt", end.join(["the", "the", " The", "", ""]))
    assert sorted(r.word for r in read_stop_words(spark, f"{workdir}/s.txt").collect()) == ["", " The", "the"]
    write(f"{workdir}/p.csv", end.join(["1,2", "3,4", ""]))
    assert rows_of(read_delimited(spark, f"{workdir}/p.csv", PAIRS)) == [(1, 2), (3, 4)]
    write(f"{workdir}/t.csv", end.join(["1,Loops", ""]))
    assert rows_of(read_delimited(spark, f"{workdir}/t.csv", TITLES)) == [(1, "Loops")]
    os.makedirs(f"{workdir}/in/file=007")
    write(f"{workdir}/in/file=007/part.txt", end.join([" a,\"b\" ", "", "\tc"] + ["x"] * 5000 + [""]))
    lines = files.subtitle_folder_import(spark, f"{workdir}/in", f"{workdir}/out").orderBy("line_no").collect()
    assert [tuple(r) for r in lines[:3]] == [("007", 1, " a,\"b\" "), ("007", 2, ""), ("007", 3, "\tc")]
    assert len(lines) == 5003 == lines[-1].line_no


def test_ranking_and_keywords_round_trip_through_files(spark, sf001, workdir):
    t = Tables(spark, sf001)
    views = t.chapter_views.where("user_id IS NOT NULL AND chapter_id IS NOT NULL")
    views.selectExpr("concat_ws(',', user_id, chapter_id)").write.text(f"{workdir}/views-a.csv")
    t.chapters.selectExpr("concat_ws(',', chapter_id, course_id)").write.text(f"{workdir}/chapters.csv")
    titles = t.courses.where("title NOT LIKE '%,%' AND title NOT LIKE '%\\n%'")
    titles.selectExpr("concat(course_id, ',', title)").write.text(f"{workdir}/titles.csv")
    got = files.course_ranking_from_files(spark, f"{workdir}/views-*.csv", f"{workdir}/chapters.csv",
                                          f"{workdir}/titles.csv")
    assert rows_of(got) == rows_of(eng.course_ranking(views, t.chapters, titles))
    t.subtitles.select("line").write.option("lineSep", "\n").text(f"{workdir}/subs")
    t.boring_words.select("word").write.option("lineSep", "\n").text(f"{workdir}/stop")
    got = files.keyword_ranking_from_files(spark, f"{workdir}/subs", f"{workdir}/stop")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in words.keyword_ranking(spark, sf001).collect()]
    assert files.file_tokens(spark, f"{workdir}/subs").count() == words.subtitle_tokens(spark, sf001).count()


def test_landed_exports_are_read_once(spark, workdir):
    # made-up export lines, some of them deliberately broken
    lines = {"a.csv": ["1,2,2026-01-05 10:00:00", "", "x,2"], "b.csv": ["3, 4 ,later"], "c.csv": ["5,6", "7"]}
    want_views = {("a.csv", 1, 1, 2), ("b.csv", 1, 3, 4), ("c.csv", 1, 5, 6)}
    want_bad = {("a.csv", 2, ""), ("a.csv", 3, "x,2"), ("c.csv", 2, "7")}
    os.makedirs(f"{workdir}/plain")
    for names in (["a.csv", "b.csv"], ["c.csv"], []):  # the last run finds nothing new
        for name in names:
            write(f"{workdir}/plain/{name}", "\n".join(lines[name]) + "\n")
        rows = [(name, i + 1, line) for name in names for i, line in enumerate(lines[name])]
        (spark.createDataFrame(rows, "file string, line_no long, line string").write.mode("append")
         .partitionBy("file").json(f"{workdir}/numbered"))
        for kind in ("plain", "numbered"):
            ingest_export_files(spark, f"{workdir}/{kind}", f"{workdir}/{kind}-out", f"{workdir}/{kind}-state",
                                numbered=kind == "numbered")
    for kind in ("plain", "numbered"):
        views = ingested_views(spark, f"{workdir}/{kind}-out").collect()
        bad = quarantined_lines(spark, f"{workdir}/{kind}-out").collect()
        assert len(views) == 3 and {(r.file, r.line_no, r.user_id, r.chapter_id) for r in views} == want_views
        assert len(bad) == 3 and {(r.file, r.line_no, r.line) for r in bad} == want_bad


def test_in_memory_inputs(spark):
    from lectern.sources.memory import from_pairs, from_values
    from lectern.operators.numeric import summarize
    nums = from_values(spark, [35, 12, 90, 20], "number", "int")
    assert tuple(summarize(nums).first()) == (157, 4, 4)
    views = from_pairs(spark, [(14, 96), (13, 96), (13, 96)], "user_id", "chapter_id")
    assert views.distinct().count() == 2


def test_command_line_runs_a_job(spark, sf001, workdir, capsys):
    from lectern.__main__ import main
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "course_engagement_ranking:" in listed and "numeric_summary:" in listed
    assert main(["numeric_summary", "--input", sf001, "--output", f"{workdir}/summary"]) == 0
    write(f"{workdir}/text.txt", "spark joins the spark tables\n")
    write(f"{workdir}/stop.txt", "the\n")
    assert main(["keyword_ranking_from_files", "--input", f"{workdir}/text.txt", f"{workdir}/stop.txt",
                 "--output", f"{workdir}/words"]) == 0
    assert spark.read.parquet(f"{workdir}/words").count() == 3
    with pytest.raises(SystemExit):
        main(["file_tokens", "--input", "a", "b", "--output", f"{workdir}/never"])
    row = spark.read.parquet(f"{workdir}/summary").first()
    assert row.row_count == spark.read.parquet(f"{sf001}/numbers.parquet").count()
