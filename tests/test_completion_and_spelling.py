"""Score history, misspelt words, log templates and erasure on rows made up for the tests."""

import random
from datetime import date, datetime, timedelta

from lectern.operators.completion import next_courses, ranking_on, score_history
from lectern.operators.log_templates import log_templates
from lectern.operators.spelling import misspelt
from lectern.sources.erasable import ErasableTable

START = datetime(2026, 3, 1)
VIEW = "user_id bigint, chapter_id bigint, viewed_at timestamp_ntz"


def chapters_of(spark):
    """Courses 1, 2 and 3 with ten, two and two chapters."""
    rows = [(c, 1) for c in range(10)] + [(20, 2), (21, 2), (30, 3), (31, 3)]
    return spark.createDataFrame(rows, "chapter_id bigint, course_id bigint")


def views_of(spark, rows):
    return spark.createDataFrame([(u, c, START + timedelta(days=d)) for u, c, d in rows], VIEW)


def test_next_course_is_started_after_the_completion(spark):
    rows = [(1, 20, 0), (1, 21, 2), (1, 30, 2), (1, 0, 3), (1, 0, 9)]  # 3 begins with the completion, not after it
    rows += [(2, 20, 0), (2, 21, 1), (2, 31, 4), (2, 1, 4)]  # of two at the same time, the lower id
    rows += [(3, 20, 0), (3, 21, 0), (3, 30, 1), (3, 31, 2)]
    rows += [(4, 20, 0), (4, 21, 0), (5, 20, 0), (5, 30, 1)]  # 4 starts nothing later, 5 completes nothing
    found = {(r.course_id, r.next_course_id): (r.viewers, r.completions, r.share)
             for r in next_courses(views_of(spark, rows), chapters_of(spark)).collect()}
    assert found == {(2, 1): (2, 4, 0.5), (2, 3): (1, 4, 0.25)}


def test_score_falls_on_a_boundary_and_past_rankings_return(spark):
    rows = [(1, c, c) for c in range(10)] + [(1, 0, 40), (2, 20, 3), (2, 21, 5)]
    history = score_history(views_of(spark, rows), chapters_of(spark))
    day = date(2026, 3, 1)
    spans = [(r.valid_from - day, r.valid_to and r.valid_to - day, r.total_score)
             for r in history.where("course_id = 1").orderBy("valid_from").collect()]
    days = [0, 2, 4, 5, 8, 9]  # 1, 3, 5, 6, 9 and 10 of 10 chapters seen
    ends = [*[d - 1 for d in days[1:]], None]
    assert spans == [(timedelta(a), None if b is None else timedelta(b), s)
                     for a, b, s in zip(days, ends, [0, 2, 0, 4, 0, 10], strict=True)]
    titles = spark.createDataFrame([(1, "One"), (2, "Two")], "course_id bigint, title string")
    ranked = [[tuple(r) for r in ranking_on(history, titles, f"2026-03-{d:02}").collect()] for d in (2, 7, 31)]
    assert ranked == [[(1, "One", 0)], [(1, "One", 4), (2, "Two", 10)], [(1, "One", 10), (2, "Two", 10)]]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rnd, word, edits):
    for _ in range(edits):
        at, kind = rnd.randrange(len(word)), rnd.randrange(3)
        word = word[:at] + ("" if kind == 0 else rnd.choice("abc")) + word[at + (kind < 2):]
    return word


def test_misspelt_words_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(3)
    counts = {}
    for length in [3, 4, 5, 6, 8, 13, 14, 15, 16, 17, 18, 19, 20, 33, 90] * 4:
        word = "".join(rnd.choice("abc") for _ in range(length))
        counts[word] = rnd.choice([10, 50, 400])
        for edits in (1, 2, 2, 2, 3):
            counts.setdefault(edited(rnd, word, edits), rnd.choice([1, 2, 5, 40]))
    want = {}
    for a, n in counts.items():
        near = [(distance(a, b), -m, b) for b, m in counts.items()
                if len(a) >= 5 and m >= 10 * n and abs(len(a) - len(b)) <= 2]
        near = [x for x in near if x[0] <= 2]
        if near:
            want[a] = min(near)
    rows = spark.createDataFrame(list(counts.items()), "word string, occurrences bigint")
    assert len(want) > 100
    assert {r.word: (r.distance, -r.suggestion_occurrences, r.suggestion) for r in misspelt(rows).collect()} == want


def test_known_templates_come_back(spark):
    rnd = random.Random(4)
    names = [a + b for a in ("ada", "bo", "cy", "dee", "eli") for b in ("lin", "mar", "ra", "son", "ton", "vi")]
    forms = {
        "INFO": ["user {} signed in from {}", "upload by {} finished in 17 ms"],
        "ERROR": ["disk full on {}", "no answer from {} after 3 tries"],
    }
    lines = [(START, f"host{k % 3}", f"{level}: Sunday 1 March 0830 " + form.format(rnd.choice(names), rnd.choice(names)))
             for k in range(600) for level, some in forms.items() for form in some]
    lines += [(START, "host1", ""), (START, "host1", None), (START, None, "INFO: " + "long " * 5000)]
    found = {(r.level, r.template): (r.line_count, r.hosts) for r in log_templates(
        spark.createDataFrame(lines, "received_at timestamp_ntz, host string, line string")).collect()}
    want = {("INFO", "user <*> signed in from <*>"): (600, 3), ("INFO", "upload by <*> finished in <*> ms"): (600, 3),
            ("ERROR", "disk full on <*>"): (600, 3), ("ERROR", "no answer from <*> after <*> tries"): (600, 3),
            ("", ""): (1, 1), ("INFO", " ".join(["long"] * 5000)): (1, 0)}
    assert found == want


def test_erasure_leaves_other_files_alone(spark, workdir):
    rows = [(u, c) for u in range(200) for c in range(5)] + [(None, 1), (None, 1), (7, 1)]
    table = ErasableTable(spark, workdir + "/plays", "user_id bigint, chapter_id bigint", "user_id")
    assert table.rows().count() == 0
    table.replace(spark.createDataFrame(rows, table.schema).repartition(8))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.replace(table.rows())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    before, files = table.rows(), table.files()
    assert len(files) > 3
    accounts = spark.createDataFrame([(7,), (7,), (999,), (None,)], "user_id bigint")
    assert [tuple(r) for r in table.erase(accounts).collect()] == [(7, 6)]
    assert before.count() == len(rows)  # readers that began earlier
    left = sorted((r.user_id or -1, r.chapter_id) for r in table.rows().collect())
    assert left == sorted((u or -1, c) for u, c in rows if u != 7)
    assert len(set(files) & set(table.files())) >= len(files) - 2
    now = table.files()
    assert table.erase(accounts).count() == 0 and table.files() == now
    assert set(files) - set(now) <= set(table.replaced_files())
