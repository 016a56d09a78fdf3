"""The job catalog: every end-to-end job by name, for the command line."""

from lectern.plans import activity, audience, engagement, files, learning, lectures, logs, numeric, words
from lectern.streaming import logs as stream_logs
from lectern.streaming import views as stream_views
from lectern.streaming import words as stream_words

JOBS = {
    name: getattr(module, name)
    for module in (engagement, words, logs, numeric, activity, learning, lectures, audience, stream_views, stream_logs, stream_words)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "base_dir")
}

# Jobs over plain files: each takes one path or pattern for each argument after the session.
FILE_JOBS = {
    "course_ranking_from_files": (files.course_ranking_from_files, ["VIEWS", "CHAPTERS", "TITLES"]),
    "keyword_ranking_from_files": (files.keyword_ranking_from_files, ["TEXT", "STOP_WORDS"]),
    "course_report_from_files": (files.course_report_from_files, ["VIEWS", "CHAPTERS", "TITLES"]),
    "keyword_report_from_files": (files.keyword_report_from_files, ["TEXT", "STOP_WORDS"]),
    "file_tokens": (files.file_tokens, ["TEXT"]),
}
