"""Remove passages that already stand elsewhere in the corpus, sentence by sentence.

A sentence ends with a word that ends in ``.``, ``!`` or ``?`` (closing quotes
and brackets may follow), at a line break, or with the text. Around every
sentence the shortest runs of consecutive sentences are hashed that have at
least ``min_sentences`` sentences and ``min_words`` words: the one that starts
with it and the one that ends with it. So every sentence of a repeated passage
of that size lies in a run that repeats. Runs are joined over the whole corpus,
and a sentence is removed if it lies in a run that is not the first of its kind;
the first is the one in the smallest id, then the earliest in the text.

Words are compared with A-Z lower-cased and without regard to white space.
Null and empty texts stay as they are. Rows with equal id and text count as one
place and never remove each other's sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.hashing import Words, _powers, chunks, mix
from lectern.llm.tables import join_groups
from lectern.session import stored

_CLOSING = np.zeros(256, dtype=bool)
_CLOSING[[ord(c) for c in "\"')]}*_"]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".!?"]] = True


def sentence_starts(words: Words) -> np.ndarray:
    """Numbers of the words that begin a sentence, in the order of the chunk."""
    if not len(words.start):
        return np.empty(0, dtype=np.int64)
    last = words.end - 1
    closing = np.flatnonzero(_CLOSING[words.data[last]] & (last > words.start))
    while len(closing):
        last[closing] -= 1
        closing = closing[_CLOSING[words.data[last[closing]]] & (last[closing] > words.start[closing])]
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    begins = np.ones(len(words.start), dtype=bool)
    begins[1:] = _STOP[words.data[last[:-1]]] | (breaks[words.start[1:]] > breaks[words.end[:-1]])
    edges = words.first[:-1]
    begins[edges[edges < len(begins)]] = True
    return np.flatnonzero(begins)


def sentence_runs(words: Words, starts: np.ndarray, min_sentences: int,
                  min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, first sentence, last sentence, hash) of the runs; sentences count from the row's first."""
    n = len(starts)
    ends = np.append(starts[1:], len(words.start))
    row = np.searchsorted(words.first, starts, side="right") - 1
    first = np.searchsorted(row, np.arange(len(words.first)))
    index = np.arange(n)
    forward = np.maximum(index + min_sentences - 1,
                         np.searchsorted(ends, starts + min_words, side="left"))
    back = np.minimum(index - min_sentences + 1,
                      np.searchsorted(starts, ends - min_words, side="right") - 1)
    begin = np.concatenate([index, back])
    end = np.concatenate([forward, index])
    inside = (begin >= first[row[np.maximum(end, 0) % max(n, 1)]]) & (end < n)
    begin, end = begin[inside], end[inside]
    same = row[begin] == row[end]
    pairs = np.unique(np.stack([begin[same], end[same]], axis=1), axis=0)
    begin, end = pairs[:, 0], pairs[:, 1]
    power, inverse = _powers(max(1 << len(words.hash).bit_length(), 1 << 21))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64),
                           np.cumsum(words.hash * power[:len(words.hash)])])
    hashes = mix((sums[ends[end]] - sums[starts[begin]]) * inverse[starts[begin]])
    own = row[begin]
    return own, begin - first[own], end - first[own], hashes


def remove_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id",
                   min_sentences: int = 2, min_words: int = 20) -> DataFrame:
    """The documents without repeated passages.

    Keeps all columns, with ``text`` cleaned, and adds removed_sentences (array
    of their numbers in the original text, null if none).
    """
    place = F.xxhash64(F.col(key), F.col(text))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in chunks(batch["text"]):
                words = Words(data, offsets)
                if len(words.start):
                    row, begin, end, hashes = sentence_runs(words, sentence_starts(words),
                                                            min_sentences, min_words)
                    rows = pa.array(row + at)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes.view(np.int64)), batch["key"].take(rows),
                         batch["place"].take(rows), pa.array(begin, pa.int32()),
                         pa.array(end, pa.int32())], names=["run", "key", "place", "begin", "end"])

    read = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), place.alias("place"))
    kind = read.schema["key"].dataType.simpleString()
    found = read.mapInArrow(runs, f"run long, key {kind}, place long, begin int, end int")
    repeated = stored(
        found.groupBy("run").agg(F.count("*").alias("n"),
                                 F.min(F.struct("key", "place", "begin")).alias("first"))
        .where("n > 1").select("run", "n", F.col("first.place").alias("first_place"),
                               F.col("first.begin").alias("first_begin")), "repeated-runs")
    later = join_groups(found.drop("key"), repeated, ["run"], "n", "place").where(
        (F.col("place") != F.col("first_place")) | (F.col("begin") != F.col("first_begin")))
    removed = (later.select("place", F.explode(F.sequence("begin", "end")).alias("sentence"))
               .groupBy(F.col("place").alias("removed_place"))
               .agg(F.sort_array(F.collect_set("sentence")).alias("removed_sentences")))
    names = documents.columns
    joined = documents.join(removed, place == F.col("removed_place"), "left")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text].to_pylist()
            for at in np.flatnonzero(batch["removed_sentences"].is_valid()):
                texts[at] = without_sentences(texts[at], batch["removed_sentences"][at].as_py())
            arrays = [pa.array(texts, pa.string()) if n == text else batch[n] for n in names]
            yield pa.RecordBatch.from_arrays([*arrays, batch["removed_sentences"]],
                                             names=[*names, "removed_sentences"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return joined.select(*names, "removed_sentences").mapInArrow(
        cleaned, schema + ", removed_sentences array<int>")


def without_sentences(text: str, removed: list[int]) -> str:
    """A text without some of its sentences, each cut up to the start of the next."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    words = Words(data, np.array([0, len(data)]))
    starts = words.start[sentence_starts(words)]
    edges = np.append(starts, len(data)).tolist()
    drop = set(removed)
    raw = data.tobytes()
    kept = [raw[a:b] for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if k not in drop]
    return (raw[:edges[0]] + b"".join(kept)).decode().rstrip()
