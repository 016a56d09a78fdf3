"""Score texts by the probability of all their segmentations into subword pieces.

The model is a unigram model over the pieces of an existing vocabulary: a text
is a sequence of independently drawn pieces and an end. Many sequences spell
the same text, and its probability is the sum over all of them. Pieces do not
cross word ends, so that sum is found word by word, with a forward recursion in
log space over the word's lattice of pieces. It runs once per distinct word.

Each word of the training texts is a piece of its own as well, one more path
through its lattice, so that common words that the vocabulary lacks cost what
they should. Its count there is lowered by the share that words new to a text
make up (absolute discounting), and what that frees goes to the spelled paths.

The vocabulary's pieces start from the scores in its file and are re-estimated
from the corpus: each round counts how often each piece is expected in the
distinct training words, given the current probabilities. Words that are new to
the model resemble those more than they resemble the few common words.

Distinct words are counted over all texts. Words with at least a 2^-20 share of
all occurrences (so at most 2^20 words) are sent to every task; occurrences of
the others are joined with the word table.

Texts are read as words separated by spaces and the control characters 9 to 13,
with A-Z lower-cased. Null and empty texts have only their end. Repeated ids are
scored row by row. Words may have any length: those over ``LONGEST`` bytes are
worked through one by one, and their pieces are looked up block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.hashing import HashTable, Words, chunks, mix, prefix_sums
from lectern.session import stored

LONGEST = 192
LOOKED_UP = 4096
FREQUENT = 1 << 20
WORDS_AT_ONCE = 200_000


@dataclass
class PieceModel:
    """Pieces as bytes (a leading space marks the start of a word) and their log probabilities."""

    pieces: list[bytes]
    log_p: np.ndarray

    def __post_init__(self) -> None:
        data = np.frombuffer(b"".join(self.pieces), dtype=np.uint8)
        edges = np.concatenate([[0], np.cumsum([len(p) for p in self.pieces])])
        sums, inverse = prefix_sums(data)
        self.table = HashTable(mix((sums[edges[1:]] - sums[edges[:-1]]) * inverse[edges[:-1]]))
        self.longest = max(map(len, self.pieces))

    def word_scores(self, data: np.ndarray, offsets: np.ndarray,
                    weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word, and expected counts of the pieces if weights are given."""
        count = len(offsets) - 1
        spelled = np.full(len(data) + count, 32, dtype=np.uint8)
        spelled[np.arange(len(data)) + np.repeat(np.arange(1, count + 1), np.diff(offsets))] = data
        edges = offsets + np.arange(count + 1)
        start, length = edges[:-1], np.diff(edges)
        sums, inverse = prefix_sums(spelled)
        scores, expected = np.zeros(count), np.zeros(len(self.pieces))
        order = np.argsort(length, kind="stable")
        bounds = np.flatnonzero(np.diff(length[order], prepend=-1, append=-1))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            size = int(length[order[a]])
            if size > LONGEST:
                for row in order[a:b].tolist():
                    scores[row] = self._long_word(int(start[row]), size, sums, inverse,
                                                  None if weight is None else weight[row], expected)
                continue
            step = max(1, (1 << 20) // (size * min(size, self.longest)))
            for k in range(a, b, step):
                rows = order[k:min(k + step, b)]
                scores[rows] = self._lattice(start[rows], size, sums, inverse,
                                             None if weight is None else weight[rows], expected)
        return scores, expected

    def _lattice(self, start: np.ndarray, size: int, sums: np.ndarray, inverse: np.ndarray,
                 weight: np.ndarray | None, expected: np.ndarray) -> np.ndarray:
        """Forward recursion over words of one size; adds expected piece counts with weights."""
        longest = min(size, self.longest)
        at = start[:, None] + np.arange(size + 1)
        sum_at, inverse_at = sums[at], inverse[at]
        pieces, edge = [], []
        for n in range(1, longest + 1):
            hashes = mix((sum_at[:, n:] - sum_at[:, :-n]) * inverse_at[:, :-n])
            found = self.table.find(hashes.ravel()).reshape(hashes.shape)
            pieces.append(found)
            edge.append(np.where(found >= 0, self.log_p[found], -np.inf))
        ahead = np.full((len(start), size + 1), -np.inf)
        ahead[:, 0] = 0
        for j in range(1, size + 1):
            ahead[:, j] = _log_sum([ahead[:, j - n] + edge[n - 1][:, j - n]
                                    for n in range(1, min(j, longest) + 1)])
        total = ahead[:, size]
        if weight is not None:
            behind = np.full((len(start), size + 1), -np.inf)
            behind[:, size] = 0
            for i in range(size - 1, -1, -1):
                behind[:, i] = _log_sum([edge[n - 1][:, i] + behind[:, i + n]
                                         for n in range(1, min(size - i, longest) + 1)])
            for n in range(1, longest + 1):
                share = np.exp(ahead[:, :size + 1 - n] + edge[n - 1] + behind[:, n:] - total[:, None])
                row, place = np.nonzero(pieces[n - 1] >= 0)
                expected += np.bincount(pieces[n - 1][row, place], share[row, place] * weight[row],
                                        minlength=len(expected))
        return total

    def _long_word(self, start: int, size: int, sums: np.ndarray, inverse: np.ndarray,
                   weight: float | None, expected: np.ndarray) -> float:
        """The same for one long word. Only the sums up to and from each place are kept for all of it."""
        def ending(first: int) -> tuple[range, np.ndarray, np.ndarray]:
            """Places from ``first`` on, and the pieces that end there with their log probabilities,
            from the longest to the shortest."""
            places = range(first, min(first + LOOKED_UP, size + 1))
            end = np.array(places)[:, None]
            begin = end - np.arange(self.longest, 0, -1)
            at = start + np.maximum(begin, 0)
            hashes = mix((sums[start + end] - sums[at]) * inverse[at])
            found = np.where(begin >= 0, self.table.find(hashes.ravel()).reshape(hashes.shape), -1)
            return places, found, np.where(found >= 0, self.log_p[found], -np.inf)

        # Both have room before the word, so that every place has as many places before it.
        ahead = np.full(self.longest + size + 1, -np.inf)
        ahead[self.longest] = 0
        for first in range(1, size + 1, LOOKED_UP):
            places, _, log_p = ending(first)
            for j, edge in zip(places, log_p, strict=True):
                ahead[self.longest + j] = np.logaddexp.reduce(ahead[j:j + self.longest] + edge)
        total = ahead[-1]
        if weight is not None:
            behind = np.full(len(ahead), -np.inf)
            behind[-1] = 0
            for first in reversed(range(1, size + 1, LOOKED_UP)):
                places, found, log_p = ending(first)
                for j, edge in zip(reversed(places), log_p[::-1], strict=True):
                    before = behind[j:j + self.longest]
                    np.logaddexp(before, edge + behind[self.longest + j], out=before)
                row, place = np.nonzero(found >= 0)
                end = first + row
                share = np.exp(ahead[end + place] + log_p[row, place] + behind[self.longest + end] - total)
                expected += np.bincount(found[row, place], share * weight, minlength=len(expected))
        return float(total)


def _log_sum(terms: list[np.ndarray]) -> np.ndarray:
    terms = np.array(terms)
    top = terms.max(0)
    top[np.isneginf(top)] = 0
    with np.errstate(divide="ignore"):
        return top + np.log(np.exp(terms - top).sum(0))


def vocabulary_model(path: str) -> PieceModel:
    """The pieces of a sentencepiece vocabulary file, with probabilities from its scores.

    The file scores pieces by rank, best first, and a piece's probability starts
    as the inverse of its rank. Single bytes spell what no piece covers.
    """
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=path)
    ranks = {bytes([b]): float(len(vocabulary)) for b in range(256)}
    for k in range(len(vocabulary)):
        if vocabulary.is_control(k) or vocabulary.is_unknown(k) or vocabulary.is_byte(k):
            continue
        piece = vocabulary.id_to_piece(k).replace("▁", " ").encode()
        if b" " not in piece[1:]:
            ranks[piece] = min(ranks.get(piece, math.inf), 3 - vocabulary.get_score(k))
    weight = 1 / np.array(list(ranks.values()))
    return PieceModel(list(ranks), np.log(weight / weight.sum()))


def count_words(texts: DataFrame) -> DataFrame:
    """Distinct words of (text, held_out) with n (training occurrences) and total."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = ~batch["held_out"].to_numpy(zero_copy_only=False)
            hashes, counts, trained, words = [], [], [], []
            for at, data, offsets in chunks(batch["text"]):
                own = Words(data, offsets)
                if not len(own.hash):
                    continue
                h, first, which = np.unique(own.hash, return_index=True, return_inverse=True)
                hashes.append(h)
                counts.append(np.bincount(which))
                trained.append(np.bincount(which, train[at + own.rows()]))
                words += own.texts(first)
            if not hashes:
                continue
            h, first, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[k] for k in first.tolist()], pa.binary()).cast(pa.string()),
                 pa.array(np.bincount(which, np.concatenate(trained)).astype(np.int64)),
                 pa.array(np.bincount(which, np.concatenate(counts)).astype(np.int64))],
                names=["word", "n", "total"])

    return (texts.select("text", "held_out").mapInArrow(counted, "word string, n long, total long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to tables of many words, as the lattices are worked through by length."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= WORDS_AT_ONCE:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def reestimated(model: PieceModel, words: DataFrame) -> PieceModel:
    """The model with piece probabilities from their expected counts in the distinct training words."""
    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(model.pieces))
        for table in _gathered(batches):
            for _, data, offsets in chunks(table["word"]):
                total += model.word_scores(data, offsets, np.ones(len(offsets) - 1))[1]
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)),
                                          pa.array(total[total > 0])], ["piece", "n"])

    counts = (words.where("n > 0").select("word").mapInArrow(expected, "piece long, n double")
              .groupBy("piece").agg(F.sum("n").alias("n")).toArrow())
    weight = np.full(len(model.pieces), 0.01)
    weight[counts["piece"].to_numpy()] += counts["n"].to_numpy()
    return PieceModel(model.pieces, np.log(weight / weight.sum()))


@dataclass
class WordShares:
    """How training counts and spelling share the probability of a word.

    ``tokens`` training tokens (words and ends), ``distinct`` words among them;
    ``discount`` is taken from each word's count. One word and one end are added,
    so that no text is impossible, whatever the training texts are.
    """

    tokens: int
    distinct: int
    discount: float

    def word(self, n: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Log probability of words seen n times whose pieces have the log probability ``spelled``."""
        with np.errstate(divide="ignore"):
            seen = np.log(np.maximum(n - self.discount, 0))
        return (np.logaddexp(seen, math.log(self.discount * self.distinct + 1) + spelled)
                - math.log(self.tokens + 2))

    def end(self, n_texts: int) -> float:
        """Log probability of the end of a text."""
        return math.log((n_texts + 1) / (self.tokens + 2))


def scored_words(model: PieceModel, shares: WordShares, words: DataFrame) -> DataFrame:
    """The word table as (hash, n, total, log_p)."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            for at, data, offsets in chunks(table["word"]):
                part = table.slice(at, len(offsets) - 1).combine_chunks()
                log_p = shares.word(part["n"].to_numpy(), model.word_scores(data, offsets)[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(Words(data, offsets).hash.view(np.int64)),
                     *[part[c].combine_chunks() for c in ("n", "total")],
                     pa.array(log_p)], ["hash", "n", "total", "log_p"])

    return words.mapInArrow(scored, "hash long, n long, total long, log_p double")


def score_texts(documents: DataFrame, held_out: F.Column, vocabulary_path: str, text: str = "text",
                key: str = "doc_id", rounds: int = 2) -> DataFrame:
    """Score all texts with a model learned from those that ``held_out`` is false for.

    Returns key, held_out, n_tokens (words and the end), n_known (those seen in
    training), train_tokens, base_score (log10 probability under smoothed word
    frequencies) and score (log10 probability under the model of pieces and words).
    """
    read = documents.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                            F.col(text).alias("text"))
    words = stored(count_words(read), "words")
    n_texts = read.where("not held_out").count()
    sums = words.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.sum("total"),
                     F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    n_train = (sums[0] or 0) + n_texts
    n_distinct = sums[1] + (n_texts > 0)
    shares = WordShares(n_train, sums[1], (sums[3] + 1) / (sums[3] + 2 * sums[4] + 2))
    model = vocabulary_model(vocabulary_path)
    for _ in range(rounds):
        model = reestimated(model, words)
    known = stored(scored_words(model, shares, words), "scored-words")
    least = -(-(sums[2] or 0) // FREQUENT)
    frequent = known.where(F.col("total") >= least).select("hash", "n", "log_p").toArrow()
    below = math.log10(n_train + 0.5 * (n_distinct + 1))
    shared = documents.sparkSession.sparkContext.broadcast(
        (frequent["hash"].to_numpy().view(np.uint64), frequent["n"].to_numpy(),
         frequent["log_p"].to_numpy() / math.log(10)))
    end = (int(n_texts > 0), math.log10(n_texts + 0.5) - below, shares.end(n_texts) / math.log(10))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, n, log_p = shared.value
        table = HashTable(hashes)
        base = np.log10(n + 0.5) - below
        for batch in batches:
            for at, data, offsets in chunks(batch["text"]):
                own = Words(data, offsets)
                rows, count = own.rows(), len(offsets) - 1
                found = table.find(own.hash)
                hit = found >= 0
                row, place = rows[hit], found[hit]
                rare = np.concatenate([[0], np.cumsum(np.bincount(rows[~hit], minlength=count))])
                part = batch.slice(at, count)
                yield pa.RecordBatch.from_arrays([
                    part["key"], part["held_out"], pa.array(np.diff(own.first) + 1),
                    pa.array(np.bincount(row, n[place] > 0, minlength=count).astype(np.int64) + end[0]),
                    pa.array(np.bincount(row, base[place], minlength=count) + end[1]),
                    pa.array(np.bincount(row, log_p[place], minlength=count) + end[2]),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()),
                                             pa.array(own.hash[~hit].view(np.int64)))],
                    names=["key", "held_out", "n_tokens", "n_known", "base", "score", "rare"])

    kind = read.schema["key"].dataType.simpleString()
    partly = stored(read.mapInArrow(
        summed, f"key {kind}, held_out boolean, n_tokens long, n_known long, base double, "
                "score double, rare array<long>").withColumn("row", F.monotonically_increasing_id()),
        "partly-scored")
    rest = (partly.select("row", F.explode("rare").alias("hash")).join(known, "hash").groupBy("row")
            .agg(F.sum((F.col("n") > 0).cast("long")).alias("more_known"),
                 F.sum(F.log10(F.col("n") + 0.5) - F.lit(below)).alias("more_base"),
                 F.sum(F.col("log_p") / math.log(10)).alias("more_score")))

    def plus(part: str, more: str) -> F.Column:
        return F.col(part) + F.coalesce(more, F.lit(0))

    return partly.drop("rare").join(rest, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens", plus("n_known", "more_known").alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), plus("base", "more_base").alias("base_score"),
        plus("score", "more_score").alias("score"))
