"""Pack tokenised documents into training sequences of a fixed length.

The packing follows the linear grouping scheme for bin packing. Lengths are
whole numbers up to the sequence length, so everything that has to be decided
is decided on the table of how many pieces have each length, however many
documents there are:

1. large pieces, sorted by length, are dealt into groups of equal cardinality,
   and each counts as long as the longest of its group;
2. sequences are composed from these few sizes, each time the fullest
   composition, used as often as the pieces last;
3. actual pieces take the places, which leaves the room they were rounded by;
4. small pieces, and large ones left over, go where they fit best.

The outcome is a list of ranges such as "pieces 100 to 250 of length 700 go to
sequences 4000 to 4150 at offset 1200". Tasks look up each piece there by its
number among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.hashing import _SPACE, chunks, mix, prefix_sums
from lectern.session import stored

# White space beyond ASCII that an ASCII white space character follows. A
# tokenizer takes both as one run, so such texts are not cut into units.
_MIXED_SPACE = re.compile(
    rb"(?:\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)[\t-\r ]")


class UnitEncoder:
    """Encode texts with a byte-level BPE tokenizer, remembering units seen before.

    A unit is a run of white space with the run of other characters after it.
    The tokenizer never joins characters across the start of a unit, so a
    text's ids are those of its units in turn. At most ``max_units`` are kept.
    """

    def __init__(self, path: str, max_units: int = 500_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():  # one character stands for one byte
            self.n_bytes[number] = len(token)
        self.max_units = max_units
        self.known: dict[int, bytes] = {}

    def _encode_units(self, units: list[bytes]) -> list[bytes]:
        """The ids of single units, encoded as one text where that gives the same."""
        text = b"".join(units)
        joined = all(_SPACE[u[0]] and not _SPACE[u[-1]] for u in units[1:])
        if not joined or _SPACE[units[0][-1]] or _MIXED_SPACE.search(text):
            return [np.array(e.ids, dtype="<u4").tobytes() for e in
                    self.tokenizer.encode_batch([u.decode() for u in units],
                                                add_special_tokens=False)]
        ids = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids
        ids = np.array(ids, dtype="<u4")
        ends = np.cumsum(np.fromiter(map(len, units), dtype=np.int64, count=len(units)))
        cuts = [0, *((np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1) * 4).tolist()]
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a chunk, and where each text's begin."""
        if not len(data):
            return np.empty(0, dtype="<u4"), np.zeros(len(offsets), dtype=np.int64)
        raw = data.tobytes()
        space = _SPACE[data]
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        for found in _MIXED_SPACE.finditer(raw):
            row = np.searchsorted(offsets, found.start(), side="right") - 1
            begins[offsets[row]:offsets[row + 1]] = False
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        sums, inverse = prefix_sums(data)
        hashes, first, which = np.unique(mix((sums[end] - sums[start]) * inverse[start]),
                                         return_index=True, return_inverse=True)
        keys = hashes.tolist()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        if len(self.known) + len(new) > self.max_units:
            self.known.clear()
            new = range(len(keys))
        usual, odd = [], []
        for k, s, e in zip(new, start[first[new]].tolist(), end[first[new]].tolist(), strict=True):
            unit = raw[s:e]
            (usual if _SPACE[unit[0]] and not _SPACE[unit[-1]] else odd).append((keys[k], unit))
        for part in (usual, odd):
            if part:
                names, units = zip(*part, strict=True)
                self.known.update(zip(names, self._encode_units(list(units)), strict=True))
        parts = [self.known[h] for h in keys]
        ids = np.frombuffer(b"".join(parts), dtype="<u4")
        length = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
        place = np.cumsum(length) - length
        count = length[which]
        total = np.concatenate([[0], np.cumsum(count)])
        at = np.arange(total[-1]) + np.repeat(place[which] - total[:-1], count)
        return ids[at], total[np.searchsorted(start, offsets)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> UnitEncoder:
    return UnitEncoder(path)


def piece_starts(length: int, capacity: int) -> range:
    """Where a document's pieces begin: all but the first are full, the first has the rest."""
    rest = length % capacity
    return range(0, length, capacity) if not rest else range(rest - capacity, length, capacity)


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, text: str = "text",
                 key: str = "doc_id", end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns key, piece (from 0), start (ids of the document before it), length
    and ids_crc32 (checksum of the ids as little-endian 32-bit numbers), with
    ``with_ids`` also the ids. A null or empty text has the end id alone.
    """
    ending = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for row, data, offsets in chunks(batch["text"]):
                ids, first = encoder.encode(data, offsets)
                raw, first = ids.tobytes(), first.tolist()
                rows, pieces, starts, lengths, sums, held = [], [], [], [], [], []
                for r in range(len(first) - 1):
                    own = raw[4 * first[r]:4 * first[r + 1]] + ending
                    size = len(own) // 4
                    for piece, at in enumerate(piece_starts(size, capacity)):
                        part = own[4 * max(at, 0):4 * (at + capacity)]
                        rows.append(row + r)
                        pieces.append(piece)
                        starts.append(max(at, 0))
                        lengths.append(len(part) // 4)
                        sums.append(zlib.crc32(part))
                        if with_ids:
                            held.append(np.frombuffer(part, dtype="<u4").astype(np.int32))
                columns = [batch["key"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                           *[pa.array(x, pa.int64()) for x in (starts, lengths, sums)]]
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(held, pa.list_(pa.int32()))] * with_ids,
                    names=[key, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

    columns = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = (f"`{key}` " + columns.schema["key"].dataType.simpleString()
              + ", piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)
    return columns.mapInArrow(cut, schema)


class SequencePlan:
    """Ranges of pieces of one length and the sequences and offset they go to."""

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 800,
                 small: float = 0.3) -> None:
        self.capacity, self.sequences = capacity, 0
        self.placed: list[tuple[int, int, int, int, int]] = []
        self.used = dict.fromkeys(counts, 0)
        self.left = {k: n for k, n in sorted(counts.items(), reverse=True) if n}
        self.room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.open = 0
        self._compose(self._grouped(groups, int(small * capacity)))
        self._best_fit()
        rows = np.array(sorted(self.placed), dtype=np.int64).reshape(-1, 5)
        self.length, self.rank, self.sequence, self.offset, self.count = rows.T

    def _grouped(self, groups: int, small: int) -> list[list[list[int]]]:
        """Large pieces as groups of equal cardinality, each a list of [length, pieces]."""
        large = [(k, n) for k, n in self.left.items() if k > small]
        each = max(1, -(-sum(n for _, n in large) // groups))
        out: list[list[list[int]]] = [[]]
        space = each
        for length, n in large:
            while n:
                if not space:
                    out.append([])
                    space = each
                take = min(n, space)
                out[-1].append([length, take])
                n, space = n - take, space - take
        return [g for g in out if g]

    def _take(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.placed.append((length, self.used[length], sequence, offset, n))
        self.used[length] += n
        self.left[length] -= n

    def _add_room(self, size: int, sequence: int, n: int) -> None:
        self.room[size].append((sequence, n))
        self.open |= 1 << size

    def _fullest(self, sizes: list[int], counts: list[int]) -> list[int]:
        """Places by group of the fullest composition that holds the first group left."""
        first = next(k for k, n in enumerate(counts) if n)
        space = self.capacity - sizes[first]
        reached = np.zeros(space + 1, dtype=bool)
        reached[0] = True
        last = np.full(space + 1, -1)
        for k, size in enumerate(sizes):
            for _ in range(min(counts[k] - (k == first), space // size)):
                new = np.flatnonzero(reached[:-size] & ~reached[size:]) + size
                if not len(new):
                    break
                reached[new] = True
                last[new] = k
            if reached[space]:
                break
        at = int(np.flatnonzero(reached)[-1])
        places = [0] * len(sizes)
        places[first] = 1
        while at:
            places[last[at]] += 1
            at -= sizes[last[at]]
        return places

    def _compose(self, groups: list[list[list[int]]]) -> None:
        sizes = [g[0][0] for g in groups]
        counts = [sum(n for _, n in g) for g in groups]
        while any(counts):
            places = self._fullest(sizes, counts)
            times = min(c // p for c, p in zip(counts, places, strict=True) if p)
            slots = [k for k, p in enumerate(places) for _ in range(p)]
            taken: dict[int, list[list[int]]] = {k: [] for k in set(slots)}
            for k in taken:
                need = times * places[k]
                counts[k] -= need
                while need:
                    head = groups[k][0]
                    take = min(need, head[1])
                    taken[k].append([head[0], take])
                    need, head[1] = need - take, head[1] - take
                    if not head[1]:
                        groups[k].pop(0)
            done = 0
            while done < times:
                # As many sequences as get pieces of the same lengths in every place.
                heads: list[tuple[int, int]] = []
                run = times - done
                for k in taken:
                    n = places[k]
                    length, have = taken[k][0]
                    if have >= n:
                        run = min(run, have // n)
                        heads.append((k, n))
                    else:
                        run = 1
                        heads.append((k, n))
                at = 0
                for k, n in heads:
                    need = n
                    while need:
                        length, have = taken[k][0]
                        here = need if have >= need * run else min(need, max(1, have // run))
                        for _ in range(here):
                            self._take(length, run, self.sequences, at)
                            at += length
                        taken[k][0][1] -= here * run
                        need -= here
                        if not taken[k][0][1]:
                            taken[k].pop(0)
                self._add_room(self.capacity - at, self.sequences, run)
                self.sequences += run
                done += run

    def _best_fit(self) -> None:
        for length in list(self.left):
            while n := self.left[length]:
                fitting = self.open >> length
                if not fitting:
                    more = -(-n // (self.capacity // length))
                    self._add_room(self.capacity, self.sequences, more)
                    self.sequences += more
                    continue
                size = length + (fitting & -fitting).bit_length() - 1
                sequence, have = self.room[size].pop()
                take = min(n, have)
                if have > take:
                    self.room[size].append((sequence + take, have - take))
                if not self.room[size]:
                    self.open &= ~(1 << size)
                self._take(length, take, sequence, self.capacity - size)
                self._add_room(size - length, sequence, take)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their numbers (from 0) within their length."""
        bits = 44
        at = np.searchsorted((self.length << bits) | self.rank, (length << bits) | rank,
                             side="right") - 1
        return self.sequence[at] + rank - self.rank[at], self.offset[at]


def numbered_within(df: DataFrame, group: str, order: list[str], counts: dict[int, int],
                    rows_per_task: int = 2000) -> DataFrame:
    """Number the rows of each group from 0 (column rank), large groups in many parts."""
    parts = max(1, -(-max(counts.values(), default=1) // rows_per_task))
    df = df.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = (df.groupBy(group, "part").agg(F.count("*").alias("n"))
            .select(group, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    inside = Window.partitionBy(group, "part").orderBy(*order)
    return (df.withColumn("own", F.row_number().over(inside) - 1).join(base, [group, "part"])
            .withColumn("rank", F.col("own") + F.col("base")).drop("part", "own", "base"))


def pack_pieces(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add sequence_id and offset to pieces with a length from 1 to ``capacity``.

    ``pieces`` is read several times and should be a stored table; ``order``
    names the columns that tell its rows apart.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = SequencePlan(counts, capacity)
    ranked = numbered_within(pieces, "length", order, counts)
    names = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.find(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in names], pa.array(sequence), pa.array(offset)],
                names=[*names, "sequence_id", "offset"])

    return (ranked.select(*names, F.col("rank").cast("long"))
            .mapInArrow(placed, schema + ", sequence_id long, offset long"))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokenise, cut and pack documents: one row per piece with its sequence and offset."""
    pieces = stored(token_pieces(documents, tokenizer_path, capacity, text, key), "token-pieces")
    return pack_pieces(pieces, capacity, [key, "piece"])
