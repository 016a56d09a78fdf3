"""What pairs of items have in common, summed over the groups that hold both.

The pairs of a group grow with the square of its size, so they are neither
shuffled nor kept as rows. Items are dealt into blocks, and each group sends its
items of two blocks as two lists. All lists of the same two blocks meet in one
task, which adds them up in a grid of bounded size and returns finished sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.keyed import pairs_within_groups
from lectern.session import spread, stored

#: Lists that make more pairs than this are added one by one, shorter ones together.
LONG = 256
#: Cells of a grid that are turned into rows at a time.
BAND = 1 << 18


def pair_sums(df: DataFrame, group: str, item: str, weight: str | None = None, block: int = 2048) -> DataFrame:
    """For every unordered pair of items that share a group, the number of groups
    they share: (item_a, item_b, total) with item_a < item_b. With ``weight``, a
    positive whole number, the sum of the products of both weights instead.

    ``df`` holds one row per (group, item). It is read twice and should be a
    stored table. A task holds one grid of about ``block`` x ``block`` sums."""
    items = df.select(item).distinct().count()
    # Few items are cut finer, so that there is work for many tasks.
    blocks = max(32, -(-items // block))
    entry = F.struct(F.col(item).alias("item"), (F.col(weight) if weight else F.lit(1)).cast("long").alias("weight"))
    lists = stored(df.dropna(subset=[group, item])
                   .groupBy(group, F.pmod(F.xxhash64(item), F.lit(blocks)).alias("block"))
                   .agg(F.collect_list(entry).alias("entries")), "item-lists")
    inside = lists.where(F.size("entries") > 1).select(
        F.col("block").alias("block_a"), F.col("block").alias("block_b"),
        F.col("entries").alias("entries_a"), F.col("entries").alias("entries_b"))
    both = inside.unionByName(pairs_within_groups(lists, group, "block", "entries").drop(group))
    cells = both.select((F.col("block_a") * blocks + F.col("block_b")).alias("cell"), "entries_a", "entries_b")
    kind = df.schema[item].dataType.simpleString()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, grid = None, None
        for batch in batches:
            cell = batch["cell"].to_numpy()
            ends = [*np.flatnonzero(np.diff(cell)) + 1, len(cell)] if len(cell) else []
            start = 0
            for end in ends:
                if cell[start] != current:
                    if grid is not None:
                        yield from grid.rows(item)
                    current, grid = cell[start], _Grid()
                part = batch.slice(start, end - start)
                grid.add(part["entries_a"], part["entries_b"])
                start = end
        if grid is not None:
            yield from grid.rows(item)

    return (spread(cells, "cell").sortWithinPartitions("cell")
            .mapInArrow(summed, f"`{item}_a` {kind}, `{item}_b` {kind}, total long"))


class _Side:
    """The items of one block, numbered as they come."""

    def __init__(self) -> None:
        self.places: dict = {}
        self.type: pa.DataType | None = None

    def read(self, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First entry and length of each list; place and weight of each entry."""
        items, weights = lists.flatten().flatten()
        self.type = items.type
        values, of = np.unique(items.to_numpy(zero_copy_only=False), return_inverse=True)
        places = np.array([self.places.setdefault(v, len(self.places)) for v in values.tolist()], np.int64)
        length = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        return np.cumsum(length) - length, length, places[of], weights.to_numpy()

    def names(self) -> np.ndarray:
        return pa.array(list(self.places), self.type).to_numpy(zero_copy_only=False)


class _Grid:
    """Sums for two blocks: a row for each item of one, a column for each of the other."""

    def __init__(self) -> None:
        self.left, self.right = _Side(), _Side()
        self.sums = np.zeros((64, 64), np.int64)

    def add(self, left: pa.ListArray, right: pa.ListArray) -> None:
        """Add every pair of an entry on the left and one on the right of the same row."""
        a, n_a, row, weight_a = self.left.read(left)
        b, n_b, column, weight_b = self.right.read(right)
        self._grow(len(self.left.places), len(self.right.places))
        pairs = n_a * n_b
        for i in np.flatnonzero(pairs > LONG):
            one, other = slice(a[i], a[i] + n_a[i]), slice(b[i], b[i] + n_b[i])
            # No item is twice in a list, so no cell is met twice here.
            self.sums[row[one, None], column[other]] += weight_a[one, None] * weight_b[other]
        short = np.flatnonzero(pairs <= LONG)
        pairs = pairs[short]
        of = np.repeat(short, pairs)
        k = np.arange(len(of)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        one, other = a[of] + k // n_b[of], b[of] + k % n_b[of]
        np.add.at(self.sums.reshape(-1), row[one] * self.sums.shape[1] + column[other],
                  weight_a[one] * weight_b[other])

    def _grow(self, rows: int, columns: int) -> None:
        high, wide = self.sums.shape
        if rows > high or columns > wide:
            larger = np.zeros((max(high, 2 * rows) if rows > high else high,
                               max(wide, 2 * columns) if columns > wide else wide), np.int64)
            larger[:high, :wide] = self.sums
            self.sums = larger

    def rows(self, item: str) -> Iterator[pa.RecordBatch]:
        left, right = self.left.names(), self.right.names()
        step = max(1, BAND // max(1, len(right)))
        same = self.left.places.keys() == self.right.places.keys()
        for top in range(0, len(left), step):
            band = self.sums[top:min(top + step, len(left)), :len(right)]
            i, j = np.divmod(np.flatnonzero(band != 0), len(right))
            a, b, total = left[top + i], right[j], band[i, j]
            first = a < b
            if same:  # one block with itself: each pair is there in both orders
                a, b, total = a[first], b[first], total[first]
            else:
                a, b = np.where(first, a, b), np.where(first, b, a)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, self.left.type), pa.array(b, self.left.type), pa.array(total)],
                names=[f"{item}_a", f"{item}_b", "total"])
