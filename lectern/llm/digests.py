"""SHA-256 digests of ordered rows, one for each group, in bounded memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def joined_sha256(rows: DataFrame, keys: list[str], order: list[str], piece: Column, separator: str) -> DataFrame:
    """The digest of each group's pieces, joined in order: the keys and ``sha256`` (lower-case hex).

    Rows pass one after the other, so a group of any length needs no more
    memory than a short one. A null piece counts as empty.
    """
    sorted_rows = (rows.select(*keys, *order, piece.alias("piece")).repartition(*keys)
                   .sortWithinPartitions(*keys, *order).select(*keys, "piece"))
    schema = sorted_rows.select(*keys).withColumn("sha256", F.lit("")).schema
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, types = None, None, None
        for batch in batches:
            types = types or [*[batch.schema.field(k).type for k in keys], pa.string()]
            done = []
            for *key, text in zip(*(column.to_pylist() for column in batch.columns)):
                if key != current:
                    if state is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                else:
                    state.update(between)
                state.update((text or "").encode())
            yield _batch(done, types, keys)
        if state is not None:
            yield _batch([(*current, state.hexdigest())], types, keys)

    return sorted_rows.mapInArrow(digest, schema)


def _batch(rows: list[tuple], types: list[pa.DataType], keys: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*keys, "sha256"])
