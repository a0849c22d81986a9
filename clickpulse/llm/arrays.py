"""Numpy views of Arrow columns and vectorised hashing, for code inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES = 4 << 20


def map_texts(texts: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` in batches of a few MB, so that long texts don't add up in memory.

    The limit is a setting of the session and holds for its later work too.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return texts.mapInArrow(function, schema)


def text_buffers(column) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each row's offsets; null reads as empty."""
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    if not len(filled) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer row gets a range of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, stop
        start = stop


def mix64(x: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser of SplitMix64: spreads every input bit over the output."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run, where ``values`` holds the runs' 64-bit symbols end to end."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    powers = np.full(int(lengths.max()), 0x9E3779B97F4A7C13, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    return mix64(np.add.reduceat(values * powers[place], starts) + lengths.astype(np.uint64))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 rows: int = 20_000) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that never cut a group of equal ``keys``."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        cut = group_starts(table, keys)[-1]
        if cut:
            yield table.slice(0, cut)
        held, count = table.slice(cut).to_batches(), len(table) - cut
        rows = max(rows, 2 * count)
    if count:
        yield pa.Table.from_batches(held)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of each run of equal integer ``keys``."""
    new = np.zeros(len(table), bool)
    new[:1] = True
    for key in keys:
        column = table.column(key).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)
