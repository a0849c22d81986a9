"""Passages that repeat across documents, by digests of chunks that the text itself cuts.

A gear hash rolls over the text, and the text is cut where it is the smallest of
its neighbourhood. An insertion thus moves the cuts next to it and no others. A
chunk reaches from one cut to another, so its length varies, and chunks overlap.
Digests of chunks name the earliest document that has them; the two texts are
then compared byte by byte, which gives the whole passage and proves that the
earlier document holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickpulse.llm.arrays import map_texts, mix64, row_slices, text_buffers
from clickpulse.session import reliable_checkpoint

WORD = 8          # bytes that are hashed at once
GEARS = (mix64(np.arange(256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
SLICE_BYTES = 1 << 20


def _sliding(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:  # over 2n values from two results over n values
        values, reach = extreme(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return extreme(values[:-rest], values[rest:]) if rest else values


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash of the ``WORD`` bytes from each place on.

    Every byte shifts the hash by four bits and adds its gear, so a byte has left
    it after eight more; doubling gives all places at once.
    """
    rolled, reach = GEARS[data], 1
    while reach < WORD:
        rolled, reach = (rolled[:-reach] << np.uint32(4 * reach)) + rolled[reach:], 2 * reach
    return rolled


def _cut_places(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> np.ndarray:
    """Where the texts are cut; every text that isn't empty is cut at its start."""
    first = offsets[:-1][np.diff(offsets) > 0]
    if len(data) < min_bytes:
        return first
    window = min_bytes - min_bytes // 2 + 1
    marks = _gear_hashes(data) | np.uint32(1)
    marks[(data[:len(marks)] & 0xC0) == 0x80] = np.uint32(0xFFFFFFFF)  # never cut inside a character
    long = np.diff(offsets) >= min_bytes
    edges = np.zeros(len(data) + 1, np.int8)  # so a window sees bytes of one text alone
    edges[offsets[:-1][long]] += 1
    edges[offsets[1:][long] - min_bytes + 1] -= 1
    inside = np.cumsum(edges[:len(data) - min_bytes + 1], dtype=np.int8) > 0
    lowest = np.where(inside, _sliding(np.minimum, marks, window)[:len(inside)], np.uint32(0))
    best = _sliding(np.maximum, np.pad(lowest, window - 1), window)
    places = np.flatnonzero(best == marks[:len(best)])
    # Text that repeats itself has equal marks all along: one in each window is enough.
    row = np.searchsorted(offsets, places, "right") - 1
    block = (places - offsets[row]) // window
    again = (marks[places[1:]] == marks[places[:-1]]) & (block[1:] == block[:-1]) & (row[1:] == row[:-1])
    return np.union1d(first, places[np.append(True, ~again)[:len(places)]])


def _digests(words: np.ndarray, starts: np.ndarray, stops: np.ndarray, least: int) -> np.ndarray:
    """A 64-bit hash of each chunk, of its first and its last ``least`` bytes and its length."""
    digest = (stops - starts).astype(np.uint64)
    for place in [*range(0, least - WORD, WORD), least - WORD]:
        digest = mix64(digest ^ words[starts + place])
        digest = mix64(digest ^ words[stops - WORD - place])
    return digest


def text_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 128) -> DataFrame:
    """``doc_id, start, size, digest, again`` of every chunk; places and sizes are UTF-8 bytes.

    A chunk reaches from each cut to the first cut, or the end of the text, at
    least ``min_bytes // 2`` bytes further on; where there is none, no chunk
    starts. Of chunks that end at one place only the shortest is kept: whatever
    holds another of them holds it too. ``again`` marks chunks that the text had
    before.
    """
    least = min_bytes // 2

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            ids = batch.column(0).to_numpy()
            for a, b in row_slices(offsets, SLICE_BYTES):
                own, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                cuts = _cut_places(own, bounds, min_bytes)
                row = np.searchsorted(bounds, cuts, "right") - 1
                chunk = bounds[row + 1] - cuts >= least
                starts, row = cuts[chunk], row[chunk]
                if not len(starts):
                    continue
                stops = np.append(cuts, len(own))[np.searchsorted(cuts, starts + least)]
                inner = np.append(stops[1:] != stops[:-1], True)
                starts, stops, row = starts[inner], stops[inner], row[inner]
                words = np.ndarray(len(own) - WORD + 1, np.uint64, own, strides=(1,))
                digest = _digests(words, starts, stops, least)
                order = np.lexsort((starts, digest, row))
                again = np.zeros(len(starts), bool)
                again[order[1:]] = (digest[order[1:]] == digest[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[a + row]), pa.array((starts - bounds[row]).astype(np.int32)),
                     pa.array((stops - starts).astype(np.int32)), pa.array(digest.view(np.int64)), pa.array(again)],
                    ["doc_id", "start", "size", "digest", "again"])

    if min_bytes < 2 * WORD:
        raise ValueError(f"min_bytes must be {2 * WORD} at least")
    return map_texts(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")),
                     chunks, "doc_id long, start int, size int, digest long, again boolean")


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many bytes are equal from the start on."""
    at, step, most = 0, 256, min(len(a), len(b))
    while at < most:
        stop = min(at + step, most)
        differ = a[at:stop] != b[at:stop]
        if differ.any():
            return at + int(differ.argmax())
        at, step = stop, 2 * step
    return most


def _common_passages(text: np.ndarray, earlier: np.ndarray, seeds: list[tuple[int, int]],
                     min_bytes: int) -> Iterator[tuple[int, int]]:
    """Start and end in ``text`` of what both texts hold around places where they agree."""
    reached = 0
    for place, other in sorted(seeds):
        if place + min_bytes // 2 <= reached:
            continue
        start = place - _agreeing(text[:place][::-1], earlier[:other][::-1])
        end = reached = max(reached, place + _agreeing(text[place:], earlier[other:]))
        while start < end and text[start] & 0xC0 == 0x80:  # whole characters
            start += 1
        while start < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        if end - start >= min_bytes:
            yield start, end


def repeated_passages(docs: DataFrame, min_bytes: int = 128, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id, start, end, first_doc_id`` of each passage that a smaller id also holds.

    ``start`` and ``end`` are UTF-8 bytes. ``first_doc_id`` is the smallest id
    that holds the whole passage. Where no earlier document holds all of a
    stretch, it is reported in parts, which can overlap; so is one that a later
    document holds whole but smaller ids hold piece by piece. What repeats
    inside one document only isn't reported. Rows that share an id are one
    document; rows without an id, null and empty texts have no passages.
    """
    chunks = text_chunks(docs, id_col, text_col, min_bytes)
    # Stored apart from its shuffle, so that the join can split the rows of a digest that very many texts hold.
    shared = reliable_checkpoint(chunks.where("not again").groupBy("digest").count().where("count > 1").select("digest"))
    seeds = reliable_checkpoint(chunks.select("doc_id", "start", "digest").join(shared, "digest"))
    holders = reliable_checkpoint(
        seeds.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"),
                                    F.min_by("start", "doc_id").alias("first_start"))
        .where("first_doc_id < last").drop("last"))
    pairs = (seeds.join(holders, "digest").where("doc_id > first_doc_id").groupBy("doc_id", "first_doc_id")
             .agg(F.collect_set(F.struct("start", "first_start")).alias("seeds"),
                  F.min(F.col("first_start") - F.col("start")).alias("least"), F.max(F.col("first_start") - F.col("start")).alias("most")))
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    # Only what can lie beside the later text is taken of the earlier one, which may be much longer.
    skipped = F.greatest(F.col("least"), F.lit(0))
    beside = F.substring("text", skipped + 1, F.col("most") + F.octet_length("later") - skipped)
    # Both joins read the texts under the same names, so that Spark shuffles them once.
    later = pairs.join(texts, "doc_id").withColumnsRenamed({"doc_id": "later_doc_id", "text": "later"})
    both = (later.join(texts, F.col("first_doc_id") == F.col("doc_id"))
            .select("later_doc_id", "first_doc_id", "seeds", skipped.alias("skipped"), "later", beside.alias("earlier")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, first, places, skip, text, earlier in zip(*batch.columns):
                places = [(s["start"], s["first_start"] - skip.as_py()) for s in places.as_py()]
                text, earlier = (np.frombuffer(t.as_buffer(), np.uint8) for t in (text, earlier))
                found += [(doc_id.as_py(), *span, first.as_py()) for span in _common_passages(text, earlier, places, min_bytes)]
            if found:
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)],
                                                 ["doc_id", "start", "end", "first_doc_id"])

    before = (Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "first_doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (map_texts(both, compare, "doc_id long, start int, end int, first_doc_id long")
            .withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
            .where("end > reached").drop("reached"))


@F.pandas_udf(StringType())
def _without(text: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text: str, spans: list) -> str:
        data, at, kept = text.encode(), 0, []
        for span in sorted(spans, key=lambda s: s["start"]):
            kept.append(data[at:span["start"]])
            at = max(at, span["end"])
        return b"".join([*kept, data[at:]]).decode()
    return pd.Series([None if t is None or s is None else cut(t, s) for t, s in zip(text, spans)], dtype=object)


def drop_repeated_passages(docs: DataFrame, min_bytes: int = 128, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """The documents without the passages that ``repeated_passages`` reports."""
    spans = repeated_passages(docs, min_bytes, id_col, text_col).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    row, text = F.col("row"), F.col("row")[text_col]
    cut = _without(F.when(F.col("spans").isNotNull(), text), F.col("spans"))
    return (docs.select(F.struct("*").alias("row")).join(spans, row[id_col] == F.col("doc_id"), "left")
            .select(row.withField(text_col, F.when(F.col("spans").isNull(), text).otherwise(cut)).alias("row"))
            .select("row.*"))
