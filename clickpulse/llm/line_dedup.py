"""Removing lines that many documents share.

Line hashes are range-partitioned and sorted by hash, document and position.
One pass over the sorted rows keeps a line's first occurrence and drops the
others; what it returns is a compressed keep bitmap per document, so texts
stay where they are until the bitmaps are applied.

The ranges also cut between the documents of one hash. A line that a third of
all documents hold is therefore spread over many tasks, and each partition's
first and last hash (two rows per partition) tell the others what it saw.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from clickpulse.llm.arrays import group_starts, whole_groups
from clickpulse.session import reliable_checkpoint

LINE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(LINE_SPACE)), UPPER, LOWER)


def count_lines(text: Column) -> Column:
    """Lines of a text; null and empty texts have one, empty line."""
    text = F.coalesce(text, F.lit(""))
    return (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, keep, n_dropped`` of each document that loses lines.

    A line whose key has ``min_chars`` code points or more and lies in
    ``min_docs`` documents or more stays only in the largest id that holds
    it. Rows without an id neither count nor lose lines; rows that share an
    id are one document. ``keep`` is read by ``apply_bitmap``.
    """
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("doc_id"), F.posexplode(F.split(F.col(text_col), "\n")))
             .select("doc_id", "pos", line_key(F.col("col")).alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select(F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"), "doc_id", "pos"))
    ranges = ["k1", "k2", F.desc("doc_id")]
    ordered = reliable_checkpoint(lines.repartitionByRange(*ranges).sortWithinPartitions(*ranges, "pos"))
    seen = ordered.mapInArrow(_edge_runs, "k1 long, k2 long, docs long, first_doc long").collect()
    shared = _runs_over_partitions(seen)

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["k1", "k2"]):
            starts, doc, docs_in_run, first_doc, run = _runs(table)
            k1, k2 = table.column("k1").to_numpy()[starts], table.column("k2").to_numpy()[starts]
            for i in {0, len(starts) - 1}:
                docs_in_run[i], first_doc[i] = shared.get((int(k1[i]), int(k2[i])), (docs_in_run[i], first_doc[i]))
            drop = (docs_in_run[run] >= min_docs) & (doc != first_doc[run])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[drop]), pa.array(table.column("pos").to_numpy()[drop])], ["doc_id", "pos"])

    return (ordered.mapInArrow(repeats, "doc_id long, pos int")
            .groupBy("doc_id").agg(F.collect_set("pos").alias("dropped"))
            .select("doc_id", _bitmap("dropped").alias("keep"), F.size("dropped").cast("long").alias("n_dropped")))


def _runs(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Runs of one key: their first rows, documents, counts of documents, first document, and each row's run."""
    starts, doc = group_starts(table, ["k1", "k2"]), table.column("doc_id").to_numpy()
    fresh = np.ones(len(doc), np.int64)
    fresh[1:] = doc[1:] != doc[:-1]
    fresh[starts] = 1
    run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(doc))))
    return starts, doc, np.add.reduceat(fresh, starts), doc[starts].copy(), run


def _edge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last key of a partition with what it holds of them."""
    first = last = None
    for table in whole_groups(batches, ["k1", "k2"]):
        starts, _, docs, first_doc, _ = _runs(table)
        row = lambda i: {"k1": table.column("k1")[int(starts[i])].as_py(),
                         "k2": table.column("k2")[int(starts[i])].as_py(),
                         "docs": int(docs[i]), "first_doc": int(first_doc[i])}
        first, last = first or row(0), row(-1)
    if first:
        rows = [first] if (first["k1"], first["k2"]) == (last["k1"], last["k2"]) else [first, last]
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema([(name, pa.int64()) for name in ("k1", "k2", "docs", "first_doc")]))


def _runs_over_partitions(rows: list) -> dict[tuple[int, int], tuple[int, int]]:
    """Documents and the largest document of each key that several partitions share."""
    found: dict[tuple[int, int], list] = {}
    for r in rows:
        found.setdefault((r.k1, r.k2), []).append(r)
    return {key: (sum(r.docs for r in runs), max(r.first_doc for r in runs))
            for key, runs in found.items() if len(runs) > 1}


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def pack(positions: np.ndarray) -> bytes:
        keep = np.ones((int(max(positions)) // 8 + 1) * 8, bool)  # the last byte's spare bits keep
        keep[np.asarray(positions, np.int64)] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return dropped.map(pack)


@F.pandas_udf(StringType())
def apply_bitmap(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of ``text`` that ``keep`` leaves; lines past its end stay."""
    def cut(text: str, keep: bytes) -> str:
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
        gone = set(np.flatnonzero(bits == 0).tolist())
        return "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return pd.Series([None if t is None or k is None else cut(t, k) for t, k in zip(text, keep)], dtype=object)


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with their text cut by ``keep_bitmaps``, and ``n_dropped``.

    Every row and column stays; a column already called ``n_dropped`` is
    replaced. A null text stays null.
    """
    bitmaps = keep_bitmaps(docs, min_chars, min_docs, id_col, text_col)
    row, text = F.col("row"), F.col("row")[text_col]
    # Only texts that lose lines travel to Python.
    cut = apply_bitmap(F.when(F.col("keep").isNotNull(), text), F.col("keep"))
    return (docs.select(F.struct("*").alias("row"))
            .join(bitmaps, row[id_col] == F.col("doc_id"), "left")
            .select(row.withField(text_col, F.when(F.col("keep").isNull(), text).otherwise(cut))
                    .withField("n_dropped", F.coalesce("n_dropped", F.lit(0)).cast("long")).alias("row"))
            .select("row.*"))
