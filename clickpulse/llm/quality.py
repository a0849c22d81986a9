"""A byte-level convolutional network that scores texts for quality.

The text is cut into 256-byte chunks that overlap by half, to its end. A
filter adds up a learned weight for each pair of neighbouring bytes in a
chunk and for each byte that repeats the one a few places before it, and
averages them. The largest answer of each filter over all chunks goes into a
logistic unit. Training runs in numpy on the driver, on a bounded sample;
scoring runs in Spark tasks over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.arrays import map_texts, row_slices, text_buffers

HALF = 128           # bytes; a chunk is two of these
PAIRS = 1024         # buckets for pairs of neighbouring bytes
LAGS = 24            # distances at which a byte is compared with an earlier one
SLICE_BYTES = 1 << 19


@dataclass
class ByteNetwork:
    filters: np.ndarray  # PAIRS + LAGS rows, one column per filter
    bias: np.ndarray
    output: np.ndarray   # a weight per filter, then the unit's bias


def _pairs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of each byte and the next one of its text (0 after the last)."""
    pair = data.astype(np.uint32)
    pair[:-1] |= pair[1:] << 8
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    pair[ends] = data[ends]
    return (pair * np.uint32(2654435761)) >> np.uint32(22)


def _halves(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First bytes of all half chunks, their rows, and the first half chunk of each row."""
    counts = np.maximum(-(-np.diff(offsets) // HALF), 1)
    first = np.cumsum(counts) - counts
    row = np.repeat(np.arange(len(counts)), counts)
    return offsets[row] + (np.arange(counts.sum()) - first[row]) * HALF, row, first


def _chunk_sums(per_half: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Each half plus the next one of its text; the last half goes with the one before it."""
    joined = per_half.copy()
    follows = np.append(row[1:] == row[:-1], False)
    joined[:-1][follows[:-1]] += per_half[1:][follows[:-1]]
    last = np.flatnonzero(np.append(False, follows[:-1]) & ~follows)
    joined[last] = joined[last - 1]
    return joined


def _repeats(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, lag: int) -> np.ndarray:
    """How many bytes of each half chunk equal the byte ``lag`` places before in the same text."""
    same = np.zeros(len(data), np.uint8)
    same[lag:] = data[lag:] == data[:max(0, len(data) - lag)]
    early = (offsets[:-1, None] + np.arange(lag)).ravel()
    same[early[early < len(data)]] = 0
    return np.add.reduceat(same, starts, dtype=np.uint8)


def _responses(network: ByteNetwork, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The largest answer of each filter over the chunks of each text."""
    starts, row, first = _halves(offsets)
    lengths = np.diff(np.append(starts, offsets[-1]))
    answers = np.zeros((len(starts), len(network.bias)), np.float32)
    filled = np.flatnonzero(lengths)
    if len(filled):
        begins = starts[filled]
        answers[filled] = np.add.reduceat(network.filters[_pairs(data, offsets)], begins)
        repeats = np.stack([_repeats(data, offsets, begins, lag) for lag in range(1, LAGS + 1)], 1)
        answers[filled] += repeats.astype(np.float32) @ network.filters[PAIRS:]
    size = np.maximum(_chunk_sums(lengths, row), 1)[:, None]
    return np.maximum.reduceat(np.tanh(_chunk_sums(answers, row) / size + network.bias), first)


def _chunk_features(text: str) -> np.ndarray:
    """What the filters weigh, per chunk: shares of byte pairs and of repeats."""
    data = np.frombuffer(text.encode(), np.uint8)
    offsets = np.array([0, len(data)])
    starts, row, _ = _halves(offsets)
    counts = np.zeros((len(starts), PAIRS + LAGS), np.float32)
    if len(data):
        half = np.arange(len(data)) // HALF
        pairs = np.bincount(half * PAIRS + _pairs(data, offsets), minlength=len(starts) * PAIRS)
        counts[:, :PAIRS] = pairs.reshape(-1, PAIRS)
        for lag in range(1, LAGS + 1):
            counts[:, PAIRS + lag - 1] = _repeats(data, offsets, starts, lag)
    size = np.maximum(_chunk_sums(np.diff(np.append(starts, len(data))), row), 1)
    return _chunk_sums(counts, row) / size[:, None].astype(np.float32)


def fit(texts: list[str], labels: list[int], filters: int = 12, steps: int = 150, seed: int = 0) -> ByteNetwork:
    """Train by gradient descent (Adam) on the log loss; needs at least one text."""
    rng = np.random.default_rng(seed)
    features = [_chunk_features(t) for t in texts]
    first = np.cumsum([len(f) for f in features]) - [len(f) for f in features]
    x, y = np.vstack(features), np.asarray(labels, np.float32)
    del features
    mean = x.mean(0)
    x -= mean
    scale = 1 / (np.sqrt(np.einsum("ij,ij->j", x, x) / len(x)) + 1e-3)  # so that rare pairs learn as fast as common ones
    x *= scale
    w = [rng.normal(0, 0.05, (x.shape[1], filters)).astype(np.float32), np.zeros(filters, np.float32),
         rng.normal(0, 0.3, filters + 1).astype(np.float32)]
    moment, spread = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w]
    stops = np.append(first[1:], len(x))
    for step in range(1, steps + 1):
        answers = np.tanh(x @ w[0] + w[1])
        best = np.stack([a + answers[a:b].argmax(0) for a, b in zip(first, stops)])
        pooled = np.take_along_axis(answers, best, 0)
        error = (1 / (1 + np.exp(-(pooled @ w[2][:-1] + w[2][-1]))) - y) / len(y)
        back = error[:, None] * w[2][:-1] * (1 - pooled ** 2)
        slope = [np.stack([x[best[:, k]].T @ back[:, k] for k in range(filters)], 1) + 1e-5 * w[0],
                 back.sum(0), np.append(pooled.T @ error, error.sum()) + 1e-4 * w[2]]
        for k, g in enumerate(slope):
            moment[k] = 0.9 * moment[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g * g
            w[k] = w[k] - 0.02 * (moment[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
    weights = w[0] * scale[:, None]
    return ByteNetwork(weights.astype(np.float32), (w[1] - mean @ weights).astype(np.float32), w[2].astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", per_class: int = 400,
          max_bytes: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> ByteNetwork:
    """Train on at most ``per_class`` texts of each label, none over ``max_bytes``.

    The sample (16 MB of text at most by default) is drawn by a hash of the id,
    the same in every run. Rows without id, text or label aren't used.
    """
    chosen = None
    for value in (0, 1):
        part = (labels.where((F.col(label_col) == value) & F.col(id_col).isNotNull())
                .select(F.col(id_col).alias("sample_id"), F.lit(value).alias("sample_label"))
                .orderBy(F.xxhash64("sample_id"), "sample_id").limit(per_class))
        chosen = part if chosen is None else chosen.union(part)
    sample = (docs.select(F.col(id_col).alias("text_id"), F.col(text_col).alias("sample_text"))
              .where(F.octet_length("sample_text") <= max_bytes)
              .join(F.broadcast(chosen), F.col("text_id") == F.col("sample_id"))
              .select("sample_id", "sample_text", "sample_label").limit(2 * per_class).collect())
    sample.sort(key=lambda r: (r.sample_id, r.sample_text))
    if not sample:
        raise ValueError("no labelled text to learn from")
    return fit([r.sample_text for r in sample], [r.sample_label for r in sample])


def score(docs: DataFrame, network: ByteNetwork, keep: list[Column], text_col: str = "text") -> DataFrame:
    """``keep`` columns and ``score``, the probability of label 1 (0 to 1).

    Null and empty texts get the score of an empty chunk.
    """
    rows = docs.select(*keep)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(batch.num_columns - 1))
            logits = [np.zeros(0, np.float32)]
            for a, b in row_slices(offsets, SLICE_BYTES):
                pooled = _responses(network, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                logits.append(pooled @ network.output[:-1] + network.output[-1])
            value = 1 / (1 + np.exp(-np.concatenate(logits).astype(np.float64)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(value)],
                                             [*batch.schema.names[:-1], "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return map_texts(docs.select(*keep, F.col(text_col).alias("scored_text")), scored, f"{schema}, score double")
