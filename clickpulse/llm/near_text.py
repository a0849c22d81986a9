"""Near-duplicate texts by MinHash with sequential Bayesian verification.

1. Each text becomes the set of its word shingles, with one minimum per hash
   function. Texts with equal sets are one node from here on.
2. Minima are banded; texts that agree on a band are candidates.
3. Candidates are compared signature batch by signature batch. A pair is given
   up as soon as the posterior chance that its similarity reaches the threshold
   falls below the accepted chance of a miss.
4. What survives forms small families of texts, whose full shingle sets are
   then compared exactly.

No step lists all pairs of a group: tasks return only links that connect what
they found alike, which gives the same connected groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.graph import connected_components
from clickpulse.llm.arrays import group_starts, map_texts, mix64, row_slices, run_hashes, text_buffers, whole_groups
from clickpulse.llm.graph import in_blocks, spanning_links
from clickpulse.session import reliable_checkpoint

SLICE_BYTES = 1 << 20
BATCH = 32              # signature values compared at a time
BLOCK_TEXTS = 2_000     # signatures of one group in one task
BLOCK_SHINGLES = 2_000_000  # shingles of one family in one task


@dataclass(frozen=True)
class Similarity:
    """Link texts whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``miss`` bounds the chance to lose a pair right at the threshold, once in
    banding and once in each look at the signatures.
    """
    words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss: float = 1e-5

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log(1 - (self.percent / 100) ** self.band_rows))

    def least_matches(self, seen: int) -> int:
        """Fewest equal values among ``seen`` that leave the threshold possible.

        Under a uniform prior, P(similarity >= t | m of n equal) is the chance of
        at most m successes in n + 1 trials of probability t. Signatures keep 8
        bits a value, so unequal minima still look equal once in 256.
        """
        t = self.percent / 100
        t += (1 - t) / 256
        chance = 0.0
        for m in range(seen + 1):
            chance += math.comb(seen + 1, m) * t ** m * (1 - t) ** (seen + 1 - m)
            if chance >= self.miss:
                return m
        return seen


def _shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, end to end, and their number per text."""
    byte = np.arange(256)
    space = (byte == 0x20) | ((byte >= 0x09) & (byte <= 0x0D))
    symbol = mix64(np.where((byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint64))
    inside = ~space[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    starts[begins] = inside[begins]
    first = np.flatnonzero(starts)
    within = np.cumsum(inside)
    lengths = np.diff(np.append(within[first] - 1, within[-1] if len(data) else 0))
    word = run_hashes(symbol[data[inside]], lengths)
    last_word = np.searchsorted(first, offsets)
    per_text = np.diff(last_word)
    # A text of fewer words is one shingle: pad it with a value no word has.
    short = np.flatnonzero((per_text > 0) & (per_text < words))
    word = np.insert(word, np.repeat(last_word[short + 1], words - per_text[short]), np.uint64(0))
    per_text[short] = words
    shingle = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        shingle = mix64(shingle + word[k:len(word) - words + 1 + k])
    counts = np.maximum(per_text - words + 1, 0)
    text_starts = np.cumsum(per_text) - per_text
    keep = []
    for start, count in zip(text_starts.tolist(), counts.tolist()):
        own = np.sort(shingle[start:start + count])
        keep.append(own[np.append(True, own[1:] != own[:-1])] if count else own)
    return np.concatenate(keep), np.array([len(k) for k in keep], np.int64)


def _minima(sets: np.ndarray, counts: np.ndarray, hashes: int) -> np.ndarray:
    """One 32-bit minimum per hash function and non-empty set."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    folded = (sets >> np.uint64(32)).astype(np.uint32)
    salt = mix64(np.arange(hashes, dtype=np.uint64))
    result = np.empty((len(starts), hashes), np.uint32)
    for k in range(hashes):
        mixed = (folded ^ np.uint32(salt[k] >> np.uint64(32))) * np.uint32(salt[k] & np.uint64(0xFFFFFFFF) | np.uint64(1))
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        result[:, k] = np.minimum.reduceat(mixed, starts)
    return result


def shingle_features(docs: DataFrame, like: Similarity, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n_shingles, set1, set2`` (a 128-bit name of the set), ``signature`` and ``bands``."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, bands = like.band_rows, like.bands
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for a, b in row_slices(offsets, SLICE_BYTES):
                sets, counts = _shingles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], like.words)
                full = counts > 0
                name1, name2 = np.zeros(b - a, np.uint64), np.zeros(b - a, np.uint64)
                minima = np.zeros((0, rows * bands), np.uint32)
                if full.any():
                    starts = (np.cumsum(counts) - counts)[full]
                    name1[full], name2[full] = np.add.reduceat(sets, starts), np.add.reduceat(mix64(sets), starts)
                    minima = _minima(sets, counts, rows * bands)
                key = np.tile(mix64(np.arange(bands, dtype=np.uint64)), (len(minima), 1))
                for k in range(rows):
                    key = mix64(key + minima[:, k::rows].astype(np.uint64))
                ends = np.cumsum(full) * bands
                low = (minima & np.uint32(255)).astype(np.uint8)
                signature, at = np.full(b - a, None, object), 0
                for i in np.flatnonzero(full).tolist():
                    signature[i], at = low[at].tobytes(), at + 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(counts), pa.array(name1.view(np.int64)),
                     pa.array(name2.view(np.int64)), pa.array(signature, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(key.ravel().view(np.int64)))],
                    ["doc_id", "n_shingles", "set1", "set2", "signature", "bands"])

    return map_texts(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")),
        features, "doc_id long, n_shingles long, set1 long, set2 long, signature binary, bands array<long>")


def _stops(table: pa.Table, keys: list[str]) -> np.ndarray:
    bounds = np.append(group_starts(table, keys), len(table))
    return np.repeat(bounds[1:], np.diff(bounds))


def _possible_links(members: DataFrame, like: Similarity) -> DataFrame:
    """Step 3: links between candidates of a band whose signatures leave the threshold possible."""
    def survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        looks = [*range(BATCH, like.bands * like.band_rows, BATCH), like.bands * like.band_rows]
        least = [like.least_matches(seen) for seen in looks]
        for table in whole_groups(batches, ["band", "low", "high"]):
            signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(table), -1)
            node = table.column("node").to_numpy()

            def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                open_, equal, start = np.arange(len(a)), np.zeros(len(a), np.int64), 0
                for seen, needed in zip(looks, least):
                    batch = signature[a[open_], start:seen] == signature[b[open_], start:seen]
                    equal[open_] += batch.sum(1)
                    open_, start = open_[equal[open_] >= needed], seen
                result = np.zeros(len(a), bool)
                result[open_] = True
                return result

            low, high = table.column("low").to_numpy(), table.column("high").to_numpy()
            a, b = spanning_links(_stops(table, ["band", "low", "high"]), low != high, table.column("part").to_numpy(), alike)
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    return members.select("band", "low", "high", "part", "node", "signature").mapInArrow(survivors, "a long, b long")


def _exact_links(members: DataFrame, like: Similarity) -> DataFrame:
    """Step 4: links between texts of a family whose full sets reach the threshold."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["family", "low", "high"], rows=2_000):
            data, offsets = text_buffers(table.column("text").combine_chunks())
            each = []
            for a, b in row_slices(offsets, SLICE_BYTES):
                sets, counts = _shingles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], like.words)
                each += np.split(sets, np.cumsum(counts)[:-1])
            counts = np.array([len(own) for own in each])
            node = table.column("node").to_numpy()

            def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                small, large = np.minimum(counts[a], counts[b]), np.maximum(counts[a], counts[b])
                result = 100 * small >= like.percent * large
                for i in np.flatnonzero(result).tolist():
                    x, y = each[a[i]], each[b[i]]
                    both = np.sort(np.concatenate([x, y]), kind="stable")
                    shared = int((both[1:] == both[:-1]).sum())
                    result[i] = 100 * shared >= like.percent * (len(both) - shared)
                return result

            low, high = table.column("low").to_numpy(), table.column("high").to_numpy()
            a, b = spanning_links(_stops(table, ["family", "low", "high"]), low != high, table.column("part").to_numpy(), alike)
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    return map_texts(members.select("family", "low", "high", "part", "node", "text"), links, "a long, b long")


def near_duplicate_texts(docs: DataFrame, like: Similarity = Similarity(),
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Linked documents share the smallest id they reach as ``component_id``, and
    the one with that id is ``kept``. Words are compared without regard to the
    case of A-Z. A text of fewer words than a shingle is one shingle; a text
    without words links with nothing. Rows that share an id are one document
    if their texts are alike and else keep a row each. Rows without an id are
    left out. The table may be empty.
    """
    features = reliable_checkpoint(shingle_features(docs.where(F.col(id_col).isNotNull()), like, id_col, text_col))
    sets = reliable_checkpoint(features.where("n_shingles > 0").groupBy("set1", "set2").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"),
        F.first("signature").alias("signature"), F.first("bands").alias("bands")))

    bands = sets.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    candidates = (bands.join(shared, "band").withColumn("blocks", F.ceil(F.col("texts") / BLOCK_TEXTS))
                  .join(sets.select("node", "signature"), "node").drop("texts"))
    possible = _possible_links(in_blocks(candidates, "band", "node", "blocks"), like).distinct()

    families = connected_components(possible).withColumnRenamed("component", "family")
    sized = families.join(sets.select("node", "size"), "node")
    blocks = sized.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    members = texts.join(families.join(blocks, "family"), "node")
    components = connected_components(_exact_links(in_blocks(members, "family", "node", "blocks"), like))

    named = sets.select("set1", "set2", "node").join(components, "node", "left").select(
        "set1", "set2", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (features.select("doc_id", "n_shingles", "set1", "set2").join(named, ["set1", "set2"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))
