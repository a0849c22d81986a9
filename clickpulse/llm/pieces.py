"""Encoding texts into the pieces of a SentencePiece model, and back.

The pieces lie in a double-array trie. A text's best segmentation is the path
of pieces with the largest sum of log scores (Viterbi); characters outside
the vocabulary become byte pieces. A text is first cut wherever no piece spans
two neighbouring bytes, which never changes the best path, and the algorithm
then runs over all distinct cuts of a batch at once in numpy. Long cuts, such
as words of a megabyte, are few and run one by one.

The trie spells the white-space marker as a plain space. A marker character
in the text itself is thus no space and becomes bytes, so decoding gives back
every text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.arrays import map_texts, mix64, row_slices, run_hashes, text_buffers

MARKER = "▁"
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the worst piece
SLICE_BYTES = 1 << 20
LONG_CUT = 256  # longer cuts run one by one; a square, as the widths of shared tables are
LOOKUP_BYTES = 1 << 16
UNIGRAM, NORMAL, BYTE = 1, 1, 6  # codes of the model file for its type and for kinds of pieces


@dataclass
class PieceTable:
    base: np.ndarray     # double array: the child of state s by byte b is base[s] + b,
    check: np.ndarray    # if check[base[s] + b] == s
    piece: np.ndarray    # the piece that ends in a state, or -1
    score: np.ndarray    # log score by piece id
    byte_id: np.ndarray  # piece id of each byte
    spans: np.ndarray    # spans[a, b]: some piece or character holds byte a followed by byte b
    data: np.ndarray     # bytes of all pieces end to end, for decoding
    offsets: np.ndarray


def load_pieces(model_path: str) -> PieceTable:
    """Read a SentencePiece model that has a piece for every byte.

    Unigram models carry log scores. The scores of merge-based models are only
    ranks; their pieces are scored by Zipf's law, log(1 / (rank + 1)).
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path, "rb") as file:
        model.ParseFromString(file.read())
    score = np.array([p.score for p in model.pieces], np.float64)
    if model.trainer_spec.model_type != UNIGRAM:
        normal = np.array([p.type == NORMAL for p in model.pieces])
        score = np.where(normal, -np.log(np.cumsum(normal) + 1.0), 0.0)
    return piece_table([(p.piece, p.type) for p in model.pieces], score)


def piece_table(pieces: list[tuple[str, int]], score: np.ndarray) -> PieceTable:
    """Build the tables from ``(piece, kind)`` in order of id."""
    texts, byte_id = [b""] * len(pieces), np.full(256, -1, np.int32)
    for i, (piece, kind) in enumerate(pieces):
        if kind == BYTE:
            byte_id[int(piece[3:5], 16)] = i
            texts[i] = bytes([int(piece[3:5], 16)])
        elif kind == NORMAL:
            texts[i] = piece.replace(MARKER, " ").encode()
    if (byte_id < 0).any():
        raise ValueError("the model has no piece for some bytes")
    words = {texts[i]: i for i, (_, kind) in enumerate(pieces) if kind == NORMAL}
    spans = np.zeros((256, 256), bool)
    spans[:, 0x80:0xC0] = True  # never cut inside a character
    for word in words:
        spans[list(word[:-1]), list(word[1:])] = True
    lengths = [len(t) for t in texts]
    return PieceTable(*_double_array(words), np.asarray(score, np.float64), byte_id, spans,
                      np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *lengths]))


def _double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place the children of each trie node where all of them find free cells.

    Single children fill the first gaps; families are tried only near the end
    of what is used, so that building takes time in proportion to the pieces.
    """
    trie: dict = {}
    for word, i in words.items():
        node = trie
        for byte in word:
            node = node.setdefault(byte, {})
        node[-1] = i
    base, check, piece = [0] * 1024, [-1] * 1024, [-1] * 1024
    check[0], gap, top, queue = 0, 256, 256, [(trie, 0)]
    for node, state in queue:
        piece[state] = node.get(-1, -1)
        children = sorted(byte for byte in node if byte >= 0)
        if not children:
            continue
        offset = (gap if len(children) == 1 else max(gap, top - 256)) - children[0]
        while any(check[offset + byte] >= 0 for byte in children):
            offset += 1
        base[state] = offset
        for byte in children:
            check[offset + byte] = state
            queue.append((node[byte], offset + byte))
        top = max(top, offset + children[-1] + 1)
        while check[gap] >= 0:
            gap += 1
        if top + 1024 > len(check):
            for array, fill in ((base, 0), (check, -1), (piece, -1)):
                array.extend([fill] * len(array))
    return np.array(base, np.int32), np.array(check, np.int32), np.array(piece, np.int32)


def _best_paths(table: PieceTable, text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi over rows of equal width: piece ids in order, row by row, and their number per row."""
    rows, width = text.shape
    best = np.full((width + 1, rows), -np.inf)
    best[0] = 0
    back, last = np.zeros((width + 1, rows), np.int32), np.full((width + 1, rows), -1, np.int32)
    unknown = table.score.min() - UNKNOWN_PENALTY
    char_len = np.select([text < 0x80, text < 0xE0, text < 0xF0], [1, 2, 3], 4)
    for i in range(width):
        active = np.flatnonzero((best[i] > -np.inf) & (lengths > i))
        if not len(active):
            continue
        starts, state, known = active, np.zeros(len(active), np.int32), np.zeros(rows, bool)
        for j in range(i, width):
            following = table.base[state] + text[active, j]
            found = (table.check[following] == state) & (lengths[active] > j)
            active, state = active[found], following[found]
            if not len(active):
                break
            piece = table.piece[state]
            ends, piece = active[piece >= 0], piece[piece >= 0]
            known[ends[char_len[ends, i] == j + 1 - i]] = True
            value = best[i, ends] + table.score[piece]
            better = value > best[j + 1, ends]
            ends = ends[better]
            best[j + 1, ends], back[j + 1, ends], last[j + 1, ends] = value[better], i, piece[better]
        for size in range(1, 5):  # unknown characters, byte by byte
            lost = starts[~known[starts] & (char_len[starts, i] == size)]
            if i + size > width or not len(lost):
                continue
            lost = lost[best[i, lost] + unknown > best[i + size, lost]]
            for k in range(1, size + 1):
                back[i + k, lost], last[i + k, lost] = i + k - 1, table.byte_id[text[lost, i + k - 1]]
            best[i + size, lost] = best[i, lost] + unknown
    steps, at, every = [], lengths.copy(), np.arange(rows)
    while (at > 0).any():
        steps.append(np.where(at > 0, last[at, every], -1))
        at = np.where(at > 0, back[at, every], 0)
    path = np.stack(steps[::-1], 1)
    return path[path >= 0], (path >= 0).sum(1)


def _edges(table: PieceTable, text: np.ndarray, low: int, high: int) -> list[np.ndarray]:
    """Start, end, piece and score of all that may start in ``low..high``, by start and then end.

    An unknown character comes as piece -1.
    """
    starts, state, depth = np.arange(low, high), np.zeros(high - low, np.int32), 0
    found, known = [], np.zeros(high - low, bool)
    char_len = np.select([text[low:high] < 0x80, text[low:high] < 0xE0, text[low:high] < 0xF0], [1, 2, 3], 4)
    while len(starts):
        inside = starts + depth < len(text)
        starts, state = starts[inside], state[inside]
        following = table.base[state] + text[starts + depth]
        inside = table.check[following] == state
        starts, state, depth = starts[inside], following[inside], depth + 1
        ends = table.piece[state] >= 0
        begin, piece = starts[ends], table.piece[state[ends]]
        known[begin[char_len[begin - low] == depth] - low] = True
        found.append((begin, begin + depth, piece, table.score[piece]))
    lost = np.flatnonzero(~known & (text[low:high] & 0xC0 != 0x80))
    found.append((lost + low, lost + low + char_len[lost], np.full(len(lost), -1),
                  np.full(len(lost), table.score.min() - UNKNOWN_PENALTY)))
    columns = [np.concatenate(column) for column in zip(*found)]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]


def _best_path(table: PieceTable, text: np.ndarray) -> np.ndarray:
    """Viterbi over one cut of any length; its time grows with the length alone."""
    best, back, last = [-np.inf] * (len(text) + 1), [0] * (len(text) + 1), [-1] * (len(text) + 1)
    best[0] = 0.0
    for low in range(0, len(text), LOOKUP_BYTES):
        edges = _edges(table, text, low, min(len(text), low + LOOKUP_BYTES))
        for start, end, piece, score in zip(*(column.tolist() for column in edges)):
            value = best[start] + score
            if value > best[end]:
                best[end], back[end], last[end] = value, start, piece
    path, at = [], len(text)
    while at > 0:
        start = back[at]
        path.extend([last[at]] if last[at] >= 0 else table.byte_id[text[start:at]][::-1].tolist())
        at = start
    return np.array(path[::-1], np.int32)


def encode_slice(table: PieceTable, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of the texts end to end, and their number per text; an empty text has none."""
    full = np.flatnonzero(np.diff(offsets))
    if not len(full):
        return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
    data = np.insert(data, offsets[full], 0x20)  # each text starts with a space
    texts = offsets[full] + np.arange(len(full))
    cut = np.append(True, ~table.spans[data[:-1], data[1:]])
    cut[texts] = True
    starts = np.flatnonzero(cut)
    lengths = np.diff(np.append(starts, len(data)))
    _, sample, which = np.unique(run_hashes(mix64(data.astype(np.uint64)), lengths), return_index=True, return_inverse=True)
    begin, size = starts[sample], lengths[sample]
    # Distinct cuts of similar length share one table.
    pieces, counts = [], np.zeros(len(sample), np.int64)
    order = np.argsort(size, kind="stable")
    low = 0
    for width in np.unique(np.ceil(size[size <= LONG_CUT] ** 0.5) ** 2).astype(np.int64):
        high = int(np.searchsorted(size[order], width, "right"))
        for at in range(low, high, max(1, (1 << 20) // int(width))):
            rows = order[at:min(high, at + max(1, (1 << 20) // int(width)))]
            places = np.minimum(begin[rows, None] + np.arange(width), len(data) - 1)
            ids, n = _best_paths(table, data[places], size[rows])
            pieces.append(ids)
            counts[rows] = n
        low = high
    for row in order[low:]:
        pieces.append(_best_path(table, data[begin[row]:begin[row] + size[row]]))
        counts[row] = len(pieces[-1])
    pieces = np.concatenate(pieces)
    first = np.empty(len(sample), np.int64)
    first[order] = np.cumsum(counts[order]) - counts[order]
    ids = pieces[_ranges(first[which], counts[which])]
    per_text = np.zeros(len(offsets) - 1, np.int64)
    per_text[full] = np.add.reduceat(counts[which], np.searchsorted(starts, texts))
    return ids, per_text


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions first[i], first[i] + 1, ... of every run of ``counts[i]``, end to end."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def decode_slice(table: PieceTable, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts end to end without their first space, and their offsets."""
    size = np.diff(table.offsets)[ids]
    data = table.data[_ranges(table.offsets[ids], size)]
    total = np.append(0, np.cumsum(size))
    ends = total[np.cumsum(counts)]
    full = counts > 0
    data = np.delete(data, total[(np.cumsum(counts) - counts)[full]])
    return data, np.append(0, ends - np.cumsum(full))


def encode(docs: DataFrame, table: PieceTable, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_pieces, pieces, intact`` of every text.

    ``pieces`` holds piece ids; null and empty texts have none. ``intact`` says
    that decoding the ids gave back the same bytes.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for a, b in row_slices(offsets, SLICE_BYTES):
                own, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                ids, n = encode_slice(table, own, bounds)
                again, ends = decode_slice(table, ids, n)
                wrong = np.append(0, np.cumsum(again != own)) if len(again) == len(own) else np.arange(len(own) + 1)
                intact = (ends == bounds)[1:] & (np.diff(wrong[bounds]) == 0)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(n), lists, pa.array(intact)],
                    ["doc_id", "n_pieces", "pieces", "intact"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), encoded,
                     f"doc_id {id_type}, n_pieces long, pieces array<int>, intact boolean")


def decode(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """``doc_id, text`` of rows with ``doc_id, pieces``; no pieces (or null) give an empty text."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1).fill_null([])
            counts = np.diff(lists.offsets.to_numpy())
            starts = np.append(0, np.cumsum(counts))
            flat = lists.flatten().to_numpy()
            for a, b in row_slices(starts, SLICE_BYTES // 4):
                data, offsets = decode_slice(table, flat[starts[a]:starts[b]], counts[a:b])
                text = pa.LargeStringArray.from_buffers(b - a, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), text.cast(pa.string())],
                                                 ["doc_id", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "pieces").mapInArrow(decoded, f"doc_id {id_type}, text string")
