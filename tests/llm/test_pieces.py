from __future__ import annotations

import os
import random

import numpy as np
import pytest

from clickpulse.llm import pieces
from tests.llm.rows import frame, odd_texts, words


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def table(model_path):
    return pieces.load_pieces(model_path)


def test_round_trip_of_odd_texts(spark, table):
    texts = odd_texts() + [words(random.Random(7), 500), "é" * 300, "\x00\x7f", "  two  spaces  "]
    encoded = pieces.encode(frame(spark, texts), table)
    assert all(r.intact and r.n_pieces == len(r.pieces) for r in encoded.collect())
    assert {r.doc_id: r.text for r in pieces.decode(encoded, table).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert pieces.encode(frame(spark, texts).where("false"), table).count() == 0


def test_long_words_take_the_same_paths_as_short_ones(table, monkeypatch):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aehinrst  eé漢😀\x00_1", k=rng.randrange(250))).encode() for _ in range(300)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    together = pieces.encode_slice(table, data, offsets)
    monkeypatch.setattr(pieces, "LONG_CUT", 0)
    monkeypatch.setattr(pieces, "LOOKUP_BYTES", 7)
    alone = pieces.encode_slice(table, data, offsets)
    assert (together[0] == alone[0]).all() and (together[1] == alone[1]).all()


def test_word_of_a_megabyte(table):
    word = np.random.default_rng(3).choice(np.frombuffer(b"aehilnorstu", np.uint8), 1 << 20)
    ids, counts = pieces.encode_slice(table, word, np.array([0, len(word)]))
    data, _ = pieces.decode_slice(table, ids, counts)
    assert (data == word).all() and counts[0] < len(word) / 2


def test_paths_score_as_high_as_the_reference_implementation(spark, table, model_path, data_root):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = pieces.UNIGRAM
    for piece, score in zip(model.pieces, table.score):
        piece.score = score
    reference = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in pieces.encode(docs, table).collect():
        other = reference.encode(texts[r.doc_id])
        assert table.score[np.array(r.pieces, int)].sum() == pytest.approx(table.score[np.array(other, int)].sum(), rel=1e-6)
