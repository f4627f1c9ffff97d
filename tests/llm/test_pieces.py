"""Piece encoding against the SentencePiece library on the same scores, and exact round trips."""

import os

import pyarrow as pa
import pytest

from playseg.llm import pieces

TEXTS = ["", " ", "  two  spaces\n\n and lines ", "日本 🎉x é", "a▁b", "word " * 3000, "x" * 500, None, "The end."]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_best_score_of_the_library(path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    vocabulary = pieces.read_vocabulary(path)
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = piece.score if score is None else score
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    encoder = pieces.Encoder(vocabulary)
    total = lambda ids: sum(vocabulary.scores[i] or 0 for i in ids)
    ids, bounds = encoder.encode(pa.array(TEXTS))
    for text, low, high in zip(TEXTS, bounds[:-1], bounds[1:]):
        own = ids[low:high].tolist()
        assert encoder.decode(own) == (text or "")
        if text and "▁" not in text:
            assert total(own) == pytest.approx(total(library.encode(text)), abs=1e-2, rel=1e-5)


def test_round_trip_in_spark(spark, path):
    vocabulary = pieces.read_vocabulary(path)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_pieces int")
    rows = pieces.encode(docs, vocabulary)
    assert [r.lossless for r in rows.orderBy("doc_id").collect()] == [None if t is None else True for t in TEXTS]
    assert [r.text for r in pieces.decode(rows, vocabulary).orderBy("doc_id").collect()] == TEXTS
