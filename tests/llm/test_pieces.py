import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from retailmine.llm import pieces, queries
from tests.llm.conftest import ODD_TEXTS

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
#: Texts made up for the test: runs of spaces, marks, line breaks, names of special pieces and characters without a piece.
SPACED = ["  ", "a ", "a  ", " a", "\u2581", "\u2581\u2581 b", "a\u2581b", "\n\n x", "<s> </s> <unk>", "\x00 a\x00b", "a\u3000b \U0001f642\U0001f642"]


def model():
    with open(MODEL, "rb") as file:
        return file.read()


def test_ids_and_texts_equal_those_of_the_library(spark, odd_documents, small_tables):
    plain = SentencePieceProcessor(model_file=MODEL)
    stored = spark.read.parquet(f"{small_tables}/documents.parquet").select("text")
    spaced = spark.createDataFrame([(t,) for t in SPACED], "text string")
    for frame, at_least in ((odd_documents, len(ODD_TEXTS)), (spaced, len(SPACED)), (stored, 100)):
        rows = pieces.round_trip(frame, model()).collect()
        assert len(rows) >= at_least
        for row in rows:
            want = plain.encode(row.text or "", add_eos=True)
            assert (row.token_ids, row.decoded) == (want, plain.decode(want))


def test_empty_tables_and_columns_of_the_same_name(spark):
    docs = spark.createDataFrame([("ab", "old", 1)], "text string, token_ids string, decoded int")
    assert pieces.round_trip(docs, model()).first().decoded == "ab"
    assert pieces.round_trip(docs.limit(0), model()).count() == 0


def test_models_whose_pieces_cross_words_are_refused():
    parsed = proto.ModelProto.FromString(model())
    parsed.pieces[500].piece = "a\u2581b"
    with pytest.raises(ValueError, match="cross"):
        pieces.check_model(parsed.SerializeToString())


def test_digests_of_stored_documents(spark, small_tables):
    plain = SentencePieceProcessor(model_file=MODEL)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    found = queries.piece_round_trip(spark, small_tables).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = plain.encode(texts[row.doc_id], add_eos=True)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), plain.decode(ids))]
        assert list(row)[1:] == [len(ids), *digests]
