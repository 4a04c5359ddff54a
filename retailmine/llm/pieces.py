"""SentencePiece encoding and decoding by a table of distinct marked words.

SentencePiece writes a space as the mark U+2581 and puts one before the text. In most models no
piece holds a mark after another character, so merges never cross the beginning of a marked word.
Each distinct marked word is then segmented once, and its ids are joined back by
position (see `chunks`). A model whose pieces do cross words, or that
rewrites texts before it cuts them, is refused.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmine.llm.chunks import ChunkTable, id_lists, slices
from retailmine.llm.shared import built

MARK = "▁"


def check_model(model: bytes) -> None:
    """Fails for a serialised model to which the table of marked words doesn't apply."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    parsed = proto.ModelProto.FromString(model)
    rules = parsed.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
        raise ValueError("the model must keep texts as they are, but for a mark in the place of each space and one before the text")
    if parsed.trainer_spec.treat_whitespace_as_suffix or any(MARK in p.piece.lstrip(MARK) for p in parsed.pieces):
        raise ValueError("the model has pieces that cross the beginning of a word")


def word_begins(data: np.ndarray) -> np.ndarray:
    """Marks each space that follows another character."""
    space = data == 0x20
    space[1:] &= ~space[:-1]
    return space


class PieceCodec:
    """Encoder and decoder over a serialised model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_proto=model)
        self.lone_mark = [self.pieces.piece_to_id(MARK)]
        self.table = ChunkTable(self.segment, word_begins)

    def segment(self, words: list[str]) -> list[list[int]]:
        """Ids of words that begin with a space, which is the one that the library puts before a text."""
        return [ids or self.lone_mark for ids in self.pieces.encode([w[1:] for w in words], num_threads=1)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins and the last ends."""
        texts = pc.replace_substring(texts.fill_null(""), MARK, " ")
        marked = pc.binary_join_element_wise(" ", texts, "")
        return self.table.ids(pc.if_else(pc.equal(texts, ""), "", marked))

    def decode(self, lists: list[list[int]]) -> list[str]:
        return self.pieces.decode(lists, num_threads=1) if lists else []


def round_trip(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Adds `token_ids`, ended by the model's end id, and `decoded`, the text that they give, replacing such columns.

    Null is read as the empty text, which has the end id alone. Whole texts are encoded. `decoded` differs from
    the text only in that marks become spaces.
    """
    check_model(model)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # about half a megabyte for 32,000 pieces

    @F.arrow_udf("struct<token_ids:array<int>,decoded:string>")
    def code(texts: pa.Array) -> pa.Array:
        codec = built(shared, PieceCodec)
        lists, decoded = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.string())]
        for part in slices(texts):
            ids, ends = codec.encode(part)
            ids, ends = np.insert(ids, ends[1:], codec.pieces.eos_id()), ends + np.arange(len(ends))
            lists.append(id_lists(ids, ends))
            decoded.append(pa.array(codec.decode([ids[a:b].tolist() for a, b in zip(ends, ends[1:])]), pa.string()))
        return pa.StructArray.from_arrays([pa.concat_arrays(lists), pa.concat_arrays(decoded)], ["token_ids", "decoded"])

    coded = docs.withColumn("_coded", code.asNondeterministic()(F.col(text)))
    return coded.withColumns({c: F.col("_coded")[c] for c in ("token_ids", "decoded")}).drop("_coded")
