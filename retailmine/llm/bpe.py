"""Byte-level BPE encoding and decoding by a sentencepiece model built from a rank file.

A rank file lists every token's bytes with its merge rank. Each byte is
mapped to one printable character, so every token becomes a piece of text; a
sentencepiece BPE model is serialised straight from those pieces, scored by
negative rank, with identity normalisation. sentencepiece then joins, again and
again, the neighbouring pair of lowest rank, which is what byte-level BPE does.

A text is first cut into pre-tokens by the split pattern, and no merge
crosses them. Decoding maps ids back to pieces and pieces back to bytes. Each distinct
word is split and encoded once (see `chunks`).
"""

from __future__ import annotations

import base64
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmine.llm.chunks import ChunkTable, add_by_slice, after_letters, id_lists, slices
from retailmine.llm.shared import built

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def byte_characters() -> list[str]:
    """One printable character for each byte: itself where printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks, which must run from 0 without gaps."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    if sorted(ranks.values()) != list(range(len(ranks))) or any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("ranks must run from 0 without gaps and cover every single byte")
    letters = byte_characters()
    model = proto.ModelProto()
    for token in sorted(ranks, key=ranks.__getitem__):
        model.pieces.add(piece="".join(letters[b] for b in token), score=-float(ranks[token]))
    # A model must have an unknown piece; U+FFFF never occurs in byte-mapped text.
    model.pieces.add(piece="￿", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type, spec.vocab_size, spec.unk_piece = proto.TrainerSpec.BPE, len(model.pieces), "￿"
    spec.unk_id, spec.bos_id, spec.eos_id, spec.pad_id = len(ranks), -1, -1, -1
    rules = model.normalizer_spec
    rules.name, rules.add_dummy_prefix = "identity", False
    rules.remove_extra_whitespaces, rules.escape_whitespaces = False, False
    return model.SerializeToString()


def word_begins(data: np.ndarray) -> np.ndarray:
    """Marks places where a pre-token begins for certain, so that chunks are mostly words.

    These are a space between two characters that are no white space, a line break between such and what
    follows it, and punctuation after a letter. Characters from blocks that hold white space beyond ASCII (UTF-8 bytes C2 and E1 to E3) count as such.
    """
    black = (data > 0x20) & (data != 0x7F)
    unsure = np.flatnonzero((data == 0xC2) | (data >= 0xE1) & (data <= 0xE3))
    for ahead in range(3):
        black[unsure[unsure + ahead < len(data)] + ahead] = False
    line, gap = data == 0x0A, (data == 0x0A) | (data == 0x20)
    gap[1:] &= black[:-1]
    gap[:-1] &= black[1:]
    begins = gap | after_letters(data)
    begins[1:] |= (line & gap)[:-1]
    return begins


class ByteBpe:
    """Encoder and decoder over a serialised model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_proto=model)
        letters = byte_characters()
        value = {c: b for b, c in enumerate(letters)}
        names = [self.pieces.id_to_piece(i) for i in range(len(self.pieces) - 1)]
        self.token_bytes = pa.array([bytes(map(value.__getitem__, name)) for name in names], pa.binary())
        self.whole = {name: [i] for i, name in enumerate(names)}
        self.split = regex.compile(SPLIT_PATTERN)
        self.by_latin = {b: c for b, c in enumerate(letters)}
        self.table = ChunkTable(self.merge, word_begins)

    def merge(self, words: list[str]) -> list[list[int]]:
        """Ids of each word: those of its matches of the split pattern."""
        parts = [[w] if w.removeprefix(" ").isalpha() else self.split.findall(w) for w in words]
        pretokens = list(set(chain.from_iterable(parts)))
        letters = "".join(pretokens).encode().decode("latin-1").translate(self.by_latin)
        ends = list(accumulate(map(len, map(str.encode, pretokens)), initial=0))
        texts = [letters[start:end] for start, end in pairwise(ends)]
        # A pre-token that is a token stands for itself; the others are merged.
        known = {p: self.whole[t] for p, t in zip(pretokens, texts) if t in self.whole}
        merged = [(p, t) for p, t in zip(pretokens, texts) if p not in known]
        known.update(zip((p for p, _ in merged), self.pieces.encode([t for _, t in merged], num_threads=1)))
        return [known[p[0]] if len(p) == 1 else [*chain.from_iterable(map(known.__getitem__, p))] for p in parts]

    def decode(self, lists: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for; a null list stands for none."""
        tokens = self.token_bytes.take(lists.flatten())
        _, ends, data = tokens.buffers()
        at = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
        ends = np.frombuffer(ends, "int32")[tokens.offset :][at] if len(tokens) else np.zeros(len(at), "int32")
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(np.ascontiguousarray(ends)), data or pa.py_buffer(b"")])


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds the token ids of column `text` as array column `ids`, replacing a column of that name.

    A null or empty text has no ids. Whole texts are encoded, whatever their length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # about 1 MB for 50,000 tokens

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([id_lists(*built(shared, ByteBpe).table.ids(part)) for part in slices(texts)] or [pa.array([], pa.list_(pa.int32()))])

    # Without the mark, Spark would encode again for each expression that uses the ids.
    return docs.withColumn(ids, encode.asNondeterministic()(F.col(text)))


def decode_ids(docs: DataFrame, model: bytes, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Adds the bytes that column `ids` stands for as binary column `out`; null ids give no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return built(shared, ByteBpe).decode(lists)

    return docs.withColumn(out, decode(F.col(ids)))


def round_trip(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Encodes each text by the ranks in `rank_file` and decodes the ids: adds `token_ids` and `decoded`.

    Both happen in one pass, so the ids needn't return to Python.
    """
    shared = docs.sparkSession.sparkContext.broadcast(serialise_model(read_ranks(rank_file)))

    def code(texts: pa.Array) -> list[pa.Array]:
        codec = built(shared, ByteBpe)
        lists = id_lists(*codec.table.ids(texts))
        return [lists, codec.decode(lists)]

    return add_by_slice(docs, text, code, "token_ids array<int>, decoded binary")
