"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents are encoded in the order of their ids and joined, each with an end id. Every
file holds a range of documents, cut into sequences of one length; its last sequence is
padded, which the mask tells. Both columns are fixed-size lists, so a memory-mapped file
gives any sequence as an array without copying or decoding. A second file beside it
lists the documents and their token counts.

A task gives its files a new name, and only files that the returned table names belong to
the corpus, so a repeated task leaves nothing double.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from retailmine.llm.chunks import ChunkTable, after_letters, slices
from retailmine.llm.shared import built

LENGTH = 1024
#: Sequences in one record batch.
BATCH = 512
#: Marks that may join the letter before them in one character; capital and small letters differ in which.
COMBINING = r"[\x{0300}-\x{036F}]"


def word_begins(data: np.ndarray) -> np.ndarray:
    """Marks the beginning and the end of spaces and line breaks, and punctuation after a letter, which is no part of its word.

    Punctuation isn't marked beside a capital sigma (UTF-8 bytes CE and A3), whose lower case depends on the letters around.
    """
    blank = (data == 0x20) | (data == 0x0A)
    begins = np.zeros(len(data), bool) if ((data[:-1] == 0xCE) & (data[1:] == 0xA3)).any() else after_letters(data)
    begins[1:] |= blank[1:] != blank[:-1]
    return begins


class WordTokenizer:
    """A tokenizer that never joins words across white space, with a table of the words it has met (see `chunks`).

    It must mark the last token of a word with `</w>`.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.size = self.tokenizer.get_vocab_size()
        rules = self.tokenizer.normalizer
        self.lowers = rules is not None and rules.normalize_str("A") == "a"
        self.last = np.zeros(self.size, bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.table = ChunkTable(self.segment, word_begins)

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def segment(self, words: list[str]) -> list[list[int]]:
        """Words of letters are encoded as one text, which is faster, and told apart by their last tokens."""
        known: dict[str, list[int]] = {}
        letters = [w for w in words if w.isalpha()]
        joined = self.ids([" ".join(letters)])[0]
        ends = np.flatnonzero(self.last[joined]) + 1
        if len(ends) == len(letters):
            known = {w: joined[start:end] for w, start, end in zip(letters, [0, *ends.tolist()], ends.tolist())}
        others = [w for w in words if w not in known]
        known.update(zip(others, self.ids(others)))
        return [known[w] for w in words]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null is read as empty."""
        for part in slices(texts.fill_null("")):
            if self.lowers:
                part = pc.if_else(pc.match_substring_regex(part, COMBINING), part, pc.ascii_lower(part))
            ids, ends = self.table.ids(part)
            yield from np.split(ids.view("uint32"), ends[1:-1])


def sequence_schema(vocabulary: int, length: int) -> pa.Schema:
    ids = pa.uint16() if vocabulary <= 2**16 else pa.uint32()
    return pa.schema([("input_ids", pa.list_(ids, length)), ("mask", pa.list_(pa.uint8(), length))])


class SequenceWriter:
    """Cuts a run of ids into sequences and writes them batch by batch."""

    def __init__(self, sink: pa.NativeFile, schema: pa.Schema):
        self.schema, self.file = schema, pa.ipc.new_file(sink, schema)
        self.length = schema.field(0).type.list_size
        self.kind = schema.field(0).type.value_type.to_pandas_dtype()
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.n_waiting += len(ids)
        if self.n_waiting >= BATCH * self.length:
            joined, full = np.concatenate(self.waiting), BATCH * self.length
            for at in range(0, len(joined) - full + 1, full):
                self.write(joined[at : at + full], full)
            self.waiting = [joined[len(joined) // full * full :]]
            self.n_waiting = len(self.waiting[0])

    def write(self, ids: np.ndarray, used: int) -> None:
        mask = (np.arange(len(ids)) < used).astype("uint8")
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), type=f.type) for x, f in zip((ids, mask), self.schema)]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            rest = np.concatenate(self.waiting)
            self.write(np.pad(rest, (0, -len(rest) % self.length)), len(rest))
        self.file.close()


class SequenceFile:
    """Random access to the ids of one file."""

    def __init__(self, source: pa.NativeFile):
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field(0).type.list_size
        self.open: tuple[int, np.ndarray | None] = (-1, None)

    def ids(self, start: int, n: int) -> np.ndarray:
        """The `n` ids from position `start` of the file's run."""
        size, parts = BATCH * self.length, []
        while n:
            batch, at = divmod(start, size)
            if self.open[0] != batch:
                self.open = batch, self.file.get_batch(batch).column(0).flatten().to_numpy()
            parts.append(self.open[1][at : at + n])
            start, n = start + len(parts[-1]), n - len(parts[-1])
        return np.concatenate([*parts, np.zeros(0, "uint16")])


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; local files are memory-mapped."""
    store, inside = fs.FileSystem.from_uri(path)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(store, fs.LocalFileSystem) else store), inside


def write_sequences(
    docs: DataFrame, tokenizer: str, end_id: int, folder: str, length: int = LENGTH, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Writes the corpus below `folder` and returns its files in order: path, start, n_tokens and n_docs.

    `tokenizer` is the definition of a tokenizer as JSON. Null and empty texts
    have the end id alone; rows with a null key come first. `folder` must be new and
    reachable by every executor.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    kind = docs.select(key).schema.fields[0].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, (store, inside) = built(shared, WordTokenizer), store_of(folder)
        path, ids, counts, first = f"{inside}/{uuid.uuid4().hex}", [], [], None
        store.create_dir(inside)
        with store.open_output_stream(f"{path}.arrow") as sink:
            writer = SequenceWriter(sink, sequence_schema(coder.size, length))
            for batch in batches:
                ids.append(batch.column(0))
                for found in coder.encode(batch.column(1)):
                    counts.append(len(found) + 1)
                    writer.add(np.append(found, np.uint32(end_id)))
            writer.close()
        if counts:
            index = pa.table({"id": pa.chunked_array(ids), "n_tokens": pa.array(counts, pa.int64())})
            with store.open_output_stream(f"{path}.index") as sink, pa.ipc.new_file(sink, index.schema) as file:
                file.write_table(index)
            first = next((x for x in index["id"].to_pylist() if x is not None), None)
            row = [[path.rpartition("/")[2]], [first], [sum(counts)], [len(counts)]]
            types = pa.string(), index.schema.field(0).type, pa.int64(), pa.int64()
            yield pa.record_batch([pa.array(v, t) for v, t in zip(row, types)], ["name", "first", "n_tokens", "n_docs"])

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    written = ordered.mapInArrow(write, f"name string, first {kind}, n_tokens long, n_docs long")
    files = sorted(written.collect(), key=lambda r: (r["first"] is not None, r["first"]))  # one row for each task
    starts = accumulate((r["n_tokens"] for r in files), initial=0)
    rows = [(f"{folder}/{r['name']}", start, r["n_tokens"], r["n_docs"]) for r, start in zip(files, starts)]
    return spark.createDataFrame(rows, "path string, start long, n_tokens long, n_docs long")


def read_documents(spark: SparkSession, files: DataFrame, key_type: str = "long") -> DataFrame:
    """Each document of the files: id, start in the whole corpus, n_tokens and the CRC-32 of its ids as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(b.to_pylist() for b in batches):
            store, path = store_of(row["path"])
            with store.open_input_file(f"{path}.index") as index, store.open_input_file(f"{path}.arrow") as data:
                documents, sequences, at = pa.ipc.open_file(index).read_all(), SequenceFile(data), 0
                for part in documents.to_batches(max_chunksize=10_000):
                    counts, starts, sums = part.column(1).to_pylist(), [], []
                    for n in counts:
                        starts.append(row["start"] + at)
                        sums.append(zlib.crc32(sequences.ids(at, n).astype("<u4").tobytes()))
                        at += n
                    columns = [part.column(0), pa.array(starts, pa.int64()), part.column(1), pa.array(sums, pa.int64())]
                    yield pa.record_batch(columns, ["id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, f"id {key_type}, start long, n_tokens long, ids_crc32 long")
