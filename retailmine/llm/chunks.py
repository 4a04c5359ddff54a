"""Token ids of texts by a table of their distinct chunks.

Where no token crosses the beginning of a chunk (a word with the space before it, say), a text's ids
are the ids of its chunks one after the other. So each distinct chunk is encoded once and
its ids are put wherever it stands. Finding, telling apart and joining chunks are
NumPy and Arrow operations over a whole slice of texts; only new chunks reach Python.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate, chain, count, islice
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text handled at once, if a single text has no more.
SLICE_BYTES = 2**21
#: Distinct chunks, and characters and ids in them, that a table holds before it starts afresh.
MOST_CHUNKS, MOST_HELD = 150_000, 2**22


def add_by_slice(docs: DataFrame, text: str, make: Callable[[pa.Array], list[pa.Array]], made: str) -> DataFrame:
    """Adds the columns that `make` gives for a slice of texts, replacing columns of their names.

    `made` has their names and types. Rows leave a task slice by slice, so its results never lie in memory together.
    """
    new = StructType.fromDDL(made)
    own = [f for f in docs.schema.fields if f.name not in new.names]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(text)):
                rows = batch.slice(at, len(part))
                yield pa.record_batch([*(rows.column(f.name) for f in own), *make(part)], [*(f.name for f in own), *new.names])
                at += len(part)

    return docs.mapInArrow(work, StructType([*own, *new.fields]))


def text_values(texts: pa.Array) -> Iterator[str | None]:
    """The texts as Python strings, of which only a few megabytes are there at a time."""
    for part in slices(texts):
        yield from part.to_pylist()


#: For each byte: whether it is an ASCII letter, and whether it is ASCII punctuation other than an apostrophe.
LETTER, PUNCTUATION = (np.isin(np.arange(256), [*map(ord, text)]) for text in (ascii_letters, set(punctuation) - {"'"}))


def after_letters(data: np.ndarray) -> np.ndarray:
    """Marks punctuation that follows an ASCII letter, or one written as C3 and another byte in UTF-8."""
    ends = LETTER[data]
    ends[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    marks = PUNCTUATION[data]
    marks[1:] &= ends[:-1]
    marks[:1] = False
    return marks


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The array in parts of about `most_bytes` bytes of text; a longer text is a part of its own."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype="int64")
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield texts.slice(at, end - at)
        at = end


def id_lists(ids: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """One list for each text, from the ids of all and where each text begins and the last ends."""
    return pa.ListArray.from_arrays(pa.array(ends.astype("int32")), pa.array(ids))


class ChunkTable:
    """`encode` gives the ids of each of a list of chunks; `begins` marks the bytes of a buffer where chunks begin.

    The first byte of a text always begins a chunk.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], begins: Callable[[np.ndarray], np.ndarray]):
        self.encode, self.begins = encode, begins
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.flat, self.ends, self.held = array("i"), array("q", [0]), 0

    def numbers(self, chunks: list[str]) -> np.ndarray:
        """The place in the table of each chunk; new ones are encoded."""
        if len(self.number) > MOST_CHUNKS or self.held + len(self.flat) > MOST_HELD:
            self.forget()
        if new := list(set(chunks).difference(self.number)):
            found = self.encode(new)
            self.number.update(zip(new, count(len(self.number))))
            self.ends.extend(islice(accumulate(map(len, found), initial=len(self.flat)), 1, None))
            self.flat.extend(chain.from_iterable(found))
            self.held = self.held + sum(map(len, new))
        return np.fromiter(map(self.number.__getitem__, chunks), "int64", len(chunks))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins and the last ends. Null is read as empty."""
        texts = pa.concat_arrays([texts.fill_null("")])
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, "int32")[texts.offset : texts.offset + len(texts) + 1]
        if not len(texts) or offsets[-1] == offsets[0]:
            return np.zeros(0, "int32"), np.zeros(len(texts) + 1, "int64")
        data = np.frombuffer(data, "uint8")[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        begins = self.begins(data)
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        places = np.append(np.flatnonzero(begins), len(data)).astype("int32")
        chunks = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data)).dictionary_encode()
        which, number = chunks.indices.to_numpy(), self.numbers(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
        flat, ends = np.frombuffer(self.flat, "int32"), np.frombuffer(self.ends, "int64")
        start, size = ends[number], (ends[number + 1] - ends[number])[which]
        done = np.concatenate([[0], np.cumsum(size)])
        found = flat[np.repeat(start[which] - done[:-1], size) + np.arange(done[-1])]
        return found, done[np.searchsorted(places, offsets)]
