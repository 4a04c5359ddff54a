"""Finds benchmark passages in documents by Wu-Manber search over words.

Texts are compared as sequences of words. Every run of `length` words of a
benchmark item is a search string (an item with fewer words is one string). For
each string length there is a search table: the shift of a word pair says how
far the search may jump when it meets that pair, so most positions are never
looked at; a pair with shift 0 ends some strings, whose bucket, keyed by the
first pair, holds those to compare word by word.

Search strings reach the workers in blocks of bounded size. A larger benchmark
makes more blocks, each of which is matched against all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmine.llm.chunks import text_values
from retailmine.llm.shared import built

#: Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

#: Words of search strings in one block; a block takes some 100 bytes a word in memory.
BLOCK_WORDS = 1_000_000

HITS = "array<struct<item_id:string,start:int,end:int>>"
HIT_TYPE = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
Window = tuple[bytes, ...]


def words_of(text: str | None) -> list[bytes]:
    """The text's words in UTF-8; none for null."""
    return (text or "").encode().translate(WORD_BYTES).split()


class SearchTable:
    """Shift table and buckets for search strings that all have `length` words."""

    def __init__(self, length: int, windows: Iterable[Window]):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[Window, int] = {}
        self.buckets: dict[Window, dict[Window, list[Window]]] = defaultdict(lambda: defaultdict(list))
        for window in windows:
            for at in range(self.jump):
                pair = window[at : at + self.block]
                self.shift[pair] = min(self.shift.get(pair, self.jump), self.jump - 1 - at)
            self.buckets[window[-self.block :]][window[: self.block]].append(window)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, Window]]:
        """Start and search string of every occurrence, by start."""
        at, block, ahead = self.jump - 1, self.block, self.jump - 1
        last, jump, shift = len(words) - block, self.jump, self.shift
        while at <= last:
            pair = tuple(words[at : at + block])
            step = shift.get(pair, jump)
            if step == 0:
                start = at - ahead
                for window in self.buckets[pair].get(tuple(words[start : start + block]), ()):
                    if tuple(words[start : start + self.length]) == window:
                        yield start, window
                step = 1
            at += step


class PassageSearch:
    """All search strings of one block with the items they come from."""

    def __init__(self, items: dict[Window, list[str]]):
        self.items = items
        by_length: dict[int, list[Window]] = defaultdict(list)
        for window in items:
            by_length[len(window)].append(window)
        self.tables = [SearchTable(n, windows) for n, windows in sorted(by_length.items())]

    def find(self, words: list[bytes]) -> list[dict]:
        """For each item, the word ranges its search strings cover, touching ones joined."""
        open_at: dict[str, dict] = {}
        found: list[dict] = []
        for table in self.tables:
            for start, window in table.search(words):
                for item in self.items[window]:
                    hit = open_at.get(item)
                    if hit and hit["start"] <= start <= hit["end"]:
                        hit["end"] = max(hit["end"], start + table.length)
                    else:
                        open_at[item] = hit = {"item_id": item, "start": start, "end": start + table.length}
                        found.append(hit)
        return found


def search_blocks(benchmark: DataFrame, length: int, block_words: int = BLOCK_WORDS) -> Iterator[dict[Window, list[str]]]:
    """Search strings of the items, in blocks of about `block_words` words; at least one block."""
    block: dict[Window, list[str]] = defaultdict(list)
    size = 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    for item, text in rows.toLocalIterator():
        words = words_of(text)
        for at in range(max(1, len(words) - length + 1) if words else 0):
            window = tuple(words[at : at + length])
            if item not in block[window]:
                block[window].append(item)
                size += len(window)
        if size >= block_words:
            yield dict(block)
            block, size = defaultdict(list), 0
    yield dict(block)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, text: str = "text", block_words: int = BLOCK_WORDS,
    n_words: str = "n_words", hits: str = "hits",
) -> DataFrame:
    """Adds columns `n_words` and `hits`, the word ranges of each document that occur in a benchmark item.

    `benchmark` has columns item_id and text. Repeated items count once for each
    item_id; a null item_id is read as ''. Null, empty and wordless texts
    have no words and no hits, on either side.
    """
    context = docs.sparkSession.sparkContext
    found = [searcher(context.broadcast(block)) for block in search_blocks(benchmark, length, block_words)]
    names = [f"_found{i}" for i in range(len(found))]
    searched = docs.withColumns({name: search(F.col(text)) for name, search in zip(names, found)})
    every = F.concat(*[F.col(name)["hits"] for name in names])
    return searched.withColumns({n_words: F.col(names[0])["n_words"], hits: every}).drop(*names)


def searcher(block: Broadcast) -> Callable[[Column], Column]:
    """The column function that searches texts for one block."""

    @F.arrow_udf(f"struct<n_words:long,hits:{HITS}>")
    def search(texts: pa.Array) -> pa.Array:
        passages = built(block, PassageSearch)
        found = []
        for text in text_values(texts):
            words = words_of(text)
            found.append({"n_words": len(words), "hits": passages.find(words)})
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("hits", HIT_TYPE)]))

    return search


def covered_words(hits: Column) -> Column:
    """Number of words inside at least one of the ranges."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(total: Column, hit: Column) -> Column:
        new = F.greatest(F.lit(0), hit["end"] - F.greatest(hit["start"], total["end"]))
        return F.struct((total["n"] + new).alias("n"), F.greatest(total["end"], hit["end"]).alias("end"))

    ranges = F.array_sort(F.transform(hits, lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end"))))
    return F.aggregate(ranges, start, add, lambda total: total["n"]).cast("long")
