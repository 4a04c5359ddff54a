"""Finds personal data in texts: by its form, and by what the corpus tells about it.

Emails, IP addresses, card and phone numbers are found by their form. A reader may
still guess a hidden value from the words around it, so words count too: if a word
occurs in the texts with one value far more often than chance, it carries a large share of the
information in that value (their pointwise mutual information over the value's own
information content). Words above one threshold are generalised (to a name or a word), above a higher one
removed, wherever they stand in a text with that value.

All words of these texts are candidates, but they and the value must occur together in
several different surroundings, as copies of one text prove nothing. How often a candidate
occurs at all is counted over every document.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmine.llm.chunks import slices
from retailmine.llm.shared import frequency_sketch, key_filter, magnitude_of, may_hold

#: Kinds of spans in the order in which ties are listed; the last two are words that disclose a value.
KINDS = ("email", "ip", "card", "phone", "generalised", "removed")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
DIGIT = re.compile("[0-9]")
#: Takes every run of digits, so that a long one is read once; group 1 is there for an address.
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")

#: Characters on either side of a value, and words on either side of a word, that are its surroundings.
NEAR, NEAR_WORDS = 80, 5
#: Different surroundings in which a word and a value must occur together.
LEAST_SURROUNDINGS = 3
GENERALISE, REMOVE = 0.5, 0.8
#: Different words, and pairs of a value and a word, that a task counts before it passes the counts on.
COUNTED_WORDS, COUNTED_PAIRS = 200_000, 100_000


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each @ outwards."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if local else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((at - local, free))
        at = text.find("@", free)
    return found


def find_values(text: str | None) -> list[tuple[int, int, int]]:
    """(start, position in KINDS, end) of each value, in order."""
    if not text:
        return []
    found = [(start, 0, end) for start, end in emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 10 <= len(DIGIT.findall(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def open_words(text: str, spans: list[dict]) -> list[tuple[str, int, int]]:
    """(word, start, end) of each word that no value covers."""
    change = [0] * (len(text) + 1)
    for span in spans:
        change[span["start"]] += 1
        change[span["end"]] -= 1
    covered = list(accumulate((depth > 0 for depth in accumulate(change)), initial=0))
    return [(m[0].lower(), m.start(), m.end()) for m in WORD.finditer(text) if covered[m.start()] == covered[m.end()]]


def surroundings(text: str, spans: list[dict], frequent: Broadcast) -> tuple[dict[str, int], list[tuple[str, int, int]]]:
    """A digest of what surrounds each value that may be frequent, and the words of the text if there is such a value."""
    held = [(v, s) for s in spans if magnitude_of(frequent, v := text[s["start"] : s["end"]].lower())]
    if not held:
        return {}, []
    words, around = open_words(text, spans), {}
    starts, ends = ([w[i] for w in words] for i in (1, 2))
    for value, span in held:
        near = words[bisect_right(ends, span["start"] - NEAR) : bisect_left(starts, span["end"] + NEAR)]
        digest = zlib.crc32(" ".join(w for w, _, _ in near).encode())
        around[value] = min(digest, around.get(value, digest))
    return around, words


SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
SPANS = "array<struct<start:int,kind:int,end:int>>"


def find_spans(texts: pa.Array) -> pa.Array:
    """The values of each text."""
    found = [pa.array([[dict(zip(("start", "kind", "end"), s)) for s in find_values(t)] for t in part.to_pylist()], pa.list_(SPAN)) for part in slices(texts)]
    return pa.concat_arrays([pa.array([], pa.list_(SPAN)), *found])


def rows_of(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[dict]:
    """Rows of all batches, of which only a few megabytes are Python objects at a time."""
    for batch in batches:
        at = 0
        for part in slices(batch.column(text)):
            yield from batch.slice(at, len(part)).to_pylist()
            at += len(part)


def count_pairs(batches: Iterator[pa.RecordBatch], frequent: Broadcast, terms: Broadcast, n_docs: int) -> Iterator[pa.RecordBatch]:
    """In how many texts each frequent value and word occur together, and in which surroundings, of which a few are enough.

    A word in n texts can carry half of the information in a value that m texts have only if n * n <= m * n_docs.
    Other words, and those in very few texts, are left out; `frequent` and `terms` hold the magnitudes of m and n.
    """
    counts: dict[tuple[str, str], tuple[int, tuple[int, ...]]] = {}

    def counted() -> pa.RecordBatch:
        values, words = ([pair[i] for pair in counts] for i in (0, 1))
        n, around = ([c[i] for c in counts.values()] for i in (0, 1))
        columns = [pa.array(values, pa.string()), pa.array(words, pa.string()), pa.array(n, pa.int64()), pa.array(around, pa.list_(pa.int64()))]
        return pa.record_batch(columns, ["value", "word", "n", "around"])

    for row in rows_of(batches):
        values, places = surroundings(row["text"], row["spans"], frequent)
        words = [w for w, _, _ in places]
        first = {w: i for i, w in reversed(list(enumerate(words)))}
        most = max((2 ** magnitude_of(frequent, v) * n_docs for v in values), default=0)
        near = {
            w: " ".join(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]).encode()
            for w, i in first.items() if (m := magnitude_of(terms, w)) and 4 ** (m - 1) <= most
        }
        for value, digest in values.items():
            for word, beside in near.items():
                n, around = counts.get((value, word), (0, ()))
                if len(around) < LEAST_SURROUNDINGS and (both := zlib.crc32(beside, digest)) not in around:
                    around = (*around, both)
                counts[value, word] = n + 1, around
            if len(counts) >= COUNTED_PAIRS:
                yield counted()
                counts.clear()
    yield counted()


def find_pairs(batches: Iterator[pa.RecordBatch], frequent: Broadcast, words: Broadcast, pairs: Broadcast) -> Iterator[pa.RecordBatch]:
    """Every place of a word that may disclose a value of its text; `words` and `pairs` hold those that do."""
    names = "row", "value", "word", "start", "end"
    schema = pa.schema(list(zip(names, (pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32()))))
    for row in rows_of(batches):
        values, places = surroundings(row["text"], row["spans"], frequent)
        telling = [p for p in places if may_hold(words, p[0])]
        found = [dict(zip(names, (row["row"], v, *p))) for v in values for p in telling if may_hold(pairs, f"{v} {p[0]}")]
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word occurs, added up over a task as far as memory allows."""
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for row in rows_of(batches):
        counts.update(set(WORD.findall((row["text"] or "").lower())))
        if len(counts) >= COUNTED_WORDS:
            yield counted()
            counts.clear()
    yield counted()


def find_personal_data(docs: DataFrame, folder: str, text: str = "text", keep_text: bool = False) -> DataFrame:
    """The rows of `docs` with `spans` (start, kind as position in KINDS, end; sorted) in the place of their text, or beside it.

    Null and empty texts have no spans. Offsets count code points, ends are exclusive. Every row is judged by
    itself, whatever its other columns hold; one named `spans` is replaced.
    `folder` must be new and reachable by every executor.
    """
    spark, own = docs.sparkSession, [c for c in docs.columns if c not in (text, "spans")]
    named = docs.select(*[F.col(c).alias(f"own{i}") for i, c in enumerate(own)], F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    found = named.withColumn("spans", F.arrow_udf(find_spans, SPANS)("text"))
    found.withColumn("text", F.when(F.lit(keep_text) | (F.size("spans") > 0), F.col("text"))).write.parquet(folder)
    stored = spark.read.parquet(folder)
    n_docs = stored.count()
    holding = stored.where(F.size("spans") > 0).select("row", "text", "spans")
    listed = F.array_distinct(F.transform("spans", lambda s: F.lower(F.substring("text", s["start"] + 1, s["end"] - s["start"]))))
    n_value = holding.select(F.explode(listed).alias("value")).groupBy("value").agg(F.count("*").alias("n_value"))
    # Rarer values can't have as many surroundings, and one that every text holds tells nothing.
    n_value.where((F.col("n_value") >= LEAST_SURROUNDINGS) & (F.col("n_value") < n_docs)).write.parquet(f"{folder}-values")
    n_value = spark.read.parquet(f"{folder}-values")
    n_word = docs.select(F.col(text).alias("text")).mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    n_word.where(F.col("n") >= LEAST_SURROUNDINGS).write.parquet(f"{folder}-terms")
    n_word = spark.read.parquet(f"{folder}-terms")
    frequent, terms = frequency_sketch(n_value, largest=True), frequency_sketch(n_word)
    pairs = holding.mapInArrow(lambda b: count_pairs(b, frequent, terms, n_docs), "value string, word string, n long, around array<long>")
    together = pairs.groupBy("value", "word").agg(F.sum("n").alias("both"), F.flatten(F.collect_list("around")).alias("around"))
    candidates = together.where(F.size(F.array_distinct("around")) >= LEAST_SURROUNDINGS).drop("around")
    shared = F.log(F.col("both") * n_docs / (F.col("n_value") * F.col("n"))) / F.log(n_docs / F.col("n_value"))
    disclosing = candidates.join(n_value, "value").join(n_word, "word").withColumn("share", shared).where(F.col("share") >= GENERALISE)
    kind = F.when(F.col("share") >= REMOVE, KINDS.index("removed")).otherwise(KINDS.index("generalised"))
    disclosing.select("value", "word", kind.alias("kind")).write.parquet(f"{folder}-disclosing")
    disclosing = spark.read.parquet(f"{folder}-disclosing")
    words, telling = key_filter(disclosing.select("word")), key_filter(disclosing.select(F.concat_ws(" ", "value", "word")))
    places = holding.mapInArrow(lambda b: find_pairs(b, frequent, words, telling), "row long, value string, word string, start int, end int")
    more = places.join(disclosing, ["value", "word"]).groupBy("row", "start", "end").agg(F.max("kind").alias("kind"))
    more = more.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    more.write.parquet(f"{folder}-words")
    for shared_table in (frequent, terms, words, telling):
        shared_table.destroy()
    more = spark.read.schema(f"row long, more {SPANS}").parquet(f"{folder}-words")
    spans = F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(SPANS))))
    texts = [F.col("text").alias(text)] if keep_text else []
    return stored.join(more, "row", "left").select(*[F.col(f"own{i}").alias(c) for i, c in enumerate(own)], *texts, spans.alias("spans"))


def redact_personal_data(docs: DataFrame, folder: str, text: str = "text") -> DataFrame:
    """The documents with a mark for its kind in the place of each span that `find_personal_data` finds.

    Of spans that overlap, the first stands for all. Removed words leave no mark. Other rows and columns stay as they are.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        done, at = [pa.array([], pa.string())], 0
        for part in slices(texts):
            done.append(pa.array(list(map(redacted, part.to_pylist(), spans.slice(at, len(part)).to_pylist())), pa.string()))
            at += len(part)
        return pa.concat_arrays(done)

    found = find_personal_data(docs.withColumnRenamed("spans", "_own_spans"), folder, text, keep_text=True)
    clean = found.withColumn(text, redact(F.col(text), F.col("spans"))).drop("spans")
    return clean.withColumnRenamed("_own_spans", "spans").select(docs.columns)


def redacted(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            kind = KINDS[span["kind"]]
            general = "[name]" if text[span["start"]].isupper() else "[word]"
            parts += [text[done : span["start"]], "" if kind == "removed" else general if kind == "generalised" else f"[{kind}]"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])
