"""Audits how text filters interact: what each removes in every order, alone and after others.

A document's failures are a set of filters, a mask of bits. Every figure of every order
follows from the number of documents with each mask, so these counts are all that is kept.

One filter removes repeated texts, all but the one with the smallest id. The files are read as a
stream, where that smallest id may arrive late. For each distinct text Spark's state store holds the smallest id so
far. When a smaller one arrives, the earlier document turns out to be a copy: its count is
retracted and added again with the mask that it has now.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Different texts that a task combines at once before it passes them on.
COMBINED = 100_000
#: What a row stands for: documents that may be the first with their text, copies, and documents that are none.
MAYBE_FIRST, COPY, NO_COPY = range(3)

ROW = pa.schema([("text_id", pa.string()), ("id", pa.int64()), ("cell", pa.string()), ("kind", pa.int32()), ("n", pa.int64())])
ROW_TYPE = "text_id string, id long, cell string, kind int, n long"


def failed_rules(text: Column) -> dict[str, Column]:
    """Four rules on a text that isn't null, by letter: short, repetitive, loud, and with symbols."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    n = F.size(words)
    return {
        "A": n < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * n,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def read_stream(spark: SparkSession, path: str, batches: int = 4) -> DataFrame:
    """The Parquet files at `path` as a stream that ends after about `batches` micro-batches."""
    stored = spark.read.parquet(path)
    files = -(-len(stored.inputFiles()) // batches)
    pattern = f"{path[:-1]}[{path[-1]}]"  # streams take the path of a single file only as a pattern
    return spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", max(1, files)).parquet(pattern)


def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the copies of a text in a task, passes on the one with the smallest id; the others are copies for certain.

    So a text that a third of all documents share sends one row from each task. Documents that have
    one id are no copies of each other, and one without an id is no copy of any.
    """
    first: dict[str, tuple[int, Counter[str]]] = {}
    known: Counter[tuple[str, int]] = Counter()

    def passed_on() -> pa.RecordBatch:
        rows = [(text, own, cell, MAYBE_FIRST, n) for text, (own, cells) in first.items() for cell, n in cells.items()]
        rows += [(cell, 0, cell, kind, n) for (cell, kind), n in known.items()]
        first.clear()
        known.clear()
        return pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(ROW)], schema=ROW)

    for text, own, cell in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches):
        if own is None:
            known[cell, NO_COPY] += 1
            continue
        least, cells = first.get(text) or (own, Counter())
        if own > least:
            known[cell, COPY] += 1
            continue
        if own < least:
            known.update({(c, COPY): n for c, n in cells.items()})
            cells = Counter()
        cells[cell] += 1
        first[text] = own, cells
        if len(first) >= COMBINED:
            yield passed_on()
    yield passed_on()


def count_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What a micro-batch's documents change in the counts. The state has the smallest id and its cells for each text of the key."""
    changes: Counter[tuple[str, int]] = Counter()
    texts: dict[str, tuple[int, dict[str, int]]] = json.loads(state.get[0]) if state.exists else {}
    for text, own, cell, kind, n in chain.from_iterable(zip(*(f[c].tolist() for c in ROW.names)) for f in frames):
        least, cells = texts.get(text, (own, {}))
        if kind != MAYBE_FIRST:
            changes[cell, kind] += n
        elif own > least:
            changes[cell, COPY] += n
        else:
            if own < least:
                for earlier, m in cells.items():
                    changes[earlier, NO_COPY] -= m
                    changes[earlier, COPY] += m
                cells = {}
            texts[text] = own, cells | {cell: cells.get(cell, 0) + n}
            changes[cell, NO_COPY] += n
    state.update((json.dumps(texts),))
    yield pd.DataFrame([(*k, n) for k, n in changes.items() if n], columns=["cell", "kind", "n"])


def count_failures(
    docs: DataFrame, rules: dict[str, Column], copies: str, folder: str, marks: DataFrame | None = None, state_keys: int = 10_000,
    key: str = "doc_id", text: str = "text", part: str = "lang",
) -> DataFrame:
    """Reads a stream of documents to its end and counts them by part and failures.

    Returns part, failed (the letters of the filters that a document fails, in order), n, and for each column of
    `marks` after its first, the key, how many of the documents have a 1 there. `rules` are
    conditions on column `text` by letter; `copies` is the letter of the filter on repeated texts. Null texts
    are empty, null parts ''. The texts share `state_keys` keys of the state store; let each have some dozens.
    The state is kept below `folder`, which must be new and reachable by every executor.
    """
    spark, names = docs.sparkSession, marks.columns[1:] if marks else []
    whole = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(part, F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias(text))
    failed = F.concat(*[F.when(rule, letter).otherwise("") for letter, rule in sorted(rules.items())])
    facts = whole.select("id", "part", F.substring(F.sha2(text, 256), 1, 32).alias("text_id"), failed.alias("failed"))
    if names:
        marked = marks.groupBy(F.col(marks.columns[0]).cast("long").alias("id")).agg(*[F.max(F.col(n).cast("int")).alias(n) for n in names])
        facts = facts.join(marked, "id", "left")
    cell = F.to_json(F.struct("part", "failed", *[F.coalesce(n, F.lit(0)).alias(n) for n in names]))
    rows = facts.select("text_id", "id", cell.alias("cell")).mapInArrow(combine, ROW_TYPE)
    keyed = rows.withColumn("key", F.crc32("text_id") % max(1, state_keys)).groupBy("key")
    changes = keyed.applyInPandasWithState(count_changes, "cell string, kind int, n long", "texts string", "append", GroupStateTimeout.NoTimeout)
    query = changes.writeStream.format("parquet").option("path", f"{folder}/changes").option("checkpointLocation", f"{folder}/state")
    query.trigger(availableNow=True).start().awaitTermination()
    stored = spark.read.schema("cell string, kind int, n long").parquet(f"{folder}/changes").groupBy("cell", "kind").agg(F.sum("n").alias("n"))
    fields = F.from_json("cell", ", ".join(["part string, failed string", *[f"`{n}` int" for n in names]]))
    every = F.concat(fields["failed"], F.when(F.col("kind") == COPY, copies).otherwise(""))
    sums = [F.sum("n").alias("n"), *[F.sum(F.col("n") * fields[n]).alias(n) for n in names]]
    return stored.groupBy(fields["part"].alias("part"), F.array_join(F.array_sort(F.split(every, "")), "").alias("failed")).agg(*sums).where("n > 0")


def report_orders(counts: DataFrame, letters: str) -> DataFrame:
    """What each filter removes at each step of every order, for every part, from the counts of `count_failures`.

    Long columns: kept and removed at the step, redundant (fail the filter but were removed before), unique_fails (fail
    no other filter), `<mark>_lost` for each mark (removed with it) and shapley (what the filter removes, summed over all orders).
    """
    marks = counts.columns[3:]
    steps = [("".join(o), i + 1, o[i], o[:i]) for o in permutations(letters) for i in range(len(o))]
    orders = F.from_json(
        F.lit(json.dumps([dict(zip(("filter_order", "step", "own", "before"), s)) for s in steps])),
        "array<struct<filter_order:string,step:int,own:string,before:array<string>>>",
    )
    cell = F.struct(F.array_remove(F.split("failed", ""), "").alias("failed"), "n", *marks)
    parts = counts.groupBy("part").agg(F.collect_list(cell).alias("cells"))  # one for each set of letters at most
    rows = parts.select("part", "cells", F.explode(orders).alias("s")).select("part", "cells", "s.*")

    def total(condition: Callable[[Column], Column], value: Callable[[Column], Column] = lambda c: c["n"]) -> Column:
        return F.aggregate(F.filter("cells", condition), F.lit(0).cast("long"), lambda t, c: t + value(c))

    def fails(c: Column) -> Column:
        return F.array_contains(c["failed"], F.col("own"))

    def gone(c: Column) -> Column:
        return F.arrays_overlap(c["failed"], "before")

    return rows.select(
        "part", "filter_order", "step",
        total(lambda c: ~fails(c) & ~gone(c)).alias("kept"),
        total(lambda c: fails(c) & ~gone(c)).alias("removed"),
        total(lambda c: fails(c) & gone(c)).alias("redundant"),
        total(lambda c: fails(c) & (F.size(c["failed"]) == 1)).alias("unique_fails"),
        *[total(lambda c: fails(c) & ~gone(c), lambda c, m=m: c[m]).alias(f"{m}_lost") for m in marks],
        # Each of a document's filters comes first among them in the same number of orders.
        total(fails, lambda c: c["n"] * (factorial(len(letters)) / F.size(c["failed"])).cast("long")).alias("shapley"),
    )
