"""Records of CSV files whose quoted fields may hold line breaks, found by many tasks for each file.

Whether a line begins inside a quoted field depends on all the text before it, of which a task sees only its own
split. So each line is judged twice, for a split that begins outside a quoted field and for one that begins
inside. The judged lines are written; then the last line of each split tells how the next one
begins, a few numbers for each split. Lines that are whole records go on as they are, and
only those of longer records are brought together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields with the comma behind them, then the beginning of a quoted field that the line doesn't end.
OPEN_AT_END = re.compile(r'(?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]|"")*+\Z')
#: The rest of a quoted field.
QUOTED = re.compile(r'(?:[^"]|"")*+')

LINE = "file string, start long, split long, n long, value string, first_outside long, open_outside boolean, first_inside long, open_inside boolean"


def ends_open(line: str, begins_open: bool) -> bool:
    """Whether a line ends inside a quoted field."""
    if begins_open:
        end = QUOTED.match(line).end()
        if end == len(line):
            return True
        line = "x" + line[end + 1 :]  # what follows a closing quote belongs to its field
    return OPEN_AT_END.match(line) is not None


def judge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the split of each line (the number of its first line), and for both beginnings of the split the first line of the
    record (-1: in an earlier split) and whether the line ends inside a quoted field.
    """
    split, place, state, first = -1, None, [False, True], [-1, -1]
    for batch in batches:
        places = list(zip(batch["file"].to_pylist(), batch["start"].to_pylist()))
        n, size = batch["n"].to_numpy(), len(batch)
        quoted = set(np.flatnonzero(pc.match_substring(batch["value"], '"').to_numpy(zero_copy_only=False)).tolist())
        splits, firsts, opens = np.empty(size, "int64"), np.empty((2, size), "int64"), np.empty((2, size), bool)
        for i in range(size):
            if places[i] != place:
                split, place, state, first = n[i], places[i], [False, True], [-1, -1]
            splits[i] = split
            for h in (0, 1):
                if not state[h]:
                    first[h] = n[i]
                if i in quoted:
                    state[h] = ends_open(batch["value"][i].as_py(), state[h])
                firsts[h, i], opens[h, i] = first[h], state[h]
        judged = [x for h in (0, 1) for x in (pa.array(firsts[h]), pa.array(opens[h]))]
        yield pa.record_batch([batch["file"], batch["start"], pa.array(splits), batch["n"], batch["value"], *judged], [c.split()[0] for c in LINE.split(", ")])


def open_splits(lines: DataFrame) -> list[tuple[int, int]]:
    """The splits that begin inside a quoted field, with the first line of the record that they go on with."""
    last = F.max(F.struct("n", "first_outside", "open_outside", "first_inside", "open_inside")).alias("last")
    splits = lines.groupBy("file", "start", "split").agg(last).drop("n").collect()  # one row for each split
    found, file, record = [], None, None
    for row in sorted(splits, key=lambda r: (r["file"], r["start"])):
        record = record if row["file"] == file else None
        file, (_, *judged) = row["file"], row["last"]
        if record is not None:
            found.append((row["split"], record))
        first, is_open = judged[:2] if record is None else judged[2:]
        record = (record if first < 0 else first) if is_open else None
    return found


def read_records(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Column `record` with the text of each record at `path` but the first of each file, its header.

    Empty lines between records are left out. Lines end in a line feed, perhaps after a carriage return. `folder` must be new and
    reachable by every executor; the lines are written there.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("n"), "value"
    )
    text.mapInArrow(judge_lines, LINE).write.parquet(folder)
    lines = spark.read.schema(LINE).parquet(folder)
    begun = spark.createDataFrame(open_splits(lines), "split long, record long")
    inside = F.col("record").isNotNull()
    first = F.when(inside, F.col("first_inside")).otherwise(F.col("first_outside"))
    placed = lines.join(F.broadcast(begun), "split", "left").select(  # 16 bytes for each split at most
        "n", "value", F.when(first < 0, F.col("record")).otherwise(first).alias("first"),
        F.when(inside, F.col("open_inside")).otherwise(F.col("open_outside")).alias("open"),
        ((F.col("start") == 0) & (first == F.col("split"))).alias("header"),
    ).where("not header")
    whole = (F.col("first") == F.col("n")) & ~F.col("open")
    parts = placed.where(~whole).groupBy("first").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("lines"))
    joined = parts.select(F.array_join(F.col("lines.value"), "\n").alias("record"))
    records = placed.where(whole).select(F.col("value").alias("record")).union(joined)
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")
