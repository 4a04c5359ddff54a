"""Repairs the order of roles in damaged conversations with the cheapest edits.

A good conversation has turns of user and assistant by turns, perhaps after one of a system. Each
edit keeps, re-roles or deletes a turn or inserts an empty one. Edits are steps through a lattice whose nodes are
a place between two turns and what the last role was, with whole numbers as costs.

Its shortest paths are found by an auction. Every node has a price, at most what the way from it to the end costs. A path
starts at a node and goes on to the best next node if its last node's price pays for that step. If it doesn't, the
price rises to the least that would, and the path draws back by one node. A path ends at a node whose price is
final, and then the prices along it are final too. Paths start from the last place first, so each
takes a few steps. In the end a step lies on a cheapest way exactly if prices differ by its cost, and following
those steps in alphabetical order gives the first of all cheapest edits.

A long conversation may lie in several partitions, in pieces. What each piece costs from any node at its beginning
to any at its end is a table of 16 numbers. The session's driver only adds up these tables.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import batched, chain, groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: What the last role was: none, system, user, assistant.
STATES = range(4)
#: State after a turn whose role begins with a letter, where that is in order.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
#: State after a turn that gets the one role of user and assistant that is in order.
ANSWER = (2, 2, 3, 2)
ROLES = (None, "system", "user", "assistant")
INSERT, REROLE, DELETE = 2, 2, 3
#: Price of each state at the end of a conversation.
ENDS = (0, inf, inf, 0)

FAULTS = (None, "blank", "duplicate", "truncated")
BLACK = r"[^\x20\x09-\x0D]"
CUT_OFF = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

Turn = tuple[str, int]  # first letter of the role, '' if no role begins with it, and position in FAULTS


@cache
def steps(turn: Turn | None, state: int) -> list[tuple[str, int, int, float]]:
    """The edits that are possible before or at a turn, in alphabetical order: letter, turns passed, next state and cost."""
    found = [("I", 0, ANSWER[state], INSERT)]
    if turn:
        letter, fault = turn
        found.append(("D", 1, state, DELETE))
        if fault not in (BLANK, DUPLICATE):
            cut_off = int(fault == TRUNCATED)
            found.append(("R", 1, ANSWER[state], REROLE + cut_off))
            if (state, letter) in NEXT:
                found.append(("K", 1, NEXT[state, letter], cut_off))
    return sorted(found)


def final_prices(turns: list[Turn], ends: tuple[float, ...] = ENDS) -> list[list[float]]:
    """For each place and state, what the cheapest way to the end costs; `ends` are the prices behind the last turn."""
    reached = [min(ends[min(state, 2) :]) < inf for state in STATES]  # users and assistants lead to each other, and nothing back
    prices: list[list[float]] = [[]] * len(turns) + [list(ends)]
    for place in range(len(turns), -1, -1):
        turn = turns[place] if place < len(turns) else None
        ahead = prices[place + 1] if turn else ends
        own = [min(ahead) if known else inf for known in reached]  # no way on can cost less
        final = [not known for known in reached]
        for first in STATES:
            path = [] if final[first] else [first]
            while path:
                node = path[-1]
                ways = [(cost + (ahead[state] if passed else own[state]), passed, state) for _, passed, state, cost in steps(turn, node)]
                if not turn:
                    ways.append((ends[node], 1, node))
                least, passed, state = min(ways)
                if own[node] < least:
                    own[node] = least
                    if len(path) > 1:
                        path.pop()
                elif passed or final[state]:
                    for node in path:
                        final[node] = True
                    path = []
                else:
                    path.append(state)
        prices[place] = own
    return prices


def cheapest_edits(turns: list[Turn], prices: list[list[float]], state: int = 0, ends: tuple[float, ...] = ENDS) -> tuple[list[tuple[str, int, float]], int]:
    """The first in alphabetical order of all cheapest edits, as (letter, state after it, cost), and the state at the end."""
    edits, place = [], 0
    while place < len(turns) or prices[place][state] != ends[state]:
        turn = turns[place] if place < len(turns) else None
        for letter, passed, after, cost in steps(turn, state):
            if prices[place][state] == cost + prices[place + passed][after]:
                break
        edits.append((letter, after, cost))
        place, state = place + passed, after
    return edits, state


EDIT_FIELDS = "piece int, at long, edit string, role string, text string, fault int, cost int, illegal boolean"
#: Rows in one batch of results.
BATCH = 2000


def letters_of(rows: list[tuple]) -> list[Turn]:
    """What the lattice needs of (role, text, fault) rows."""
    return [(role[:1] if role[:1] in ("s", "u", "a") else "", fault) for role, _, fault in rows]


def edited(rows: list[tuple], state: int = 0, ends: tuple[float, ...] = ENDS, before: str | None = None) -> Iterator[tuple]:
    """The cheapest edits of (role, text, fault) rows: edit, role, text, fault, cost and whether the order of roles was broken.

    `before` is the first letter of the role before these rows, if they are not the first.
    """
    turns, own = letters_of(rows), iter(rows)
    for letter, after, cost in cheapest_edits(turns, final_prices(turns, ends), state, ends)[0]:
        if letter == "I":
            yield "I", ROLES[after], "", None, cost, False
            continue
        role, text, fault = next(own)
        broken = before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        yield letter, None if letter == "D" else ROLES[after] if letter == "R" else role, text, fault, cost, broken


def without_repeats(turns: Iterator[tuple]) -> Iterator[tuple]:
    """(role, text, fault) of sorted turns; one that equals the turn just before it is a duplicate."""
    last = None
    for _, order, role, text, fault, _ in turns:
        repeats = last == (order, role, text) and fault != BLANK
        last = order, role, text
        yield role, text, DUPLICATE if repeats else fault


def edited_partition(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of the conversations that lie in one partition for certain.

    The turns of the first and the last one come as they are, without an edit, as they may go on in another partition.
    """
    held, n = None, 0
    for (key, piece), group in groupby(turns, itemgetter(0, 5)):
        if held:
            yield from numbered(held, edited(held[2]) if n > 1 else unedited(held[2]))
        held, n = (key, piece, list(without_repeats(group))), n + 1
    if held:
        yield from numbered(held, unedited(held[2]))


def unedited(rows: list[tuple]) -> Iterator[tuple]:
    return ((None, *row, None, None) for row in rows)


def numbered(held: tuple, edits: Iterator[tuple]) -> Iterator[tuple]:
    return ((*held[:2], at, *edit) for at, edit in enumerate(edits))


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, BATCH):
        yield pa.record_batch([pa.array([r[i] for r in part], f.type) for i, f in enumerate(schema)], schema=schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)


def join_pieces(pieces: DataFrame) -> dict[tuple, tuple]:
    """For each piece of the conversations that lie in several partitions: the state before it, the prices behind it and the role before it.

    `pieces` has key, piece, at, role, text and fault. Only a few numbers of each piece leave
    its task, and a partition has two pieces at most.
    """

    def costs(table: pa.Table) -> pa.Table:
        turns = letters_of(rows := sorted_rows(table))
        ways = [final_prices(turns, tuple(0 if s == end else inf for s in STATES))[0] for end in STATES]
        return table.select(["key", "piece"]).slice(0, 1).append_column("costs", [[sum(ways, [])]]).append_column("last", [[rows[-1][0][:1]]])

    def states_after(table: pa.Table) -> pa.Table:
        turns, ends = letters_of(sorted_rows(table)), prices_behind[table["key"][0].as_py(), table["piece"][0].as_py()]
        prices = final_prices(turns, ends)
        after = [cheapest_edits(turns, prices, s, ends)[1] if prices[0][s] < inf else -1 for s in STATES]
        return table.select(["key", "piece"]).slice(0, 1).append_column("after", [[after]])

    kind = pieces.schema["key"].dataType.simpleString()
    groups = pieces.groupBy("key", "piece")
    found = defaultdict(list)
    for row in groups.applyInArrow(costs, f"key {kind}, piece int, costs array<double>, last string").collect():
        found[row["key"]].append((row["piece"], row["costs"], row["last"]))
    prices_behind = {}
    for key, parts in found.items():
        ends = ENDS
        for piece, cost, _ in sorted(parts, reverse=True):
            prices_behind[key, piece] = ends
            ends = tuple(min(cost[4 * end + s] + ends[end] for end in STATES) for s in STATES)
    after = {(r["key"], r["piece"]): r["after"] for r in groups.applyInArrow(states_after, f"key {kind}, piece int, after array<long>").collect()}
    joined = {}
    for key, parts in found.items():
        state, before = 0, None
        for piece, _, last in sorted(parts):
            joined[key, piece] = state, prices_behind[key, piece], before
            state, before = after[key, piece][state], last
    return joined


def sorted_rows(table: pa.Table) -> list[tuple]:
    """(role, text, fault) of a piece in order."""
    return list(zip(*(c.to_pylist() for c in table.sort_by("at").select(["role", "text", "fault"]).columns)))


def repair_conversations(
    turns: DataFrame, folder: str, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The cheapest edits that give each conversation a good order of roles, one row for each edit.

    Returns the key, piece and at (together the order of edits), edit (Keep, Rerole, Delete or Insert by its first letter),
    role after it (none if deleted), text, fault (position in FAULTS) of the turn, cost, and illegal: whether its
    role may not follow the one before. Blank and repeated turns must go; a truncated turn that stays costs 1.

    Turns are ordered by `turn`, nulls first, then by role and text. Null roles and texts are read as one
    space; turns without a key belong to no conversation and are left out. `folder` must be new and reachable by every executor.
    """
    spark, kind = turns.sparkSession, turns.schema[key].dataType.simpleString()
    space, earliest = F.lit(" "), F.lit(-(2**63))
    named = turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.coalesce(F.col(turn).cast("long"), earliest).alias("order"),
        F.coalesce(role, space).alias("role"), F.coalesce(text, space).alias("text"),
    ).withColumn("text_id", F.unhex(F.sha2("text", 256)))
    same, order = ["key", "role", "text_id"], ["key", "order", "role", "text"]
    repeated = named.groupBy(same).agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when(~F.col("text").rlike(BLACK), BLANK).when(F.col("order") > F.col("first"), DUPLICATE).when(F.col("text").rlike(CUT_OFF), TRUNCATED)
    judged = named.join(repeated, same, "left").select(*order, F.coalesce(fault, F.lit(0)).alias("fault"))
    ordered = judged.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("piece", F.spark_partition_id())
    fields = f"key {kind}, {EDIT_FIELDS}"
    schema = to_arrow_schema(StructType.fromDDL(fields))
    ordered.mapInArrow(lambda batches: in_batches(edited_partition(rows_of(batches)), schema), fields).write.parquet(folder)
    stored = spark.read.schema(fields).parquet(folder)
    open_turns = stored.where("edit is null")
    shared = open_turns.groupBy("key").agg(F.count_distinct("piece").alias("n")).where("n > 1").select("key")
    joined = join_pieces(open_turns.join(shared, "key", "left_semi"))

    def finish(table: pa.Table) -> pa.Table:
        piece = table["key"][0].as_py(), table["piece"][0].as_py()
        return pa.Table.from_batches(in_batches(numbered(piece, edited(sorted_rows(table), *joined.get(piece, ()))), schema), schema)

    finished = open_turns.groupBy("key", "piece").applyInArrow(finish, fields)
    return stored.where("edit is not null").union(finished).withColumnRenamed("key", key)


def summarise_repairs(edits: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each conversation: its faults, illegal successions, cost, the letters of its edits (audit), and a digest.

    repaired_sha256 is of the lines `role:text` of the repaired conversation, in lower-case hex. A digest reads
    its text in order, so the edits of one conversation pass through one task, but never lie in memory together.
    """
    kind = edits.schema[key].dataType.simpleString()
    counts = [*FAULTS[1:], "illegal", "cost"]
    fields = ", ".join([f"{key} {kind}", *[f"{c} long" for c in counts], "audit string", "repaired_sha256 string"])
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
        for own, group in groupby(rows, itemgetter(0)):
            total, audit, digest, line = dict.fromkeys([*FAULTS, "illegal", "cost"], 0), [], hashlib.sha256(), ""
            for _, edit, role, text, fault, cost, illegal in group:
                total[FAULTS[fault or 0]] += 1
                total["illegal"] += illegal
                total["cost"] += cost
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{line}{role}:{text}".encode())
                    line = "\n"
            yield own, *[total[c] for c in counts], "".join(audit), digest.hexdigest()

    ordered = edits.repartition(key).sortWithinPartitions(key, "piece", "at").select(key, "edit", "role", "text", "fault", "cost", "illegal")
    return ordered.mapInArrow(lambda batches: in_batches(summaries(rows_of(batches)), schema), fields)
