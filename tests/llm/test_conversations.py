import heapq
import random

import pytest

from retailmine.llm import conversations


def plain_edits(turns):
    """Cheapest edits, the first in alphabetical order, by Dijkstra's algorithm over (cost, edits)."""
    done, waiting = set(), [(0, "", 0, 0)]
    while waiting:
        cost, edits, place, state = heapq.heappop(waiting)
        if place == len(turns) and state in (0, 3):
            return cost, edits
        if (place, state) in done:
            continue
        done.add((place, state))
        role, fault = turns[place] if place < len(turns) else ("", 0)
        answer = "assistant" if state == 2 else "user"
        following = {"s": 1, "u": 2, "a": 3}
        if place < len(turns):
            heapq.heappush(waiting, (cost + 3, edits + "D", place + 1, state))
            if fault not in (1, 2):
                if role in ("s" * (state == 0), answer[0]) and role:
                    heapq.heappush(waiting, (cost + (fault == 3), edits + "K", place + 1, following[role]))
                heapq.heappush(waiting, (cost + 2 + (fault == 3), edits + "R", place + 1, following[answer[0]]))
        heapq.heappush(waiting, (cost + 2, edits + "I", place, following[answer[0]]))


def test_cheapest_edits_equal_a_plain_search():
    draw = random.Random(3)
    for _ in range(3000):
        turns = [(draw.choice(["s", "u", "u", "a", "a", ""]), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(draw.randrange(9))]
        prices = conversations.final_prices(turns)
        edits, state = conversations.cheapest_edits(turns, prices)
        assert (prices[0][0], "".join(e[0] for e in edits)) == plain_edits(turns)
        assert sum(e[2] for e in edits) == prices[0][0] and state in (0, 3)


def made_up_turns(n, seed):
    """Invented chat turns with faults: one long conversation and many short ones."""
    draw = random.Random(seed)
    texts = ["All right.", "Why?", "no end", " ", "", None, *[f"Say {i}." for i in range(500)]]
    return [(0 if i % 2 else draw.randrange(1, n // 10), i if i % 9 else None, draw.choice(["user", "assistant", "system", None, "tool"]), draw.choice(texts)) for i in range(n)]


def plain_summary(turns):
    rows, seen, last = [], set(), ""
    illegal = 0
    for _, role, text in sorted((-1 if t is None else t, r or " " if r is None else r, " " if x is None else x) for _, t, r, x in turns):
        fault = 1 if not text.strip() else 2 if (role, text) in seen else 3 if text.rstrip()[-1] not in ".!?" else 0
        seen.add((role, text))
        illegal += bool(rows) and last + role[:1] not in ("su", "ua", "au")
        last = role[:1]
        rows.append((role[:1] if role[:1] in "sua" else "", fault))
    faults = [f for _, f in rows]
    cost, audit = plain_edits(rows)
    return [faults.count(1), faults.count(2), faults.count(3), illegal, cost, audit]


@pytest.mark.parametrize("partitions", [1, 7])
def test_conversations_across_partitions_equal_plain_repairs(spark, tmp_path, partitions):
    turns = made_up_turns(1500, partitions)
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        edits = conversations.repair_conversations(frame, str(tmp_path / "a"))
        found = {r.conv_id: list(r)[1:-1] for r in conversations.summarise_repairs(edits).collect()}
        roles = {}
        for r in sorted(edits.where("edit != 'D'").collect(), key=lambda r: (r.conv_id, r.piece, r["at"])):
            roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_key = {}
    for turn in turns:
        by_key.setdefault(turn[0], []).append(turn)
    assert found == {key: plain_summary(own) for key, own in by_key.items()}
    assert all(set(r.removeprefix("s").split("ua")) == {""} and len(r) > 1 for r in roles.values())


def test_empty_tables_and_turns_without_a_conversation(spark, tmp_path):
    turns = spark.createDataFrame([(None, 1, "user", "Hello."), (5, None, None, None)], "conv_id int, turn int, role string, text string")
    for name, frame, want in (("a", turns, [(5, 1, 0, 0, 0, 3, "D")]), ("b", turns.limit(0), [])):
        edits = conversations.repair_conversations(frame, str(tmp_path / name))
        assert [tuple(r)[:-1] for r in conversations.summarise_repairs(edits).collect()] == want
