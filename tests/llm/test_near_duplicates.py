import re
from itertools import combinations

import numpy as np

from retailmine.llm import near_duplicates as near
from retailmine.llm.components import connected_components


def runs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent=85):
    """Size of each document's set and the smallest id it is connected with."""
    sets = {i: runs(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def made_up_families(seed=3):
    """Invented texts of 60 words, each with copies in which 0 to 4 words are changed."""
    draw, rows = np.random.default_rng(seed), []
    for family in range(6):
        words = [f"w{x}" for x in draw.integers(0, 10_000, 60)]
        for _ in range(25):
            copy = list(words)
            for at in draw.integers(0, 60, draw.integers(0, 5)):
                copy[at] = f"New{draw.integers(0, 9)}"
            rows.append(" ".join(copy))
    return [(int(i), rows[j]) for i, j in enumerate(draw.permutation(len(rows)))]


def grouped(frame, folder, **options):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.group_near_duplicates(frame, str(folder), **options).collect()}


def test_groups_equal_brute_force(spark, tmp_path, monkeypatch, small_tables):
    odd = [(500, None), (501, ""), (502, " "), (503, "a b"), (504, "A  b"), (505, "a b c"), (506, "x " * 4000), (507, "x " * 4000)]
    rows = made_up_families() + odd
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert grouped(frame, tmp_path / "a") == brute_force(rows)
    monkeypatch.setattr(near, "TILE_RUNS", 4000)  # many tiles for each family
    assert grouped(frame, tmp_path / "b") == brute_force(rows)
    stored = spark.read.parquet(f"{small_tables}/documents.parquet")
    assert grouped(stored, tmp_path / "c") == brute_force([(r.doc_id, r.text) for r in stored.collect()])


def test_lower_similarity_equals_brute_force(spark, tmp_path):
    rows = made_up_families(seed=4)
    assert brute_force(rows, 80) != brute_force(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert grouped(frame, tmp_path / "a", percent=80) == brute_force(rows, 80)


def test_odd_and_empty_tables(spark, tmp_path, odd_documents):
    found = near.group_near_duplicates(odd_documents, str(tmp_path / "a"))
    assert found.count() >= odd_documents.count()
    assert near.group_near_duplicates(odd_documents.limit(0), str(tmp_path / "b")).count() == 0


def test_sketches_estimate_similarity():
    draw = np.random.default_rng(0)
    for shared in (0, 50, 150, 190):
        own = draw.integers(0, 2**63, 400 - shared).astype("uint64")
        a, b = own[:200], np.concatenate([own[:shared], own[200:]])
        assert abs(np.mean(near.sketch(a) == near.sketch(b)) - shared / (400 - shared)) < 0.12


def test_components_of_chains_and_stars(spark, tmp_path):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), str(tmp_path / "c")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
    assert len(found) == 81
