import re

import numpy as np
import pandas as pd

from retailmine.llm import quality


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_statistics_equal_brute_force(spark, small_tables):
    texts = [None, "", "a b a b a b", "x\nx\n \n \nx", "a\x1cb c\x0bd <#>", "one two three " * 9 + "four"]
    texts += [r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").where("length(text) < 1500").take(60)]
    for text in texts:
        assert quality.text_statistics(text) == brute_force(text)


def test_outliers_go_and_ordinary_documents_stay(spark):
    # Made-up texts: letters only in every group, and a few that are full of symbols.
    plain = [(i, " ".join(f"w{(i * 7 + j) % 500}rd{j}" for j in range(80)), "en", "s") for i in range(40)]
    noisy = [(100 + i, " ".join(f"w{i}x{j}*#$%" for j in range(80)), "en", "s") for i in range(5)]
    short = [(200, "too short", "en", "s"), (201, None, None, None), (202, "same words here " * 40, "en", None)]
    docs = spark.createDataFrame(plain + noisy + short, "doc_id long, text string, lang string, source string")
    verdicts = quality.judge_documents(quality.with_statistics(docs)).collect()
    assert len(verdicts) == len(plain + noisy + short)
    assert {r.doc_id for r in verdicts if r.kept} == set(range(40))
    assert {r.doc_id for r in verdicts if r.base_failed} == {200, 201, 202}


def test_odd_and_empty_tables(odd_documents):
    assert quality.judge_documents(quality.with_statistics(odd_documents)).count() == odd_documents.count()
    assert quality.judge_documents(quality.with_statistics(odd_documents.limit(0))).count() == 0


def as_cells(vectors):
    """Each vector as a cell of its own."""
    d = range(vectors.shape[1])
    columns = {"n": np.ones(len(vectors))} | {f"s{i}": vectors[:, i] for i in d}
    return pd.DataFrame(columns | {f"p{i}{j}": vectors[:, i] * vectors[:, j] for i in d for j in d if i <= j})


def distances(vectors, centre, spread):
    away = vectors - centre
    return np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away)


def test_about_one_normal_vector_in_100_000_is_rejected(monkeypatch):
    monkeypatch.setattr(quality, "STARTS", 3)
    vectors = np.random.default_rng(5).multivariate_normal(np.arange(4), 9 * (np.eye(4) + 0.5), 200_000)
    beyond = distances(vectors, *quality.core_of(as_cells(vectors))) > quality.CUTOFF
    assert beyond.sum() <= 10


def test_the_tightest_group_is_found_from_any_start():
    # A fifth of the vectors lie together far away, and pull the medians.
    draw = np.random.default_rng(6)
    vectors = np.concatenate([draw.normal(0, 1, (800, 4)), draw.normal(30, 0.1, (200, 4))])
    centre, spread = quality.core_of(as_cells(vectors))
    assert np.abs(centre).max() < 0.2
    far = distances(vectors, centre, spread) > quality.CUTOFF
    assert far[800:].all() and far[:800].sum() <= 2


def test_other_columns_do_no_harm(spark):
    # Invented texts; the other columns have names that the operator might use itself.
    words = [f"w{'abcdefghij'[i % 10]}{i}" for i in range(80)]
    rows = [(i, " ".join(words[i % 20 :]), "en", "web", 1, 2, 3.0) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, symbols int, centre int, distance double")
    judged = quality.judge_documents(quality.with_statistics(docs))
    assert judged.where("kept and symbols = 1 and centre = 2").count() == 40
