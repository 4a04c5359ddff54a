import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from retailmine.llm import filter_audit, queries

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
NAMES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def plain_report(rows, labels):
    """Applies the filters to every document in every order."""
    fails = {}
    for at, (own, text, _) in enumerate(rows):
        text, words = text or "", WORDS.findall(text or "")
        fails[at] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any(own is not None and i is not None and i < own and (t or "") == text for i, t, _ in rows),
        }
    found, removals = {}, Counter()
    for order in permutations("ABCDE"):
        left = dict.fromkeys(fails)
        for step, letter in enumerate(order, 1):
            for part in {r[2] or "" for r in rows}:
                own = [at for at in fails if (rows[at][2] or "") == part]
                gone = [at for at in own if at in left and fails[at][letter]]
                marks = [sum(labels.get(rows[at][0], (0, 0))[i] == 1 for at in gone) for i in (0, 1)]
                redundant = sum(fails[at][letter] and at not in left for at in own)
                unique = sum(fails[at][letter] and sum(fails[at].values()) == 1 for at in own)
                for at in gone:
                    del left[at]
                removals[part, letter] += len(gone)
                found[part, "".join(order), step] = [sum(at in left for at in own), len(gone), redundant, unique, *marks]
    return {(p, o, s): [*v, removals[p, o[s - 1]]] for (p, o, s), v in found.items()}


def made_up_rows():
    """Invented texts that fail different filters, with copies whose smallest id comes last, nulls and repeated rows."""
    long = " ".join(f"w{i}" for i in range(210))
    texts = [long, long + " #", "one two", "ONE TWO", "a " * 250, None, "", "  ", long.upper(), "a " * 250 + "|"]
    rows = [(100 - i, texts[i % len(texts)], (None, "en", "de")[i // 7 % 3]) for i in range(60)]
    return [*rows, rows[0], rows[3], (None, long, "en"), (None, long, "en")]


def as_dict(report):
    return {(r.part, r.filter_order, r.step): [r[n] for n in NAMES] for r in report.collect()}


@pytest.mark.parametrize("files", [1, 5])
def test_report_equals_filtering_in_every_order(spark, tmp_path, files):
    rows, labels = made_up_rows(), {i: (i % 2, i % 3 % 2) for i in range(40, 90)}
    for at in range(files):
        part = spark.createDataFrame(rows[at::files], "doc_id long, text string, lang string")
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "documents.parquet"))
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    marks.write.parquet(str(tmp_path / "labels.parquet"))
    assert as_dict(queries.filter_interactions(spark, str(tmp_path))) == plain_report(rows, labels)


def test_without_marks_and_on_an_empty_table(spark, tmp_path, odd_documents):
    for name, frame, parts in (("a", odd_documents, 2), ("b", odd_documents.limit(0), 0)):
        frame.write.parquet(str(tmp_path / name))
        docs = filter_audit.read_stream(spark, str(tmp_path / name))
        counts = filter_audit.count_failures(docs, {"A": F.length("text") < 3}, "B", str(tmp_path / f"{name}-work"))
        report = filter_audit.report_orders(counts, "AB")
        assert report.count() == 4 * parts and "good_lost" not in report.columns


def test_a_table_of_a_single_file(spark, small_tables):
    report = queries.filter_interactions(spark, small_tables)
    totals = report.where("step = 5 and filter_order = 'ABCDE'").agg(F.count("part"), F.sum(F.col("kept") + F.col("removed") + F.col("redundant"))).first()
    parts = {r.lang for r in spark.read.parquet(f"{small_tables}/documents.parquet").select("lang").collect()}
    assert totals[0] == len(parts) and totals[1] > 0
