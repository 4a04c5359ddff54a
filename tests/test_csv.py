"""CSV text round trip and type inference."""

from __future__ import annotations

import csv as plain_csv
import random
import tempfile

import pytest
from pyspark.errors import AnalysisException

from retailmine.sources import csv, csv_records


def test_round_trip_keeps_text(spark):
    # Made-up values that stress quoting, spacing, encoding and missing tokens.
    rows = [
        ('x "q", y', "  padded  ", "Café ñandú"),
        ("line\nbreak", "", None),
        ("NA", "null", "N/A "),
    ]
    df = spark.createDataFrame(rows, "a string, `b c` string, d string")
    path = tempfile.mkdtemp(prefix="csv-test-") + "/out"
    csv.write_csv(df, path)
    back = csv.read_csv_text(spark, path, ["a", "b c", "d"], multi_line=True).collect()
    got = sorted((tuple(r) for r in back), key=repr)
    want = sorted([('x "q", y', "  padded  ", "Café ñandú"), ("line\nbreak", None, None), (None, None, "N/A ")], key=repr)
    assert got == want


def test_infer_types(spark):
    df = spark.createDataFrame([("1", "1.5", "2024-01-01 10:00:00", "a"), ("2", None, "2024-01-02", "3")], "i string, f string, t string, s string")
    typed = csv.infer_types(df)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["bigint", "double", "timestamp_ntz", "string"]


def test_types_need_every_text_to_fit(spark):
    columns = {  # made-up texts and the type each column gets
        "code": (["10D", "20F"], "string"), "yes": (["y", "n"], "string"), "comma": (["1,5", "2"], "string"),
        "flag": (["TRUE", "false"], "boolean"), "real": (["-1e3", "Infinity"], "double"), "whole": (["+7", "08"], "bigint"),
        "outer": ([" 5", "6"], "string"), "day": (["2024-01-01", "2024-01-02"], "string"), "none": ([None, None], "double"),
    }
    df = spark.createDataFrame(list(zip(*(texts for texts, _ in columns.values()))), ", ".join(f"{c} string" for c in columns))
    typed = csv.infer_types(df, times=False)
    assert {f.name: f.dataType.simpleString() for f in typed.schema} == {c: kind for c, (_, kind) in columns.items()}
    assert typed.first()[:7] == ("10D", "y", "1,5", True, -1000.0, 7, " 5")


def test_a_missing_file_fails(spark):
    with pytest.raises(AnalysisException):
        csv.read_csv(spark, tempfile.mkdtemp(prefix="csv-test-") + "/absent")


def test_generator_is_seeded_and_in_range(spark):
    from retailmine.sources.synthetic import HEALTH_SURVEY_RANGES, uniform_integers

    a = uniform_integers(spark, 100).collect()
    b = uniform_integers(spark, 100).repartition(3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for r in a:
        for name, (lo, hi) in HEALTH_SURVEY_RANGES.items():
            assert lo <= r[name] < hi


def made_up_fields(draw):
    """Invented fields with quotes, commas and line breaks; some records are longer than a split."""
    pieces = ["a", "ñ", ",", '"', "\n", "\r\n", " ", '""', "\n\n", "x,y", '",', "word " * 60]
    return ["".join(draw.choices(pieces, k=draw.choice([0, 1, 2, 5, 40]))) for _ in range(3)]


def test_quoted_line_breaks_across_many_splits(spark, tmp_path):
    draw = random.Random(8)
    rows = [made_up_fields(draw) for _ in range(400)]
    for part in range(2):
        with open(tmp_path / f"{part}.csv", "w", newline="", encoding="utf-8") as file:
            writer = plain_csv.writer(file, lineterminator=("\n", "\r\n")[part])
            writer.writerows([["a", "b\nb", "c"], *rows[part::2]])
    names = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = [spark.conf.get(n) for n in names]
    for name in names:
        spark.conf.set(name, "3000")
    try:
        found = csv.read_csv_text(spark, str(tmp_path), ["a", "b", "c"], multi_line=True)
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        got = sorted((tuple(r) for r in found.collect()), key=repr)
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert got == sorted((tuple(None if x in ("", *csv.MISSING_TOKENS) else x for x in r) for r in rows), key=repr)


def test_lines_that_end_inside_a_quoted_field():
    for line, outside, inside in (
        ("a,b", False, True), ('"a', True, False), ('a"b,c', False, False), ('"a""', True, False), ('x,"', True, False),
        ('"a","b', True, True), ('",', True, False), ('a",b', False, False), ('",""', True, False), ("", False, True),
    ):
        assert (csv_records.ends_open(line, False), csv_records.ends_open(line, True)) == (outside, inside), line


def test_files_without_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n")
    (tmp_path / "b.csv").write_text("")
    assert csv.read_csv_text(spark, str(tmp_path), ["a", "b"], multi_line=True).count() == 0
