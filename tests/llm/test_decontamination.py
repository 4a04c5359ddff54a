import re

from pyspark.sql import functions as F

from retailmine.llm import decontamination as dec

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, length):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        theirs = words(other)
        for at in range(max(1, len(theirs) - length + 1) if theirs else 0):
            window = theirs[at : at + length]
            for start in range(len(own) - len(window) + 1):
                if own[start : start + len(window)] == window:
                    hit.update(range(start, start + len(window)))
                    found.add(item or "")
    return len(own), len(hit), sorted(found)


def test_search_equals_brute_force(spark, odd_documents, small_tables):
    items = [("a", "One two, three FOUR five six seven eight nine ten eleven"), ("b", "that it"), ("c", None),
             ("b", "that it"), (None, "word word word"), ("d", "it"), ("e", "...")]
    for length, block in ((10, 1_000_000), (4, 5)):
        found = dec.find_passages(odd_documents, spark.createDataFrame(items, "item_id string, text string"), length, block_words=block)
        for row in found.withColumn("n_hit", dec.covered_words(F.col("hits"))).collect():
            assert (row.n_words, row.n_hit, sorted({h.item_id for h in row.hits})) == brute_force(row.text, items, length)


def test_real_tables_equal_brute_force(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").where("doc_id % 4 = 0")
    benchmark = spark.read.parquet(f"{small_tables}/benchmark.parquet")
    items = [(str(r.item_id), r.text) for r in benchmark.collect()]
    for row in dec.find_passages(docs, benchmark).withColumn("n_hit", dec.covered_words(F.col("hits"))).collect():
        assert (row.n_words, row.n_hit, sorted({h.item_id for h in row.hits})) == brute_force(row.text, items, 10)


def test_empty_benchmark_finds_nothing(spark, odd_documents):
    none = spark.createDataFrame([], "item_id string, text string")
    assert dec.find_passages(odd_documents, none).where("size(hits) > 0").count() == 0
