"""The corpus queries on a small folder of tables, column by column against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from retailmine.llm import bpe, queries
from tests.llm.conftest import ODD_TEXTS
from tests.llm.test_personal_data import brute_force

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def made_up_texts():
    """Invented texts: odd ones, near copies, passages of benchmark items, repeated lines, and made-up addresses and numbers."""
    draw = random.Random(21)
    plain = [" ".join(draw.choices(["ba", "ko", "the", "ßik", "zu", "ñe", "An", "of"], k=draw.randrange(5, 120))) for _ in range(60)]
    copies = [t.replace(" ba ", " xx ", 1) for t in plain[:20]] + plain[5:15]
    private = [f"{t} someone{i}@mail.example or 10.0.{i}.7, call +44 20 7946 0{i:03d}; 4111 1111 1111 1111" for i, t in enumerate(plain[20:30])]
    lines = ["\n".join([plain[30], "again #1", plain[31], "again #1", " "] * 3)]
    return [*ODD_TEXTS, *plain, *copies, *private, *lines, plain[3].upper() + "! " + plain[4]]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder with the tables, and the texts by id."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = dict(enumerate(made_up_texts(), 100))
    rows = [(i, t, ("en", "de", None)[i % 3], ("web", "book")[i % 2]) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    items = [("b1", texts[113]), ("a2", "ba ko the"), ("c3", None), ("d4", texts[114]), ("a2", "never seen before")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, i % 2, int(i % 4 == 0)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, items


def compared(frame, texts, plain, columns):
    """Asserts that each document has one row with the values of `plain`."""
    rows = {r.doc_id: [r[c] for c in columns] for r in frame.collect()}
    assert len(rows) == frame.count() == len(texts)
    for i, text in texts.items():
        assert rows[i] == plain(i, text), (i, text)


def test_byte_level_tokens(spark, corpus):
    folder, texts, _ = corpus
    ranks = bpe.read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    coder = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def plain(_, text):
        ids = coder.encode_ordinary(text or "")
        return [len(ids), sha256(",".join(map(str, ids))), sha256(text or "")]

    compared(queries.token_round_trip(spark, folder), texts, plain, ["n_tokens", "ids_sha256", "decoded_sha256"])


def test_personal_data(spark, corpus):
    folder, texts, _ = corpus
    kinds = "email", "ip", "card", "phone"

    def plain(_, text):
        found = brute_force(text)
        return [*(sum(k == i for _, k, _ in found) for i in range(4)), sha256(",".join(f"{kinds[k]}:{s}:{e}" for s, k, e in found))]

    frame = queries.personal_data_spans(spark, folder)
    compared(frame, texts, plain, [*[f"n_{k}" for k in kinds], "base_sha256"])
    for row in frame.collect():
        base = [s for s in row.spans.split(",") if s.split(":")[0] in kinds]
        assert sha256(",".join(base)) == row.base_sha256


def test_quality(spark, corpus):
    folder, texts, _ = corpus

    def plain(_, text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = list(zip(words, words[1:], words[2:]))
        repeated = {at + k for at, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        n = len(words)
        return [n, sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), n < 50 or 100 * len(repeated) > 50 * n]

    short = {i: t for i, t in texts.items() if len(t or "") < 9000}
    frame = queries.quality_verdicts(spark, folder)
    compared(frame.where(frame.doc_id.isin(list(short))), short, plain, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"])
    assert frame.where("base_failed and kept").count() == 0 < frame.where("kept").count()


def test_benchmark_passages(spark, corpus):
    folder, texts, items = corpus
    windows = []
    for item, text in items:
        words = BENCHMARK_WORD.findall(lowered(text))
        windows += [(item, words[at : at + 10]) for at in range(max(1, len(words) - 9) if words else 0)]

    def plain(_, text):
        words, hit, found = BENCHMARK_WORD.findall(lowered(text)), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
        return [len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit)]

    compared(queries.benchmark_passages(spark, folder), texts, plain, ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def test_near_duplicates(spark, corpus):
    folder, texts, _ = corpus
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lowered(text))
        sets[i] = {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for _ in range(9):  # more often than any chain of links is long here
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    compared(
        queries.near_duplicate_groups(spark, folder), texts, lambda i, _: [len(sets[i]), group[i], group[i] == i], ["n_shingles", "component_id", "kept"]
    )


def test_stored_sequences(spark, corpus):
    folder, texts, _ = corpus
    coder = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    coder.encode_special_tokens = True
    want, start = {}, 0
    for i, text in texts.items():
        ids = [*coder.encode(text or "", add_special_tokens=False).ids, 2]
        want[i] = [start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())]
        start += len(ids)
    compared(queries.token_sequences(spark, folder), texts, lambda i, _: want[i], ["start", "n_tokens", "ids_crc32"])


def test_held_out_labels_change_no_score(spark, corpus, tmp_path):
    folder, texts, _ = corpus
    fold = {i: zlib.crc32(str(i).encode()) for i in texts}
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet").collect() for n in ("documents", "labels"))
    changed = [(d.doc_id, d.text, "xx" if fold[d.doc_id] % 3 == 1 else d.lang, "other") for d in docs]
    spark.createDataFrame(changed, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    turned = [(r.doc_id, r.quality, 1 - r.toxic if fold[r.doc_id] % 5 == 0 else r.toxic) for r in labels]
    spark.createDataFrame(turned, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for query, held_out in ((queries.languages, lambda i: fold[i] % 3 == 1), (queries.toxicity_scores, lambda i: fold[i] % 5 == 0)):
        rows = {r.doc_id: r for r in query(spark, folder).collect()}
        assert {i: r.held_out for i, r in rows.items()} == {i: held_out(i) for i in texts}
        assert all(0 <= r.score <= 1 for r in rows.values())
        again = {r.doc_id: r for r in query(spark, str(tmp_path)).collect()}
        assert all(np.isclose(again[i].score, r.score, atol=1e-6) for i, r in rows.items())
        if "lang_pred" in again[100]:
            assert all((r.lang_pred == "und") != any(map(str.isalpha, texts[i] or "")) for i, r in rows.items())
        else:
            assert all(r.predicted == (r.score >= 0.5) for r in rows.values())


def test_shards(spark, corpus):
    folder, texts, _ = corpus
    rows = queries.shard_placement(spark, folder, n_shards=5).collect()
    assert {r.doc_id: r.n_chars for r in rows} == {i: None if t is None else len(t) for i, t in texts.items()}
    assert len({r.shard for r in rows}) == 5 and len({(r.slot, r.shard) for r in rows}) == len({r.slot for r in rows})
