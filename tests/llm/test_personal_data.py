import math
import random
import re

from retailmine.llm import personal_data as pd_

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def brute_force(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            right = (
                True,
                all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                10 <= len(digits) <= 15,
            )[kind]
            if right:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_values_equal_the_plain_patterns(spark, small_tables):
    draw = random.Random(4)
    alphabets = "ab.@-_ 1", "0123456789 .-+()", "12. +-@a"
    texts = ["".join(draw.choices(a, k=draw.randrange(60))) for a in alphabets for _ in range(4000)]
    texts += [None, "", "4111 1111-1111 1111", "a@b.c_d@e.f", "x@@y.z", "1.2.3.4.5.6.7.8", "0001.2.3.255"]
    texts += [r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()]
    for text in texts:
        assert pd_.find_values(text) == brute_force(text), text


def test_long_runs_take_little_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 150_000, "a@" * 150_000):
        pd_.find_values(text)


def made_up_texts():
    """Invented addresses and words; `projectx` stands near one address only, in different surroundings."""
    draw = random.Random(5)

    def word():
        return "w" + "".join(draw.choices("abcdefgh", k=2))

    rows = []
    for i in range(60):
        words = [word() for _ in range(30)]
        if i < 6:
            words[10:13] = ["Projectx", "boss@firm.example", "hello"]
        elif i < 40:
            words[5] = "hello"
        rows.append((i, " ".join(words)))
    return rows


def test_words_that_disclose_a_value_are_found_and_go(spark, tmp_path):
    docs = spark.createDataFrame(made_up_texts(), "doc_id long, text string")
    found = pd_.find_personal_data(docs, str(tmp_path / "a"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    hidden = {(texts[r.doc_id][s.start : s.end], pd_.KINDS[s.kind]) for r in found.collect() for s in r.spans}
    assert hidden == {("boss@firm.example", "email"), ("Projectx", "removed")}
    clean = {r.doc_id: r.text for r in pd_.redact_personal_data(docs, str(tmp_path / "b")).collect()}
    assert len(clean) == 60 and all((clean[i] == t) == (i >= 6) for i, t in texts.items())
    assert not any("Projectx" in t or "boss" in t for t in clean.values()) and "[email] hello" in clean[0]


def test_words_far_from_a_value_are_tested_and_go_everywhere(spark, tmp_path):
    # Invented words and address; `projectx` stands at both ends of long texts with the address in their middle.
    draw = random.Random(9)

    def text(n):
        return ["w" + "".join(draw.choices("abcdefgh", k=2)) for _ in range(n)]

    rows = [(i, " ".join(text(90))) for i in range(60)]
    for i in range(6):
        rows[i] = i, " ".join(["Projectx", *text(45), "boss@firm.example", *text(45), "projectx", "end"])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pd_.redact_personal_data(docs, str(tmp_path / "b")).collect()}
    assert not any("projectx" in t.lower() or "boss" in t for t in clean.values())
    assert all(clean[i] == t for i, t in rows[6:])


def test_odd_and_empty_tables(spark, tmp_path, odd_documents):
    for name, frame in (("a", odd_documents), ("b", odd_documents.limit(0))):
        found = pd_.find_personal_data(frame, str(tmp_path / name))
        assert found.count() == frame.count()
        assert found.where("size(spans) > 0").count() == 0
    assert pd_.redacted("a b", None) == "a b" and pd_.redacted(None, None) is None


def test_rows_are_redacted_by_themselves(spark, tmp_path):
    # An invented address that stands in every text, with null and repeated ids and columns that operators also make.
    rows = [(i, f"note {i} for a@firm.example", i, [i]) for i in (None, 5, 5, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, spans array<long>")
    clean = pd_.redact_personal_data(docs, str(tmp_path / "a")).collect()
    assert sorted(map(str, clean)) == sorted(str(type(clean[0])(**{"doc_id": i, "text": f"note {i} for [email]", "row": i, "spans": [i]})) for i, *_ in rows)


def plain_disclosures(texts):
    """(value, word) pairs that carry half of a value's information or more, over all texts; the surroundings all differ."""
    values = {i: {t[s:e].lower() for s, _, e in pd_.find_values(t)} for i, t in enumerate(texts)}
    words = {i: {w for w, _, _ in pd_.open_words(t, [{"start": s, "end": e} for s, _, e in pd_.find_values(t)])} for i, t in enumerate(texts)}
    every = {i: set(pd_.WORD.findall(t.lower())) for i, t in enumerate(texts)}
    found = set()
    for value in set().union(*values.values()):
        own = {i for i in values if value in values[i]}
        for word in set().union(*(words[i] for i in own)):
            both, n = sum(word in words[i] for i in own), sum(word in w for w in every.values())
            if 3 <= both and len(own) < len(texts) and math.log(both * len(texts) / (len(own) * n)) / math.log(len(texts) / len(own)) >= pd_.GENERALISE:
                found.add((value, word))
    return found


def test_disclosing_words_equal_plain_counts(spark, tmp_path):
    # Invented words and addresses; each address has words of its own that other texts also use, more or less often.
    draw = random.Random(11)
    texts = []
    for i in range(300):
        topic = draw.randrange(12)
        words = [f"w{draw.choice('abcdefgh')}{draw.choice('abcdefgh')}{draw.choice('abcdefgh')}" for _ in range(25)]
        words += [f"topic{'abcdefghijkl'[topic if draw.random() < 0.8 else draw.randrange(12)]}" for _ in range(2)]
        texts.append(" ".join([*words, f"box{topic}@firm.example"][:: draw.choice((1, -1))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = set()
    for row in pd_.find_personal_data(docs, str(tmp_path / "a")).collect():
        value = next(texts[row.doc_id][s.start : s.end] for s in row.spans if s.kind == 0)
        found |= {(value, texts[row.doc_id][s.start : s.end].lower()) for s in row.spans if s.kind > 3}
    assert found == plain_disclosures(texts) and len(found) > 5
