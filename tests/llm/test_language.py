import numpy as np

from retailmine.llm import language


def made_up_texts(n, seed):
    """Invented texts in two alphabets of syllables."""
    draw = np.random.default_rng(seed)
    kinds = {"aa": ["ba", "ko", "the", "an"], "bb": ["ß", "ik", "zu", "ñe"]}
    return [(" ".join("".join(draw.choice(kinds[k], 3)) for _ in range(draw.integers(2, 40))), k) for k in sorted(kinds) * n]


def test_backpropagation_equals_finite_differences():
    tagger, draw = language.ByteTagger.random(["a", "b", "c"]), np.random.default_rng(0)
    tagger.inputs, tagger.recurrent, tagger.output, tagger.bias = (w.astype("float64") for w in tagger.weights)
    data, target, weight = draw.integers(0, 5, (4, 6)).astype("uint8"), np.array([0, 1, 2, 0]), np.ones((4, 6))

    def loss():
        found = tagger.position_probabilities(tagger.states(data))
        return -np.log(found[:, target, np.arange(4)]).mean()

    for w, gradient in zip(tagger.weights, tagger.gradients(data, target, weight)):
        at = tuple(draw.integers(0, min(n, 5)) for n in w.shape)
        start, ends = w[at], []
        for step in (0.01, -0.01):
            w[at] = start + step
            ends.append(loss())
        w[at] = start
        assert abs((ends[0] - ends[1]) / 0.02 - gradient[at]) < 1e-4


def test_held_out_texts_are_recognised(spark, odd_documents):
    docs = spark.createDataFrame(made_up_texts(80, 1), "text string, lang string")
    tagger = language.learn_languages(docs)
    held_out = spark.createDataFrame(made_up_texts(50, 2), "text string, lang string")
    right = language.predict_language(held_out, tagger).where("lang = lang_pred").count()
    assert right >= 97
    for row in language.predict_language(odd_documents, tagger).collect():
        lettered = any(c.isalpha() for c in row.text or "")
        assert (row.lang_pred in ("aa", "bb")) == lettered and 0 <= row.score <= 1


def test_nothing_to_learn_from(spark, odd_documents):
    assert language.learn_languages(odd_documents.where("lang is null")) is None
    found = language.predict_language(odd_documents, None)
    assert {r.lang_pred for r in found.collect()} == {"und"}
    assert language.predict_language(odd_documents.limit(0), None).count() == 0


def test_blank_texts_and_many_copies_teach_no_language(spark):
    # Invented texts: one language has blank texts only, and one text is everywhere.
    rows = [*made_up_texts(30, 3), *[("\n\t \n" * i, "blank") for i in range(1, 9)], *[("ba ko the", "aa")] * 500, ("\n" * 900 + "ßik zu", "bb")]
    tagger = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"), per_language=20)
    assert tagger.languages == ["aa", "bb"]
    assert language.train_tagger([" ", "ab"], ["x", "y"]).languages == ["y"]


def test_more_languages_than_a_batch_has_places():
    # Each invented language has one letter of its own.
    names = [f"l{i:03d}" for i in range(200)]
    texts = [chr(0x4E00 + 40 * i) * 30 for i in range(200)]
    tagger = language.train_tagger(texts, names)
    assert tagger.languages == names
    found = tagger.document_probabilities(texts).argmax(1)
    assert (found >= 160).sum() > 20  # languages beyond the first batch are predicted too
