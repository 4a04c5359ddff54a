import numpy as np

from retailmine.llm import toxicity


def made_up_texts(n, bad, seed):
    """Invented words, with two rude stand-ins in a share `bad` of the texts."""
    draw = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = [f"w{x}" for x in draw.integers(0, 200, 30)]
        toxic = i < bad * n
        if toxic:
            words[3], words[20] = draw.choice(["grrr", "bah", "pff"], 2)
        rows.append((" ".join(words), int(toxic)))
    return rows


def test_toxic_texts_are_found_from_positives_and_unlabelled_text(spark, odd_documents):

    def frame(rows):
        return spark.createDataFrame(rows, "text string, toxic int")

    model = toxicity.learn_toxicity(frame(made_up_texts(300, 1.0, 1)), frame(made_up_texts(1500, 0.2, 2)), 0.2)
    scored = toxicity.score_toxicity(frame(made_up_texts(200, 0.3, 3)), model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in scored]) > 0.97
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd_documents, model).collect())


def test_without_examples_every_text_scores_the_prior(spark, odd_documents):
    model = toxicity.learn_toxicity(odd_documents.limit(0), odd_documents, 0.25)
    assert {round(r.score, 6) for r in toxicity.score_toxicity(odd_documents, model).collect()} == {0.25}
