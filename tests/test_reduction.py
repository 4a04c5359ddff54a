"""Chi-squared scores, feature selection and principal components."""

from __future__ import annotations

import numpy as np
import pytest

from retailmine.functions.distributions import chi2_survival
from retailmine.operators import reduction


def test_chi2_sums_values_as_counts(spark):
    df = spark.createDataFrame([(1, 7, 0), (2, 7, 1), (6, 7, 1), (3, 7, 0)], "a long, b long, label long")
    scores = reduction.chi2_scores(df, ["a", "b"], "label")
    assert scores[0][2] == pytest.approx(4 / 3)
    assert scores[1][2] == pytest.approx(0.0)
    assert scores[0][3] == pytest.approx(chi2_survival(4 / 3, 1))


def test_chi2_rejects_negative_values(spark):
    df = spark.createDataFrame([(-1, 0), (2, 1)], "a long, label long")
    with pytest.raises(ValueError):
        reduction.chi2_scores(df, ["a"], "label")


def test_select_k_best_tie_goes_to_later_column():
    scores = [("a", 1, 2.0, 0.1), ("b", 2, 2.0, 0.1), ("c", 3, None, None), ("d", 4, 1.0, 0.2)]
    assert [r[0] for r in reduction.select_k_best(scores, 1)] == ["b"]
    assert [r[0] for r in reduction.select_k_best(scores, 3)] == ["a", "b", "d"]
    assert [r[0] for r in reduction.select_k_best(scores, 4)] == ["a", "b", "c", "d"]


def test_chi2_survival_known_values():
    assert chi2_survival(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_survival(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-9)
    assert chi2_survival(0.0, 3) == 1.0


def test_pca_two_features(spark):
    df = spark.createDataFrame([(11, 1), (12, 3), (13, 2), (14, 6)], "x long, y long")
    means, sigmas, values, vectors = reduction.correlation_pca(df, ["x", "y"])
    ratios = values / values.sum()
    assert ratios[0] == pytest.approx(0.918330, abs=1e-6) and ratios[1] == pytest.approx(0.081670, abs=1e-6)
    assert np.allclose(vectors[:, 0], [1 / np.sqrt(2), 1 / np.sqrt(2)])
    assert np.allclose(vectors[:, 1], [1 / np.sqrt(2), -1 / np.sqrt(2)])
    scores = reduction.pca_project(df, ["x", "y"], means, sigmas, vectors, 2).collect()
    assert abs(sum(r.pc1 for r in scores)) < 1e-9


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(11)
    x = rng.integers(0, 50, size=(200, 5)).astype(float)
    x[:, 1] += x[:, 0]
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double, e double")
    _, _, values, vectors = reduction.correlation_pca(df, list("abcde"))
    z = (x - x.mean(0)) / x.std(0)
    w, v = np.linalg.eigh(np.cov(z.T, bias=True))
    assert np.allclose(values, w[::-1])
    for c in range(2):
        assert abs(abs(vectors[:, c] @ v[:, ::-1][:, c]) - 1) < 1e-9
        assert vectors[np.argmax(np.abs(vectors[:, c])), c] > 0


def test_chi2_scores_match_sql(spark, small_tables):
    from retailmine.plans import reduction as job
    from tests.helpers import duck, rows_of

    got = rows_of([(r.feature, r.position, r.score) for r in job.chi2_scores(spark, small_tables).collect()])
    want = rows_of(duck(small_tables).execute(job.CHI2_SCORE_SQL).fetchall())
    assert got == want


def test_diagnosis_probabilities_maximise_the_likelihood(spark, small_tables):
    from retailmine.plans import reduction as job

    rows = job.survey_rows(spark, small_tables).toPandas()
    scored = job.predict_diagnosis(spark, small_tables).toPandas()
    assert len(scored) == len(rows) and scored["probability"].between(0, 1).all()
    # At the maximum, the probabilities reproduce the sums of the constant and of every feature.
    x, y = rows[list(job.HEALTH_FEATURES)].to_numpy(float), rows[job.HEALTH_LABEL].to_numpy(float)
    p = scored["probability"].to_numpy()
    assert (scored["respondent_id"].to_numpy() == rows["respondent_id"].to_numpy()).all()
    assert p.sum() == pytest.approx(y.sum(), rel=1e-6)
    assert np.allclose(p @ x, y @ x, rtol=1e-6)


def test_diagnosis_with_one_label_or_no_rows(spark):
    from retailmine.operators.logistic import logistic_probabilities

    rows = spark.createDataFrame([(1.0, 1), (2.0, 1)], "x double, y long")
    assert [r.probability for r in logistic_probabilities(rows, ["x"], "y").collect()] == [1.0, 1.0]
    assert logistic_probabilities(rows.limit(0), ["x"], "y").count() == 0
