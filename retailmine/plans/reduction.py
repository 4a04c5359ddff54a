"""Health-survey reduction job: chi-squared feature choice and two principal components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailmine.operators import reduction
from retailmine.operators.logistic import logistic_probabilities
from retailmine.sources.tables import read_table

# The survey answers used as features, in table order, and the label.
HEALTH_FEATURES = (
    "edad",
    "ingresos",
    "gasto_salud",
    "horas_trabajo",
    "horas_estudio",
    "actividad_fisica",
    "consumo_frutas",
    "consumo_alcohol",
)
HEALTH_LABEL = "diagnostico"


def survey_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey rows complete in the label and all eight features; repeats kept."""
    survey = read_table(spark, tables_dir, "health_survey")
    return survey.dropna(subset=[HEALTH_LABEL, *HEALTH_FEATURES])


def chi2_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-squared score and p-value of each feature against the diagnosis."""
    rows = reduction.chi2_scores(survey_rows(spark, tables_dir), HEALTH_FEATURES, HEALTH_LABEL)
    return spark.createDataFrame(rows, "feature string, position int, score double, p_value double")


def select_k_best(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """The k best features by chi-squared score, in table order."""
    scores = reduction.chi2_scores(survey_rows(spark, tables_dir), HEALTH_FEATURES, HEALTH_LABEL)
    return spark.createDataFrame(reduction.select_k_best(scores, k), "feature string, position int, score double")


def _pca(spark: SparkSession, tables_dir: str):
    rows = survey_rows(spark, tables_dir)
    return rows, reduction.correlation_pca(rows, HEALTH_FEATURES)


def pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of total variance of the two leading components of the standardised features."""
    _, (_, _, values, _) = _pca(spark, tables_dir)
    trace = float(values.sum())
    return spark.createDataFrame(
        [(c + 1, float(values[c]) / trace) for c in range(2)], "component int, ratio double"
    )


def pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's weight in each of the two leading components."""
    _, (_, _, _, vectors) = _pca(spark, tables_dir)
    rows = [(c + 1, f, float(vectors[i, c])) for c in range(2) for i, f in enumerate(HEALTH_FEATURES)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def reduce_health_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete survey row projected on the two leading principal components."""
    rows, (means, sigmas, _, vectors) = _pca(spark, tables_dir)
    return reduction.pca_project(
        rows, HEALTH_FEATURES, means, sigmas, vectors, 2, keep=("respondent_id", HEALTH_LABEL)
    )


def predict_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of a positive diagnosis for every complete survey row, by logistic regression on all features."""
    scored = logistic_probabilities(survey_rows(spark, tables_dir), HEALTH_FEATURES, HEALTH_LABEL)
    return scored.select("respondent_id", HEALTH_LABEL, "probability")


def run_reduction(spark: SparkSession, tables_dir: str, k: int = 2) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Whole reduction job: (projected points, the k chosen features, explained variance ratios).

    Selection and projection are independent: the components use all eight
    features, not only the chosen ones.
    """
    rows, (means, sigmas, values, vectors) = _pca(spark, tables_dir)
    scores = reduction.chi2_scores(rows, HEALTH_FEATURES, HEALTH_LABEL)
    chosen = spark.createDataFrame(reduction.select_k_best(scores, k), "feature string, position int, score double")
    trace = float(values.sum())
    ratios = spark.createDataFrame([(c + 1, float(values[c]) / trace) for c in range(2)], "component int, ratio double")
    points = reduction.pca_project(rows, HEALTH_FEATURES, means, sigmas, vectors, 2, keep=("respondent_id", HEALTH_LABEL))
    return points, chosen, ratios


# DuckDB statement of the k-best choice (k = 2) by chi-squared score, over the raw tables.
_COMPLETE_SURVEY_SQL = (
    "SELECT * FROM health_survey WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in (HEALTH_LABEL, *HEALTH_FEATURES))
)
_POSITIONS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {i + 1} AS position" for i, f in enumerate(HEALTH_FEATURES)
)
CHI2_SCORE_SQL = f"""
WITH h AS ({_COMPLETE_SURVEY_SQL}),
long AS (SELECT feature, {HEALTH_LABEL} AS label, CAST(v AS DOUBLE) AS v FROM h
         UNPIVOT (v FOR feature IN ({', '.join(HEALTH_FEATURES)}))),
cls AS (SELECT feature, label, count(*) AS nc, sum(v) AS o FROM long GROUP BY feature, label),
tot AS (SELECT feature, sum(nc) AS n, sum(o) AS t FROM cls GROUP BY feature)
SELECT p.feature, CAST(p.position AS INTEGER) AS position,
       CASE WHEN any_value(tot.t) = 0 THEN NULL
            ELSE sum((cls.o - cls.nc / tot.n * tot.t) ^ 2 / (cls.nc / tot.n * tot.t)) END AS score
FROM cls JOIN tot USING (feature) JOIN ({_POSITIONS_SQL}) p USING (feature)
GROUP BY p.feature, p.position
"""
SELECT_K_BEST_SQL = f"""
SELECT feature, position, score FROM ({CHI2_SCORE_SQL})
QUALIFY row_number() OVER (ORDER BY score DESC NULLS LAST, position DESC) <= 2
"""
