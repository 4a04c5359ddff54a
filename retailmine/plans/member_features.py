"""Member jobs: current versions, imputation, encodings, income bins and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmine.functions.numeric import round_half_even
from retailmine.operators import features, members
from retailmine.operators.scaling import minmax_scale, zscore_scale
from retailmine.plans import sales
from retailmine.sources.tables import read_table

NUMERIC = ("age", "income")


def current_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every member."""
    return members.latest_versions(read_table(spark, tables_dir, "members"))


def impute_member_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member age and income with NULLs replaced by the mean, and which were filled."""
    imputed = features.impute_mean(current_members(spark, tables_dir), NUMERIC)
    return imputed.select("member_id", "age", "income", "age_imputed", "income_imputed")


def one_hot_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender one-hot flags in long form, first sorted category dropped."""
    return features.one_hot_long(current_members(spark, tables_dir), "member_id", "gender")


def label_encode_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender's position among the sorted distinct gender texts."""
    coded = features.label_encode(current_members(spark, tables_dir), "gender", "gender_code")
    return coded.select("member_id", "gender", "gender_code")


def _income_bins(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "income_segment", features.bin_labeled("income", features.INCOME_SEGMENT_EDGES, features.INCOME_SEGMENT_LABELS)
    ).withColumn(
        "income_tier", features.bin_labeled("income", features.INCOME_TIER_EDGES, features.INCOME_TIER_LABELS)
    )


def income_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed income in the two labelled, right-closed income segmentations."""
    imputed = features.impute_mean(current_members(spark, tables_dir), NUMERIC, flag_suffix=None)
    return _income_bins(imputed).select("member_id", "income", "income_segment", "income_tier")


def prepare_features(current: DataFrame) -> DataFrame:
    """Impute, label-encode gender, bin income two ways, add min-max and z-scored values."""
    imputed = features.impute_mean(current, NUMERIC, flag_suffix=None)
    coded = features.label_encode(imputed, "gender", "gender_code")
    binned = _income_bins(coded)
    scaled = minmax_scale(binned, NUMERIC, suffix="_norm")
    return zscore_scale(scaled, NUMERIC, suffix="_std")


def prepare_member_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole feature preparation of current members."""
    prepared = prepare_features(current_members(spark, tables_dir))
    return prepared.select(
        "member_id", "full_name", "age", "gender", "income", "gender_code", "income_segment", "income_tier",
        "age_norm", "income_norm", "age_std", "income_std",
    )


def member_scaling_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed age and income beside their min-max and z-scored values, rounded to 2 places."""
    imputed = features.impute_mean(current_members(spark, tables_dir), NUMERIC, flag_suffix=None)
    scaled = zscore_scale(minmax_scale(imputed, NUMERIC, suffix="_norm"), NUMERIC, suffix="_std")
    cols = ["age", "income", "age_norm", "income_norm", "age_std", "income_std"]
    return scaled.select("member_id", *[round_half_even(c, 2).alias(c) for c in cols])


def member_rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buying members' current age, gender and income beside their RFM values."""
    rfm = sales.rfm_table(spark, tables_dir)
    current = current_members(spark, tables_dir).select(
        F.col("member_id").cast("string").alias("customer_id"), "member_id", "age", "gender", "income"
    )
    return rfm.join(current, "customer_id").select(
        "member_id", "age", "gender", "income", "recency", "frequency", "monetary"
    )


# DuckDB statements of what the member queries return, over the raw tables.

CURRENT_MEMBERS_SQL = """
SELECT member_id, full_name, age, gender, income, country, updated_at
FROM (SELECT DISTINCT * FROM members)
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY updated_at DESC) = 1
"""

IMPUTED_MEMBERS_SQL = f"""
WITH cur AS ({CURRENT_MEMBERS_SQL}), m AS (SELECT avg(age) AS a, avg(income) AS i FROM cur)
SELECT member_id, coalesce(age, a) AS age, coalesce(income, i) AS income,
       age IS NULL AND a IS NOT NULL AS age_imputed, income IS NULL AND i IS NOT NULL AS income_imputed
FROM cur, m
"""

ONE_HOT_GENDER_SQL = f"""
WITH cur AS ({CURRENT_MEMBERS_SQL}),
cats AS (SELECT DISTINCT gender AS category FROM cur WHERE gender IS NOT NULL),
kept AS (SELECT category FROM cats WHERE category > (SELECT min(category) FROM cats))
SELECT member_id, category, 'gender_' || category AS column_name, coalesce(gender = category, false) AS flag
FROM cur, kept
"""

LABEL_ENCODE_GENDER_SQL = f"""
WITH cur AS ({CURRENT_MEMBERS_SQL}),
cats AS (SELECT gender, CAST(row_number() OVER (ORDER BY gender) - 1 AS INTEGER) AS gender_code
         FROM (SELECT DISTINCT gender FROM cur WHERE gender IS NOT NULL))
SELECT member_id, cur.gender, cats.gender_code FROM cur LEFT JOIN cats USING (gender)
"""

_SEGMENT_SQL = """
CASE WHEN income > 0 AND income <= 800 THEN 'Bajo' WHEN income > 800 AND income <= 1500 THEN 'Medio'
     WHEN income > 1500 AND income <= 3000 THEN 'Alto' END"""
_TIER_SQL = """
CASE WHEN income > 0 AND income <= 1000 THEN 'Básico' WHEN income > 1000 AND income <= 1800 THEN 'Avanzado'
     WHEN income > 1800 AND income <= 3000 THEN 'Premium' END"""

INCOME_SEGMENTS_SQL = f"""
SELECT member_id, income, {_SEGMENT_SQL} AS income_segment, {_TIER_SQL} AS income_tier
FROM ({IMPUTED_MEMBERS_SQL})
"""

_SCALED_MEMBERS_SQL = f"""
WITH imp AS ({IMPUTED_MEMBERS_SQL}),
s AS (SELECT min(age) AS a0, max(age) AS a1, avg(age) AS am, stddev_pop(age) AS asd,
             min(income) AS i0, max(income) AS i1, avg(income) AS im, stddev_pop(income) AS isd FROM imp)
SELECT member_id, age, income,
       CASE WHEN a1 = a0 THEN 0.0 ELSE (age - a0) / (a1 - a0) END AS age_norm,
       CASE WHEN i1 = i0 THEN 0.0 ELSE (income - i0) / (i1 - i0) END AS income_norm,
       CASE WHEN asd = 0 THEN 0.0 ELSE (age - am) / asd END AS age_std,
       CASE WHEN isd = 0 THEN 0.0 ELSE (income - im) / isd END AS income_std
FROM imp, s
"""

MEMBER_SCALING_SQL = f"""
SELECT member_id, round_even(age * 100, 0) / 100 AS age, round_even(income * 100, 0) / 100 AS income,
       round_even(age_norm * 100, 0) / 100 AS age_norm, round_even(income_norm * 100, 0) / 100 AS income_norm,
       round_even(age_std * 100, 0) / 100 AS age_std, round_even(income_std * 100, 0) / 100 AS income_std
FROM ({_SCALED_MEMBERS_SQL})
"""

PREPARED_MEMBERS_SQL = f"""
WITH cur AS ({CURRENT_MEMBERS_SQL}), sc AS ({_SCALED_MEMBERS_SQL}), enc AS ({LABEL_ENCODE_GENDER_SQL})
SELECT member_id, cur.full_name, sc.age, cur.gender, sc.income, enc.gender_code,
       {_SEGMENT_SQL.replace('income', 'sc.income')} AS income_segment,
       {_TIER_SQL.replace('income', 'sc.income')} AS income_tier,
       sc.age_norm, sc.income_norm, sc.age_std, sc.income_std
FROM cur JOIN sc USING (member_id) JOIN enc USING (member_id)
"""

MEMBER_RFM_SQL = f"""
WITH cur AS ({CURRENT_MEMBERS_SQL}), r AS ({sales.RFM_TABLE_SQL})
SELECT member_id, age, gender, income, recency, frequency, monetary
FROM r JOIN cur ON r.customer_id = CAST(cur.member_id AS VARCHAR)
"""


def run_feature_prep(spark: SparkSession, records: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Whole feature preparation: writes the prepared members and the one-hot side output.

    Returns (prepared members, one-hot gender flags in long form), read back
    from `<out_dir>/prepared` and `<out_dir>/gender_one_hot`.
    """
    out = out_dir.rstrip("/")
    current = members.latest_versions(records)
    prepare_features(current).write.mode("overwrite").parquet(f"{out}/prepared")
    features.one_hot_long(current, "member_id", "gender").write.mode("overwrite").parquet(f"{out}/gender_one_hot")
    return spark.read.parquet(f"{out}/prepared"), spark.read.parquet(f"{out}/gender_one_hot")


def upsert_members(spark: SparkSession, incoming: DataFrame, store_dir: str, version: int) -> DataFrame:
    """Merge member records into the stored current-member table as version `version`.

    The newer `updated_at` wins; merging records already merged changes
    nothing. Versions are folders named by number, so rerunning a version
    after a failure rewrites it from the version before.
    """
    from retailmine.streaming import store

    root = f"{store_dir.rstrip('/')}/members"
    previous = store.latest_before(spark, root, version, incoming.schema)
    return store.write_batch(members.merge_versions(previous, incoming), root, version)
