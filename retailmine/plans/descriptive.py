"""Descriptive jobs: summaries, box plots, frequency tables and the combined report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmine.operators import describe
from retailmine.plans import member_features as member_features_sql
from retailmine.plans import sales
from retailmine.plans.member_features import current_members
from retailmine.plans.reduction import HEALTH_FEATURES, HEALTH_LABEL
from retailmine.sources.columns import MEASURE_ALIASES, resolve_columns
from retailmine.sources.tables import read_table

RFM_MEASURES = ("recency", "frequency", "monetary")
DESCRIBED_TABLES = ("deliveries", "ad_weeks", "members", "health_survey")


def _role(df: DataFrame, role: str) -> str:
    return resolve_columns(df.columns, roles=[role], required=True)[role]


def _rfm_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.long_form(sales.rfm_table(spark, tables_dir), RFM_MEASURES)


def rfm_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, mode, sample variance and sigma of recency, frequency and monetary."""
    s = describe.summary_stats(_rfm_long(spark, tables_dir))
    return s.select("measure", "n", "mean", "median", "mode", "variance", "std_dev")


def rfm_boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of recency, frequency and monetary across customers."""
    return describe.boxplot_stats(_rfm_long(spark, tables_dir)).drop("n")


def approx_rfm_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of recency, frequency and monetary (bounded memory)."""
    return describe.quartiles(_rfm_long(spark, tables_dir), approx=True).drop("n")


def delivery_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries with their delivery time column found by alias, as `delivery_time`."""
    deliveries = read_table(spark, tables_dir, "deliveries")
    col = _role(deliveries, "delivery_time")
    return deliveries.withColumn("delivery_time", F.col(col).cast("double"))


def _delivery_long(spark: SparkSession, tables_dir: str, by_carrier: bool) -> DataFrame:
    d = delivery_times(spark, tables_dir)
    keep = ["carrier"] if by_carrier else []
    return describe.long_form(d, ["delivery_time"], keep)


def delivery_boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of all non-null delivery times."""
    stats = describe.boxplot_stats(_delivery_long(spark, tables_dir, False))
    return stats.drop("measure")


def delivery_stats_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of delivery times per carrier."""
    return describe.boxplot_stats(_delivery_long(spark, tables_dir, True), keys=("carrier",)).select(
        "carrier", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def delivery_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose time lies beyond the box-plot whiskers."""
    stats = delivery_boxplot_stats(spark, tables_dir).first()
    d = delivery_times(spark, tables_dir).where(F.col("delivery_time").isNotNull())
    return describe.beyond_whiskers(d, "delivery_time", stats["lower_whisker"], stats["upper_whisker"]).select(
        "delivery_id", "carrier", "delivery_time"
    )


def approx_delivery_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate delivery-time quartiles per carrier (bounded memory)."""
    q = describe.quartiles(_delivery_long(spark, tables_dir, True), keys=("carrier",), approx=True)
    return q.select("carrier", "n", "q1", "median", "q3")


def member_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current members' ages truncated to whole years, NULLs skipped, as `age`."""
    current = current_members(spark, tables_dir)
    col = _role(current, "age")
    return current.select(F.col(col).cast("bigint").alias("age")).where(F.col("age").isNotNull())


def age_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, mode, sample variance and sigma of member ages."""
    s = describe.summary_stats(describe.long_form(member_ages(spark, tables_dir), ["age"]))
    return s.select("n", "mean", "median", F.col("mode").cast("bigint").alias("mode"), "variance", "std_dev")


def age_frequency_table(spark: SparkSession, tables_dir: str, width: int = 5) -> DataFrame:
    """Member ages in five-year bins with labels, midpoints, percentages and running counts."""
    return describe.histogram_table(member_ages(spark, tables_dir), "age", width)


def ad_sales_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly (advertising, sales) points with both figures known."""
    ads = read_table(spark, tables_dir, "ad_weeks")
    roles = resolve_columns(ads.columns, roles=["advertising", "sales"], required=True)
    return ads.select(
        "ad_id", F.col(roles["advertising"]).alias("advertising"), F.col(roles["sales"]).alias("sales")
    ).dropna(subset=["advertising", "sales"])


def health_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, nulls, mean, median, mode, spread and range of every survey answer and the label."""
    survey = read_table(spark, tables_dir, "health_survey")
    cols = [*HEALTH_FEATURES, HEALTH_LABEL]
    s = describe.summary_stats(describe.long_form(survey, cols))
    return s.select(
        F.col("measure").alias("feature"), "n", "n_null", "mean", "median",
        F.col("mode").cast("bigint").alias("mode"), "variance", "std_dev",
        F.col("min").cast("bigint").alias("min"), F.col("max").cast("bigint").alias("max"),
    )


def resolve_measure_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which column of each described table plays each descriptive role (schemas only)."""
    rows = []
    for table in DESCRIBED_TABLES:
        columns = read_table(spark, tables_dir, table).columns
        found = resolve_columns(columns)
        rows += [(table, role, found[role]) for role in MEASURE_ALIASES]
    return spark.createDataFrame(rows, "table_name string, role string, column_name string")


def describe_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The descriptive job in 'all' mode as (section, statistic, value) rows.

    Box-plot figures of delivery times, the number of complete advertising
    and sales pairs, and member age statistics.
    """
    box = delivery_boxplot_stats(spark, tables_dir).first()
    points = ad_sales_points(spark, tables_dir).count()
    age = age_summary_stats(spark, tables_dir).first()
    rows = [("delivery", s, None if box[s] is None else float(box[s])) for s in ("q1", "median", "q3", "lower_whisker", "upper_whisker")]
    rows.append(("delivery", "outliers", float(box["n_outliers"])))
    rows.append(("scatter", "points", float(points)))
    rows += [("age", s, None if age[s] is None else float(age[s])) for s in ("mean", "median", "mode", "variance", "std_dev")]
    return spark.createDataFrame(rows, "section string, statistic string, value double")


# DuckDB statements of what the descriptive queries return, over the raw tables.

def _summary_sql(long_sql: str, keys: str) -> str:
    """n, mean, median, smallest mode, sample variance and sigma per key of (keys, v) rows."""
    return f"""
WITH l AS ({long_sql}),
s AS (SELECT {keys}, count(v) AS n, count(*) - count(v) AS n_null, avg(v) AS mean, median(v) AS median,
             var_samp(v) AS variance, stddev_samp(v) AS std_dev, min(v) AS min, max(v) AS max
      FROM l GROUP BY {keys}),
c AS (SELECT {keys}, v, count(*) AS k FROM l WHERE v IS NOT NULL GROUP BY {keys}, v),
m AS (SELECT {keys}, arg_max(v, (k, -v)) AS mode FROM c GROUP BY {keys})
SELECT * FROM s LEFT JOIN m USING ({keys})
"""


def _boxplot_sql(long_sql: str, keys: str) -> str:
    """Quartiles, whiskers and outlier counts per key of (keys, v) rows."""
    return f"""
WITH l AS (SELECT * FROM ({long_sql}) WHERE v IS NOT NULL),
q AS (SELECT {keys}, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY {keys}),
w AS (SELECT {keys}, n, q1, median, q3,
             least(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)), q1) AS lower_whisker,
             greatest(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)), q3) AS upper_whisker
      FROM l JOIN q USING ({keys}) GROUP BY {keys}, n, q1, median, q3)
SELECT w.*, (SELECT count(*) FROM l WHERE {' AND '.join(f'l.{k.strip()} = w.{k.strip()}' for k in keys.split(','))}
             AND (l.v < w.lower_whisker OR l.v > w.upper_whisker)) AS n_outliers
FROM w
"""


_RFM_LONG_SQL = f"""
SELECT measure, v FROM (
  SELECT customer_id, CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency, monetary
  FROM ({sales.RFM_TABLE_SQL}))
UNPIVOT (v FOR measure IN (recency, frequency, monetary))
"""

RFM_SUMMARY_SQL = f"SELECT measure, n, mean, median, mode, variance, std_dev FROM ({_summary_sql(_RFM_LONG_SQL, 'measure')})"

RFM_BOXPLOT_SQL = (
    "SELECT measure, q1, median, q3, lower_whisker, upper_whisker, n_outliers "
    f"FROM ({_boxplot_sql(_RFM_LONG_SQL, 'measure')})"
)

_DELIVERY_LONG_SQL = "SELECT 'all' AS part, carrier, delivery_time AS v FROM deliveries"

DELIVERY_BOXPLOT_SQL = (
    "SELECT n, q1, median, q3, lower_whisker, upper_whisker, n_outliers "
    f"FROM ({_boxplot_sql(_DELIVERY_LONG_SQL, 'part')})"
)

DELIVERY_BY_CARRIER_SQL = (
    "SELECT carrier, n, q1, median, q3, lower_whisker, upper_whisker, n_outliers "
    f"FROM ({_boxplot_sql(_DELIVERY_LONG_SQL, 'carrier')})"
)

DELIVERY_OUTLIERS_SQL = f"""
WITH b AS ({DELIVERY_BOXPLOT_SQL})
SELECT delivery_id, carrier, delivery_time FROM deliveries, b
WHERE delivery_time < b.lower_whisker OR delivery_time > b.upper_whisker
"""

_AGES_SQL = f"""
SELECT 'age' AS part, CAST(trunc(age) AS BIGINT) AS v
FROM ({member_features_sql.CURRENT_MEMBERS_SQL}) WHERE age IS NOT NULL
"""

AGE_SUMMARY_SQL = (
    "SELECT n, mean, median, CAST(mode AS BIGINT) AS mode, variance, std_dev "
    f"FROM ({_summary_sql(_AGES_SQL, 'part')})"
)

AGE_FREQUENCY_SQL = f"""
WITH a AS ({_AGES_SQL}),
r AS (SELECT min(v) - (min(v) % 5) AS lo, max(v) - (max(v) % 5) AS hi, count(*) AS n FROM a),
bins AS (SELECT unnest(generate_series(lo, hi, 5)) AS bin_low, n FROM r),
c AS (SELECT v - (v % 5) AS bin_low, count(*) AS k FROM a GROUP BY 1)
SELECT bin_low, bin_low + 5 AS bin_high, CAST(bin_low AS VARCHAR) || '–' || CAST(bin_low + 4 AS VARCHAR) AS label,
       (2 * bin_low + 5) / 2.0 AS midpoint, coalesce(k, 0) AS count,
       round_even(coalesce(k, 0) / n * 100 * 100, 0) / 100 AS percent,
       sum(coalesce(k, 0)) OVER (ORDER BY bin_low) AS cumulative
FROM bins LEFT JOIN c USING (bin_low)
"""

AD_SALES_POINTS_SQL = """
SELECT ad_id, advertising, sales FROM ad_weeks WHERE advertising IS NOT NULL AND sales IS NOT NULL
"""

_HEALTH_LONG_SQL = """
SELECT feature, CAST(v AS DOUBLE) AS v FROM health_survey
UNPIVOT INCLUDE NULLS (v FOR feature IN (edad, ingresos, gasto_salud, horas_trabajo, horas_estudio,
                                         actividad_fisica, consumo_frutas, consumo_alcohol, diagnostico))
"""

HEALTH_SUMMARY_SQL = f"""
SELECT feature, n, n_null, mean, median, CAST(mode AS BIGINT) AS mode, variance, std_dev,
       CAST(min AS BIGINT) AS min, CAST(max AS BIGINT) AS max
FROM ({_summary_sql(_HEALTH_LONG_SQL, 'feature')})
"""

DESCRIBE_OPERATIONS_SQL = f"""
WITH b AS ({DELIVERY_BOXPLOT_SQL}), a AS ({AGE_SUMMARY_SQL})
SELECT 'delivery' AS section, 'q1' AS statistic, q1 AS value FROM b
UNION ALL SELECT 'delivery', 'median', median FROM b
UNION ALL SELECT 'delivery', 'q3', q3 FROM b
UNION ALL SELECT 'delivery', 'lower_whisker', lower_whisker FROM b
UNION ALL SELECT 'delivery', 'upper_whisker', upper_whisker FROM b
UNION ALL SELECT 'delivery', 'outliers', n_outliers FROM b
UNION ALL SELECT 'scatter', 'points', count(*) FROM ({AD_SALES_POINTS_SQL})
UNION ALL SELECT 'age', 'mean', mean FROM a
UNION ALL SELECT 'age', 'median', median FROM a
UNION ALL SELECT 'age', 'mode', mode FROM a
UNION ALL SELECT 'age', 'variance', variance FROM a
UNION ALL SELECT 'age', 'std_dev', std_dev FROM a
"""


DESCRIBE_MODES = ("boxplot", "scatter", "hist", "all")


def run_descriptive(spark: SparkSession, tables_dir: str, mode: str = "all") -> dict[str, DataFrame]:
    """The descriptive job by mode: 'boxplot', 'scatter', 'hist' or 'all'.

    Returns named tables: box-plot figures and outlier rows of delivery
    times; advertising-versus-sales points; age statistics and frequency
    table. A role whose column cannot be found is an error naming it.
    """
    if mode not in DESCRIBE_MODES:
        raise ValueError(f"mode must be one of {', '.join(DESCRIBE_MODES)}")
    out: dict[str, DataFrame] = {}
    if mode in ("boxplot", "all"):
        out["delivery_boxplot"] = delivery_boxplot_stats(spark, tables_dir)
        out["delivery_outliers"] = delivery_outliers(spark, tables_dir)
    if mode in ("scatter", "all"):
        out["ad_sales_points"] = ad_sales_points(spark, tables_dir)
    if mode in ("hist", "all"):
        out["age_summary"] = age_summary_stats(spark, tables_dir)
        out["age_frequency"] = age_frequency_table(spark, tables_dir)
    if mode == "all":
        out["statistics"] = describe_operations(spark, tables_dir)
    return out
