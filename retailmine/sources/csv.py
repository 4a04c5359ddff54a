"""Headed CSV text in and out.

Writing keeps values exactly: quotes are doubled inside quoted fields, and
leading and trailing spaces are kept (Spark's writer trims them unless told
not to). Reading treats the empty field and the usual missing-value tokens
as NULL, then infers column types in one distributed pass when asked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from retailmine.sources.csv_records import read_records
from retailmine.sources.workspace import new_work_dir

# Text read as a missing value (besides the empty field), matched exactly.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write `df` as headed, comma-separated UTF-8 text into folder `path` (replaced)."""
    (
        df.write.mode(mode)
        .options(**_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def null_missing_tokens(df: DataFrame, columns: Sequence[str] | None = None, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Empty text and missing-value tokens become NULL in the given text columns."""
    targets = set(columns if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)])
    return df.select(
        *[
            F.when((F.col(c) == "") | F.col(c).isin(list(tokens)), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c in targets
            else F.col(c)
            for c in df.columns
        ]
    )


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = False) -> DataFrame:
    """Read headed CSV with a declared all-text schema; missing tokens become NULL.

    `multi_line` allows quoted line breaks. Large files are split among tasks either way; with it the lines
    are written once below the checkpoint folder (see `csv_records`).
    """
    options = {**_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": str(multi_line).lower()}
    if not multi_line:
        schema = StructType([StructField(c, StringType(), True) for c in columns])
        return null_missing_tokens(spark.read.options(**options).schema(schema).csv(path))
    records = read_records(spark, path, new_work_dir(spark, "csv-lines"))
    fields = ", ".join(f"c{i} string" for i in range(len(columns)))
    parsed = records.select(F.from_csv("record", fields, {**options, "header": "false"}).alias("r"))
    return null_missing_tokens(parsed.select(*[F.col(f"r.c{i}").alias(c) for i, c in enumerate(columns)]))


# Types a text column can turn out to have, in the order tried, and the texts each one takes.
# A cast alone would accept more: `10D` as a number, `y` as a boolean.
TYPE_TEXTS = {
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\z",
    "boolean": r"^(?i:true|false)\z",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def infer_types(df: DataFrame, times: bool = True) -> DataFrame:
    """Cast each text column to the first type of TYPE_TEXTS that all its values read as.

    One aggregation checks every column against all types at once. Columns with values of
    mixed kinds stay text, those without a value become double. Dates and times stay text
    without `times`.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    types = {t: texts for t, texts in TYPE_TEXTS.items() if times or t != "timestamp_ntz"}

    def read_as(column: str, kind: str) -> Column:
        return F.when(F.col(column).rlike(types[kind]), F.col(column).try_cast(kind))

    checks = [
        F.coalesce(F.bool_and(F.col(c).isNull() | read_as(c, t).isNotNull()), F.lit(True)).alias(f"{i}_{t}")
        for i, c in enumerate(text_cols) for t in types
    ]
    if not checks:
        return df
    checks += [F.count(F.col(c)).alias(f"{i}_n") for i, c in enumerate(text_cols)]
    row = df.agg(*checks).first()
    chosen = {}
    for i, c in enumerate(text_cols):
        fitting = [t for t in types if row[f"{i}_{t}"]] if row[f"{i}_n"] else ["double"]
        if fitting:
            chosen[c] = fitting[0]
    return df.select(*[read_as(c, chosen[c]).alias(c) if c in chosen else F.col(c) for c in df.columns])


def read_csv(spark: SparkSession, path: str, infer: bool = True, multi_line: bool = False, times: bool = True) -> DataFrame:
    """Read a headed CSV folder or file; missing tokens become NULL, types inferred if asked.

    Fails when the path does not exist.
    """
    header = spark.read.options(**_OPTIONS).option("multiLine", "true" if multi_line else "false").csv(path)
    df = read_csv_text(spark, path, header.columns, multi_line)
    return infer_types(df, times) if infer else df
