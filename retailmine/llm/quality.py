"""Rejects documents whose text statistics lie far from their language and source.

Fixed rules drop very short and very repetitive texts. The others get a vector of
transformed statistics, and each (language, source) group a centre and a
covariance by the minimum covariance determinant: the three quarters of its
documents that lie closest together. Documents beyond a Mahalanobis distance
from that centre are rejected.

The estimate covers every document without gathering a group's documents: they
are summed in small cells of the statistics' space (count, sums and products), and
the concentration steps move whole cells. The number of cells is bounded by the
ranges of the statistics, not by the number of documents.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS_TYPE = pa.struct([(name, pa.int64()) for name in STATISTICS])

#: Spread below which differences of a measure never count as unusual, in its own unit.
FLOORS = {"_word_length": 0.06, "_symbols": 0.25, "_dup_lines": 0.5, "_repeats": 0.35}
MEASURES = tuple(FLOORS)

#: Share of a group's documents whose spread is made smallest, and the part of the whole spread that
#: the inner three quarters of normal vectors of four measures have.
CORE_SHARE, CORE_SPREAD = 0.75, 0.6728
#: Starts of the search for the smallest spread: the medians, and documents drawn at random.
STARTS = 12

#: Squared distance that one in 100,000 normal vectors of four measures exceeds.
CUTOFF = 28.47


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated runs of three words."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()  # of bytes, split() takes exactly the six ASCII white-space characters
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of three words that occurs at least twice."""
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    if len(times) == len(runs):
        return 0
    total, covered = 0, 0
    for at, run in enumerate(runs):
        if times[run] > 1:
            total += at + 3 - max(at, covered)
            covered = at + 3
    return total


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the five statistics of the whole text as long columns; null and empty texts have zeros."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:long" for name in STATISTICS) + ">")
    def statistics(texts: pa.Array) -> pa.Array:
        rows = np.array([text_statistics(t) for t in texts.to_pylist()], dtype="int64").reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(STATISTICS_TYPE))

    kept = [F.col(c) for c in docs.columns if c not in STATISTICS]
    return docs.select(*kept, statistics(F.col(text)).alias("_statistics")).select(
        *[c for c in docs.columns if c not in STATISTICS], "_statistics.*"
    )


def measures() -> dict[str, Column]:
    """The transformed statistics of a document with at least one word."""

    def per_word(name: str) -> Column:
        return F.col(name) / F.col("n_words")

    return {
        "_word_length": F.log(per_word("word_chars")),
        "_symbols": F.log1p(10 * per_word("n_symbols")),
        "_dup_lines": F.log1p(100 * per_word("n_dup_lines")),
        "_repeats": F.log1p(10 * per_word("n_repeat_words")),
    }


def core_of(cells: pd.DataFrame, share: float = CORE_SHARE) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the tightest `share` of the weight in `cells`.

    `cells` has n, the sums s0.. and the products p00, p01.. of each cell. Concentration steps go on from each
    start; of what they find, the covariance with the smallest determinant counts. It is scaled up to that of all
    normal vectors.
    """
    d = len(MEASURES)
    cells = cells.sort_values([f"s{i}" for i in range(d)])
    n = cells["n"].to_numpy("float64")
    sums = cells[[f"s{i}" for i in range(d)]].to_numpy("float64")
    products = cells[[f"p{min(i, j)}{max(i, j)}" for i in range(d) for j in range(d)]].to_numpy("float64")
    middle, floor = sums / n[:, None], np.diag(np.square(list(FLOORS.values())))
    medians = np.empty(d)
    for i in range(d):
        order = np.argsort(middle[:, i], kind="stable")
        medians[i] = middle[order[np.searchsorted(np.cumsum(n[order]), n.sum() / 2)], i]

    def concentrated(centre: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Takes the cells nearest by the last estimate until they were taken before."""
        spread, seen = floor, set()
        while True:
            away = middle - centre
            distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away)
            order = np.argsort(distance, kind="stable")
            core = np.sort(order[: np.searchsorted(np.cumsum(n[order]), share * n.sum()) + 1])
            weight = n[core].sum()
            centre = sums[core].sum(0) / weight
            own = products[core].sum(0).reshape(d, d) / weight - np.outer(centre, centre)
            spread = own / CORE_SPREAD + floor
            if (taken := core.tobytes()) in seen:
                return np.linalg.det(spread), centre, spread
            seen.add(taken)

    drawn = np.random.default_rng(1).choice(len(n), STARTS - 1, p=n / n.sum())
    found = [concentrated(start) for start in (medians, *middle[np.unique(drawn)])]
    return min(found, key=lambda f: f[0])[1:]


def group_estimates(vectors: DataFrame, groups: list[str]) -> DataFrame:
    """One row for each group: its columns, `_centre` and `_inverse` (row by row) of the covariance."""
    d = range(len(MEASURES))
    cell = [F.floor(F.col(m) / FLOORS[m] * 2).alias(f"_c{i}") for i, m in enumerate(MEASURES)]
    cells = vectors.groupBy(*groups, *cell).agg(
        F.count("*").alias("n"),
        *[F.sum(MEASURES[i]).alias(f"s{i}") for i in d],
        *[F.sum(F.col(MEASURES[i]) * F.col(MEASURES[j])).alias(f"p{i}{j}") for i in d for j in d if i <= j],
    )

    def estimate(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        centre, spread = core_of(group)
        return pd.DataFrame([[*key, centre, np.linalg.inv(spread).ravel()]])

    names = [f"{g} {vectors.schema[g].dataType.simpleString()}" for g in groups]
    return cells.groupBy(*groups).applyInPandas(estimate, ", ".join([*names, "_centre array<double>", "_inverse array<double>"]))


def squared_distance() -> Column:
    """Squared Mahalanobis distance of the measures from `_centre`."""
    d = range(len(MEASURES))
    away = [F.col(m) - F.col("_centre")[i] for i, m in enumerate(MEASURES)]
    terms = [away[i] * away[j] * F.col("_inverse")[i * len(MEASURES) + j] for i in d for j in d]
    return sum(terms[1:], terms[0])


def judge_documents(documents: DataFrame, groups: tuple[str, ...] = ("lang", "source"), cutoff: float = CUTOFF) -> DataFrame:
    """Adds `base_failed`, `distance` and `kept` to documents with the five statistics.

    Pass a stored table: it is read twice. Documents that fail the fixed rules
    (under 50 words, or over half of the words in repeated runs) have a
    null distance and take no part in the estimates. Null groups are groups too.
    """
    n = F.col("n_words")
    failed = (n < 50) | (100 * F.col("n_repeat_words") > 50 * n)
    own = [c for c in documents.columns if c not in ("base_failed", "distance", "kept")]
    keys = [f"_g{i}" for i in range(len(groups))]
    measured = documents.select(
        *own, failed.alias("base_failed"), *[F.col(g).alias(k) for g, k in zip(groups, keys)],
        *[F.when(~failed, m).alias(name) for name, m in measures().items()],
    )
    estimates = group_estimates(measured.where(~F.col("base_failed")), keys).select(
        *[F.col(k).alias(f"{k}e") for k in keys], "_centre", "_inverse"
    )
    same = [F.col(k).eqNullSafe(F.col(f"{k}e")) for k in keys]
    joined = measured.join(estimates, same, "left").withColumn("distance", F.when(~F.col("base_failed"), squared_distance()))
    return joined.select(*own, "base_failed", "distance", (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"))
