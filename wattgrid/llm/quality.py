"""Quality rules: robust multivariate outliers among text statistics.

Each text gets a vector of transformed statistics.  Per language and source,
the minimum-covariance-determinant estimate of their centre and spread is
found by concentration steps: the three quarters of the texts that lie
closest to the current centre give the next one, until the determinant stops
shrinking.  A text is rejected if its Mahalanobis distance from its group's
robust centre is too large, so junk does not widen its own limits.

Every step is one aggregation over a stored table of statistics, combined
before its shuffle, so a source with a third of all texts needs no task of
its own.  Texts are read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.llm.mixing import beside
from wattgrid.llm.words import blocks, window_hashes, words
from wattgrid.session import materialize, ship_package
from wattgrid.sources.tables import read_table

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
# Share of a group's texts that its estimate rests on.
CORE = 0.75
# What a step has to take off the logarithm of a determinant to count.
LEAST_STEP = 1e-3
# Transformed statistics and the least standard deviation each is credited with.  Most texts have no
# symbols or repeats at all, so without it their spread would be zero and any symbol an outlier.
FEATURES = {
    "log_word_length": (lambda: F.log(F.col("word_chars") / F.col("n_words")), 0.05),
    "symbols": (lambda: F.sqrt(F.col("n_symbols") / F.col("n_words")), 0.05),
    "dup_lines": (lambda: F.sqrt(F.col("n_dup_lines") / F.col("n_words")), 0.05),
    "repeats": (lambda: F.sqrt(F.col("n_repeat_words") / F.col("n_words")), 0.1),
}
# Largest distance of a text that is kept, in standard deviations of its group.
MAX_DISTANCE = 9.0
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def text_statistics(texts: list[bytes | None]) -> np.ndarray:
    """STATISTICS per text: words, their characters, symbols, repeated lines, words in repeated 3-word windows."""
    found = words(texts, lower=False)
    out = np.zeros((len(texts), len(STATISTICS)), np.int64)
    out[:, 0] = np.diff(found.first)
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    begins = np.concatenate(([0], ends[:-1]))
    # Characters start at every byte that does not continue one; white space is not part of a word.
    starts_char = (found.data & 0xC0) != 0x80
    in_word = starts_char & (found.data != 32) & ((found.data < 9) | (found.data > 13))
    for column, flags in ((1, in_word), (2, _SYMBOLS[found.data])):
        total = np.concatenate(([0], np.cumsum(flags)))
        out[:, column] = total[ends] - total[begins]
    windows = window_hashes(found.hashes, 3)
    for i, text in enumerate(texts):
        if text and b"\n" in text:
            lines = [line for line in text.split(b"\n") if line.strip()]
            out[i, 3] = len(lines) - len(set(lines))
        own = windows[found.first[i]: max(found.first[i], found.first[i + 1] - 2)]
        if len(own) > 1:
            order = np.argsort(own, kind="stable")
            equal = np.flatnonzero(np.diff(own[order]) == 0)
            repeated = np.zeros(len(own) + 2, bool)
            for k in range(3):
                repeated[order[equal] + k] = repeated[order[equal + 1] + k] = True
            out[i, 4] = np.count_nonzero(repeated)
    return out


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang and source of every row with the STATISTICS of its whole text (null: no words)."""
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(texts) for _, texts in blocks(batch.column(3))]
            values = np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *[pa.array(v) for v in values.T]],
                                             names=["doc_id", "lang", "source", *STATISTICS])

    keys = docs.select("doc_id", "lang", "source", "text")
    schema = T.StructType([*keys.schema.fields[:3], *[T.StructField(s, T.LongType()) for s in STATISTICS]])
    return keys.mapInArrow(measure, schema)


def distance2(names: list[str]) -> Column:
    """Squared Mahalanobis distance from ``centre`` under the inverse covariance ``inverse`` (row by row)."""
    p = len(names)
    off = [F.col(name) - F.col("centre")[i] for i, name in enumerate(names)]
    terms = [off[i] * off[j] * F.col("inverse")[i * p + j] for i in range(p) for j in range(p)]
    return sum(terms[1:], terms[0])


def _estimates(moments: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """Centre, inverse covariance and log determinant per group, from its count, sums and sums of products."""
    p = len(names)

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                centre = np.array(row.sums) / row.n
                spread = np.array(row.products).reshape(p, p) / row.n - np.outer(centre, centre)
                spread += np.diag(np.square(floors))
                out.append((row.lang, row.source, centre.tolist(), np.linalg.inv(spread).ravel().tolist(),
                            float(np.linalg.slogdet(spread)[1])))
            yield pd.DataFrame(out, columns=["lang", "source", "centre", "inverse", "log_det"])

    return materialize(moments.mapInPandas(
        solve, "lang string, source string, centre array<double>, inverse array<double>, log_det double"))


def robust_estimates(points: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """Minimum-covariance-determinant centre and inverse covariance per (lang, source) of ``points``."""
    keys = ["lang", "source"]
    products = F.array(*[F.sum(F.col(a) * F.col(b)) for a in names for b in names])
    moments = [F.count(F.lit(1)).alias("n"), F.array(*[F.sum(n) for n in names]).alias("sums"),
               products.alias("products")]
    # The start is robust too: medians, and the spread of each statistic alone.
    middle = points.groupBy(*keys).agg(F.array(*[F.percentile_approx(n, 0.5, 1000) for n in names]).alias("centre"))
    identity = np.diag(1 / np.square(floors)).ravel().tolist()
    current = materialize(middle.withColumns({
        "inverse": F.array(*map(F.lit, identity)), "log_det": F.lit(float("inf"))}))
    # Each step that counts lowers a determinant, and none falls below that of the floors, so this ends.
    shrinks = True
    while shrinks:
        near = beside(points, current, keys).withColumn("d2", distance2(names))
        radius = materialize(near.groupBy(*keys).agg(F.percentile_approx("d2", CORE, 1000).alias("radius")))
        core = beside(near.select(*keys, *names, "d2"), radius, keys).where(F.col("d2") <= F.col("radius"))
        following = _estimates(core.groupBy(*keys).agg(*moments), names, floors)
        old, new = (F.struct("centre", "inverse", "log_det").alias(c) for c in ("old", "new"))
        both = beside(current.select(*keys, old), following.select(*keys, new), keys)
        smaller = F.coalesce(F.col("new.log_det") < F.col("old.log_det") - LEAST_STEP, F.lit(False))
        current = materialize(both.select(*keys, smaller.alias("smaller"), F.when(smaller, F.col("new")).otherwise(
            F.col("old")).alias("best")).select(*keys, "smaller", "best.*"))
        shrinks = not current.where("smaller").isEmpty()
        current = current.drop("smaller")
    return current


def judge(stats: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Adds ``base_failed``, ``distance`` and ``kept`` to a stored table of statistics.

    Texts with fewer than MIN_WORDS words, or mostly made of repeats, fail at
    once and take no part in the estimates (``distance`` is null).  Null
    languages and sources form groups of their own; repeated rows count each;
    an empty table gives an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    names, floors = list(FEATURES), [floor for _, floor in FEATURES.values()]
    features = {n: F.when(~F.col("base_failed"), make()) for n, (make, _) in FEATURES.items()}
    points = materialize(stats.where(~F.col("base_failed")).select(
        "lang", "source", *[make().alias(n) for n, (make, _) in FEATURES.items()]))
    placed = beside(stats.withColumns(features), robust_estimates(points, names, floors), ["lang", "source"])
    return (placed.withColumn("distance", F.sqrt(distance2(names)))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(False)))
            .drop("centre", "inverse", "log_det"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of all documents."""
    stats = materialize(with_statistics(read_table(spark, tables_dir, "documents")))
    return judge(stats).select("doc_id", *STATISTICS, "base_failed", "kept", "distance", *FEATURES)
