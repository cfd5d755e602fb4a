"""Quality rules: fixed base rules, then robust multivariate outlier rejection.

Each text is reduced to a handful of counts, turned into a vector of shape statistics (word length,
symbols, capitals, shouting, repetition).  For every language and source the centre and covariance of
those vectors are estimated from the tightest half of the distinct texts (minimum covariance determinant,
by concentration steps over all rows as Spark aggregates), so junk does not widen its own tolerance as long as
it is the smaller part of them.  A document is rejected when its Mahalanobis distance from that estimate is
beyond ``CUTOFF``.

* Null or empty text has no words and fails the base rules.
* Null language or source is a group of its own.  Every group's estimate is blended with that of its language,
  and this with that of the whole table, as if ``BORROWED`` texts of the wider group were added: a small source
  is judged mostly by its language, a large one by itself.
* Equal texts of one group always get the same verdict.  Other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm import text_scan
from strata.llm.common import documents, stored

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_shouts", "n_lines",
          "n_stutters"]

# Smallest standard deviation assumed for each statistic, in the order of ``_vector``: a group whose clean
# texts never contain a symbol must not reject a text for having one.
FLOORS = [0.12, 0.25, 0.12, 0.25, 0.15, 0.15, 0.12]
DIMENSIONS = len(FLOORS)
# Squared distance beyond which a text is rejected; a Gaussian vector of seven statistics exceeds it about
# once in a hundred thousand times, which leaves room for the heavier tails of real text.
CUTOFF = 36.0
# Share of a group's texts that the estimate is made from: junk that is fewer than the rest need not be in it.
CORE = 0.5
# The nearest half of Gaussian vectors of seven statistics has this much less variance than all of them.
CONSISTENCY = 1.694
# Standard deviation of Gaussian values by their median absolute deviation.
MAD_SCALE = 1.4826
# Texts of the wider group that count towards each estimate; a covariance of seven statistics needs some dozens.
BORROWED = 50
_LOWER = [(i, j) for i in range(DIMENSIONS) for j in range(i + 1)]


def _byte_table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _byte_table("#*$%&|<>")
_SHOUTS = _byte_table("!?")
_CAPITALS = _byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80


def _counts(part: text_scan.Slice) -> np.ndarray:
    data, n = part.data, len(part)
    spaces = text_scan.SPACE[data]
    starts, ends = part.runs(~spaces)
    owner = part.owner(starts)
    count = lambda owners: np.bincount(owners, minlength=n)

    words = part.hashes(starts, ends)
    stutters = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))

    hashes, first = text_scan.window_hashes(words, owner, WINDOW_WORDS)
    keys = hashes ^ text_scan.mix(owner[first].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = first[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(keys) else first
    opened = lambda at: np.bincount(at, minlength=len(starts) + 1)
    cover = opened(found) - opened(found + WINDOW_WORDS)
    repeated = np.cumsum(cover)[:len(starts)] > 0

    line_starts, line_ends = part.runs(data != ord("\n"))
    words_before = np.concatenate([[0], np.cumsum(~spaces)])
    worded = words_before[line_ends] > words_before[line_starts]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = part.owner(line_starts)
    lines = part.hashes(line_starts, line_ends) ^ text_scan.mix(line_owner.astype(np.uint64))
    distinct = np.unique(lines, return_index=True)[1]
    n_lines = count(line_owner)

    continuation = _CONTINUATION[data]
    capitals = _CAPITALS[data]
    # Upper-case letters of Latin-1 are encoded as C3 followed by 80..9E.
    capitals[1:] |= (data[:-1] == 0xC3) & (data[1:] < 0x9F)
    return np.stack([
        count(owner), part.sums(~spaces & ~continuation), part.sums(_SYMBOLS[data]), n_lines - count(line_owner[distinct]),
        count(owner[repeated]), part.sums(capitals), part.sums(_SHOUTS[data]), n_lines,
        count(owner[stutters])], axis=1)


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_counts(text: pa.Array) -> pa.Array:
    """Counts of words, characters in words, symbols, repeated lines and words, capitals and shouting marks."""
    rows = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *map(_counts, text_scan.slices(text))]).astype(np.int64)
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], names=COUNTS)


def base_failed(counts: str = "counts") -> Column:
    """Too few words, or too many of them in repeated passages."""
    c = F.col(counts)
    return (c.n_words < MIN_WORDS) | (100 * c.n_repeat_words > MAX_REPEAT_PERCENT * c.n_words)


def _vector(counts: str = "counts") -> Column:
    c = F.col(counts)
    words, lines = F.greatest(c.n_words, F.lit(1)), F.greatest(c.n_lines, F.lit(1))
    share = lambda part, whole: F.asin(F.sqrt(F.least(part / whole, F.lit(1.0))))
    return F.array(F.log(F.greatest(c.word_chars, F.lit(1)) / words), F.log1p(10 * c.n_symbols / words),
                   share(c.n_capitals, F.greatest(c.word_chars, F.lit(1))), F.log1p(10 * c.n_shouts / words),
                   share(c.n_repeat_words, words), share(c.n_dup_lines, lines), share(c.n_stutters, words))


def _groups(lang: Column, source: Column) -> Column:
    """Keys of the group of a row, its language and the whole table, narrowest first."""
    key = lambda *columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    lang, source = lang.cast("string").alias("lang"), source.cast("string").alias("source")
    return F.array(key(lang, source), key(lang), F.lit("{}"))


def _distance2(vector: str = "v") -> Column:
    """Squared Mahalanobis distance of a vector from the joined estimate (``centre``, ``precision``)."""
    off = [F.col(vector)[i] - F.col("centre")[i] for i in range(DIMENSIONS)]
    terms = [(1 if i == j else 2) * F.col("precision")[i * DIMENSIONS + j] * off[i] * off[j]
             for i in range(DIMENSIONS) for j in range(i + 1)]
    return sum(terms[1:], terms[0])


def _estimates(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from ``levels``: its moments and those of wider groups.

    Moments are a row count, sums and sums of products.
    """
    for batch in groups:
        rows = []
        for key, levels in batch[["key", "levels"]].itertuples(index=False):
            means, borrowed = 0.0, 0
            for moments in reversed(levels):
                means = (np.asarray(moments)[1:] + borrowed * means) / (moments[0] + borrowed)
                borrowed = BORROWED
            centre, covariance = means[:DIMENSIONS], np.zeros((DIMENSIONS, DIMENSIONS))
            for (i, j), product in zip(_LOWER, means[DIMENSIONS:], strict=True):
                covariance[i, j] = covariance[j, i] = product - centre[i] * centre[j]
            precision = np.linalg.inv(CONSISTENCY * covariance + np.diag(np.square(FLOORS)))
            rows.append((key, centre.tolist(), precision.ravel().tolist()))
        yield pd.DataFrame(rows, columns=["key", "centre", "precision"])


def _model(moments: DataFrame) -> DataFrame:
    """Estimates of all groups from their ``moments``; ``keys`` are those of the group and of wider ones."""
    moments = stored(moments, "quality-moments")
    rows = moments.select(F.col("keys")[0].alias("key"), "keys", F.col("moments").alias("level0"))
    for i in (1, 2):
        wider = moments.select(F.col("keys")[0].alias(f"key{i}"), F.col("moments").alias(f"level{i}"))
        rows = rows.join(wider, F.get("keys", F.lit(i)) == F.col(f"key{i}"), "left")
    rows = rows.select("key", F.array_compact(F.array("level0", "level1", "level2")).alias("levels"))
    return stored(rows.mapInPandas(_estimates, "key string, centre array<double>, precision array<double>"), "quality-model")


def fit_outlier_model(docs: DataFrame, counts: str = "counts", lang: str = "lang", source: str = "source",
                      version: str = "version", steps: int = 3) -> DataFrame:
    """Robust centre and precision per group of texts that pass the base rules.

    ``docs`` needs the counts of :func:`text_counts` and a hash of the text, ``version``: equal texts of a group
    count once.  Starting from medians and median absolute deviations, each of ``steps`` rounds keeps the half of
    a group's texts nearest to the estimate and re-estimates from them.  Every round is a partial aggregate over
    all rows, so a group holding a third of them is summed in every task.
    """
    groups = _groups(F.col(lang), F.col(source))
    vectors = docs.where(~base_failed(counts)).select(
        _vector(counts).alias("v"), F.col(version).alias("version"), F.explode(F.array(*[F.slice(groups, i, 3) for i in (1, 2, 3)])).alias("keys"))
    vectors = stored(vectors.distinct().select("v", "keys", F.col("keys")[0].alias("key")), "quality-vectors")
    median = lambda value: F.percentile_approx(value, 0.5, 1000)
    medians = stored(vectors.groupBy("key").agg(
        F.count("*").cast("double").alias("n"), F.array(*[median(F.col("v")[i]) for i in range(DIMENSIONS)]).alias("middle")),
        "quality-medians")
    spreads = vectors.join(medians, "key").groupBy("keys", "n", "middle").agg(F.array(*[
        median(F.abs(F.col("v")[i] - F.col("middle")[i])) for i in range(DIMENSIONS)]).alias("spread"))
    middle = lambda i: F.col("middle")[i]
    model = _model(spreads.select("keys", F.array("n", *[F.col("n") * middle(i) for i in range(DIMENSIONS)], *[
        F.col("n") * (middle(i) * middle(j) + (F.pow(MAD_SCALE * F.col("spread")[i], 2) if i == j else 0)) for i, j in _LOWER])
        .alias("moments")))
    for _ in range(steps):
        scored = vectors.join(model, "key").select("key", "keys", "v", _distance2().alias("d2"))
        reach = stored(scored.groupBy("key").agg(F.percentile_approx("d2", CORE, 1000).alias("reach")), "quality-reach")
        nearest = scored.join(reach, "key").where("d2 <= reach")
        model = _model(nearest.groupBy("keys").agg(F.array(
            F.count("*").cast("double"), *[F.sum(F.col("v")[i]) for i in range(DIMENSIONS)],
            *[F.sum(F.col("v")[i] * F.col("v")[j]) for i, j in _LOWER]).alias("moments")))
    return model


def with_verdict(docs: DataFrame, model: DataFrame, counts: str = "counts", lang: str = "lang",
                 source: str = "source") -> DataFrame:
    """Columns ``row`` (the whole input row), ``distance2`` (null without an estimate), ``base_failed`` and ``kept``."""
    rows = docs.select(F.struct("*").alias("row"), _vector(counts).alias("v"), base_failed(counts).alias("base_failed"),
                       _groups(F.col(lang), F.col(source)).alias("keys"))
    for i, level in enumerate(("own", "language", "table")):
        fitted = model.select(F.col("key").alias(f"key{i}"), F.struct("centre", "precision").alias(level))
        rows = rows.join(fitted, F.col("keys")[i] == F.col(f"key{i}"), "left")
    rows = rows.withColumn("fit", F.coalesce("own", "language", "table")).select(
        "row", "v", "base_failed", "fit.centre", "fit.precision")
    rows = rows.select("row", "base_failed", _distance2().alias("distance2"))
    return rows.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance2") <= CUTOFF, F.lit(True)))


def keep_good_documents(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The documents that pass the base rules and are no outliers of their language and source."""
    version = F.xxhash64(F.col(text).cast("string")).alias("version")
    counted = stored(docs.select(F.col(lang).alias("lang"), F.col(source).alias("source"), version, text_counts(F.col(text).cast("string")).alias("counts")),
                     "quality-counts")
    # The model is small and joins where the texts lie: counting them once more costs less than moving them to a list of rejected ones.
    again = text_counts.asNondeterministic()(F.col(text).cast("string"))  # not repeated in filters below the join
    rows = docs.select(F.struct("*").alias("row"), F.col(lang).alias("lang"), F.col(source).alias("source"), again.alias("counts"))
    return with_verdict(rows, fit_outlier_model(counted)).where("kept").select("row.row.*")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each document's word, symbol and repetition counts, whether base rules reject it, and the final verdict."""
    counted = stored(documents(spark, root).select("doc_id", "lang", "source", F.xxhash64("text").alias("version"),
                                                       text_counts("text").alias("counts")), "quality-counts")
    verdicts = with_verdict(counted, fit_outlier_model(counted))
    return verdicts.select("row.doc_id", *[F.col("row.counts")[c].alias(c) for c in COUNTS[:5]],
                           "base_failed", "kept", "distance2")
