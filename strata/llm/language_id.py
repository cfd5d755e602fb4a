"""Language identification by prediction by partial matching (PPM).

For every language a variable-order context tree over bytes is learned from labelled texts: how often each
byte followed each context of up to ``ORDER`` bytes.  A text's code length under a language is the number of
bits an arithmetic coder would need with those frozen statistics: a byte is coded in the longest known context,
after paying for an escape from every longer context that has not seen it.  The language with the shortest
code wins.  Contexts of all languages share one hash table, so a whole batch of texts is scored with numpy.

* A null text, or one without any letter, is ``und`` with score 0.
* Only the text decides; a text gets the same answer in every row.
* With no labelled text to learn from, everything is ``und``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm import text_scan
from strata.llm.common import documents

ORDER = 4
UNKNOWN = "und"
_CONTEXT_TAG = np.uint64(1 << 62)


class ContextTrees:
    """Frozen context trees of several languages."""

    def __init__(self, samples: dict[str, list[str]], order: int = ORDER):
        self.languages, self.order = sorted(samples), order
        counts = [self._counts(pa.array(samples[lang], pa.string())) for lang in self.languages]
        keys, costs = [], []
        shorter = np.full((1, len(counts)), 8.0)  # an unseen byte costs 8 bits
        shorter_keys = np.zeros(1, np.uint64)
        for k in range(order + 1):
            grams = np.unique(np.concatenate([c[k][0] for c in counts]))
            contexts = np.unique(grams >> np.uint64(8))
            # Costs start from the next shorter context: the same bytes without the first one.
            suffix = grams & np.uint64((1 << 8 * k) - 1)
            cost = shorter[np.searchsorted(shorter_keys, suffix)] if k else np.repeat(shorter, len(grams), 0)
            escape = np.zeros((len(contexts), len(counts)))
            for column, by_order in enumerate(counts):
                seen, n = by_order[k]
                own, first = np.unique(seen >> np.uint64(8), return_index=True)
                total, distinct = np.add.reduceat(n, first), np.diff(np.append(first, len(seen)))
                escape[np.searchsorted(contexts, own), column] = -np.log2(distinct / (total + distinct))
                cost[:, column] += escape[np.searchsorted(contexts, grams >> np.uint64(8)), column]
                at = np.searchsorted(own, seen >> np.uint64(8))
                cost[np.searchsorted(grams, seen), column] = -np.log2(n / (total + distinct)[at])
            keys += [self._key(grams, k), self._key(contexts, k) | _CONTEXT_TAG]
            costs += [cost, escape]
            shorter, shorter_keys = cost, grams
        self.costs = np.concatenate(costs).astype(np.float32)
        self._fill(np.concatenate(keys))

    @staticmethod
    def _key(values: np.ndarray, k: int) -> np.ndarray:
        return values | np.uint64((k + 1) << 56)

    def _counts(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each context length, the byte strings one longer and how often each occurs."""
        found: list[list[np.ndarray]] = [[] for _ in range(self.order + 1)]
        for part in text_scan.slices(texts):
            for k, grams in enumerate(self._grams(part)):
                found[k].append(grams)
        return [np.unique(np.concatenate(grams), return_counts=True) for grams in found]

    def _grams(self, part: text_scan.Slice) -> list[np.ndarray]:
        """Each byte with the 0 to ``order`` bytes before it; texts are thought to follow a space."""
        data = text_scan.FOLDED[part.data].astype(np.uint64)
        grams = [data]
        for k in range(1, self.order + 1):
            before = np.concatenate([np.full(min(k, len(data)), 0x20, np.uint64), data[:-k]])
            for r in range(k):
                at = part.starts + r
                before[at[at < part.ends]] = 0x20
            grams.append(grams[-1] | (before << np.uint64(8 * k)))
        return grams

    def _fill(self, keys: np.ndarray) -> None:
        """An open-addressing table from key to row of costs, a quarter full at most."""
        self.bits = max(10, int(len(keys) * 4).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.rows = np.zeros(1 << self.bits, np.int32)
        waiting, slot = np.arange(len(keys)), self._slot(keys)
        while len(waiting):
            free = self.keys[slot] == 0
            at, first = np.unique(slot[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[at], self.rows[at] = keys[waiting[placed]], waiting[placed]
            rest = np.ones(len(waiting), bool)
            rest[placed] = False
            waiting, slot = waiting[rest], (slot[rest] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The row of costs of each key, or -1."""
        rows = np.full(len(keys), -1, np.int64)
        open_, slot = np.arange(len(keys)), self._slot(keys)
        while len(open_):
            there = self.keys[slot]
            hit = there == keys[open_]
            rows[open_[hit]] = self.rows[slot[hit]]
            on = ~hit & (there != 0)
            open_, slot = open_[on], (slot[on] + 1) & ((1 << self.bits) - 1)
        return rows

    def code_lengths(self, part: text_scan.Slice) -> np.ndarray:
        """Bits to code each text of a slice (rows) under each language (columns)."""
        grams = self._grams(part)
        bits = np.zeros((len(part.data), len(self.languages)), np.float32)
        open_ = np.arange(len(part.data))
        for k in range(self.order, -1, -1):
            rows = self._find(self._key(grams[k][open_], k))
            found = rows >= 0
            bits[open_[found]] += self.costs[rows[found]]
            open_ = open_[~found]
            rows = self._find(self._key(grams[k][open_] >> np.uint64(8), k) | _CONTEXT_TAG)
            known = rows >= 0
            bits[open_[known]] += self.costs[rows[known]]
        bits[open_] += 8
        total = np.concatenate([np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0, dtype=np.float64)])
        return total[part.ends] - total[part.starts]


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 300,
                    max_chars: int = 20_000) -> ContextTrees:
    """Learn context trees from a bounded sample of labelled texts.

    About ``per_language`` texts of each language are drawn by a hash of the text; texts longer than
    ``max_chars`` are not drawn, so the sample's size is bounded.
    """
    usable = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0) & (F.length(text) <= max_chars)).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"), F.pmod(F.xxhash64(text), F.lit(1 << 20)).alias("draw"))
    counts = usable.groupBy("lang").count().collect()  # one row per language
    share = F.coalesce(*[F.when(F.col("lang") == name, F.lit(per_language * (1 << 20) / n)) for name, n in counts], F.lit(0.0))
    samples: dict[str, list[str]] = {}
    for name, value in usable.where(F.col("draw") < share).select("lang", "text").collect():
        samples.setdefault(name, []).append(value)
    return ContextTrees(samples) if samples else None


def language_of(trees: ContextTrees | None):
    """A column function of a text: its ``lang`` and a ``score`` between 0 and 1 (certainty per the code lengths)."""
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.arrow_udf(kind)
    def predict(text: pa.Array) -> pa.Array:
        languages, scores = np.full(len(text), UNKNOWN, object), np.zeros(len(text))
        for part in text_scan.slices(text) if trees else ():
            bits = trees.code_lengths(part)
            chances = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
            here = slice(part.first, part.first + len(part))
            languages[here] = np.asarray(trees.languages, object)[bits.argmin(axis=1)]
            scores[here] = 1 / chances.sum(axis=1)
        for i, value in enumerate(text.to_pylist()):
            if not any(map(str.isalpha, value or "")):
                languages[i], scores[i] = UNKNOWN, 0.0
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], names=["lang", "score"])
    return predict


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = documents(spark, root).select("doc_id", "text", "lang", held_out.alias("held_out"))
    trees = learn_languages(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language_of(trees)("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
