"""Ranked lexical search: the documents that best match each query by their rare common terms.

A document's score is the sum over the query's terms of the term's weight, which falls with the number of documents
that have it, times a share that rises with its occurrences in the document and falls with the document's length.
The result is exact; most documents are never scored.

Documents are read in shards.  In each, every term has a posting list, clustered by document similarity and cut into
blocks.  A block stores the greatest share that any of its documents reaches for each term asked together with
the list's own.  These maxima times the weights are a bound for all documents of a block, and the block is skipped
only if its bound is below the score of the best documents found so far.

* Terms are runs of letters and digits; every character outside ASCII counts as a letter.  Only A-Z are lower-cased.
* Queries are answered in blocks of ``QUERY_BLOCK``; the documents are read once a block.  What a task holds
  depends on the number of terms in a block of queries and the size of a shard, not on that of the corpus.
* Null or empty texts have no terms: as documents they are never found, as queries they find nothing.
* Equal scores are ranked by ascending id, null last.  Repeated queries are each answered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm import text_scan
from strata.llm.common import NO_ID, benchmark, documents, id_key, stored
from strata.operators.numbering import with_row_number

QUERY_BLOCK = 512
SHARD_CELLS = 1 << 24  # documents times terms of one shard
CENTRES = 32  # documents that the others of a shard are compared with
BLOCK_DOCS = 64
SCOUTS = 4  # blocks scored first, to learn what a good score is

_TERM_BYTES = np.zeros(256, bool)
_TERM_BYTES[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True


def _terms(part: text_scan.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a slice of texts, and the text that each is in."""
    starts, ends = part.runs(_TERM_BYTES[part.data])
    return part.hashes(starts, ends, fold=True).view(np.int64), part.owner(starts)


@F.arrow_udf(T.ArrayType(T.LongType()))
def distinct_terms(text: pa.Array) -> pa.Array:
    """The distinct terms of each text, as hashes."""
    found = []
    for part in text_scan.slices(text):
        terms, owner = _terms(part)
        found += [np.unique(terms[owner == i]) for i in range(len(part))]
    return pa.array(found, pa.list_(pa.int64()))


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values))


def term_vectors(docs: DataFrame, vocabulary: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of terms, ``n``, and those of the sorted ``vocabulary`` with their occurrences."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_scan.slices(batch.column(1)):
                terms, owner = _terms(part)
                place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                asked = vocabulary[place] == terms
                cells, tf = np.unique(owner[asked] * len(vocabulary) + place[asked], return_counts=True)
                lengths = np.bincount(cells // len(vocabulary), minlength=len(part))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, len(part)), pa.array(np.bincount(owner, minlength=len(part)).astype(np.int64)),
                    _lists((cells % len(vocabulary)).astype(np.int32), lengths), _lists(tf.astype(np.int64), lengths)], ["id", "n", "terms", "tf"])

    return docs.select(id_key(doc_id).alias("id"), F.col(text).cast("string")).mapInArrow(
        read, "id long, n long, terms array<int>, tf array<long>")


@dataclass
class Plan:
    """What a task needs to know about a block of queries.

    Terms are numbered from the heaviest to the lightest, so the lists of a query are visited in the order of its terms.
    A document belongs to the list of its first term of the query, hence only later terms count towards its bound.
    """

    queries: list[np.ndarray]  # ascending terms of each query
    weights: np.ndarray
    k: int

    def __post_init__(self):
        together: list[list[np.ndarray]] = [[] for _ in self.weights]
        for terms in self.queries:
            for i, term in enumerate(terms):
                together[term].append(terms[i:])
        self.asked_with = [np.unique(np.concatenate(t)) if t else np.zeros(0, np.int64) for t in together]


class Shard:
    """Some documents as a table of shares, with the blocked posting list of every term."""

    def __init__(self, plan: Plan, ids: np.ndarray, shares: np.ndarray):
        self.plan, self.ids, self.shares = plan, ids, shares
        near = shares[np.linspace(0, len(ids) - 1, min(CENTRES, len(ids))).astype(int)].astype(np.float32)
        near /= np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1)
        self.cluster = np.argmax(shares.astype(np.float32) @ near.T, axis=1)
        order = np.argsort(self.cluster, kind="stable")
        term, place = np.nonzero(shares[order].T)
        ends = np.searchsorted(term, np.arange(len(plan.weights) + 1))
        self.lists = [self._blocks(order[place[a:b]], columns) if b > a else None
                      for (a, b), columns in zip(pairwise(ends), plan.asked_with, strict=True)]

    def _blocks(self, docs: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents of a list, where its blocks start, and their greatest share for each column.

        A block holds up to ``BLOCK_DOCS`` documents of one cluster.
        """
        cluster = self.cluster[docs]
        first = np.flatnonzero(np.concatenate([[True], cluster[1:] != cluster[:-1]]))
        within = np.arange(len(docs)) - np.repeat(first, np.diff(np.append(first, len(docs))))
        starts = np.flatnonzero(within % BLOCK_DOCS == 0)
        return docs, starts, np.maximum.reduceat(self.shares[np.ix_(docs, columns)], starts, axis=0)

    def bounds(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each block of the query's lists: its bound, the list's term and the block's number in the list."""
        found = []
        for i, term in enumerate(terms):
            if self.lists[term] is not None:
                columns = np.searchsorted(self.plan.asked_with[term], terms[i:])
                found.append((self.lists[term][2][:, columns] @ self.plan.weights[terms[i:]], term))
        if not found:
            return (np.zeros(0, np.int64),) * 3
        sizes = [len(b) for b, _ in found]
        return np.concatenate([b for b, _ in found]), np.repeat([t for _, t in found], sizes), np.concatenate([np.arange(n) for n in sizes])

    def score(self, terms: np.ndarray, lists: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the given blocks, once each, with their scores."""
        members = []
        for term in np.unique(lists):
            docs, starts, _ = self.lists[term]
            ends = np.append(starts[1:], len(docs))
            members += [docs[starts[b]:ends[b]] for b in blocks[lists == term]]
        docs = np.unique(np.concatenate(members))
        return docs, self.shares[np.ix_(docs, terms)] @ self.plan.weights[terms]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _search(shard: Shard, best: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Improve the best (scores, ids) of every query by the documents of a shard."""
    k = shard.plan.k
    for query, terms in enumerate(shard.plan.queries):
        scores, ids = best[query]
        needed = scores[-1] if len(scores) == k else 1
        bounds, lists, blocks = shard.bounds(terms)
        promising = np.flatnonzero(bounds >= needed)
        if len(promising) > SCOUTS:
            scouts = promising[np.argpartition(-bounds[promising], SCOUTS)[:SCOUTS]]
            _, seen = shard.score(terms, lists[scouts], blocks[scouts])
            if len(seen) >= k:
                needed = max(needed, np.partition(seen, -k)[-k])
                promising = promising[bounds[promising] >= needed]
        if len(promising):
            docs, seen = shard.score(terms, lists[promising], blocks[promising])
            good = seen >= needed
            best[query] = _best(np.concatenate([scores, seen[good]]), np.concatenate([ids, shard.ids[docs[good]]]), k)


def _answer(vectors: DataFrame, queries: list[tuple[int, np.ndarray]], size: int, k: int) -> DataFrame:
    """The best ``k`` documents of every task for each (number, terms) query."""
    totals = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    df = np.zeros(size, np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most ``size`` rows
        df[term] = n
    n_docs, n_terms = totals.docs, max(totals.terms or 0, 1)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    weights[df == 0] = 0
    heavy = np.argsort(-weights, kind="stable")[:np.count_nonzero(weights > 0)]
    number = np.full(size, -1)
    number[heavy] = np.arange(len(heavy))
    plan_queries = [np.sort(number[terms][number[terms] >= 0]) for _, terms in queries]
    names, heavy_weights = [name for name, _ in queries], weights[heavy]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = Plan(plan_queries, heavy_weights, k)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(names)
        rows = max(1, SHARD_CELLS // max(1, len(heavy_weights)))
        for batch in batches:
            for at in range(0, len(batch) if len(heavy_weights) else 0, rows):
                part = batch.slice(at, rows)
                n, lengths = part.column(1).to_numpy(), part.column(2).value_lengths().to_numpy()
                terms, tf = number[part.column(2).flatten().to_numpy()], part.column(3).flatten().to_numpy()
                owner = np.repeat(np.arange(len(part)), lengths)
                length = 10 + (90 * n * n_docs) // n_terms
                shares = np.zeros((len(part), len(heavy_weights)), np.int32)
                shares[owner[terms >= 0], terms[terms >= 0]] = ((10**9 * tf) // (1000 * tf + 8 * length[owner]))[terms >= 0]
                _search(Shard(plan, part.column(0).to_numpy(), shares), best)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(names, [len(s) for s, _ in best]), pa.int64()), pa.array(np.concatenate([i for _, i in best]), pa.int64()),
            pa.array(np.concatenate([s for s, _ in best]), pa.int64())], ["query", "id", "score"])

    return vectors.mapInArrow(run, "query long, id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id",
           query_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each query with a score above 0: query id, ``rank`` from 1, document id and ``score``."""
    asked = queries.select(F.col(query_id).alias("name"), distinct_terms(F.col(query_text).cast("string")).alias("terms"))
    asked = stored(with_row_number(asked, ["name", "terms"], "query"), "search-queries")
    answers = []
    for first in range(0, asked.count(), QUERY_BLOCK):
        block = asked.where(F.col("query").between(first, first + QUERY_BLOCK - 1)).select("query", "terms").collect()
        vocabulary = np.unique(np.concatenate([np.asarray(row.terms, np.int64) for row in block]))
        if len(vocabulary):
            vectors = stored(term_vectors(docs, vocabulary, doc_id, text), "search-vectors")
            terms = [(row.query, np.searchsorted(vocabulary, np.asarray(row.terms, np.int64))) for row in block]
            answers.append(stored(_answer(vectors, terms, len(vocabulary), k), "search-answers"))
    found = docs.sparkSession.createDataFrame([], "query long, id long, score long")
    for answer in answers:
        found = found.unionByName(answer)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")).alias("rank")
    top = found.select("query", rank, "id", "score").where(F.col("rank") <= k)
    return top.join(asked.select("query", "name"), "query").select(
        F.col("name").alias(query_id), "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias(doc_id), "score")


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(documents(spark, root), benchmark(spark, root))
