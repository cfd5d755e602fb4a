"""Corpus-wide removal of repeated lines.

Every line long enough to count becomes a small row (hash, document, line number).  The rows are
range-partitioned by hash with document and position as secondary sort, so a task streams each line's
occurrences in document order, keeps the first document's and marks the rest.  A line common enough to
span several tasks is settled by one summary row from each of them.  The text itself never moves for
this: the result is a compressed bitmap of kept lines per changed document.

* Null or empty text is one empty line.  Empty tables give empty results.
* Rows sharing an id are one document: a line is never removed from one in favour of another.
* Documents without an id count as a single document after all others.
* Other columns, whatever their names, pass through untouched.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import documents, id_key, stored, text_or_empty

WHITE_SPACE = " \t\n\x0b\x0c\r"
_KEYS = ["h1", "h2", "id", "version", "line"]
_LINES = "h1 long, h2 long, id long, version long, line int, n_lines int"
_MARKS = "h1 long, h2 long, owner long, edge boolean, id long, version long, line int, n_lines int"


def _line_rows(min_chars: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, counts, numbers, totals = [], [], [], []
            for text in batch.column("text").to_pylist():
                lines = text.split("\n")
                before = len(digests)
                for number, line in enumerate(lines):
                    key = line.strip(WHITE_SPACE)
                    if len(key) >= min_chars:
                        digests.append(xxhash.xxh3_128_digest(key.encode().lower()))
                        numbers.append(number)
                counts.append(len(digests) - before)
                totals.append(len(lines))
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            repeat = lambda values, kind: np.repeat(np.asarray(values, kind), counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(halves[:, 0])), pa.array(np.ascontiguousarray(halves[:, 1])),
                 pa.array(repeat(batch.column("id"), np.int64)), pa.array(repeat(batch.column("version"), np.int64)),
                 pa.array(np.asarray(numbers, np.int32)), pa.array(repeat(totals, np.int32))],
                names=[*_KEYS, "n_lines"])
    return rows


def _mark_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted line rows; give each its line's first document in this task.

    Passed on: rows of other documents than the first, all rows of the task's first line (its first
    document may be in an earlier task), and one summary row for the task's last line.
    """
    head = current = previous = None  # the first line; (line, owner) in progress; the last row's sort key
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, ids, version, line, n_lines = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        change = np.ones(len(h1), bool)
        change[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        repeated = np.zeros(len(h1), bool)  # the same row once more: one is enough
        repeated[1:] = ~change[1:] & (ids[1:] == ids[:-1]) & (version[1:] == version[:-1]) & (line[1:] == line[:-1])
        first = np.maximum.accumulate(np.where(change, np.arange(len(h1)), 0))
        owner = ids[first]
        key = (h1[0], h2[0])
        if head is None:
            head = key
        if current and current[0] == key:
            owner = np.where(first == 0, current[1], owner)
            repeated[0] = previous == (ids[0], version[0], line[0])
        current, previous = ((h1[-1], h2[-1]), owner[-1]), (ids[-1], version[-1], line[-1])
        edge = (h1 == head[0]) & (h2 == head[1])
        keep = ~repeated & (edge | (ids != owner))
        if keep.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[keep]) for x in (h1, h2, owner, edge, ids, version, line, n_lines)],
                names=["h1", "h2", "owner", "edge", "id", "version", "line", "n_lines"])
    if current:
        (h1, h2), owner = current
        yield pa.RecordBatch.from_pydict(
            {"h1": [int(h1)], "h2": [int(h2)], "owner": [int(owner)], "edge": [True], "id": [int(owner)],
             "version": [0], "line": pa.array([-1], pa.int32()), "n_lines": pa.array([0], pa.int32())})


@F.arrow_udf(T.BinaryType())
def _pack_bitmap(dropped: pa.Array, n_lines: pa.Array) -> pa.Array:
    packed = []
    for numbers, total in zip(dropped, n_lines.to_pylist(), strict=True):
        keep = np.ones(total, bool)
        keep[numbers.values.to_numpy()] = False
        packed.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(packed, pa.binary())


@F.arrow_udf(T.StringType())
def _kept_lines(text: pa.Array, bitmap: pa.Array) -> pa.Array:
    kept = []
    for value, packed in zip(text.to_pylist(), bitmap.to_pylist(), strict=True):
        if packed is None:
            kept.append(None)
            continue
        lines = value.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=len(lines))
        kept.append("\n".join(line for line, stays in zip(lines, keep, strict=True) if stays))
    return pa.array(kept, pa.string())


def _version(text: str) -> Column:
    return F.xxhash64(text_or_empty(text))


def line_keep_bitmaps(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_chars: int = 10) -> DataFrame:
    """Which lines each document keeps once lines found in several documents stay only in the first.

    Lines are compared trimmed and with A-Z lower-cased; shorter ones than ``min_chars`` always stay.
    One row per changed document: ``id``, ``version`` (hash of its text, which tells apart rows sharing an
    id), ``n_dropped``, and ``bitmap``, a zlib-compressed bit per line.  Unlisted documents keep every line.
    """
    keyed = docs.select(id_key(id_column).alias("id"), _version(text).alias("version"), text_or_empty(text).alias("text"))
    lines = stored(keyed.mapInArrow(_line_rows(min_chars), _LINES), "lines")
    ordered = lines.repartitionByRange(*_KEYS).sortWithinPartitions(*_KEYS)
    marks = stored(ordered.mapInArrow(_mark_repeats, _MARKS), "line-marks")
    # At most two lines for each task of the sorted pass, whatever the corpus size.
    edges = marks.where("edge").groupBy("h1", "h2").agg(F.min("owner").alias("first_owner"))
    dropped = (marks.where("line >= 0").join(F.broadcast(edges), ["h1", "h2"], "left")
               .where(F.col("id") != F.coalesce("first_owner", "owner")))
    return (dropped.groupBy("id", "version").agg(F.collect_set("line").alias("lines"), F.max("n_lines").alias("n_lines"))
            .select("id", "version", F.size("lines").cast("long").alias("n_dropped"),
                    _pack_bitmap("lines", "n_lines").alias("bitmap")))


def with_kept_text(docs: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``row`` (the whole document), ``kept_text`` and ``n_dropped``, after applying keep bitmaps."""
    rows = docs.select(F.struct("*").alias("row"), id_key(id_column).alias("id"), _version(text).alias("version"))
    value = F.coalesce(F.col("row")[text].cast("string"), F.lit(""))
    changed = F.when(F.col("bitmap").isNotNull(), value)
    return (rows.join(bitmaps, ["id", "version"], "left")
            .select("row", F.coalesce(_kept_lines(changed, "bitmap"), value).alias("kept_text"),
                    F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped")))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_chars: int = 10) -> DataFrame:
    """The documents with repeated lines removed from their text; all columns and rows stay.

    A text nothing was removed from, null included, is left as it is.
    """
    kept = with_kept_text(docs, line_keep_bitmaps(docs, id_column, text, min_chars), id_column, text)
    new_text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("row")[text])
    return kept.select(*[new_text.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each document's line count, removed lines and the digest of what it keeps after corpus-wide line dedup."""
    docs = documents(spark, root).select("doc_id", "text")
    value = F.coalesce(F.col("row.text"), F.lit(""))
    return with_kept_text(docs, line_keep_bitmaps(docs)).select(
        F.col("row.doc_id").alias("doc_id"),
        (F.length(value) - F.length(F.replace(value, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
