"""Packing documents into fixed-length token sequences along a space-filling curve.

A document's hashed words are projected to a few dimensions; a Hilbert curve turns that point into one
sortable key, so texts with similar vocabulary get neighbouring keys.  Documents are range-sorted by key and
each task concatenates its stretch of the curve into full sequences.  Texts move once; tokens are made where
they are packed.

* Null text is empty; every document ends with ``end_id``, so even an empty one has a token.
* A document may be cut anywhere; each of its tokens lies in exactly one piece.
* Every sequence is full but for a task's last stretch, which is cut into lengths that are powers of two:
  such lengths batch without padding.
* Ties and repeated rows follow each other in id order.  Empty tables give no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm import text_scan
from strata.llm.common import documents, text_or_empty
from strata.llm.tokens import default_vocabulary, encoder

DIMENSIONS = 4
BITS = 15  # per dimension, so that a key fits a long


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of integer points (one row each, ``bits`` bits per coordinate)."""
    x = points.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations of each level, from the coarsest
        for i in range(len(x)):
            swap = (x[0] ^ x[i]) & (q - 1)
            turned = (x[i] & q) != 0
            x[0] = np.where(turned, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] = np.where(turned, x[i], x[i] ^ swap)
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), top
    while q > 1:
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> bit) & 1)
    return key


@F.arrow_udf(T.LongType())
def curve_key(text: pa.Array) -> pa.Array:
    """The Hilbert key of each text's hashed, projected bag of words."""
    keys = [np.zeros(0, np.int64)]
    for part in text_scan.slices(text):
        starts, ends = part.runs(~text_scan.SPACE[part.data])
        words, owner = part.hashes(starts, ends, fold=True), part.owner(starts)
        count = np.maximum(np.bincount(owner, minlength=len(part)), 1)
        signs = [np.bincount(owner, ((words >> np.uint64(d)) & np.uint64(1)) * 2.0 - 1, len(part)) for d in range(DIMENSIONS)]
        spread = np.stack(signs, axis=1) / np.sqrt(count)[:, None]
        keys.append(hilbert_keys(((np.tanh(spread / 4) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)))
    return pa.array(np.concatenate(keys))


def _lengths(tokens: int, size: int) -> list[int]:
    """A last stretch of tokens as full sequences and then falling powers of two."""
    full, rest = divmod(tokens, size)
    return [size] * full + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def _packer(vocabulary: str, size: int, end_id: int):
    def pieces_of(waiting: list[tuple], lengths: list[int], first_sequence: int) -> tuple[list[tuple], list[tuple]]:
        """Cut waiting documents (id, ids, start) into sequences; return pieces and what is left."""
        pieces, at = [], 0
        waiting = list(waiting)
        for number, length in enumerate(lengths):
            offset = 0
            while offset < length:
                doc, ids, start = waiting[at]
                take = min(length - offset, len(ids) - start)
                pieces.append((doc, start, take, ids[start:start + take].tobytes(), len(ids), first_sequence + number, offset))
                offset += take
                if start + take == len(ids):
                    at += 1
                else:
                    waiting[at] = (doc, ids, start + take)
        return pieces, waiting[at:]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode_column
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []
        held = 0

        def flush(lengths: list[int]) -> pa.RecordBatch:
            nonlocal waiting, held, sequence
            pieces, waiting = pieces_of(waiting, lengths, sequence)
            held -= sum(lengths)
            sequence += len(lengths)
            columns = list(zip(*pieces, strict=True)) or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3, strict=True)],
                                              names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text")), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                waiting.append((doc, ids, 0))
                held += len(ids)
                if held >= 256 * size:
                    yield flush([size] * (held // size))
        yield flush(_lengths(held, size))
    return pack


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", vocabulary: str | None = None,
                   size: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, and its place (``sequence_id``, ``offset``).

    ``size`` is the sequence length, a power of two.  ``vocabulary`` is a byte-level BPE file that every
    executor can read; by default the one under ``TOKENIZER_DIR``.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))
    placed = rows.withColumn("key", curve_key("text")).withColumn("tie", F.xxhash64("text"))
    along = ["key", "tie", "doc_id"]
    ordered = placed.repartitionByRange(*along).sortWithinPartitions(*along).select("doc_id", "text")
    return ordered.mapInArrow(_packer(vocabulary or default_vocabulary(), size, end_id),
                              "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each piece with a checksum of its ids."""
    return pack_documents(documents(spark, root)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
