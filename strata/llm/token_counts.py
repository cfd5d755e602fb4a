"""Token counts of the sections of a text, from one encoding of the whole text.

Counting sections by encoding them one by one gives other totals than the document has, because tokens cross
section borders.  Here each text is encoded once as a whole; the byte span of every token follows from the
vocabulary, and sections are matched to tokens by an interval join on positions.  A token that crosses a
border counts where its anchor lies:

* ``first`` (default): the section of its first byte;
* ``last``: the section of its last byte;
* ``middle``: the section of its middle byte, so the larger part decides.

Sections that cover a text without overlap therefore add up to its token count exactly.  Sections may also
overlap or leave gaps; each counts the anchors it holds.  Null text is empty, null sections are none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import documents, text_or_empty
from strata.llm.tokens import default_vocabulary, encoder

SECTIONS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_ANCHORS = {"first": lambda starts, ends: starts, "last": lambda starts, ends: ends - 1,
            "middle": lambda starts, ends: (starts + ends - 1) // 2}


@F.arrow_udf(SECTIONS)
def line_sections(text: pa.Array) -> pa.Array:
    """The character spans of a text's lines, each with its line break."""
    spans = []
    for value in text.to_pylist():
        ends = np.cumsum([len(line) + 1 for line in (value or "").split("\n")])
        ends[-1] -= 1
        spans.append([{"start": a, "end": b} for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)])
    return pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def section_tokens(vocabulary: str | None = None, rule: str = "first"):
    """A column function of (text, sections): how many tokens of the whole text each section holds."""
    path, anchor = vocabulary or default_vocabulary(), _ANCHORS[rule]

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def counts(text: pa.Array, sections: pa.Array) -> pa.Array:
        coder, out = encoder(path), []
        for value, ids, spans in zip(text.to_pylist(), coder.encode_column(text), sections, strict=True):
            ends = np.cumsum(coder.byte_lengths[ids])
            anchors = anchor(np.concatenate([[0], ends[:-1]]) if len(ends) else ends, ends)
            data = np.frombuffer((value or "").encode(), np.uint8)
            characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # byte position of each character
            spans = spans.values
            if spans is None or not len(spans):
                out.append([])
                continue
            bounds = [np.searchsorted(anchors, characters[np.clip(spans.field(k).to_numpy(), 0, len(characters) - 1)]) for k in (0, 1)]
            out.append(bounds[1] - bounds[0])
        return pa.array(out, pa.list_(pa.int64()))
    return counts


def count_section_tokens(docs: DataFrame, sections: str, text: str = "text", vocabulary: str | None = None, rule: str = "first") -> DataFrame:
    """One row per section: ``row`` (the whole input row), ``section`` (its number), ``start``, ``end``, ``n_tokens``.

    ``sections`` is a column of ``array<struct<start, end>>`` in characters.
    """
    counted = docs.select(F.struct("*").alias("row"), F.col(sections).alias("sections"),
                          section_tokens(vocabulary, rule)(text_or_empty(text), sections).alias("counts"))
    each = counted.select("row", F.posexplode(F.arrays_zip("sections", "counts")).alias("section", "s"))
    return each.select("row", F.col("section").cast("long").alias("section"), "s.sections.start", "s.sections.end",
                       F.col("s.counts").alias("n_tokens"))


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens of its document each line holds; a document's lines add up to its token count."""
    docs = documents(spark, root).select("doc_id", "text")
    sections = docs.select("doc_id", "text", line_sections("text").alias("lines"))
    return count_section_tokens(sections, "lines").select("row.doc_id", "section", "start", "end", "n_tokens")
