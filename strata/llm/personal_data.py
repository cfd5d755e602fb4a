"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Four kinds are reported wherever their pattern and check hold: ``email``, ``ip``, ``card`` (Luhn) and ``phone`` with a
country code.  Three more need evidence beyond the pattern, from a checksum or from the words before and after, and
are reported from a score of ``MIN_SCORE`` on: ``iban`` (mod-97), ``ssn`` and ``local_phone``.

* Spans are counted in code points, end exclusive.  Matches of one kind never overlap; a span of the second group that
  lies inside one of the first is left out.
* A match that fails its check is dropped as a whole; no shorter or later part of it is tried.
* Null and empty texts hold nothing.  Texts are searched whole, in time proportional to their length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import documents

MIN_SCORE = 0.5
CONTEXT = 50  # characters before and after a span in which its words count
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MARKS = str.maketrans("", "", " ()-.+")
# First digits with which no social security number is issued, besides those from 900 on.
_UNUSED_AREAS = ("000", "666")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN without spaces has the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _card(text: str) -> bool:
    digits = text.translate(_MARKS)
    return 12 <= len(digits) <= 19 and luhn(digits)


def _ssn(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in _UNUSED_AREAS and area < "900" and group != "00" and serial != "0000"


def _iban(text: str) -> bool:
    account = text.replace(" ", "")
    return 15 <= len(account) <= 34 and mod97(account)


@dataclass(frozen=True)
class Kind:
    """How one kind of data is found: a pattern, a check, the score of a match and words that change it."""

    name: str
    pattern: re.Pattern
    check: Callable[[str], bool]
    score: float
    signs: frozenset[str]  # words nearby that make a match more likely
    doubts: frozenset[str] = frozenset()
    always: bool = True  # reported whatever its score


def _kind(name, pattern, check, score, signs, doubts="", always=True):
    return Kind(name, re.compile(pattern), check, score, frozenset(signs.split()), frozenset(doubts.split()), always)


# In the order in which kinds are listed.  Possessive parts keep the search linear and match what greedy ones would.
EMAIL = _kind("email", r"@", bool, 0.9, "mail email e-mail contact write")
KINDS = (
    _kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip, 0.6, "ip address host server login client", "version release build section"),
    _kind("card", r"[0-9](?:[ -]?[0-9])++", _card, 0.8, "card credit debit visa mastercard payment paid expires", "isbn order tracking serial"),
    _kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(text.translate(_MARKS)) <= 15, 0.7, "phone tel telephone call mobile fax whatsapp"),
    _kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", _iban, 0.9, "iban account bank transfer", always=False),
    _kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _ssn, 0.4, "ssn social security taxpayer tax", "part model order", always=False),
    _kind("local_phone", r"(?<![0-9+().-])(?:\([0-9]{2,5}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9-])", bool, 0.3,
          "phone tel telephone call mobile fax whatsapp ring", "order version part", always=False),
)
BASE = ("email", "ip", "card", "phone")
ORDER = {name: i for i, name in enumerate(["email", *(kind.name for kind in KINDS)])}
_WORD = re.compile(r"[a-z]+(?:-[a-z]+)*")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their domain backwards so that long words without one cost nothing."""
    free = 0  # a local part starts after the last address and the last at sign
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        at = match.start()
        free = max(free, text.rfind("@", free, at) + 1)
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        if start < at:
            yield start, match.end()
            free = match.end()


def _score(kind: Kind, text: str, start: int, end: int) -> float:
    nearby = set(_WORD.findall(f"{text[max(0, start - CONTEXT):start]} {text[end:end + CONTEXT]}".lower()))
    return min(1.0, max(0.0, kind.score + 0.3 * bool(nearby & kind.signs) - 0.3 * bool(nearby & kind.doubts)))


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of everything found in one text, by start and then kind."""
    if not text:
        return []
    found = [("email", start, end, _score(EMAIL, text, start, end)) for start, end in _emails(text)]
    for kind in KINDS:
        for match in kind.pattern.finditer(text):
            if kind.check(match[0]):
                start, end = match.span()
                score = _score(kind, text, start, end)
                if kind.always or score >= MIN_SCORE:
                    found.append((kind.name, start, end, score))
    kept, reach = [], 0  # reach: where the base spans so far end
    for span in sorted(found, key=lambda span: (span[1], ORDER[span[0]])):
        if span[0] in BASE:
            reach = max(reach, span[2])
        elif span[2] <= reach:
            continue
        kept.append(span)
    return kept


@F.arrow_udf(SPANS)
def personal_data(text: pa.Array) -> pa.Array:
    """The spans of personal data in each text."""
    spans = [find_spans(value.as_py()) for value in text.cast(pa.large_string())]
    fields = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    return pa.array([[dict(zip(("kind", "start", "end", "score"), span, strict=True)) for span in found] for found in spans], pa.list_(fields))


@F.arrow_udf(T.StringType())
def masked(text: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts with ``[kind]`` in place of each span; of overlapping spans the first counts."""
    out = []
    for value, found in zip(text.to_pylist(), spans.to_pylist(), strict=True):
        at, pieces = 0, []
        for span in found or ():
            if span["start"] >= at:
                pieces += [value[at:span["start"]], f"[{span['kind']}]"]
                at = span["end"]
        out.append(None if value is None else "".join([*pieces, value[at:]]))
    return pa.array(out, pa.string())


def mask_documents(docs: DataFrame, text: str = "text", min_score: float = 0.0) -> DataFrame:
    """The documents with personal data replaced by its kind; all other columns stay."""
    likely = F.filter(personal_data(F.col(text).cast("string")), lambda span: span["score"] >= min_score)
    return docs.withColumn(text, masked(F.col(text).cast("string"), likely))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in each document, with a digest of the kinds that need no context."""
    found = documents(spark, root).select("doc_id", personal_data(F.col("text").cast("string")).alias("spans"))
    of_kind = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *map(of_kind, BASE), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))
