"""Benchmark decontamination that also catches questions with changed numbers and names.

Texts are turned into templates: numbers, units after a number, and names (capitalised words inside a sentence)
become typed placeholders; case and punctuation go.  As names also start sentences, a second template takes every
capitalised word for a name; either may match.  A document is suspect when it holds runs of ``WINDOW``
template words of a benchmark item.  Two texts with the same template are the same question only if the
placeholders correspond, so for each alignment of document and item every value of the item must stand for one
value of the document throughout.

The windows of the whole corpus are never built.  Each benchmark window is represented by an anchor, two neighbouring
plain words (or one, if it has no two) without which it cannot match.  An anchor found in a document tells where the
item would start there; only where enough windows of an item agree on its start do its words in the document become
windows of their own, so nothing that would be reported is lost.

* A pair is reported when an alignment holds at least ``min_share`` of the item's windows and at least
  ``min_consistent`` of its values correspond to a single value.
* Windows without any plain word, such as sums, are looked for by one of their values.
* In scripts without spaces between words every character counts as a word.
* Items with fewer words than a window are one window as a whole.  Inside a longer text they match only with the
  same values, as a few words with other values say little.  Null and empty texts match nothing.
* Documents without an id are told apart by their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import benchmark, documents, stored, text_or_empty

WINDOW = 8
UNITS = """mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres mg g kg lb lbs oz ton tons gram grams pound pounds
ml l liter liters litre litres gallon gallons s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years
percent dollar dollars euro euros cent cents degree degrees""".split()

_NUMBER = r"(?<![\p{L}\p{N}])\p{N}[\p{N}.,:/]*(?<=\p{N})(?![\p{L}\p{N}])"
# Placeholders keep their value behind a private-use character, which no later step changes.
_VALUE = "\ue000"


# Scripts that put no spaces between words.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
_UNIT = rf"(?<=\p{{N}}) ?({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])"


def _slotted(text: Column, capitals: bool) -> Column:
    """The text with a placeholder type before the value of each number, unit and name.

    With ``capitals``, every capitalised word is a name, not only those inside a sentence.
    """
    text = F.regexp_replace(F.regexp_replace(text, _UNSPACED, " $1 "), _UNIT, f" unit{_VALUE}$1")
    text = F.regexp_replace(text, rf"({_NUMBER})", f"num{_VALUE}$1")
    if capitals:
        return F.regexp_replace(text, r"(?<!\S)([^\p{L}\p{N}\s]*)(\p{Lu}\p{L}*)", f"$1name{_VALUE}$2")
    return F.regexp_replace(text, r"(?<=[\p{L}\p{N},;] )(\p{Lu}\p{L}*)", f"name{_VALUE}$1")


def _template_words(text: Column, capitals: bool = False) -> Column:
    """Words in lower case, placeholders as ``type`` + separator + value."""
    plain = F.regexp_replace(F.lower(_slotted(text, capitals)), rf"[^\p{{L}}\p{{N}}{_VALUE}\s]+", "")
    return F.filter(F.split(plain, r"\s+"), lambda word: word != "")


def _both_templates(text: Column) -> Column:
    return F.array(_template_words(text), _template_words(text, capitals=True))


def _searched_words(text: Column) -> Column:
    """The words of a text in the places they have in its template, without looking for placeholders."""
    spaced = F.regexp_replace(F.regexp_replace(text, _UNSPACED, " $1 "), _UNIT, " $1")
    return F.filter(F.split(F.regexp_replace(F.lower(spaced), r"[^\p{L}\p{N}\s]+", ""), r"\s+"), lambda word: word != "")


def _is_plain(word: Column) -> Column:
    return ~F.contains(word, F.lit(_VALUE))


def _windows(words: str, width: str) -> Column:
    """For each run of ``width`` words: a hash of its template and the values of its placeholders.

    The column ``way`` tells which of both templates the words are from.
    """
    kind = lambda word: F.substring_index(word, _VALUE, 1)
    value = lambda word: F.substring_index(word, _VALUE, -1)
    at = F.sequence(F.lit(1), F.greatest(F.size(words) - F.col(width) + 1, F.lit(1)))
    run = lambda i: F.slice(words, i, F.col(width))
    each = F.transform(at, lambda i: F.struct(
        F.xxhash64("way", F.transform(run(i), kind)).alias("template"),
        F.transform(F.filter(run(i), lambda w: F.contains(w, F.lit(_VALUE))), value).alias("values")))
    return F.when((F.size(words) > 0) & (F.size(words) >= F.col(width)), each)


def _anchors(questions: DataFrame, width: int, min_share: float) -> DataFrame:
    """Words to search documents for: the ``item`` and ``place`` each is from, the ``n`` windows it stands for and how many the item needs.

    A window prefers a word that is plain in both templates, then one that is plain in the first, then a value; of these
    one whose next word is plain too and has to follow it (``next``), then the one that fewest items have, then the longest.
    An item shorter than a window needs all words of its best kind.
    """
    first, second = F.col("w")["first"], F.col("w")["second"]
    kind = F.when(_is_plain(second), 2).when(_is_plain(first), 1).otherwise(0)
    zipped = F.zip_with(F.col("both")[0], F.col("both")[1], lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    words = questions.select("item", "width", "item_windows", F.posexplode(zipped).alias("place", "w")).select(
        "item", "width", "item_windows", "place", kind.alias("kind"), F.substring_index(first, _VALUE, -1).alias("anchor"))
    rarity = words.groupBy("anchor").agg((-F.count_distinct("item")).alias("rarity"))
    words = stored(words.join(rarity, "anchor"), "benchmark-places")

    long = words.where(F.col("width") == width)
    following = long.select("item", (F.col("place") - 1).alias("place"), F.col("kind").alias("next_kind"), F.col("anchor").alias("next"))
    pairs = long.join(following, ["item", "place"]).where((F.col("kind") > 0) & (F.col("next_kind") >= F.col("kind"))).drop("next_kind")
    either = pairs.unionByName(long.withColumn("next", F.lit(None).cast("string")))
    last = F.col("place") + F.col("next").isNotNull().cast("int")
    first_window, last_window = F.greatest(last - F.col("width") + 1, F.lit(0)), F.least("place", F.col("item_windows") - 1)
    covering = F.when(first_window <= last_window, F.sequence(first_window, F.greatest(first_window, last_window)))
    best = F.max(F.struct("kind", F.col("next").isNotNull().alias("pair"), "rarity", F.length("anchor").alias("length"), "anchor", "next", "place")).alias("best")
    chosen = either.select("*", F.explode(covering).alias("item_at")).groupBy("item", "item_at", "item_windows").agg(best)
    # Windows without a word that is plain in both templates may match in the second one without their anchor.
    needed = chosen.groupBy("item").agg((min_share * F.max("item_windows") - F.count_if(F.col("best.kind") == 1)).alias("needed"))
    long = chosen.groupBy("item", "best.anchor", "best.next", "best.place").agg(F.count("*").alias("n")).join(needed, "item")
    short = words.where(F.col("width") < width)
    short = short.join(short.groupBy("item").agg(F.max("kind").alias("kind")), ["item", "kind"])
    short = short.select("item", "anchor", F.lit(None).cast("string").alias("next"), "place", F.lit(1).cast("long").alias("n")).join(short.groupBy("item").agg(F.count("*").cast("double").alias("needed")), "item")
    return long.unionByName(short)


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", width: int = WINDOW, min_share: float = 0.3, min_consistent: float = 0.75) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``id`` and ``version`` (a hash of the text) identify the document; ``n_windows`` and ``share`` tell how much of
    the item it holds, ``reworded`` whether any value differs from the item's.
    """
    questions = items.select(F.col(item_id).alias("item"), _both_templates(text_or_empty(item_text)).alias("both"))
    questions = stored(questions.select("item", "both", F.size(F.col("both")[0]).alias("item_words"), F.least(F.size(F.col("both")[0]), F.lit(width)).alias("width"))
                       .withColumn("item_windows", F.col("item_words") - F.col("width") + 1), "benchmark-words")
    windows = questions.select("*", F.posexplode("both").alias("way", "words")).select(
        "item", "way", "item_windows", F.col("width").alias("item_width"), F.posexplode(_windows("words", "width")).alias("item_at", "w"))
    windows = stored(windows.select("item", "way", "item_at", "w.template", F.col("w.values").alias("item_values"), "item_windows", "item_width"), "benchmark-windows")
    # Spark broadcasts these tables by their stored size; a benchmark too large for that is joined by shuffle.
    anchors = stored(_anchors(questions, width, min_share), "benchmark-anchors")

    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text).alias("text")).withColumn("version", F.xxhash64("text"))
    words = texts.select("id", "version", _searched_words(F.col("text")).alias("words"))
    words = words.select("id", "version", F.posexplode(F.arrays_zip("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("then"))).alias("at", "word"))
    words = words.select("id", "version", "at", F.col("word.words").alias("anchor"), F.col("word.then").alias("then"))
    hits = words.join(anchors, "anchor").where(F.col("next").isNull() | (F.col("next") == F.col("then")))
    aligned = hits.groupBy("id", "version", "item", (F.col("at") - F.col("place")).alias("shift")).agg(
        F.sum("n").alias("n"), F.max("needed").alias("needed")).where("n >= needed")
    stretches = aligned.select("version", "item", "shift").distinct().join(questions.select("item", "item_words", "width"), "item")
    suspects = stored(stretches.groupBy("version").agg(F.collect_list(F.struct("item", "shift", "item_words", "width")).alias("stretches")), "benchmark-suspects")
    # Only the words that an item would cover go on, not the whole text.
    first = lambda s: F.greatest(s["shift"], F.lit(0))
    cut = lambda s: F.struct(s["item"].alias("item"), s["shift"].alias("shift"), s["width"].alias("width"), first(s).alias("first"), F.slice(
        "words", first(s) + 1, F.greatest(s["item_words"] + s["shift"] - first(s), F.lit(0))).alias("words"))
    found = (texts.join(suspects, "version").select("id", "version", "stretches", F.posexplode(_both_templates(F.col("text"))).alias("way", "words"))
             .select("id", "version", "way", F.size("words").alias("n_words"), F.explode(F.transform("stretches", cut)).alias("s"))
             .select("id", "version", "way", "n_words", "s.*")
             .select("id", "version", "n_words", "item", "shift", "first", F.posexplode(_windows("words", "width")).alias("at", "w"))
             .select("id", "version", "n_words", "item", (F.col("first") + F.col("at") - F.col("shift")).alias("item_at"), "shift", "w.template", F.col("w.values").alias("values"))
             .join(windows, ["item", "item_at", "template"]))
    same_values = (F.col("item_width") == width) | (F.col("n_words") == F.col("item_width")) | (F.col("item_values") == F.col("values"))
    found = found.where(same_values)

    slots = found.select("id", "version", "item", "way", "shift", "item_at", "item_windows",
                         F.explode_outer(F.arrays_zip("item_values", "values")).alias("slot"))
    by_value = slots.groupBy("id", "version", "item", "way", "shift", F.col("slot.item_values").alias("value")).agg(
        F.collect_set("item_at").alias("at"), F.max("item_windows").alias("item_windows"),
        (F.min("slot.values").eqNullSafe(F.max("slot.values"))).alias("single"),
        F.coalesce(F.min("slot.values") != F.col("value"), F.lit(False)).alias("changed"))
    by_shift = by_value.groupBy("id", "version", "item", "way", "shift").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("n_windows"), F.max("item_windows").alias("item_windows"),
        F.avg(F.when(F.col("value").isNotNull(), F.col("single").cast("int"))).alias("consistent"), F.max("changed").alias("reworded"))
    leaks = by_shift.withColumn("share", F.col("n_windows") / F.col("item_windows")).where(
        (F.col("share") >= min_share) & (F.coalesce("consistent", F.lit(1.0)) >= min_consistent))
    best = F.max(F.struct("n_windows", "share", ~F.col("reworded"))).alias("best")
    return leaks.groupBy("id", "version", "item").agg(best).select(
        "id", "version", "item", F.col("best.n_windows").cast("long").alias("n_windows"), "best.share", (~F.col("best")["col3"]).alias("reworded"))


def drop_leaking_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay."""
    leaks = find_leaks(docs, items, id_column, text, **options).select("id", "version").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_or_empty(text)).alias("version"))
    leaking = stored(leaks, "leaking-documents")
    same = rows["id"].eqNullSafe(leaking["id"]) & (rows["version"] == leaking["version"])
    return rows.join(leaking, same, "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers and names."""
    return find_leaks(documents(spark, root), benchmark(spark, root)).select(
        F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "n_windows", "share", "reworded")
