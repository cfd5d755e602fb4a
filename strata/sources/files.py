"""Readers for landed files: JSON Lines, JSON documents and delimited text, typed by a contract.

Two typing paths exist.  ``read_json``/``read_csv`` are Spark's own readers with the contract as the read
schema and the dataset's reader options passed through, as a dataset load uses them.  The ``strict``
readers parse text into ``variant`` and type every field by its JSON kind, which is what record-level
contracts require (Spark's reader would turn a number into a string field's text, and one bad value in a
multi-record document would mark the whole file corrupt).

Partition folders of the landing layout (for example ``file_id=...``) come back as columns.  A folder for each of
many small files is slow to write and to list; files that lie side by side in one folder can carry their number in their
name instead, and the reader option ``fileIdPattern`` (a regular expression with one group) turns it into ``file_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import json_values as J
from strata.functions.rules import MALFORMED_RECORD
from strata.sources import records
from strata.specs import Contract

DEFAULT_JSON_OPTIONS = {"multiLine": "true"}
# Quoted CSV fields escape a quote by doubling it (RFC 4180), not with a backslash.
DEFAULT_CSV_OPTIONS = {"escape": '"'}


def merge_options(defaults: dict, options: dict | None) -> dict:
    """Reader options with the caller's winning; names compare case-insensitively, the last one given wins."""
    merged: dict[str, tuple[str, str]] = {}
    for src in (defaults, options or {}):
        for key, value in src.items():
            merged[key.lower()] = (key, str(value))
    return {k: v for k, v in merged.values()}


def _with_file_id(rows: DataFrame, options: dict | None) -> DataFrame:
    pattern = option(options, "fileIdPattern")
    if pattern is None:
        return rows
    return rows.withColumn("file_id", F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("bigint"))


def read_json(spark: SparkSession, path: str, schema=None, options: dict | None = None) -> DataFrame:
    """Spark's JSON reader.  The default is one document per file; ``multiline=false`` reads JSON Lines."""
    reader = spark.read.options(**merge_options(DEFAULT_JSON_OPTIONS, options))
    if schema is not None:
        reader = reader.schema(schema)
    return _with_file_id(reader.json(path), options)


def read_csv(spark: SparkSession, path: str, schema=None, options: dict | None = None) -> DataFrame:
    """Spark's CSV reader; with a schema, columns bind by position (the header line is skipped, not read)."""
    reader = spark.read.options(**merge_options(DEFAULT_CSV_OPTIONS, options))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return _with_file_id(reader.csv(path), options)


def option(options: dict | None, *names: str) -> str | None:
    """The value of the first of these reader options that is set; names compare case-insensitively."""
    lower = {k.lower(): v for k, v in (options or {}).items()}
    return next((lower[n.lower()] for n in names if n.lower() in lower), None)


def _text(spark: SparkSession, path: str, options: dict | None, whole: bool) -> DataFrame:
    rows = _with_file_id(spark.read.options(**(options or {})).text(path, wholetext=whole), options)
    rows = rows.withColumn("source_file", F.col("_metadata.file_path"))
    encoding = option(options, "encoding", "charset")
    if encoding is None or encoding.upper() in ("UTF-8", "UTF8"):
        return rows
    return rows.withColumn("value", F.decode(F.col("value").cast("binary"), encoding))


def read_lines(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Raw lines of text files (``value``), with partition columns and the source file path."""
    return _text(spark, path, options, whole=False)


def read_documents(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Whole files as one text value each (``value``), with partition columns and the source file path."""
    return _text(spark, path, options, whole=True)


def with_parse_mode(rows: DataFrame, mode: str | None, bad: str = "_bad", text: str = "_raw") -> DataFrame:
    """Treat rows flagged ``bad`` as Spark's parse modes do: keep them (PERMISSIVE, the default), drop them
    (DROPMALFORMED), or fail the read with the text of the first (FAILFAST)."""
    mode = (mode or "PERMISSIVE").upper()
    if mode == "DROPMALFORMED":
        return rows.filter(~F.col(bad))
    if mode == "FAILFAST":
        # A filter is always evaluated, so the first malformed record fails the read whatever is selected.
        return rows.filter(F.when(F.col(bad), F.raise_error(F.concat(
            F.lit("Malformed record in FAILFAST mode: "), F.col(text)))).otherwise(F.lit(True)))
    return rows


def load_json_lines(spark: SparkSession, path: str, schema: T.StructType, options: dict | None = None) -> DataFrame:
    """JSON Lines typed by Spark's JSON parser with the given schema and reader options, one object per line.

    A line that is not exactly one object, such as two objects or an object and a comma, has all fields NULL
    and counts as malformed, where the plain reader would load its first object.  Blank lines yield nothing.
    """
    corrupt = option(options, "columnNameOfCorruptRecord")
    fields = T.StructType([f for f in schema if f.name != corrupt]).add("_corrupt", T.StringType())
    lines = records.non_blank(read_lines(spark, path, options).drop("source_file"), "value")
    keep = [F.col(c) for c in lines.columns if c != "value" and c not in schema.names]
    parse = merge_options(options or {}, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    # An object without inner braces ends with its line, so only other lines need the full check.
    single = F.when(F.col("value").rlike(r"^\s*\{[^{}]*\}\s*$"), True).otherwise(J.parse_object(F.col("value")).isNotNull())
    parsed = lines.withColumn("_row", F.when(single, F.from_json("value", fields, parse)))
    flagged = parsed.withColumn("_bad", F.col("_row").isNull() | F.col("_row._corrupt").isNotNull())
    typed = [F.when(F.col("_bad"), F.col("value")).alias(f.name) if f.name == corrupt else F.col("_row")[f.name].alias(f.name)
             for f in schema]
    return with_parse_mode(flagged, option(options, "mode"), text="value").select(*typed, *keep)


def type_json_lines(lines: DataFrame, contract: Contract, text: str = "value", mode: str = "PERMISSIVE",
                    corrupt_column: str | None = None) -> DataFrame:
    """Type JSON Lines records strictly by the contract.

    Blank lines yield nothing.  PERMISSIVE keeps malformed lines (not exactly one object, or a field of
    the wrong kind) with the wrongly typed fields NULL (all fields NULL when the line is not one object)
    and, when ``corrupt_column`` is named, their text in it; DROPMALFORMED drops them; FAILFAST fails the
    read on the first one.
    """
    keep = [c for c in lines.columns if c != text]
    objs = records.with_fields(records.with_object(records.non_blank(lines, text), text), contract)
    bad = records.is_malformed(contract)
    fields = records.typed_fields(objs, contract)
    out = with_parse_mode(objs.withColumn("_bad", bad), mode, text=text)
    cols = [*keep, *fields]
    if corrupt_column:
        cols.append(F.when(F.col("_bad"), F.col(text)).alias(corrupt_column))
    return out.select(*cols)


def document_elements(docs: DataFrame, text: str = "value", unread: str | None = None) -> DataFrame:
    """The records a one-document JSON file yields, with their 1-based position.

    A byte-order mark and surrounding white space are ignored.  An array yields its object elements; a
    single object yields itself (position 1); empty text or an empty array yields nothing; several
    values one after another yield the first; text that does not parse yields one record with a NULL
    object and NULL position, and its text in the column ``unread`` when that is named.
    """
    keep = [c for c in docs.columns if c != text]
    body = J.strip_space(J.strip_bom(F.col(text)))
    parsed = docs.select(*keep, body.alias("_body"), F.try_parse_json(body).alias("_doc"))
    parsed = parsed.filter(F.col("_body") != "")
    kind = J.kind_name(F.col("_doc"))
    elements = F.when(kind.startswith("ARRAY"), F.try_variant_get(F.col("_doc"), "$", "array<variant>")) \
        .when(kind.startswith("OBJECT"), F.array(F.col("_doc"))) \
        .otherwise(F.array(F.lit(None).cast("variant")))
    readable = F.coalesce(kind.startswith("ARRAY") | kind.startswith("OBJECT"), F.lit(False))
    if unread:  # only such documents carry their text along, and each yields one record
        parsed = parsed.withColumn(unread, F.when(~readable, F.col("_body")))
        keep = [*keep, unread]
    # What concerns the whole document is found before its elements are taken apart, not again for each of them.
    parsed = parsed.select(*keep, readable.alias("_readable"), elements.alias("_elements"))
    exploded = parsed.select(*keep, "_readable", F.posexplode_outer("_elements").alias("_pos", records.OBJ))
    return (exploded.filter(F.col("_pos").isNotNull())  # an empty array has no elements
            .filter(J.is_object(F.col(records.OBJ)) | F.col(records.OBJ).isNull())
            .select(*keep,
                    F.when(F.col("_readable"), (F.col("_pos") + 1).cast("int")).alias("element_no"),
                    F.col(records.OBJ)))


def load_documents(spark: SparkSession, path: str, contract: Contract, options: dict | None = None) -> DataFrame:
    """Records of one-document JSON files typed strictly by the contract, under the dataset's reader options.

    One bad element does not mark its whole file: the corrupt-record column, when named, holds that element's
    own JSON, or the file's text when the file does not parse.
    """
    elements = document_elements(read_documents(spark, path, options).drop("source_file"), unread="_unread")
    keep = [c for c in elements.columns if c not in (records.OBJ, "element_no", "_unread")]
    elements = records.with_fields(elements, contract).withColumn("_bad", records.is_malformed(contract))
    raw = F.when(F.col("_bad"), F.coalesce("_unread", F.to_json(records.OBJ)))
    out = with_parse_mode(elements.withColumn("_raw", raw), option(options, "mode"))
    corrupt = option(options, "columnNameOfCorruptRecord")
    return out.select(*keep, *records.typed_fields(elements, contract), *([F.col("_raw").alias(corrupt)] if corrupt else []))


def type_documents(docs: DataFrame, contract: Contract, text: str = "value") -> DataFrame:
    """Records of one-document JSON files typed strictly: a mistyped value is NULL in its element only."""
    elements = document_elements(docs, text)
    keep = [c for c in elements.columns if c != records.OBJ]
    elements = records.with_fields(elements, contract)
    return elements.select(*keep, *records.typed_fields(elements, contract))


def element_rejects(docs: DataFrame, contract: Contract, text: str = "value") -> DataFrame:
    """Each record of a document flagged 'Malformed record' when a contract field has the wrong kind;
    a file that does not parse gives one flagged record with no position."""
    elements = document_elements(docs, text)
    keep = [c for c in elements.columns if c != records.OBJ]
    elements = records.with_fields(elements, contract)
    reason = F.when(records.is_malformed(contract), F.lit(MALFORMED_RECORD))
    return elements.select(*keep, reason.alias("error_reason"))


def parse_mode_counts(lines: DataFrame, contract: Contract, text: str = "value", key: str = "file_id") -> DataFrame:
    """Per file, what each parse mode yields: PERMISSIVE keeps every non-blank line, DROPMALFORMED the
    well-formed ones, and FAILFAST succeeds only when no line is malformed.  Counts come from a full
    parse of every field, so they do not change with the columns a later step keeps."""
    objs = records.with_fields(records.with_object(records.non_blank(lines, text), text), contract)
    bad = records.is_malformed(contract)
    return objs.groupBy(key).agg(F.count(F.lit(1)).alias("permissive_rows"),
                                 F.count_if(~bad).alias("dropmalformed_rows"),
                                 (F.count_if(bad) == 0).alias("failfast_ok"))
