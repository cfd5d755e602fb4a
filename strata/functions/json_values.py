"""Strict JSON typing of raw records, row by row, on Spark's variant type.

Spark's JSON reader coerces freely (any value becomes a string, "NaN" becomes a double, and one bad value
in a multi-record document marks the whole file corrupt).  Contracts need the exact JSON kind of every
value, so records are parsed into ``variant`` and each field's kind is read with ``schema_of_variant``
before it is extracted.  Everything stays in the JVM and inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def strip_bom(text: Column) -> Column:
    """Remove a leading byte-order mark."""
    return F.regexp_replace(text, f"^{BOM}", "")


def strip_space(text: Column) -> Column:
    """Remove surrounding white space of any kind (Spark's ``trim`` removes only the space character)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def kind_name(value: Column) -> Column:
    """Spark's name for a variant's type: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    """True when a variant holds a JSON object."""
    return F.coalesce(kind_name(value).startswith("OBJECT"), F.lit(False))


def parse_object(text: Column) -> Column:
    """Variant of a text that is exactly one JSON object (after trimming white space), else NULL.

    One parse answers both questions: ``[text,N]`` is parsed with a number N drawn from the text's own hash,
    and the text was exactly one value when N is the second element and there is no third.  Text that closes
    the array itself cannot name its own hash.  A single value is an object exactly when its text starts with ``{``.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    single = ((F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text))
              & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    starts_object = text.rlike(r"^\s*\{")
    return F.when(F.coalesce(single & starts_object, F.lit(False)), F.try_variant_get(wrapped, "$[0]", "variant"))


def field(obj: Column, name: str) -> Column:
    """A top-level field of an object as a variant; NULL when absent, a variant null for JSON null."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(obj, f"$['{escaped}']", "variant")


def json_kind(value: Column, kind: Column | None = None) -> Column:
    """JSON kind of a field value: number, string, boolean, object, array, null; NULL when absent."""
    k = kind_name(value) if kind is None else kind
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(k.isin("BIGINT", "DOUBLE") | k.startswith("DECIMAL"), F.lit("number"))
            .when(k == "STRING", F.lit("string"))
            .when(k == "BOOLEAN", F.lit("boolean"))
            .when(k.startswith("OBJECT"), F.lit("object"))
            .when(k.startswith("ARRAY"), F.lit("array"))
            .when(k == "VOID", F.lit("null"))
            .otherwise(F.lit("other")))


def is_integer_literal(value: Column, kind: Column | None = None) -> Column:
    """A JSON number written without fraction or exponent."""
    return F.coalesce((kind_name(value) if kind is None else kind) == "BIGINT", F.lit(False))


def is_integral_number(value: Column, kind: Column | None = None) -> Column:
    """A JSON number whose value has no fractional part (12 and 12.0 qualify, 12.5 does not).

    The variant parser stores 12.0 as DECIMAL with scale 0, so decimals qualify by scale; numbers with an
    exponent are stored as DOUBLE and qualify when finite and whole.
    """
    k = kind_name(value) if kind is None else kind
    as_double = F.try_variant_get(value, "$", "double")
    return F.coalesce(
        (k == "BIGINT")
        | (k.startswith("DECIMAL") & k.endswith(",0)"))
        | ((k == "DOUBLE") & (as_double == F.floor(as_double)) & ~F.isnan(as_double)),
        F.lit(False))


def typed_value(value: Column, spark_type: str, integers_exact: bool = True, kind: Column | None = None) -> Column:
    """Extract a field as ``spark_type`` only when its JSON kind fits, else NULL.

    bigint takes integer literals (or, with ``integers_exact=False``, any whole number); double takes any
    number; string takes only strings; boolean only booleans.  Other types take strings cast with try_cast.
    """
    k = kind
    kind = json_kind(value, k)
    if spark_type == "bigint":
        fits = is_integer_literal(value, k) if integers_exact else is_integral_number(value, k)
        return F.when(fits, F.try_variant_get(value, "$", "bigint"))
    if spark_type == "int":
        return F.when(is_integer_literal(value, k), F.try_variant_get(value, "$", "int"))
    if spark_type == "double":
        return F.when(kind == "number", F.try_variant_get(value, "$", "double"))
    if spark_type == "string":
        return F.when(kind == "string", F.try_variant_get(value, "$", "string"))
    if spark_type == "boolean":
        return F.when(kind == "boolean", F.try_variant_get(value, "$", "boolean"))
    return F.when(kind == "string", F.try_variant_get(value, "$", "string").try_cast(spark_type))


def fits_type(value: Column, spark_type: str, integers_exact: bool = True, kind: Column | None = None) -> Column:
    """True when a present, non-null value has the JSON kind the type needs."""
    k = kind
    kind = json_kind(value, k)
    if spark_type in ("bigint", "int"):
        return is_integer_literal(value, k) if integers_exact else is_integral_number(value, k)
    if spark_type == "double":
        return F.coalesce(kind == "number", F.lit(False))
    if spark_type == "boolean":
        return F.coalesce(kind == "boolean", F.lit(False))
    return F.coalesce(kind == "string", F.lit(False))


def is_present(value: Column, kind: Column | None = None) -> Column:
    """Present and not JSON null."""
    if kind is not None:
        return value.isNotNull() & F.coalesce(kind != "VOID", F.lit(False))
    return value.isNotNull() & ~F.coalesce(F.is_variant_null(value), F.lit(False))
