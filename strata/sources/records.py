"""Record-level validation of raw JSON text against a row contract.

Input is any DataFrame of raw records with a ``text`` column (one record per row) plus identifying
columns (file, line).  Records are parsed once into ``variant``; every check is a column expression over
that parse, so validation runs in one projection without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import json_values as J
from strata.functions.timestamps import rfc3339_is_valid
from strata.session import stored
from strata.specs import Contract

OBJ = "_obj"


def non_blank(lines: DataFrame, text: str = "text") -> DataFrame:
    """Lines holding anything besides white space."""
    return lines.filter(F.col(text).rlike(r"\S"))


def with_object(lines: DataFrame, text: str = "text") -> DataFrame:
    """Add the parsed object (NULL unless the text is exactly one JSON object)."""
    return lines.withColumn(OBJ, J.parse_object(F.col(text)))


def _field_checks(contract: Contract):
    """Per contract field: (name, required, spark type, value format)."""
    return [(f.name, f.required, f.spark_type, f.value_format) for f in contract.fields]


def with_fields(objects: DataFrame, contract: Contract) -> DataFrame:
    """Extract every contract field's value and JSON type name once, as columns the checks reuse.

    Spark moves filters below projections and repeats in them what the columns are made of, which would parse a
    record dozens of times.  It never moves them below a generator, so the columns pass through one and each
    record is parsed, and its fields looked up and typed, once."""
    cols = []
    for name, _, _, _ in _field_checks(contract):
        v = J.field(F.col(OBJ), name)
        cols += [v.alias(f"_v_{name}")]
    out = objects.select("*", *cols)
    out = out.select("*", *[J.kind_name(F.col(f"_v_{n}")).alias(f"_k_{n}") for n, _, _, _ in _field_checks(contract)])
    return out.select(*objects.columns, F.inline(F.array(F.struct(*[c for c in out.columns if c not in objects.columns]))))


def _fv(name: str):
    """Value and type-name columns of a field prepared by :func:`with_fields`."""
    return F.col(f"_v_{name}"), F.col(f"_k_{name}")


def required_violations(objects: DataFrame, contract: Contract, keys) -> DataFrame:
    """One row per (record, required field) that is absent or JSON null."""
    objects = with_fields(objects, contract)
    checks = [F.when(~J.is_present(*_fv(name)), F.lit(name))
              for name, required, _, _ in _field_checks(contract) if required]
    rows = (objects.filter(F.col(OBJ).isNotNull()).select(*keys, F.explode(F.array(*checks)).alias("field_name"))
            .filter(F.col("field_name").isNotNull()))
    return rows.withColumn("reason", F.concat(F.lit("Missing required field: "), F.col("field_name")))


def type_violations(objects: DataFrame, contract: Contract, keys) -> DataFrame:
    """One row per (record, present non-null field) whose JSON kind does not fit the contract label.

    Integer labels accept any whole number (12 and 12.0); number accepts any number; string only strings.
    """
    objects = with_fields(objects, contract)
    structs = []
    for name, _, stype, _ in _field_checks(contract):
        v, k = _fv(name)
        bad = J.is_present(v, k) & ~J.fits_type(v, stype, integers_exact=False, kind=k)
        structs.append(F.when(bad, F.struct(F.lit(name).alias("field_name"), J.json_kind(v, k).alias("found"))))
    return (objects.filter(F.col(OBJ).isNotNull())
            .select(*keys, F.explode(F.array(*structs)).alias("_v"))
            .filter(F.col("_v").isNotNull())
            .select(*keys, "_v.field_name", "_v.found"))


def date_time_violations(objects: DataFrame, contract: Contract, keys) -> DataFrame:
    """One row per record whose date-time field is a JSON string but not a valid RFC 3339 date-time."""
    objects = with_fields(objects, contract)
    structs = []
    for name, _, _, fmt in _field_checks(contract):
        if (fmt or "").strip().lower() != "date-time":
            continue
        v, k = _fv(name)
        s = F.try_variant_get(v, "$", "string")
        bad = (J.json_kind(v, k) == "string") & ~rfc3339_is_valid(s)
        structs.append(F.when(bad, F.struct(F.lit(name).alias("field_name"), s.alias("value"))))
    if not structs:
        return objects.limit(0).select(*keys, F.lit(None).cast("string").alias("field_name"),
                                       F.lit(None).cast("string").alias("value"))
    return (objects.filter(F.col(OBJ).isNotNull())
            .select(*keys, F.explode(F.array(*structs)).alias("_v"))
            .filter(F.col("_v").isNotNull())
            .select(*keys, "_v.field_name", "_v.value"))


def verdicts(objects: DataFrame, contract: Contract, keys) -> DataFrame:
    """Every reason that applies to each record, in contract order (at most one per field), and the
    typed fields of records with no reason."""
    objects = with_fields(objects, contract)
    reasons = []
    for name, required, stype, fmt in _field_checks(contract):
        v, k = _fv(name)
        present = J.is_present(v, k)
        missing = F.lit(required) & ~present
        wrong = present & ~J.fits_type(v, stype, integers_exact=False, kind=k)
        bad_time = F.lit(False)
        if (fmt or "").strip().lower() == "date-time":
            bad_time = present & (J.json_kind(v, k) == "string") & ~rfc3339_is_valid(F.try_variant_get(v, "$", "string"))
        reasons.append(F.when(missing, F.lit(f"Missing required field: {name}"))
                       .when(wrong, F.lit(f"Wrong type: {name}"))
                       .when(bad_time, F.lit(f"Invalid date-time: {name}")))
    # array_except drops the NULL entries and keeps contract order; the reasons name their field, so
    # none repeats.  Unlike a lambda filter it stays inside generated code.
    reason_list = F.when(F.col(OBJ).isNull(), F.array(F.lit("Malformed record"))).otherwise(
        F.array_except(F.array(*reasons), F.array(F.lit(None).cast("string"))))
    out = objects.withColumn("reasons", reason_list)
    good = F.size("reasons") == 0
    typed = [F.when(good, J.typed_value(*_fv(name)[:1], stype, integers_exact=False, kind=_fv(name)[1])).alias(name)
             for name, _, stype, _ in _field_checks(contract)]
    return out.select(*keys, "reasons", *typed)


def typed_fields(objects: DataFrame, contract: Contract) -> list:
    """Contract fields extracted with strict JSON typing: a value of the wrong kind is NULL.
    ``objects`` must have passed through :func:`with_fields`."""
    return [J.typed_value(_fv(name)[0], stype, kind=_fv(name)[1]).alias(name)
            for name, _, stype, _ in _field_checks(contract)]


def is_malformed(contract: Contract):
    """A record is malformed when it is not exactly one object or a present field has the wrong kind.
    Applies to a frame that has passed through :func:`with_fields`."""
    wrong = F.lit(False)
    for name, _, stype, _ in _field_checks(contract):
        v, k = _fv(name)
        wrong = wrong | (J.is_present(v, k) & ~J.fits_type(v, stype, kind=k))
    return F.col(OBJ).isNull() | wrong


KINDS = ["int", "frac", "bool", "string", "obj", "array", "null"]


def kind_code(v):
    """Coarse JSON kind used for type inference: int, frac (fraction or exponent), bool, string, obj,
    array or null."""
    k = J.kind_name(v)
    return (F.when(k == "BIGINT", F.lit("int"))
            .when(k.startswith("DECIMAL") | (k == "DOUBLE"), F.lit("frac"))
            .when(k == "BOOLEAN", F.lit("bool"))
            .when(k == "STRING", F.lit("string"))
            .when(k.startswith("OBJECT"), F.lit("obj"))
            .when(k.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("null")))


def kind_counts(values: DataFrame, keys, value: str = "v") -> DataFrame:
    """Per key, how many values are of each kind (one mergeable aggregate)."""
    code = kind_code(F.col(value))
    return values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_all"),
                                     *[F.count_if(code == k).alias(f"n_{k}") for k in KINDS])


def inferred_type_of_counts(nested: Column | None = None):
    """Column expression turning kind counts into a type name.  Objects become ``nested`` when given
    (a column of struct type names), else string."""
    nonnull = F.col("n_all") - F.col("n_null")
    obj = F.lit("string") if nested is None else nested
    return (F.when(nonnull == 0, F.lit("string"))
            .when(F.col("n_int") == nonnull, F.lit("bigint"))
            .when(F.col("n_int") + F.col("n_frac") == nonnull, F.lit("double"))
            .when(F.col("n_bool") == nonnull, F.lit("boolean"))
            .when(F.col("n_obj") == nonnull, obj)
            .otherwise(F.lit("string")))


def inferred_types(objects: DataFrame) -> DataFrame:
    """Infer a type for every top-level field over all objects, with nested objects as structs.

    Each nesting level is one explode and one grouped aggregate of kind counts per field path; a deeper
    level is computed only while some field at the current level holds objects.  Type names are then put together from
    the innermost level outwards.  Paths stay in Spark throughout, so objects with ids as keys are no burden.
    """
    members = lambda value: F.explode(F.try_variant_get(value, "$", "map<string,variant>")).alias("k", "v")
    values = objects.filter(F.col(OBJ).isNotNull()).select(members(F.col(OBJ))).select(F.array("k").alias("path"), "v")
    levels = []
    while not levels or levels[-1].agg(F.max("n_obj")).first()[0]:
        levels.append(stored(kind_counts(values, ["path"]), "field-kinds"))
        values = (values.filter(kind_code(F.col("v")) == "obj").select("path", members(F.col("v")))
                  .select(F.concat("path", F.array("k")).alias("path"), "v"))

    fields = objects.sparkSession.createDataFrame([], "parent array<string>, fields string")
    for counts in reversed(levels):
        struct = F.concat(F.lit("struct<"), F.coalesce("fields", F.lit("")), F.lit(">"))
        typed = counts.join(fields, F.col("path") == F.col("parent"), "left").withColumn("type", inferred_type_of_counts(struct))
        by_name = F.array_sort(F.collect_list(F.struct(F.element_at("path", -1).alias("name"), "type")))
        fields = typed.groupBy(F.slice("path", 1, F.size("path") - 1).alias("parent")).agg(
            F.array_join(F.transform(by_name, lambda f: F.concat_ws(":", f["name"], f["type"])), ",").alias("fields"))
    return typed.select(F.col("path")[0].alias("field_name"), F.col("type").alias("inferred_type"), F.col("n_all").alias("occurrences"))
