"""Jobs over raw landed text: per-record contract checks of the events feed and CSV header checks.

Landed lines (``feed_lines``) are the records exactly as producers sent them; these jobs validate them in
place, one parse per line, without staging copies.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from strata import specs, tables
from strata.functions.json_values import BOM
from strata.operators import contracts
from strata.session import new_work_dir, stored
from strata.sinks import writers
from strata.sources import files, records

KEYS = ["file_id", "line_no"]


def _contract(spark, root, dataset, version):
    return specs.load_contract(tables.contract_fields(spark, root), dataset, version)


def _event_objects(spark, root):
    return records.with_object(records.non_blank(tables.dataset_lines(spark, root, "events")))


def contract_required(spark, root):
    """Events records lacking a required field (absent or JSON null)."""
    contract = _contract(spark, root, "events", 1)
    return records.required_violations(_event_objects(spark, root), contract, KEYS)


def contract_value_types(spark, root):
    """Events record fields whose JSON kind does not fit the contract."""
    contract = _contract(spark, root, "events", 1)
    return records.type_violations(_event_objects(spark, root), contract, KEYS)


def contract_date_time(spark, root):
    """Events records whose date-time field is not a valid RFC 3339 date-time."""
    contract = _contract(spark, root, "events", 1)
    return records.date_time_violations(_event_objects(spark, root), contract, KEYS).drop("field_name")


def row_contract_quarantine(spark, root, work: str | None = None):
    """Validate every events line against the full row contract, write typed good records to bronze good
    and rejected lines (raw text and every reason) to the quarantine, then read both back as verdicts."""
    contract = _contract(spark, root, "events", 1)
    verdicts = records.verdicts(_event_objects(spark, root), contract, KEYS + ["text"])
    work = work or new_work_dir(spark, "events-quarantine")
    good_path, bad_path = f"{work}/bronze/good", f"{work}/bronze/bad"
    writers.good_and_bad(verdicts.withColumn("_reason", F.when(F.size("reasons") > 0, F.lit("rejected"))),
                         good_path, bad_path, reason_column="_reason")
    typed = [F.col(f.name) for f in contract.fields]
    good = spark.read.parquet(good_path).select(*KEYS, F.array().cast("array<string>").alias("reasons"), *typed)
    bad = spark.read.parquet(bad_path).select(*KEYS, "reasons", *[F.lit(None).cast(f.spark_type).alias(f.name)
                                                                  for f in contract.fields])
    return good.unionByName(bad)


def scan_inferred(spark, root):
    """Types inferred from the events records themselves, with how often each field occurs."""
    objects = records.with_object(records.non_blank(tables.dataset_lines(spark, root, "events")))
    return records.inferred_types(objects)


def csv_header_check(spark, root, dataset: str = "transactions_csv", version: int = 1):
    """Check each delimited file's first line against the contract's field names, by name."""
    contract = _contract(spark, root, dataset, version)
    expected = F.array(*[F.lit(n.lower()) for n in contract.names])
    first = tables.dataset_lines(spark, root, dataset).filter(F.col("line_no") == 1)
    line = F.regexp_replace(F.regexp_replace(F.col("text"), f"^{BOM}", ""), "\r$", "")
    names = F.transform(F.split(line, ",", -1), lambda x: F.lower(F.trim(x)))
    ok = names == expected
    reordered = F.array_sort(names) == F.array_sort(expected)
    numeric = F.trim(F.split(line, ",", -1)[0]).try_cast("bigint").isNotNull()
    problem = (F.when(ok, F.lit(None).cast("string"))
               .when(reordered, F.lit("reordered"))
               .when(numeric, F.lit("no header"))
               .otherwise(F.lit("mismatch")))
    return first.select("file_id", ok.alias("header_ok"), problem.alias("problem"))


def contract_draft(spark, root, share: float = 0.9, work: str | None = None):
    """Draft contracts for the events and document feeds from what they landed, and store them as a contract table
    (``contract_fields.parquet`` in the working folder) from which a typed read can start."""
    documents = files.document_elements(tables.dataset_documents(spark, root, "transactions_docs").select("body"), "body")
    feeds = {"events": _event_objects(spark, root), "transactions_docs": documents}
    objects = [feed.select(F.lit(name).alias("dataset_name"), records.OBJ) for name, feed in feeds.items()]
    drafts = stored(contracts.drafted_fields(stored(objects[0].unionByName(objects[1]), "landed-objects"), records.OBJ, share), "contract-drafts")
    contracts.as_contract_table(drafts).write.parquet(f"{work or new_work_dir(spark, 'drafted-contracts')}/contract_fields.parquet")
    return drafts
