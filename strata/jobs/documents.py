"""Jobs over one-document JSON files (the ``transactions_docs`` feed): per-element rejects, the batch
schema gate, the inferred bronze load, reject unions and reading bronze across contract versions.

Each landed file is one batch.  Its body is parsed once: a job that needs the records more than once stores
them as variants first.  Element typing, per-batch inference and gate messages are column expressions and
grouped aggregates over all files at once, so no step loops over files on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import specs, tables
from strata.functions.ordering import LATEST_VERSION_ORDER
from strata.functions.rules import TRANSACTION_RULES, first_failure, status_of
from strata.jobs.landing import DEFAULT_ENVIRONMENT, DEFAULT_RUN_ID
from strata.operators import audit, gate, gold, quality, refine
from strata.session import new_work_dir, stored
from strata.sinks import writers
from strata.sources import files, records

DOCS = "transactions_docs"


def _docs(spark, root) -> DataFrame:
    return tables.dataset_documents(spark, root, DOCS)


def _contract(spark, root, dataset, version):
    return specs.load_contract(tables.contract_fields(spark, root), dataset, version)


def json_array_row_rejects(spark, root):
    """Per element of each one-document file, 'Malformed record' when a field has the wrong kind."""
    contract = _contract(spark, root, "transactions", 1)
    return files.element_rejects(_docs(spark, root).select("file_id", "body"), contract, "body")


def _elements(spark, root) -> DataFrame:
    return files.document_elements(_docs(spark, root).select("file_id", "body"), "body")


def _gate_checks(spark, root, elements: DataFrame) -> DataFrame:
    batches = _docs(spark, root).select("file_id")
    return gate.batch_checks(batches, gate.batch_column_types(elements), _contract(spark, root, DOCS, 2))


def _gated_records(spark, root) -> tuple[DataFrame, DataFrame]:
    """Every record typed by the contract, with its JSON object, and every batch's gate message."""
    contract = _contract(spark, root, DOCS, 2)
    elements = stored(_elements(spark, root), "document-records")
    prepared = records.with_fields(elements, contract)
    typed = prepared.select("file_id", *records.typed_fields(prepared, contract), records.OBJ)
    return typed, stored(gate.gate_messages(_gate_checks(spark, root, elements)), "gate-messages")


def schema_missing_columns(spark, root):
    """Contract columns each document batch lacks."""
    return gate.missing_columns(_gate_checks(spark, root, _elements(spark, root)))


def schema_type_mismatch(spark, root):
    """Contract columns whose inferred batch type differs from the label, with no widening."""
    return gate.type_mismatches(_gate_checks(spark, root, _elements(spark, root)))


def schema_gate(spark, root):
    """The all-or-nothing gate verdict of each document batch and the rows it passes or rejects."""
    typed, messages = _gated_records(spark, root)
    counts = typed.groupBy("file_id").agg(F.count(F.lit(1)).alias("records_read"))
    out = messages.join(counts, "file_id", "left").fillna(0, ["records_read"])
    passed = F.col("gate_message").isNull()
    return out.select("file_id", passed.alias("passed"), F.col("gate_message").alias("message"),
                      F.when(passed, F.col("records_read")).otherwise(F.lit(0)).cast("long").alias("rows_passed"),
                      F.when(passed, F.lit(0)).otherwise(F.col("records_read")).cast("long").alias("rows_rejected"))


def bronze_ingest_inferred(spark, root, work: str | None = None, run_id: str = DEFAULT_RUN_ID,
                           environment: str = DEFAULT_ENVIRONMENT):
    """Infer each batch's schema from its records, gate it against the contract, then apply the rules
    to batches that pass; a drifted batch is rejected whole.

    Accepted records go to bronze good typed by the contract.  The quarantine keeps every rejected
    record with its reason (the batch's joined gate message, or the first failed rule) and its original
    JSON in ``raw_record``, so batches of conflicting types stay readable in one table.  One audit row
    per batch records the load's start and end time.
    """
    timer = audit.StepTimer()
    typed, messages = _gated_records(spark, root)
    typed = typed.withColumn("raw_record", F.to_json(records.OBJ)).drop(records.OBJ)
    reason = F.coalesce(F.col("gate_message"), first_failure(TRANSACTION_RULES))
    classified = typed.join(messages, "file_id", "left").withColumn("error_reason", reason)
    work = work or new_work_dir(spark, "bronze-inferred")
    writers.good_and_bad(classified.drop("gate_message"), f"{work}/bronze/good", f"{work}/bronze/bad")
    good = spark.read.parquet(f"{work}/bronze/good").groupBy("file_id").agg(F.count(F.lit(1)).alias("records_good"))
    bad = spark.read.parquet(f"{work}/bronze/bad").groupBy("file_id").agg(F.count(F.lit(1)).alias("records_bad"))
    summary = (messages.join(good, "file_id", "left").join(bad, "file_id", "left")
               .fillna(0, ["records_good", "records_bad"])
               .withColumn("records_read", F.col("records_good") + F.col("records_bad"))
               .withColumn("status", status_of(F.col("records_good"), F.col("records_bad"))))
    start, end, secs = timer.finish()
    audit_rows = summary.select(
        F.lit(run_id).alias("run_id"),
        F.lit(DOCS).alias("dataset_name"), F.lit("bronze").alias("layer"), "status",
        F.col("records_read").cast("long").alias("records_read"), F.col("records_good").cast("long").alias("records_good"),
        F.col("records_bad").cast("long").alias("records_bad"),
        F.lit(start).cast("timestamp").alias("start_time"), F.lit(end).cast("timestamp").alias("end_time"),
        F.lit(environment).alias("environment"), F.lit(secs).alias("duration_sec"),
        F.col("gate_message").alias("error_message"))
    writers.append_audit(audit_rows, f"{work}/audit")
    return summary.select("file_id", F.col("records_read").cast("long").alias("records_read"),
                          F.col("records_good").cast("long").alias("records_good"),
                          F.col("records_bad").cast("long").alias("records_bad"), "gate_message", "status")


def _typed_docs_v2(spark, root):
    """Records of every document typed by contract version 1 extended with fee and currency."""
    contract = _contract(spark, root, DOCS, 2)
    return files.type_documents(_docs(spark, root).select("file_id", "landed_at", "body"), contract, "body")


def union_rejects(spark, root):
    """Schema rejects (every record of a batch failing the gate, with its message) and rule rejects of the
    transactions feed combined by column name."""
    typed, messages = _gated_records(spark, root)
    schema_rejects = (typed.join(messages.filter(F.col("gate_message").isNotNull()), "file_id")
                      .select("txn_id", "user_id", "amount", "location", "merchant_id", "timestamp", "fee", "currency",
                              F.col("gate_message").alias("error_reason")))
    rule_rejects = quality.invalid_rows(quality.classify(tables.txn_records(spark, root)))
    return quality.union_rejects(schema_rejects, rule_rejects).select(
        "txn_id", "user_id", "amount", "location", "merchant_id", "timestamp", "fee", "currency", "error_reason")


def bronze_schema_evolution_read(spark, root, cutover: dt.datetime = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc),
                                 table_path: str | None = None):
    """Append document records to one bronze table under two contract versions, then read it back whole.

    Files landed before the cutover are written with the version-1 columns only; later ones with the
    version-2 columns.  Reading merges the Parquet schemas, so older rows get NULL fee and currency.
    """
    typed = _typed_docs_v2(spark, root).withColumn("_v2", F.col("landed_at") >= F.lit(cutover))
    v1_cols = ["file_id", "txn_id", "user_id", "amount", "location", "merchant_id", "timestamp"]
    path = table_path or f"{new_work_dir(spark, 'bronze-evolution')}/bronze"
    writers.append(typed.filter(~F.col("_v2")).select(*v1_cols), path)
    writers.append(typed.filter(F.col("_v2")).select(*v1_cols, "fee", "currency"), path)
    return spark.read.option("mergeSchema", "true").parquet(path).select(*v1_cols, "fee", "currency")


def gold_daily_fee_totals(spark, root):
    """Silver of the document feed, which carries fees and currencies, totalled per day, merchant and currency."""
    contract = _contract(spark, root, DOCS, 2)
    elements = records.with_fields(files.document_elements(_docs(spark, root), "body"), contract)
    well_formed = elements.filter(~records.is_malformed(contract))
    rows = quality.good_rows(well_formed.select("file_id", "landed_at", *records.typed_fields(elements, contract)))
    return gold.daily_fee_totals(refine.silver_rows(rows, order=[*LATEST_VERSION_ORDER, "fee", "currency"]))
