"""strata: contract-driven ingestion of raw JSON and CSV feeds into bronze, silver and gold Parquet tables.

Each dataset is described declaratively (format, reader options, contract, keys).  The engine types raw
records by their contract, gates whole batches on schema drift, applies row rules, quarantines rejects
with a reason, appends accepted rows to bronze, rebuilds a deduplicated silver table with lineage stamps,
and records every step in an append-only audit log.  All work is expressed as Spark DataFrame plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
