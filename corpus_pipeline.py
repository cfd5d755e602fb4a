"""Cleaning a text corpus for language-model training, from raw documents to packed sequences.

Each stage takes (spark, documents, folder of tables) and returns a table; its result is stored and read again
before the next stage.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import common, decontaminate, line_dedup, near_duplicates, packing, quality


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents by base rules and as outliers of their language and source."""
    return quality.keep_good_documents(docs)


def unique_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep each longer line only in the first document that has it; ``n_chars`` follows the text."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else kept


def one_per_near_duplicate_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that is linked by 80% similar five-word shingles."""
    return near_duplicates.one_of_each_group(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that hold a benchmark item, also with other numbers or names."""
    return decontaminate.drop_leaking_documents(docs, common.benchmark(spark, root))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into token sequences, similar documents next to each other."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", unique_lines),
    ("near duplicates", one_per_near_duplicate_group),
    ("benchmark decontamination", no_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``root``; return the packed pieces."""
    docs = common.documents(spark, root)
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
