"""Even shards that keep linked documents together, by balanced label propagation.

Every document starts in a shard drawn by hash.  In each round, documents that share a link (equal texts, say)
see in which shards their neighbours are and move to the fullest of these, as far as that shard's quota allows.
Links are counted per (link, shard), so a group of copies of any size is a few rows and never a set of pairs.
When labels have settled, all documents are numbered in label order and the sequence is cut evenly; unlinked
documents lie at the ends of each label's stretch, so the cut moves these and leaves groups whole.

* Shards differ by one document at most.  A group larger than a shard has to be split.
* Null text has size 1, like an empty one; both count as equal texts.
* Repeated rows are documents of their own.  Empty tables give empty shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, stored, text_or_empty
from strata.operators.numbering import with_row_number

DRAWS = 1 << 20


def _draw(*columns: Column) -> Column:
    """A repeatable number from 0 to 1."""
    return F.pmod(F.xxhash64(*columns), F.lit(DRAWS)) / DRAWS


def propagate_labels(members: DataFrame, n_shards: int, quota: float, rounds: int = 4) -> DataFrame:
    """Move linked documents (``node``, ``link``, ``shard``) towards their neighbours' shards.

    In a round a shard takes newcomers only up to ``quota`` documents.  Small groups move as a whole; members
    of a group that would fill a large part of a shard are admitted one by one.  In the last round all small
    groups gather, so that none is left apart; cutting the shards evenly settles what is over the quota then.
    """
    for turn in range(rounds):
        votes = members.groupBy("link", "shard").agg(F.count("*").alias("n"))
        pull = stored(votes.groupBy("link").agg(F.max_by("shard", F.struct("n", F.xxhash64("link", "shard"))).alias("target"),
                                                F.sum("n").alias("group_size")), "shard-pull")
        wishes = members.join(pull, "link").withColumn("moves", F.col("target") != F.col("shard"))
        flows = wishes.groupBy("shard", "target").agg(F.count("*").alias("n"))  # a row per pair of shards at most
        moving = F.when(F.col("shard") != F.col("target"), F.col("n")).otherwise(0)
        loads = flows.select("target", F.lit(0).alias("staying"), moving.alias("coming")).union(
            flows.select("shard", F.col("n") - moving, F.lit(0))).groupBy("target").agg(
            F.sum("staying").alias("staying"), F.sum("coming").alias("coming"))
        admitted = loads.select("target", F.greatest(F.lit(0.0), F.least(F.lit(1.0), (quota - F.col("staying")) / F.greatest("coming", F.lit(1)))).alias("chance"))
        large = F.col("group_size") > quota / 8
        gathers = ~large & F.lit(turn == rounds - 1)
        ticket = F.when(gathers, -1.0).when(large, _draw(F.col("node"), F.lit(turn))).otherwise(_draw(F.col("link"), F.lit(turn)))
        # ``admitted`` has one row per shard.
        members = stored(wishes.join(F.broadcast(admitted), "target").select(
            "node", "link", F.when(F.col("moves") & (ticket < F.col("chance")), F.col("target")).otherwise(F.col("shard")).alias("shard")), "shard-labels")
    return members


def balanced_shards(docs: DataFrame, link: Column, n_shards: int = 16, rounds: int = 4) -> DataFrame:
    """Columns ``row`` (the whole document), ``shard`` and ``slot`` (its place there, gapless from 0).

    Documents with equal ``link`` are neighbours.
    """
    rows = docs.select(F.struct("*").alias("row"), link.alias("link"))
    nodes = stored(rows.withColumn("node", F.monotonically_increasing_id()), "shard-nodes")
    total = nodes.count()
    linked = stored(nodes.groupBy("link").agg(F.count("*").alias("n")).where("n > 1").select("link"), "shared-links")
    start = F.pmod(F.xxhash64("node"), F.lit(n_shards)).cast("int")
    members = stored(nodes.select("node", "link").join(linked, "link").select("node", "link", start.alias("shard")), "shard-labels")
    settled = propagate_labels(members, n_shards, total / n_shards, rounds).select("node", F.col("shard").alias("label"))
    single = F.when(F.col("label").isNull(), F.when(_draw(F.col("node"), F.lit("side")) < 0.5, 0).otherwise(2)).otherwise(1)
    ordered = nodes.join(settled, "node", "left").select(
        "row", F.coalesce("label", start).alias("label"), single.alias("side"), "link", "node")
    numbered = with_row_number(ordered, ["label", "side", "link", "node"], "rank")
    exact = F.expr(f"rank * {n_shards} div {max(total, 1)}")
    return numbered.select("row", exact.cast("int").alias("shard"), "rank").select(
        "row", "shard", (F.col("rank") - F.expr(f"(shard * {total}L + {n_shards - 1}) div {n_shards}")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of equal counts, copies of a text together where they fit."""
    text = F.encode(text_or_empty("text"), "UTF-8")
    docs = documents(spark, root).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                         F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return balanced_shards(docs, F.col("text_hash")).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
