"""Contiguous shards of nearly equal size, cut by global prefix sums.

Documents are put in order of doc_id over range partitions. Only the byte and
row totals of the partitions are summed up globally; each partition then adds
its own running sum. A document belongs to the shard in which the middle of its
bytes falls, so a shard misses its target by less than one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.llm.tables import stored

ROW_BYTES = 16


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Give every document a shard and its place in it.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns per row
    ``doc_id``, ``size`` (UTF-8 bytes of the text plus ``ROW_BYTES``),
    ``text_crc32``, ``shard`` and ``slot`` (from 0 without gaps). Null texts
    count as empty; rows without doc_id come first; equal rows take neighbouring
    slots in any order.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    order = ["doc_id", "text_crc32", "size"]
    sized = docs.select(
        F.col("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        # Lets the range partitioning divide rows that are alike in all else.
        F.monotonically_increasing_id().alias("row"),
    )
    dealt = stored(sized.repartitionByRange(*order, "row").withColumn("part", F.spark_partition_id()), "sizes")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    # One row per partition, however many documents there are.
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy(*order, "row")
    placed = (
        dealt.withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("place", F.row_number().over(within))
        .join(F.broadcast(offsets), "part")
        .withColumn("middle", 2 * (F.col("bytes_before") + F.col("upto")) - F.col("size"))
        .withColumn("shard", F.expr(f"CAST(middle * {n_shards} DIV (2 * all_bytes) AS INT)"))
        .withColumn("place", F.col("rows_before") + F.col("place"))
        .select("doc_id", "size", "text_crc32", "shard", "place")
    )
    starts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write ``docs`` to ``path``, one folder per shard and each in slot order.

    Rows that repeat a doc_id and text are written as often as they occur.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    number = Window.partitionBy("doc_id", "text_crc32").orderBy("slot")
    places = assign_shards(docs, n_shards).withColumn("__copy", F.row_number().over(number)).select(
        F.col("doc_id").alias("__doc"), F.col("text_crc32").alias("__crc"), "__copy", F.col("shard").alias("__shard"), F.col("slot").alias("__slot")
    )
    rows = docs.withColumn("__crc_own", F.crc32(text)).withColumn(
        "__copy_own", F.row_number().over(Window.partitionBy("doc_id", "__crc_own").orderBy("text"))
    )
    joined = rows.join(
        places,
        rows["doc_id"].eqNullSafe(places["__doc"]) & (F.col("__crc_own") == F.col("__crc")) & (F.col("__copy_own") == F.col("__copy")),
    )
    out = joined.repartitionByRange(n_shards, "__shard").sortWithinPartitions("__shard", "__slot")
    out.select(*docs.columns, F.col("__shard").alias("shard")).write.partitionBy("shard").parquet(path)
