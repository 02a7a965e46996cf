"""Writers for raw tables, marts and logs on plain Parquet folders.

Parquet has no MERGE, so an upsert rewrites only the partitions it touches:
the merged rows of those partitions go to a staging folder first, then replace
the partitions with a dynamic overwrite. A single writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def _partitioned_writer(df: DataFrame, mode: str, partition_by: list[str] | None) -> DataFrameWriter:
    """Writer of ``df`` with the rows of each table partition brought together.

    Otherwise every task would write a file into every partition. Adaptive
    execution splits partitions that are too large for one task.
    """
    if not partition_by:
        return df.write.mode(mode)
    return df.hint("rebalance", *map(F.col, partition_by)).write.mode(mode).partitionBy(*partition_by)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Rebuild a table in full."""
    _partitioned_writer(df, "overwrite", partition_by).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows; new columns are allowed and read back as NULL for old rows."""
    _partitioned_writer(df, "append", partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay."""
    _partitioned_writer(df, "overwrite", partition_by).option("partitionOverwriteMode", "dynamic").parquet(path)


def replace_owned_partitions(
    spark: SparkSession, rows: DataFrame, path: str, partition_by: list[str], owned: DataFrame
) -> None:
    """Replace every partition listed in ``owned``; those that ``rows`` no longer has are cleared."""
    gone = []
    if path_exists(spark, path):
        stored = spark.read.parquet(path).select(*partition_by).distinct()
        lost = stored.join(owned.select(*partition_by), partition_by, "left_semi")
        gone = lost.join(rows.select(*partition_by), partition_by, "left_anti").collect()
    overwrite_partitions(rows, path, partition_by)
    for partition in gone:
        reload_partition(spark, rows.limit(0), path, partition.asDict())


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when it does not exist yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return spark.read.option("mergeSchema", "true").parquet(path)
    return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def upsert_by_key(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: list[str],
    partition_by: list[str],
    staging_root: str,
) -> None:
    """Replace stored rows that share a key with ``updates`` and insert the rest.

    Only partitions that ``updates`` touches are read and rewritten. Keys must
    determine the partition columns, so a key never moves between partitions.
    ``updates`` is computed once and staged, as the merge reads it three times.
    """
    if not path_exists(spark, path):
        replace_table(updates, path, partition_by)
        return
    staging = f"{staging_root.rstrip('/')}/upsert-{uuid.uuid4().hex[:12]}"
    replace_table(updates, f"{staging}-updates")
    updates = spark.read.schema(updates.schema).parquet(f"{staging}-updates")
    stored = spark.read.parquet(path)
    touched = updates.select(*partition_by).distinct()
    kept = (
        stored.join(touched, partition_by, "left_semi")
        .join(updates.select(*keys), keys, "left_anti")
    )
    merged = kept.unionByName(updates.select(*stored.columns))
    replace_table(merged, staging)
    staged = spark.read.parquet(staging)
    overwrite_partitions(staged.select(*stored.columns), path, partition_by)


def reload_partition(spark: SparkSession, rows: DataFrame, path: str, partition: dict) -> None:
    """Replace one partition with ``rows``, which may be empty and then clears it."""
    sub = "/".join(f"{k}={v}" for k, v in partition.items())
    target = f"{path.rstrip('/')}/{sub}"
    data_cols = [c for c in rows.columns if c not in partition]
    rows.select(*data_cols).write.mode("overwrite").parquet(target)
