"""A corpus made ready for training, from raw documents to piece ids.

Each stage takes (spark, docs, data folder) and works on all documents that the
stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.decontaminate import drop_contaminated
from mobiflow.llm.jobs import default_piece_model
from mobiflow.llm.line_dedup import drop_shared_lines
from mobiflow.llm.near_dups import drop_near_duplicates
from mobiflow.llm.pieces import encode_pieces
from mobiflow.llm.quality_votes import drop_low_quality
from mobiflow.llm.tables import stored
from mobiflow.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the weighed quality rules reject."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds; character counts follow the new texts."""
    left = drop_shared_lines(docs).select(docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else left


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def piece_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of the documents that are left."""
    return encode_pieces(docs, default_piece_model())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
