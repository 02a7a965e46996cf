"""Corpus jobs: each takes a Spark session and a data folder and returns a DataFrame.

The folder holds ``documents`` (doc_id, text), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.archives import archive_pages, read_archives
from mobiflow.llm.decontaminate import benchmark_overlap
from mobiflow.llm.expressions import lower_ascii
from mobiflow.llm.licenses import find_licenses
from mobiflow.llm.line_dedup import drop_shared_lines
from mobiflow.llm.main_text import extract_main_text
from mobiflow.llm.merkle import fold_path, merkle_manifest, path_digest, record_digest
from mobiflow.llm.near_dups import near_duplicates
from mobiflow.llm.pieces import decode_pieces, encode_pieces
from mobiflow.llm.quality_model import fit_quality_model, score_quality
from mobiflow.llm.quality_votes import judged_documents
from mobiflow.llm.repeats import remove_repeated_passages
from mobiflow.llm.shards import assign_shards
from mobiflow.llm.whitening import whiten
from mobiflow.session import work_dir
from mobiflow.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def default_piece_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the weighed rules keep it."""
    judged = judged_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document and a digest of what is left."""
    left = drop_shared_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Learned quality of every document; a fifth of the ids never serves for training."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"]).where(~held_out)
    scored = score_quality(docs, fit_quality_model(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that belong to benchmark passages, and the items found."""
    found = benchmark_overlap(
        read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark", ["item_id", "text"])
    )
    ids = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def passages_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeats of earlier passages, and a digest of the rest."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents", ["doc_id", "text"]), n_shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def pieces_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and a digest of the text decoded from them."""
    model_path = model_path or default_piece_model()
    encoded = encode_pieces(read_table(spark, data_dir, "documents", ["doc_id", "text"]), model_path)
    return decode_pieces(encoded, model_path).select(
        "doc_id", F.col("ids").alias("pieces"), F.size("ids").cast("long").alias("n_pieces"), F.sha2("text", 256).alias("decoded_sha256")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that documents name or quote."""
    return find_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus manifest, and how it finds out documents whose text was lower-cased afterwards.

    A fifth of the documents, chosen by a checksum of their id, stand for altered ones.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, data_dir, "documents", columns)
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    text = F.when(altered, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    found = record_digest([text if c == "text" else F.col(c) for c in columns])
    manifest = merkle_manifest(docs, "source", "doc_id", columns, found)
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        fold_path(F.col("checked"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four main components, each scaled to variance one."""
    return whiten(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages written to archives and read back: what each record holds or refers to."""
    path = work_dir(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
