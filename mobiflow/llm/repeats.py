"""Passages that repeat across documents, removed from all but the first holder.

The method is that of suffix trees built in parts. A suffix here starts at any
word, and the trees are needed only down to ``passage_words`` words: a node at
that depth with suffixes of several documents is a repeated passage, and longer
repeats are unions of such nodes.

Of exact copies only the first takes part.

1. Short prefixes split the suffixes into groups. Each window of
   ``passage_words`` words is filed under the smallest hash among the
   ``prefix_words``-word prefixes that start in it. Equal windows always land in
   the same group, and neighbouring windows mostly share theirs, so a document
   sends one row for about twenty words.
2. A group that meets one document only has no repeats and is dropped there.
   The other groups are split by the full window instead: its hash names the
   tree node, and a grouped minimum gives the node's first document. That
   minimum is taken before the shuffle too, so a passage in very many documents
   never gathers in one task.
3. Words under a node whose first document is an earlier one are removed.

Nodes are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.tables import stored
from mobiflow.llm.words import flat_list, joined, ranges, split_words, text_slices, window_hashes, window_starts


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    width, low = 1, values
    while 2 * width <= size:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[: len(values) - size + 1], low[size - width :]) if size > width else low


def _prefix_groups(passage: int, prefix: int):
    """Runs of windows filed under one prefix: (doc_id, text_key, prefix, low, high)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                words = split_words(part.column("text"))
                smallest = _sliding_min(window_hashes(words.hashes(), prefix), passage - prefix + 1)
                at, row = window_starts(words.first, passage)
                key = smallest[at]
                opens = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (row[1:] != row[:-1])))[: len(at)])
                last = np.concatenate((opens[1:], [len(at)]))[: len(opens)] - 1
                rows = row[opens]
                low = at[opens] - words.first[rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(rows)),
                        part.column("text_key").take(pa.array(rows)),
                        pa.array(key[opens].view(np.int64)),
                        pa.array(low.astype(np.int32)),
                        pa.array((at[last] - words.first[rows]).astype(np.int32)),
                    ],
                    names=["doc_id", "text_key", "prefix", "low", "high"],
                )

    return run


def _nodes(passage: int):
    """The windows in the listed runs: (node, doc_id, text_key, start)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("runs")))
            for start, stop in text_slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                words = split_words(part.column("text"))
                windows = window_hashes(words.hashes(), passage)
                low, row = flat_list(part.column("runs"), "low")
                high, _ = flat_list(part.column("runs"), "high")
                count = (high - low + 1).astype(np.int64)
                at = ranges(low.astype(np.int64), count)
                rows = np.repeat(row, count)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(windows[at + words.first[rows]].view(np.int64)),
                        part.column("doc_id").take(pa.array(rows)),
                        part.column("text_key").take(pa.array(rows)),
                        pa.array(at.astype(np.int32)),
                    ],
                    names=["node", "doc_id", "text_key", "start"],
                )

    return run


def _cut(passage: int):
    """Texts without the passages at ``starts``; a negative start stands for the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                words = split_words(part.column("text"))
                at, row = flat_list(part.column("starts"))
                whole = at < 0
                size = np.where(whole, np.where(words.counts[row] >= passage, words.counts[row], 0), passage)
                begin = np.where(whole, 0, at) + words.first[row]
                edges = np.zeros(len(words.begin) + 1, dtype=np.int64)
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + size, -1)
                covered = np.cumsum(edges[:-1]) > 0
                removed = np.concatenate(([0], np.cumsum(covered)))[words.first]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        joined(words, ~covered).cast(pa.string()),
                        pa.array(words.counts.astype(np.int64)),
                        pa.array(np.diff(removed).astype(np.int64)),
                    ],
                    names=["doc_id", "text", "n_words", "n_removed"],
                )

    return run


def _later_copies(texts: DataFrame) -> DataFrame:
    """Documents whose whole text an earlier one also has: (doc_id, text_key).

    All their passages are repeats, and the first copy speaks for the others.
    """
    hashed = texts.select("doc_id", "text_key", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    firsts = hashed.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return hashed.join(stored(firsts, "firsts"), ["a", "b"]).where("doc_id > first").select("doc_id", "text_key").distinct()


def remove_repeated_passages(docs: DataFrame, passage_words: int = 50, prefix_words: int = 10) -> DataFrame:
    """Remove words inside passages that an earlier document also holds.

    A passage is ``passage_words`` consecutive words; the earlier document is
    the one with the smaller doc_id, judged on the texts as given. Takes
    ``doc_id`` and ``text`` and ignores other columns. Returns per row
    ``doc_id``, ``text`` (the words left, joined by one blank), ``n_words`` and
    ``n_removed``.

    - Null, empty and short texts lose nothing; null becomes an empty text.
    - Repeats within one document stay, and rows that repeat a doc_id are one
      document.
    - A row without doc_id loses nothing and costs no other row anything.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Tells apart the few rows that may repeat a doc_id; short, as it travels with every node.
    texts = texts.withColumn("text_key", F.xxhash64("text").bitwiseAND(0xFFFF).cast("int"))
    known = texts.where("doc_id is not null")
    copies = stored(_later_copies(known), "copies")
    groups = stored(
        known.mapInArrow(_prefix_groups(passage_words, prefix_words), "doc_id long, text_key int, prefix long, low int, high int"),
        "prefixes",
    )
    repeated = (
        groups.groupBy("prefix").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
        # Joining on the complement deals the groups out anew, so that Spark can split a very common prefix.
        .select(F.bitwise_not("prefix").alias("inverse"))
    )
    runs = (
        groups.join(copies, ["doc_id", "text_key"], "left_anti")
        .withColumn("inverse", F.bitwise_not("prefix")).join(repeated, "inverse")
        .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("low", "high")).alias("runs"))
    )
    # An outer join here and below lets Spark shuffle the texts once for both.
    nodes = texts.join(runs, ["doc_id", "text_key"], "left").select("doc_id", "text_key", "text", "runs").mapInArrow(
        _nodes(passage_words), "node long, doc_id long, text_key int, start int"
    )
    holders = (
        nodes.groupBy("node").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
        .select(F.bitwise_not("node").alias("inverse"), "first")
    )
    removed = (
        nodes.withColumn("inverse", F.bitwise_not("node")).join(holders, "inverse").where("doc_id > first")
        .groupBy("doc_id", "text_key").agg(F.collect_set("start").alias("starts"))
        .union(copies.select("doc_id", "text_key", F.array(F.lit(-1))))
    )
    return texts.join(removed, ["doc_id", "text_key"], "left").select("doc_id", "text", "starts").mapInArrow(
        _cut(passage_words), "doc_id long, text string, n_words long, n_removed long"
    )
