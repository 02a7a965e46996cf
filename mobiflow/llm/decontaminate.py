"""Benchmark passages inside documents, by a prefix-filtered set join.

An item is cut into windows of consecutive words. A document that holds a
window holds all of its words, so it is enough to look for one of them, and the
rarest one meets the fewest documents:

1. count, over all documents, every word that the benchmark uses;
2. order each window's words by rarity and keep the rarest as its prefix; a
   window with a word that no document has is dropped;
3. join documents with windows on the prefix words only;
4. place the window where the prefix word stands in the document (positional
   bound), require that it fits into the text (length bound), and compare the
   full windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.tables import stored
from mobiflow.llm.words import (
    ALPHANUMERIC,
    Words,
    flat_list,
    mix,
    ranges,
    split_words,
    text_slices,
    window_hashes,
)

_ROW = np.uint64(0xD6E8FEB86659FD93)


def _words(texts: pa.Array) -> Words:
    return split_words(texts, ALPHANUMERIC, lower=True)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def _item_windows(size: int):
    """One row per window of each item: (item_id, window, length, tokens)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                words = _words(part.column("text"))
                hashes, counts = words.hashes(), words.counts
                rows, at = [], []
                for row in np.flatnonzero(counts):
                    n = max(1, int(counts[row]) - size + 1)
                    rows += [row] * n
                    at += range(words.first[row], words.first[row] + n)
                rows, at = np.array(rows, dtype=np.int64), np.array(at, dtype=np.int64)
                length = np.minimum(counts[rows], size)
                window = np.zeros(len(at), dtype=np.uint64)
                for n in np.unique(length):
                    window[length == n] = window_hashes(hashes, int(n))[at[length == n]]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("item_id").take(pa.array(rows)),
                        pa.array(window.view(np.int64)),
                        pa.array(length.astype(np.int32)),
                        _lists(hashes[ranges(at, length)].view(np.int64), np.concatenate(([0], np.cumsum(length)))),
                    ],
                    names=["item_id", "window", "length", "tokens"],
                )

    return run


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a slice of documents."""
    for batch in batches:
        for start, stop in text_slices(batch.column("text")):
            tokens, counts = np.unique(_words(batch.column("text").slice(start, stop - start)).hashes(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], names=["token", "n"])


def _document_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            words = _words(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("row_key"), _lists(words.hashes().view(np.int64), words.first)], names=["row_key", "tokens"]
            )


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the candidate windows in place; one row per document."""
    for batch in batches:
        for start, stop in text_slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            words = _words(part.column("text"))
            n = len(words.first) - 1
            covered = np.zeros(len(words.begin) + 1, dtype=np.int64)
            items: list[set] = [set() for _ in range(n)]
            token, row = flat_list(part.column("windows"), "token")
            if len(token):
                offset, length, window, item = (
                    flat_list(part.column("windows"), c)[0] for c in ("offset", "length", "window", "item_id")
                )
                key = mix(token.view(np.uint64) + row.astype(np.uint64) * _ROW)
                order = np.argsort(key)
                groups, first, count = np.unique(key[order], return_index=True, return_counts=True)
                hashes = words.hashes()
                word_row = np.repeat(np.arange(n), words.counts)
                word_key = mix(hashes + word_row.astype(np.uint64) * _ROW)
                group = np.minimum(np.searchsorted(groups, word_key), len(groups) - 1)
                word = np.flatnonzero(groups[group] == word_key)
                group = group[word]
                candidate = order[ranges(first[group], count[group])]
                at = np.repeat(word, count[group]) - offset[candidate]
                inside = (at >= words.first[row[candidate]]) & (at + length[candidate] <= words.first[row[candidate] + 1])
                at, candidate = at[inside], candidate[inside]
                for size in np.unique(length[candidate]):
                    some = np.flatnonzero(length[candidate] == size)
                    same = window_hashes(hashes, int(size))[at[some]].view(np.int64) == window[candidate[some]]
                    np.add.at(covered, at[some[same]], 1)
                    np.add.at(covered, at[some[same]] + size, -1)
                    for c in np.unique(candidate[some[same]]):
                        items[row[c]].add(int(item[c]))
            hit = np.concatenate(([0], np.cumsum(np.cumsum(covered[:-1]) > 0)))[words.first]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("row_key"),
                    pa.array(words.counts.astype(np.int64)),
                    pa.array(np.diff(hit).astype(np.int64)),
                    pa.array([sorted(x) for x in items], pa.list_(pa.int64())),
                ],
                names=["doc_id", "row_key", "n_words", "n_hit", "items"],
            )


def _row_key() -> Column:
    """Names a document row by its id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Find the benchmark items whose windows occur in each document.

    Words are runs of ASCII letters and digits, A-Z lower-cased, and characters
    beyond ASCII. A window is ``window_words`` consecutive words of an item, or
    a shorter item as a whole. Reads ``doc_id``, ``text`` and ``item_id``,
    ``text`` and ignores other columns. Returns per document row ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window) and
    ``items`` (sorted ids of the items found).

    - Texts and items that are null or have no words match nothing.
    - Items without item_id are ignored; repeated items count once.
    - Documents without doc_id or with a repeated one are judged row by row.
    """
    return _overlap(docs, benchmark, window_words).drop("row_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no window of a benchmark item, with all their columns."""
    found = _overlap(docs, benchmark, window_words).where("n_hit > 0").select(F.col("row_key").alias("__found")).distinct()
    return docs.join(found, _row_key() == F.col("__found"), "left_anti")


def _overlap(docs: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    windows = stored(
        benchmark.where("item_id is not null")
        .select(F.col("item_id").cast("long").alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .mapInArrow(_item_windows(window_words), "item_id long, window long, length int, tokens array<long>")
        .distinct(),
        "windows",
    )
    places = windows.select("item_id", "window", "length", F.posexplode("tokens").alias("offset", "token"))
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        _row_key().alias("row_key"),
    )
    rarity = (
        keyed.select("text").mapInArrow(_token_counts, "token long, n long")
        .join(stored(places.select("token").distinct(), "vocabulary"), "token", "left_semi")
        .groupBy("token").agg(F.sum("n").alias("n"))
    )
    prefixes = stored(
        places.join(stored(rarity, "rarity"), "token", "left")
        .groupBy("item_id", "window", "length")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "offset")).alias("rarest"))
        .where("rarest.n > 0")
        .select("rarest.token", "rarest.offset", "length", "window", "item_id"),
        "prefixes",
    )
    met = (
        keyed.select("row_key", "text").mapInArrow(_document_tokens, "row_key long, tokens array<long>")
        .select("row_key", F.explode("tokens").alias("token"))
        .join(stored(prefixes.select("token").distinct(), "tokens"), "token")
        .distinct()
    )
    candidates = (
        met.join(prefixes, "token").groupBy("row_key")
        .agg(F.collect_set(F.struct("token", "offset", "length", "window", "item_id")).alias("windows"))
    )
    return keyed.join(candidates, "row_key", "left").select("doc_id", "row_key", "text", "windows").mapInArrow(
        _verify, "doc_id long, row_key long, n_words long, n_hit long, items array<long>"
    )
