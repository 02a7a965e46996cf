"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

1. Every text becomes its set of word shingles. Documents with equal sets form
   a class that its smallest doc_id stands for, so exact copies cost one row.
2. MinHash samples are cut into bands; classes that agree on a band are
   candidates. The same samples, folded into a parity bitmap (an odd sketch),
   estimate a candidate pair's similarity from the population count of an XOR.
   A parity bitmap of the whole set does the same without sampling: two bitmaps
   never differ in more bits than the sets differ in shingles, so a pair that
   differs in too many bits is no link, for certain.
3. In each band bucket all members are first compared with a few hubs only: the
   smallest one and some that hashes pick, which joins most of them. Where a
   bucket still holds several components, what is left in different ones is
   compared pair by pair inside the join, with longer and so more precise
   sketches; the join returns the likely pairs only.
4. Each likely pair is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.components import connected_components
from mobiflow.llm.tables import stored
from mobiflow.llm.words import mix, split_words, text_slices, window_hashes, window_starts

BANDS, BAND_ROWS = 32, 4
SAMPLES = BANDS * BAND_ROWS
# Members compared with one hub in one group of the exact confirmation.
CHUNK = 64
# Members of a bucket that hashes pick as further hubs. More of them leave fewer pairs to the last step.
PICKED_HUBS = 2


@dataclass(frozen=True)
class Sketch:
    """A parity bitmap of ``words`` 64-bit words over ``samples`` MinHash samples.

    An estimate may fall ``slack`` below the true similarity: about five
    standard deviations at 0.75, sampling and bitmap together.
    """

    samples: int
    words: int
    slack: float


COARSE = Sketch(SAMPLES, 8, 0.25)
# For the few documents whose buckets stay undecided.
FINE = Sketch(1024, 32, 0.09)

_SEEDS = mix(np.arange(1, 2 * FINE.samples + 1, dtype=np.uint64))
_FACTOR, _OFFSET = _SEEDS[: FINE.samples] | np.uint64(1), _SEEDS[FINE.samples :]

# 64-bit words of the parity bitmaps of whole sets: of every document, and of those whose buckets stay undecided.
PARITY, LONG_PARITY = 8, 32

FEATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>, parity array<long>"


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles.

    A-Z are lower-cased. A text with fewer words has one shingle, its whole
    word sequence; a text without words has none.
    """
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    windows = window_hashes(hashes, size)
    starts, _ = window_starts(words.first, size)
    counts = words.counts
    ends = np.cumsum(np.maximum(counts - size + 1, 0))
    windows = windows[starts]
    sets = []
    for row, n in enumerate(counts):
        if n >= size:
            values = np.sort(windows[ends[row] - (n - size + 1) : ends[row]])
            sets.append(values[np.concatenate(([True], values[1:] != values[:-1]))])
        elif n:
            sets.append(window_hashes(hashes[words.first[row] : words.first[row + 1]], int(n)))
        else:
            sets.append(hashes[:0])
    return sets


def _samples(values: np.ndarray, starts: np.ndarray, count: int = SAMPLES) -> np.ndarray:
    """MinHash samples, one row per permutation and one column per set."""
    out = np.empty((count, len(starts)), dtype=np.uint64)
    for j in range(count):
        out[j] = np.minimum.reduceat(values * _FACTOR[j] + _OFFSET[j], starts)
    return out


def _bands(samples: np.ndarray) -> np.ndarray:
    cut = samples.reshape(BANDS, BAND_ROWS, -1)
    key = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], samples.shape[1], axis=1)
    for j in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + cut[:, j])
    return key.T


def _sketches(samples: np.ndarray, kind: Sketch = COARSE) -> np.ndarray:
    """Parity bitmaps: each sample flips one bit."""
    n = samples.shape[1]
    bits = np.zeros((n, 64 * kind.words), dtype=np.uint8)
    place = mix(samples + _FACTOR[: kind.samples, None]) % np.uint64(64 * kind.words)
    for j in range(kind.samples):
        bits[np.arange(n), place[j].astype(np.int64)] ^= 1
    return np.packbits(bits, axis=1).view(np.int64)


def _parities(values: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    """Parity bitmaps of whole sets, one row per set: each value flips one bit."""
    place = mix(values ^ _OFFSET[0]) % np.uint64(64 * words)
    word, bit = place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63))
    out = np.empty((len(starts), words), dtype=np.uint64)
    for i in range(words if len(starts) else 0):
        out[:, i] = np.bitwise_xor.reduceat(np.where(word == i, bit, np.uint64(0)), starts)
    return out


def _list_column(rows: np.ndarray, n: int, width: int, at: np.ndarray) -> pa.Array:
    """``rows`` as lists at the places ``at``, null elsewhere."""
    place = np.full(n, -1)
    place[at] = np.arange(len(at))
    lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * width, pa.array(rows.view(np.int64).ravel()))
    return lists.take(pa.array(place, mask=place < 0))


def _features(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                sets = shingle_sets(part.column("text"), size)
                counts = np.array([len(x) for x in sets], dtype=np.int64)
                at = np.flatnonzero(counts)
                values = np.concatenate(sets)
                starts = (np.cumsum(counts) - counts)[at]
                samples = _samples(values, starts) if len(at) else np.empty((SAMPLES, 0), np.uint64)
                keys = np.zeros((2, len(counts)), dtype=np.uint64)
                if len(at):
                    keys[0, at] = np.add.reduceat(values, starts)
                    keys[1, at] = np.bitwise_xor.reduceat(mix(values), starts)
                empty = counts == 0
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(counts),
                        pa.array(keys[0].view(np.int64), mask=empty),
                        pa.array(keys[1].view(np.int64), mask=empty),
                        _list_column(_bands(samples).copy(), len(counts), BANDS, at),
                        _list_column(_sketches(samples), len(counts), COARSE.words, at),
                        _list_column(_parities(values, starts, PARITY), len(counts), PARITY, at),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch", "parity"],
                )

    return run


def _fine_sketches(size: int):
    """Long sketches and parity bitmaps of texts that have shingles: (id, n_shingles, sketch, parity)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                sets = shingle_sets(part.column("text"), size)
                part = part.filter(pa.array([len(x) > 0 for x in sets]))
                sets = [x for x in sets if len(x)]
                if not sets:
                    continue
                counts = np.array([len(x) for x in sets], dtype=np.int64)
                ends = np.cumsum(counts)
                values, starts, every = np.concatenate(sets), np.concatenate(([0], ends[:-1])), np.arange(len(sets))
                sketches = _list_column(_sketches(_samples(values, starts, FINE.samples), FINE), len(sets), FINE.words, every)
                parities = _list_column(_parities(values, starts, LONG_PARITY), len(sets), LONG_PARITY, every)
                columns = {"id": part.column("id"), "n_shingles": pa.array(counts), "sketch": sketches, "parity": parities}
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _differing(a: str, b: str) -> Column:
    """Number of bits in which two bitmaps differ."""
    # An unrolled sum would make the join's compiled method too long for the JVM to optimise.
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)


def _possible(a: str, b: str, similarity: float) -> Column:
    """False only for pairs whose whole sets are certainly less similar than ``similarity``.

    Takes the columns ``parity`` and ``n_shingles`` under the prefixes ``a`` and ``b``.
    Sets of x and y shingles that differ in d have a similarity of (x + y - d) / (x + y + d).
    """
    percent = round(100 * similarity)
    both = F.col(f"{a}n_shingles") + F.col(f"{b}n_shingles")
    return _differing(f"{a}parity", f"{b}parity") * (100 + percent) <= both * (100 - percent)


def _likely(a: str, b: str, similarity: float, kind: Sketch) -> Column:
    """Whether two odd sketches may belong to sets of at least ``similarity``."""
    differing = _differing(a, b)
    # J = 1 + bits / (4 * samples) * ln(1 - 2 * differing / bits), solved for the count.
    bits, floor = 64 * kind.words, max(0.0, similarity - kind.slack)
    most = bits / 2 * (1 - np.exp((floor - 1) * 4 * kind.samples / bits))
    return differing <= F.lit(int(np.ceil(most)))


def _confirm(similarity: float, size: int):
    percent = round(100 * similarity)

    def run(group: pa.Table) -> pa.Table:
        sets: list[np.ndarray] = []
        for column in group.column("text").chunks:
            for start, stop in text_slices(column):
                sets += shingle_sets(column.slice(start, stop - start), size)
        ids, is_hub = group.column("id").to_numpy(), group.column("is_hub").to_numpy()
        hubs = [sets[i] for i in np.flatnonzero(is_hub)]
        hub_id = group.column("hub")[0].as_py()
        found = set()
        for i in np.flatnonzero(~is_hub):
            for hub in hubs:
                small, large = sorted((hub, sets[i]), key=len)
                if 100 * len(small) < percent * len(large) or not len(small):
                    continue
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                both = int(np.count_nonzero(large[at] == small))
                if 100 * both >= percent * (len(small) + len(large) - both):
                    found.add(int(ids[i]))
                    break
        return pa.table({"a": pa.array([hub_id] * len(found), pa.int64()), "b": pa.array(sorted(found), pa.int64())})

    return run


def confirmed_links(pairs: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """The pairs (hub, id) whose full shingle sets are similar enough, as (a, b).

    A hub with many partners meets them in groups of about ``CHUNK``, so its
    text is sent once per group and no task holds all partners.
    """
    pairs = stored(pairs.select("hub", "id"), "pairs")
    # Stored on its own, so that the join can split a hub with very many partners.
    busy = stored(pairs.groupBy("hub").agg(F.ceil(F.count("*") / CHUNK).alias("chunks")).where("chunks > 1"), "busy")
    dealt = pairs.join(busy, "hub", "left").withColumn("chunk", F.pmod(F.xxhash64("id"), F.coalesce("chunks", F.lit(1))))
    dealt = stored(dealt.select("hub", "chunk", "id"), "dealt")
    members = dealt.withColumn("is_hub", F.lit(False))
    hubs = dealt.select("hub", "chunk").distinct().select("hub", "chunk", F.col("hub").alias("id"), F.lit(True).alias("is_hub"))
    rows = members.unionByName(hubs).join(texts.select(F.col("doc_id").alias("id"), "text"), "id")
    return rows.select("hub", "chunk", "id", "is_hub", "text").groupBy("hub", "chunk").applyInArrow(
        _confirm(similarity, size), "a long, b long"
    )


def _unsettled(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one component."""
    labelled = crowded.join(components, "id", "left").select("bucket", "id", F.coalesce("component_id", "id").alias("component_id"))
    mixed = (
        labelled.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
        .where("low < high").select("bucket")
    )
    return labelled.join(stored(mixed, "mixed"), "bucket")


def near_duplicates(docs: DataFrame, similarity: float = 0.75, shingle_words: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns per row
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable
    over links, itself included) and ``kept`` (whether it is that document).

    - Null, empty and blank texts have no shingles and no links.
    - Rows that repeat a doc_id are one document, linked with whatever any of
      them is linked with.
    - A row without doc_id gets no component_id and is kept.
    """
    features = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_features(shingle_words), FEATURES),
        "shingles",
    )
    known = features.where("doc_id is not null and n_shingles > 0")
    classes = stored(known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id")), "classes")
    firsts = stored(
        known.join(classes.withColumnRenamed("class_id", "doc_id"), ["doc_id", "set_a", "set_b"], "left_semi")
        .select(F.col("doc_id").alias("id"), "n_shingles", "bands", "sketch", "parity"),
        "firsts",
    )
    members = firsts.select("id", F.explode("bands").alias("bucket"))
    def drawn(turn: int) -> Column:
        return F.min_by("id", F.xxhash64("id", F.lit(turn)))

    hubs = F.array_distinct(F.array(F.min("id"), *map(drawn, range(PICKED_HUBS))))
    buckets = members.groupBy("bucket").agg(hubs.alias("hubs"), F.min("id").alias("first"), F.max("id").alias("last"))
    buckets = stored(buckets.where("first < last").select("bucket", "hubs"), "buckets")
    crowded = stored(members.join(buckets, "bucket").select("bucket", "hubs", "id"), "crowded")
    texts = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .join(crowded.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"),
        "texts",
    )
    sketches = firsts.select("id", "n_shingles", "sketch", "parity")
    pairs = (
        crowded.select(F.explode("hubs").alias("hub"), "id").where("hub <> id")
        .select(F.least("hub", "id").alias("hub"), F.greatest("hub", "id").alias("id")).distinct()
        .join(sketches, "id")
        .join(sketches.select(F.col("id").alias("hub"), *[F.col(c).alias(f"hub_{c}") for c in sketches.columns[1:]]), "hub")
        .where(_possible("", "hub_", similarity) & _likely("sketch", "hub_sketch", similarity, COARSE))
    )
    links = stored(confirmed_links(pairs, texts, similarity, shingle_words), "stars")
    components = stored(connected_components(links), "components")

    rest = stored(_unsettled(crowded, components), "rest")
    if not rest.isEmpty():
        fine = stored(
            texts.join(rest.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
            .select(F.col("doc_id").alias("id"), "text")
            .mapInArrow(_fine_sketches(shingle_words), "id long, n_shingles long, sketch array<long>, parity array<long>"),
            "sketches",
        )
        rest = stored(rest.join(fine.join(firsts.select("id", "bands"), "id"), "id"), "rest")
        left, right = (rest.select("bucket", *[F.col(c).alias(f"{side}_{c}") for c in rest.columns if c != "bucket"]) for side in "lr")
        # A pair that shares several buckets is taken in one of them.
        once = F.col("bucket") == F.array_min(F.array_intersect("l_bands", "r_bands"))
        pairs = (
            left.join(right, "bucket")
            .where(F.expr("l_component_id <> r_component_id AND l_id < r_id"))
            .where(_possible("l_", "r_", similarity) & _likely("l_sketch", "r_sketch", similarity, FINE) & once)
            .select(F.col("l_id").alias("hub"), F.col("r_id").alias("id"))
        )
        more = stored(confirmed_links(pairs, texts, similarity, shingle_words), "more")
        if not more.isEmpty():
            components = stored(connected_components(more.union(components)), "components")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "class_id", "doc_id"))
    return (
        features.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(classes, ["set_a", "set_b"], "left")
        .join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.75, shingle_words: int = 5) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns."""
    dropped = near_duplicates(docs, similarity, shingle_words).where("not kept").select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("__dropped"), "left_anti")
