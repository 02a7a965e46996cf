"""Whitening of embeddings: coordinates along the main components, each of variance one.

Vectors become whole numbers first, so that sums are exact and equal vectors
are found as such. Each distinct vector counts once in the statistics. Tasks add
up their own vectors; only one value per pair of dimensions leaves Spark, and
the components of that small covariance matrix are found on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.eigen import largest_eigenpairs
from mobiflow.llm.tables import stored

STEPS = 256
_LIMIT = 2**62


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) != float("inf")), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _totals(vectors: DataFrame, width: int, kind: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``measure`` of blocks of vectors, added up over all of them.

    A task sends one value per entry of the result, and Spark adds them up by entry.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch.column("x"), width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    sums = vectors.select("x").mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sums.orderBy("at").collect()])


def exact_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Per vector the sum of (n * x - sum)² over dimensions; None where it exceeds a long."""
    if n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0)) < _LIMIT:
        apart = n * x - sums
        if int(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] < _LIMIT:
            return (apart * apart).sum(axis=1).tolist()
    apart = n * x.astype(object) - sums.astype(object)
    return [value if value < 2**63 else None for value in (apart * apart).sum(axis=1)]


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """Coordinates of every vector along the first ``components`` components.

    Entries are cut to steps of 1/256. Returns per vector and component ``key``,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (n² times the squared distance from the mean, exact; null if it
    exceeds a long), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of the whitened
    vectors is from the identity at most).

    - Null and empty vectors and those with a null, infinite or NaN entry are dropped.
    - Vectors of another length than most (the longer one in a tie) are dropped.
    - Repeated rows each give their own rows and count once in the statistics.
    - Components without variance are left out, so a table that is empty or
      holds one distinct vector gives no rows.
    """
    kinds = dict(rows.dtypes)
    usable = rows.where(_usable(F.col(vector))).select(
        F.col(key).alias("key"), F.transform(vector, lambda v: F.floor(v.cast("double") * STEPS)).alias("x")
    )
    schema = f"key {kinds[key]}, component int, deviation long, whitened double"
    lengths = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    vectors = usable.where(F.size("x") == width)
    distinct = stored(vectors.select("x").distinct(), "vectors")
    n = distinct.count()
    sums = _totals(distinct, width, "long", lambda x: x.sum(axis=0))
    mean = sums / max(n, 1)
    upper = np.triu_indices(width)
    covariance = np.zeros((width, width))
    if n:
        covariance[upper] = _totals(distinct, width, "double", lambda x: ((x - mean).T @ (x - mean))[upper]) / n
        covariance = covariance + np.triu(covariance, 1).T
    variances, axes = largest_eigenpairs(covariance, components)
    scaled = axes / np.sqrt(variances)
    count = len(variances)

    error = 0.0
    if count:
        corner = np.triu_indices(count)

        def moments(x: np.ndarray) -> np.ndarray:
            w = (x - mean) @ scaled
            return np.concatenate((w.sum(axis=0), (w.T @ w)[corner]))

        found = _totals(distinct, width, "double", moments) / n
        centre = found[:count]
        error = float(np.abs(found[count:] - np.outer(centre, centre)[corner] - np.eye(count)[corner]).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            keys = batch.column("key").take(pa.array(np.repeat(np.arange(len(x)), count)))
            yield pa.RecordBatch.from_arrays(
                [
                    keys,
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array([d for d in exact_deviations(x, n, sums) for _ in range(count)], pa.int64()),
                    pa.array(((x - mean) @ scaled).ravel()),
                ],
                names=["key", "component", "deviation", "whitened"],
            )

    placed = (vectors if count else vectors.limit(0)).mapInArrow(project, schema)
    shares = F.array(*[F.lit(float(v)) for v in variances / max(np.trace(covariance), 1e-300)]).cast("array<double>")
    return placed.select(
        F.col("key").alias(key),
        "component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
