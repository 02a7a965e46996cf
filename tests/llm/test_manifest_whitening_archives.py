"""Corpus manifest, whitening and web archives against plain versions on small made-up rows."""

import hashlib
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobiflow.llm.archives import archive_pages, chunked, read_archives, split_records, unchunked
from mobiflow.llm.eigen import count_above, largest_eigenpairs
from mobiflow.llm.merkle import fold_path, merkle_manifest
from mobiflow.llm.whitening import exact_deviations, whiten


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.fixture(scope="module")
def records(spark):
    """Groups of 1, 16, 17 and 300 rows, a null group, one named by an empty text, nulls and a repeated row."""
    rows = [(i, group, f"Text {i} é") for group, n in [("a", 1), ("b", 16), ("ä", 17), ("hot", 300), (None, 3), ("", 2)] for i in range(n)]
    rows += [(None, "b", "no id"), (5, "b", None), (7, "b", ""), (7, "b", "")]
    return rows, spark.createDataFrame(rows, "id long, source string, leaf string").repartition(5)


def test_manifest_matches_plain_trees(records):
    rows, frame = records
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    expected = {}
    for name, members in groups.items():
        members.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        expected[name] = top([leaf(*r) for r in members])
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    root = top([expected[n] for n in names])

    found = merkle_manifest(frame, "source", "id").withColumn("folded", fold_path(F.col("leaf"), F.col("path"))).collect()
    assert sorted(r["leaf"] for r in found) == sorted(leaf(*r) for r in rows)
    assert all(r["subroot"] == expected[r["source"]] and r["root"] == root for r in found)
    assert all(r["folded"] == root for r in found)


def test_manifest_finds_changed_rows(records):
    _, frame = records
    changed = F.when(F.col("id") == 4, F.sha2(F.lit("something else"), 256)).otherwise(F.lit(None))
    found = merkle_manifest(frame, "source", "id", checked=changed).where("checked is not null")
    assert found.count() > 2
    assert found.where(fold_path(F.col("checked"), F.col("path")) == F.col("root")).count() == 0


def test_manifest_of_one_row_and_of_none(spark):
    frame = spark.createDataFrame([(1, None, "x")], "id long, source string, text string")
    (row,) = merkle_manifest(frame, "source", "id").collect()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf(1, None, "x")
    assert row["path"] == []
    assert merkle_manifest(frame.where("id > 1"), "source", "id").collect() == []


@pytest.mark.parametrize("values", [[5, 3, 2, 1, 0.5, 0.1], [4, 4, 4, 1, 0, 0], [1, 0, 0, 0, 0, 0], [1e6, 1, 1, 1e-2, 0, 0]])
def test_eigenpairs_match_known_spectrum(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = largest_eigenpairs(matrix, 4)
    wanted = [v for v in values if v > 0][:4]
    assert np.allclose(found, wanted, rtol=1e-9, atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert count_above(matrix, 0.7) == sum(v > 0.7 for v in values)


def test_whitening_matches_a_dense_version(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((200, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32).astype(float).tolist()
    odd = [None, [], [1.0, None, *[0.0] * 4], [math.inf, *[0.0] * 5], [math.nan, *[0.0] * 5], [1.0, 2.0]]
    rows = list(enumerate(vectors + vectors[:50])) + [(900 + i, v) for i, v in enumerate(odd)] + [(None, vectors[0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, component int").repartition(4)
    found = whiten(frame).toPandas()

    x = np.floor(256 * np.array(vectors)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == 4 * 251
    assert set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-9
    for component in range(1, 5):
        part = found[(found["component"] == component) & (found["vec_id"] < 200)].sort_values("vec_id")
        expected = (x - sums / n) @ axes[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * expected, atol=1e-8)
        assert np.allclose(part["explained"], values[-component] / values.sum())
        assert part["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance_gives_no_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(frame).collect() == []
    assert whiten(frame.where("vec_id > 5")).collect() == []


def test_deviations_stay_exact_beyond_a_long():
    x = np.array([[2**40, 0], [1, 1]])
    assert exact_deviations(x, 3, np.array([5, 7])) == [None, 20]
    assert exact_deviations(x, 3, np.array([3 * 2**40 - 1, 0])) == [1, None]


PAGES = [
    (1, "https://example.org/a b", "é" * 9000),
    (2, None, "short"),
    (3, "u", "short"),
    (4, "u", "é" * 9000),
    (5, "u", None),
    (6, "u", "line\r\n\r\nWARC/1.1\r\n" * 300),
    (7, "u", "x" * 100),
    (8, "u", "x" * 100),
    (9, "u", "".join(random.Random(1).choices("abc é漢\r\n", k=40000))),
    (None, "u", "x" * 100),
    (7, "u", "x" * 100),
]


def test_archives_give_back_every_page(spark, tmp_path):
    frame = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("payload", F.lit(1)).repartition(3)
    archive_pages(frame, str(tmp_path / "warc"))
    found = read_archives(spark, str(tmp_path / "warc")).collect()
    first = {"é" * 9000: 1, "x" * 100: 7}
    expected = []
    for page, _, html in PAGES:
        body = (html or "").encode()
        refers = first.get(html) if page is not None and first.get(html, page) != page else None
        kind = "response" if refers is None else "revisit"
        expected.append((str(page), len(body), hashlib.sha256(body).hexdigest(), kind, str(refers), None if refers else body))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    rows = [tuple(str(r[c]) if c in ("page_id", "refers_to") else r[c] for c in columns) for r in found]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


def test_incomplete_records_have_no_payload(spark, tmp_path):
    """A long page of which the archive has lost a segment."""
    frame = spark.createDataFrame([(1, "u", "long page " * 2000), (2, "u", "short page")], "page_id long, url string, html string")
    archive_pages(frame.coalesce(1), str(tmp_path / "warc"))
    whole = b"".join(bytes(r["content"]) for r in spark.read.format("binaryFile").load(str(tmp_path / "warc")).collect())
    text = zlib.decompress(whole, wbits=47)
    kept = []
    for fields, block in split_records(text):
        if fields.get("warc-segment-number") != "3":
            head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
            kept.append(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part.warc").write_bytes(zlib.compress(b"".join(kept)))
    found = {r["page_id"]: r for r in read_archives(spark, str(tmp_path / "damaged")).collect()}
    assert found[1]["payload"] is None and found[1]["payload_bytes"] is None
    assert found[2]["payload"] == b"short page"


def test_no_pages_give_no_records(spark, tmp_path):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    archive_pages(frame, str(tmp_path / "warc"))
    assert read_archives(spark, str(tmp_path / "warc")).collect() == []


def test_chunks_are_undone_and_broken_ones_noticed():
    for n in (0, 1, 2048, 5000):
        assert unchunked(chunked(b"a\r\n" * n)) == b"a\r\n" * n
    assert unchunked(b"5\r\nabc\r\n0\r\n\r\n") is None
    assert unchunked(b"3\r\nabc\r\n") is None
