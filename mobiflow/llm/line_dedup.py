"""Lines that several documents share, kept in the first of them only.

Lines are compared by key: blanks stripped at both ends, A-Z in lower case. The
keys' hashes are grouped with a partial minimum, so a line of very many
documents shrinks before the shuffle. Only the positions of dropped lines
travel back to the documents, whose texts are then put together again from the
lines that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.expressions import BLANKS, let, lower_ascii
from mobiflow.llm.tables import stored


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents from all but the smallest doc_id.

    Only keys of at least ``min_chars`` characters count. Returns all columns
    of ``docs`` with ``text`` replaced, plus ``n_lines`` (before dropping) and
    ``n_dropped``, which replace columns of those names.

    - A null or empty text is one empty line and becomes an empty text.
    - Repeats of a line within its first document stay; rows that repeat a
      doc_id are one document.
    - A row without doc_id loses no line and costs no other row a line.

    Keys are told apart by two 64-bit hashes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def keyed(line: Column, place: Column) -> Column:
        def hashed(key: Column) -> Column:
            return F.struct(place.alias("place"), F.xxhash64(key).alias("key"), F.xxhash64(F.lit(1), key).alias("key_2"))

        stripped = F.btrim(line, F.lit(BLANKS))
        return let(stripped, lambda x: F.when(F.char_length(x) >= min_chars, let(lower_ascii(x), hashed)))

    keys = F.filter(F.transform(F.split(text, "\n"), keyed), lambda x: x.isNotNull())
    lines = (
        docs.where("doc_id is not null")
        .select("doc_id", F.xxhash64(text).alias("text_key"), F.explode(keys).alias("line"))
        .select("doc_id", "text_key", "line.*")
    )
    counted = lines.groupBy("key", "key_2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    if min_docs > 2:
        counted = (
            lines.select("key", "key_2", "doc_id").distinct()
            .groupBy("key", "key_2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
            .where(F.col("n") >= min_docs)
        )
    shared = stored(counted.where("first < last").select("key", "key_2", "first"), "lines")
    dropped = (
        lines.join(shared, ["key", "key_2"]).where("doc_id > first")
        .groupBy(F.col("doc_id").alias("__doc"), F.col("text_key").alias("__text"))
        .agg(F.collect_set("place").alias("__places"))
    )
    places = F.coalesce("__places", F.array().cast("array<int>"))
    kept = let(
        F.split(text, "\n"),
        lambda x: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), places), lambda i: F.get(x, i)), "\n"
        ),
    )
    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    out = docs.join(dropped, (F.col("doc_id") == F.col("__doc")) & (F.xxhash64(text) == F.col("__text")), "left")
    return out.select(
        *[kept.alias("text") if c == "text" else F.col(c) for c in docs.columns if c in columns or c == "text"],
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.size(places).cast("long").alias("n_dropped"),
    )
