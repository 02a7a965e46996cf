"""The fields that JSON messages hold, without knowing any of them beforehand."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS_TYPE = T.ArrayType(
    T.StructType([T.StructField("path", T.StringType()), T.StructField("json_type", T.StringType())])
)


def _reject(constant: str):
    raise ValueError(f"{constant} is not JSON")


def fields_of(text: str | None) -> list[tuple[str, str]] | None:
    """Distinct (path, type) pairs of one document; None if it is not valid JSON.

    So are documents nested thousands of levels deep, which the parser refuses.
    """
    if text is None:
        return None
    try:
        document = json.loads(text, parse_int=float, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None
    found = set()
    waiting = [("$", document)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            kind = "object"
            waiting.extend((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            kind = "array"
            waiting.extend((f"{path}[]", element) for element in value)
        elif isinstance(value, str):
            kind = "string"
        elif isinstance(value, bool):
            kind = "boolean"
        else:
            kind = "null" if value is None else "number"
        found.add((path, kind))
    # Half of a surrogate pair may be escaped in JSON but has no UTF-8 form.
    return [(path.encode("utf-8", "replace").decode(), kind) for path, kind in found]


@F.pandas_udf(FIELDS_TYPE)
def json_fields(values: pd.Series) -> pd.Series:
    return values.map(fields_of)


def field_sightings(messages: DataFrame, value: str, seen_at: str) -> DataFrame:
    """Per field path and type: the messages that hold it and their first and last time.

    Each message gives every field once, so a list of a thousand stations adds
    no more rows than a list of one.
    """
    fields = messages.select(seen_at, F.explode(json_fields(value)).alias("field"))
    return fields.groupBy("field.path", "field.json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min(seen_at).alias("first_seen"), F.max(seen_at).alias("last_seen")
    )
