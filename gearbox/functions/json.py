"""Parsing of the complaint-feed JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("repost", T.BooleanType()),
        T.StructField("source", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("component", T.StringType()),
    ]
)


def payload_keys(col: str | Column) -> Column:
    """Top-level keys of a JSON object; NULL when the text is not a valid JSON object."""
    return F.json_object_keys(F.col(col) if isinstance(col, str) else col)


def parse_payload(col: str | Column) -> Column:
    """Typed struct of a feed payload; absent keys give NULL fields."""
    return F.from_json(F.col(col) if isinstance(col, str) else col, FEED_SCHEMA)


def iso_utc(col: Column) -> Column:
    """ISO-8601 text such as ``2017-01-01T00:32:58Z`` as a timestamp."""
    return F.to_timestamp(col)
