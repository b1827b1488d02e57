"""User functions the Spark way: Arrow-batched maps, ordered per-group functions, pipelines."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a vectorised pandas function to each Arrow batch of each partition."""

    def run(batches):
        for b in batches:
            yield fn(b)

    return df.mapInPandas(run, schema=schema)


def apply_groups(df: DataFrame, by: Sequence[str], order: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """Run ``fn`` on each group sorted by ``order`` (state may be carried from row to row
    inside the group, which a per-batch function cannot do correctly)."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(list(order), kind="mergesort").reset_index(drop=True))

    return df.groupBy(*by).applyInPandas(run, schema=schema)


def aggregate_custom(df: DataFrame, by: Sequence[str], value: str, chunk: Callable[[pd.Series], Any],
                     merge: Callable[[list], Any], finish: Callable[[Any], float | None], spread: int = 64) -> DataFrame:
    """``result`` per group from a user's aggregate in three steps: ``chunk`` turns some of a
    group's non-NULL values (maybe none) into a partial result, ``merge`` makes one of several,
    and ``finish`` turns the last one into a number or None.

    Values are reduced where they are read, and the partial results of a group meet in
    ``spread`` tasks before the last one, so no task ever holds a group.  Partial results may be
    any objects that can be pickled.
    """
    by = list(by)
    partial = StructType([*df.select(*by).schema.fields, StructField("_part", BinaryType())])

    def reduced(batches):
        for rows in batches:
            groups = rows.groupby(by, dropna=False, sort=False)["_value"]
            yield pd.DataFrame([(*key, pickle.dumps(chunk(values.dropna()))) for key, values in groups], columns=partial.names)

    @F.pandas_udf("binary")
    def merged(parts: pd.Series) -> pd.Series:
        return parts.map(lambda some: pickle.dumps(merge([pickle.loads(p) for p in some])))

    @F.pandas_udf("double")
    def finished(parts: pd.Series) -> pd.Series:
        return parts.map(lambda some: finish(merge([pickle.loads(p) for p in some]))).astype("float64")

    values = df.select(*by, F.col(value).cast("double").alias("_value"))
    parts = values.mapInPandas(reduced, partial).withColumn("_task", F.floor(F.rand(0) * spread))
    some = parts.groupBy(*by, "_task").agg(merged(F.collect_list("_part")).alias("_part"))
    return some.groupBy(*by).agg(finished(F.collect_list("_part")).alias("result"))


def pipe(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Compose table transforms into one lazy plan (``DataFrame.transform`` in sequence)."""
    for step in steps:
        df = df.transform(step)
    return df
