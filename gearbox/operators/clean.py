"""Cleaning and data-quality operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearbox.operators.joins import broadcast_if_small


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per ``key``: the row with the highest ``version``.

    Written as a grouped ``max_by`` so Spark combines map-side before the
    shuffle; exact copies of the same version collapse into one row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others]).alias("_row")
    picked = df.groupBy(*keys).agg(F.max_by(packed, F.col(version)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def dedupe(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, or one arbitrary row per ``subset``."""
    return df.dropDuplicates(list(subset)) if subset else df.distinct()


def null_profile(df: DataFrame) -> DataFrame:
    """Count and percent of NULLs per column, in one pass over the data."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(df.columns)
    ]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', n_{i}" for i, c in enumerate(df.columns))
    long = row.selectExpr("_total", f"stack({len(df.columns)}, {stack}) as (column_name, nulls)")
    return long.select(
        "column_name",
        F.col("nulls").cast("bigint").alias("nulls"),
        (F.lit(100.0) * F.col("nulls") / F.col("_total")).cast("double").alias("pct"),
    )


def string_profile(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Per string column: nulls, exact distinct count, length range, commonest value.

    Values are unpivoted to ``(column_name, value)``, counted per value (a
    partial aggregate), and the per-column summary is taken from those counts.
    """
    cols = list(cols) if cols is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, value)")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    nn = F.col("value").isNotNull()
    return counts.groupBy("column_name").agg(
        F.sum(F.when(~nn, F.col("cnt")).otherwise(0)).cast("bigint").alias("nulls"),
        F.count_if(nn).cast("bigint").alias("n_distinct"),
        F.min(F.when(nn, F.length("value"))).cast("int").alias("min_len"),
        F.max(F.when(nn, F.length("value"))).cast("int").alias("max_len"),
        # highest count first, then the smallest value in code-point order
        F.min(F.when(nn, F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("s")))).alias("_top"),
    ).select(
        "column_name", "nulls", "n_distinct", "min_len", "max_len",
        F.col("_top.s").alias("top_value"), (-F.col("_top.neg")).cast("bigint").alias("top_count"),
    )


def clean_by_missingness(df: DataFrame, drop_col_pct: float = 50.0, drop_row_pct: float = 5.0, fill: str = "Unknown") -> DataFrame:
    """Drop mostly-empty columns, drop rows missing rarely-missing values, fill the rest.

    The one-row missingness profile is the only thing brought to the driver.
    """
    prof = {r["column_name"]: r["pct"] for r in null_profile(df).collect()}
    keep = [c for c in df.columns if prof[c] < drop_col_pct]
    rare = [c for c in keep if 0 < prof[c] < drop_row_pct]
    out = df.select(*keep)
    if rare:
        out = out.dropna(how="any", subset=rare)
    types = dict(out.dtypes)
    filled = {c for c in keep if drop_row_pct <= prof[c] < drop_col_pct and types[c] == "string"}
    return out.select(*[F.coalesce(F.col(c), F.lit(fill)).alias(c) if c in filled else F.col(c) for c in keep])


def lump_rare(df: DataFrame, col: str, min_count: int, other: str = "Other", out: str | None = None) -> DataFrame:
    """Replace values of ``col`` seen fewer than ``min_count`` times by ``other``."""
    out = out or col
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    rare = counts.where(F.col("_n") < min_count).select(col, F.lit(True).alias("_rare"))
    joined = df.join(rare, on=col, how="left")
    return joined.withColumn(out, F.when(F.col("_rare"), F.lit(other)).otherwise(F.col(col))).drop("_rare")


def fill_by_group(df: DataFrame, by: str, how: dict[str, str]) -> DataFrame:
    """NULLs of each column in ``how`` filled from its group: by the ``mean``, the ``median`` or
    the ``mode`` (ties: the smallest value) of the values there.  ``<column>_filled`` says where
    a value was missing.  NULL keys are one group; without any value a group keeps its NULLs.

    Only one row per group is joined back, so a large group needs no task of its own.
    """
    summary = {"mean": F.avg, "median": F.median}
    df = df.withColumns({f"{c}_filled": F.col(c).isNull() for c in how})
    stats = [df.groupBy(by).agg(*[summary[m](c).alias(f"_{c}") for c, m in how.items() if m != "mode"], F.lit(True).alias("_group"))]
    for c in (c for c, m in how.items() if m == "mode"):
        counts = df.where(F.col(c).isNotNull()).groupBy(by, c).agg(F.count(F.lit(1)).alias("_n"))
        stats.append(counts.groupBy(by).agg(F.min(F.struct(-F.col("_n"), c))[c].alias(f"_{c}")))
    for s in stats:
        s = s.withColumnRenamed(by, "_by")
        df = df.join(broadcast_if_small(s), df[by].eqNullSafe(s["_by"]), "left").drop("_by", "_group")
    return df.withColumns({c: F.coalesce(c, f"_{c}") for c in how}).drop(*[f"_{c}" for c in how])


def find_duplicates(df: DataFrame, subset: Sequence[str], ts: str | None = None) -> DataFrame:
    """Keys that occur more than once, with their copy count (and first ``ts``)."""
    aggs = [F.count(F.lit(1)).alias("copies")]
    if ts:
        aggs.append(F.min(ts).alias(f"first_{ts}"))
    return df.groupBy(*subset).agg(*aggs).where(F.col("copies") > 1)


def validate(df: DataFrame, rules: dict[str, tuple]) -> DataFrame:
    """One result row per rule: rows checked, rows failed, passed flag.

    ``rules`` maps a rule name to ``(applies, ok)`` column expressions; a row
    counts as checked when ``applies`` holds and fails when ``ok`` is not true.
    Everything is computed in a single aggregation pass.
    """
    aggs = []
    names = list(rules)
    for i, name in enumerate(names):
        applies, ok = rules[name]
        aggs.append(F.count_if(applies).alias(f"c{i}"))
        aggs.append(F.count_if(applies & ~F.coalesce(ok, F.lit(False))).alias(f"f{i}"))
    row = df.agg(*aggs)
    stack = ", ".join(f"'{n}', c{i}, f{i}" for i, n in enumerate(names))
    return row.selectExpr(f"stack({len(names)}, {stack}) as (rule, checked, failed)").select(
        "rule", F.col("checked").cast("bigint"), F.col("failed").cast("bigint"), (F.col("failed") == 0).alias("passed")
    )
