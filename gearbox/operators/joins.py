"""Join helpers: size-checked broadcast, star enrichment and pair joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size (bytes) a side may have before it is hinted for broadcast.
BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimised plan (no job is run)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only when its planned size is within ``limit``.

    Above the limit the plain frame is returned and the planner (with AQE)
    picks a shuffle join, so a dimension that grows never blows up executors.
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def pair_join(df: DataFrame, key: str, item: str, a: str = "item_a", b: str = "item_b") -> DataFrame:
    """All unordered pairs of distinct items sharing ``key`` (``a < b``), one row per key and pair."""
    items = df.select(key, item).where(F.col(item).isNotNull()).distinct()
    left = items.select(F.col(key), F.col(item).alias(a))
    right = items.select(F.col(key), F.col(item).alias(b))
    return left.join(right, on=key).where(F.col(a) < F.col(b))


def semi_join(df: DataFrame, right: DataFrame, on) -> DataFrame:
    return df.join(right, on=on, how="left_semi")


def anti_join(df: DataFrame, right: DataFrame, on) -> DataFrame:
    return df.join(right, on=on, how="left_anti")


def align(left: DataFrame, right: DataFrame, keys, col: str, op: str = "+", out: str = "result") -> DataFrame:
    """Arithmetic aligned on labels: a full outer join on ``keys``; unmatched labels give
    NULL and repeated labels multiply, as label-aligned arithmetic does."""
    l = left.select(*keys, F.col(col).alias("_l"))
    r = right.select(*keys, F.col(col).alias("_r"))
    expr = {"+": F.col("_l") + F.col("_r"), "-": F.col("_l") - F.col("_r"), "*": F.col("_l") * F.col("_r"),
            "/": F.try_divide(F.col("_l"), F.col("_r"))}[op]
    return l.join(r, on=list(keys), how="full").select(*keys, expr.alias(out))


def tag_holidays(df: DataFrame, date_col: str, calendar: DataFrame, offsets=(0,), name_col: str = "holiday") -> DataFrame:
    """Label dates on or near a holiday: the calendar ``(date, holiday)`` is exploded over
    the offsets (days from the holiday) and joined, broadcast when small."""
    cal = calendar.select(F.col("date").alias("_h"), F.col(name_col).alias("_name"))
    cal = cal.select(F.explode(F.array(*[F.lit(o) for o in offsets])).alias("holiday_offset"), "_h", "_name")
    cal = cal.select(F.date_add("_h", F.col("holiday_offset")).alias(date_col), F.col("_name").alias(name_col), "holiday_offset")
    near = cal.groupBy(date_col).agg(F.min_by(F.struct(name_col, "holiday_offset"), F.abs("holiday_offset")).alias("_t"))
    return df.join(broadcast_if_small(near), on=date_col, how="left").select(
        *df.columns, F.col(f"_t.{name_col}").alias(name_col), F.col("_t.holiday_offset").alias("holiday_offset"))
