"""Streaming jobs run to completion over a table folder (``availableNow``), returning their final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearbox.session import run_folder
from gearbox.sources.sinks import child
from gearbox.sources.tables import table_path
from gearbox.streaming import jobs


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_folder(spark, name)
    return child(root, "out"), child(root, "checkpoint")


def feed_keyword_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "feed-capture")
    jobs.run_keyword_capture(spark, table_path(base_dir, "complaint_feed"), out, ckpt)
    kept, _ = jobs.captured(spark, out)
    return kept.select("msg_id", "created_at", "lang", "repost", "make", "text", "matched")


def feed_repost_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "feed-dedupe")
    jobs.run_repost_dedupe(spark, table_path(base_dir, "complaint_feed"), out, ckpt)
    return spark.read.parquet(out).select("prefix", "msg_id", "text")


def feed_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "feed-terms")
    jobs.run_term_counts(spark, table_path(base_dir, "complaint_feed"), out, ckpt)
    return jobs.latest_update(spark, out, "word").select("word", "n")


def plant_stream_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "plant-metrics")
    jobs.run_stream_metrics(spark, table_path(base_dir, "plant_readings"), out, ckpt)
    return jobs.latest_update(spark, out, jobs.PLANT_SERIES).select(
        *jobs.PLANT_SERIES, "n", "min_value", "max_value", "latest_ts", "latest_value"
    )


def claims_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    log, ckpt = _folders(spark, "claims-upsert")
    jobs.run_claims_upsert(spark, table_path(base_dir, "claims"), log, ckpt)
    return jobs.current_table(spark, log)
