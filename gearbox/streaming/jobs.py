"""Structured Streaming jobs over the complaint feed, the plant readings and claim revisions.

Each job reads a table folder as a file stream, keeps its progress in a
checkpoint under the shared checkpoint root, and writes through
``foreachBatch`` into a folder per micro-batch id.  A batch replayed after a
failure rewrites the same folder, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.functions.json import iso_utc, parse_payload, payload_keys
from gearbox.functions.text import LETTER_APOSTROPHE_PATTERN, remove_words, words
from gearbox.operators.clean import latest_per_key
from gearbox.sources.tables import SCHEMAS

# Keywords tracked by the capture job.
TRACKED_KEYWORDS = ("airbag", "brakes", "fire", "recall", "stall")
# Stop words dropped from the running feed term counts.
FEED_STOP_WORDS = ("the", "a", "an", "and", "or", "is", "at", "for", "my", "to", "of", "in", "on", "not", "no")
PLANT_SERIES = ["plant_cd", "line_cd", "metric"]


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path``; a single-file table streams its folder
    filtered to that file name."""
    r = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    if path.endswith(".parquet") and not path.endswith("/"):
        folder, fname = os.path.split(path)
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.isFile(jvm_path):
            return r.option("pathGlobFilter", fname).parquet(folder)
    return r.parquet(path)


_STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def _start(spark: SparkSession, writer):
    """Start a query with state partitions matched to the cluster's parallelism (a stream
    keeps the count it starts with; adaptive coalescing does not apply to state) and the
    RocksDB state store; the session's own settings are restored afterwards."""
    conf = dict(_STREAM_CONF)
    conf["spark.sql.shuffle.partitions"] = str(max(1, spark.sparkContext.defaultParallelism))
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        q = writer.start()
        q.awaitTermination()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _batch_writer(out: str, mode: str = "overwrite"):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode(mode).parquet(os.path.join(out, f"batch={batch_id}"))

    return write


def _run(query_df: DataFrame, out: str, checkpoint: str, output_mode: str = "append") -> None:
    writer = (
        query_df.writeStream.outputMode(output_mode)
        .foreachBatch(_batch_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    _start(query_df.sparkSession, writer)


def keyword_capture(feed: DataFrame) -> DataFrame:
    """Messages whose text mentions a tracked keyword as a whole word, ignoring case;
    payloads that are not JSON objects carry ``broken = true`` and no message."""
    p = feed.select("msg_id", payload_keys("payload").alias("keys"), parse_payload("payload").alias("p"))
    text = F.col("p.text")
    found = F.array_compact(F.array(*[
        F.when(text.rlike(rf"(?i)(?<![\p{{L}}\p{{Nd}}]){k}(?![\p{{L}}\p{{Nd}}])"), F.lit(k)) for k in sorted(TRACKED_KEYWORDS)
    ]))
    return p.select(
        "msg_id", F.col("keys").isNull().alias("broken"), iso_utc(F.col("p.created_at")).alias("created_at"),
        F.col("p.lang").alias("lang"), F.col("p.repost").alias("repost"), F.col("p.make").alias("make"),
        text.alias("text"), found.alias("matched"),
    ).where(F.col("broken") | (F.size("matched") > 0))


def run_keyword_capture(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger=None) -> None:
    _run(keyword_capture(read_stream(spark, source, "complaint_feed", files_per_trigger)), out, checkpoint)


def captured(spark: SparkSession, out: str) -> tuple[DataFrame, int]:
    """Kept messages and the count of skipped broken payloads from a capture sink."""
    d = spark.read.parquet(out)
    return d.where(~F.col("broken")).drop("broken", "batch"), d.where(F.col("broken")).count()


def repost_dedupe(feed: DataFrame) -> DataFrame:
    """English non-repost messages, one per 20-character text prefix over the whole stream."""
    p = feed.select("msg_id", payload_keys("payload").alias("keys"), parse_payload("payload").alias("p"))
    p = p.where(F.col("keys").isNotNull() & (F.col("p.lang") == "en") & (F.col("p.repost") == F.lit(False)) & F.col("p.text").isNotNull())
    return p.select(F.substring("p.text", 1, 20).alias("prefix"), "msg_id", F.col("p.text").alias("text")).dropDuplicates(["prefix"])


def run_repost_dedupe(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger=None) -> None:
    _run(repost_dedupe(read_stream(spark, source, "complaint_feed", files_per_trigger)), out, checkpoint)


def term_counts(feed: DataFrame) -> DataFrame:
    p = feed.select(payload_keys("payload").alias("keys"), parse_payload("payload").alias("p"))
    p = p.where(F.col("keys").isNotNull() & F.col("p.text").isNotNull())
    w = p.select(F.explode(remove_words(words("p.text", LETTER_APOSTROPHE_PATTERN), FEED_STOP_WORDS)).alias("word"))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def run_term_counts(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger=None) -> None:
    """Running counts; each micro-batch writes the changed words (update mode)."""
    _run(term_counts(read_stream(spark, source, "complaint_feed", files_per_trigger)), out, checkpoint, "update")


def latest_update(spark: SparkSession, out: str, key) -> DataFrame:
    """Final state of an update-mode sink: for each key the row of the latest batch."""
    keys = [key] if isinstance(key, str) else list(key)
    d = spark.read.parquet(out)
    return latest_per_key(d, keys, "batch").drop("batch")


def stream_metrics(readings: DataFrame) -> DataFrame:
    r = readings.where(F.col("value").isNotNull()).dropDuplicates(PLANT_SERIES + ["reading_ts", "value"])
    return r.groupBy(*PLANT_SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.max_by(F.struct("reading_ts", "value"), F.struct("reading_ts", "value")).alias("_latest"),
    ).select(*PLANT_SERIES, "n", "min_value", "max_value", F.col("_latest.reading_ts").alias("latest_ts"),
             F.col("_latest.value").alias("latest_value"))


def run_stream_metrics(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger=None) -> None:
    _run(stream_metrics(read_stream(spark, source, "plant_readings", files_per_trigger)), out, checkpoint, "update")


def run_claims_upsert(spark: SparkSession, source: str, log: str, checkpoint: str, files_per_trigger=None) -> None:
    """Merge arriving claim revisions by ``clm_sk`` (merge on read).

    Each micro-batch reduces itself to its latest revision per claim and
    writes that to the change log under its batch id; the current table is
    the latest revision per claim over the log (:func:`current_table`), so a
    late, lower revision can never overwrite a higher one and a batch's write
    costs only its own size.
    """
    s = read_stream(spark, source, "claims", files_per_trigger)

    def merge(df: DataFrame, batch_id: int) -> None:
        latest_per_key(df, "clm_sk", "clm_version").write.mode("overwrite").parquet(os.path.join(log, f"batch={batch_id}"))

    _start(spark, s.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True))


def current_table(spark: SparkSession, log: str) -> DataFrame:
    """Latest revision per claim over the change log (the batch folders are dropped)."""
    d = spark.read.schema(SCHEMAS["claims"]).parquet(log).select(*SCHEMAS["claims"].fieldNames())
    return latest_per_key(d, "clm_sk", "clm_version")


def compact(spark: SparkSession, log: str, target: str) -> None:
    """Rewrite the change log as one snapshot folder (for readers that prefer it)."""
    current_table(spark, log).write.mode("overwrite").parquet(target)
