"""Complaint-feed batch jobs: validation, typed load into the warehouse, lexicon sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.functions.json import iso_utc, parse_payload, payload_keys
from gearbox.functions.text import LETTER_PATTERN, words
from gearbox.operators.clean import validate
from gearbox.plans.common import table
from gearbox.session import run_folder
from gearbox.sources.sinks import append_new

# Makes the feed's make field may hold.
KNOWN_MAKES = ("ORVANT", "KESTRALE", "MIREXA", "TOLVANE", "BRANDT-OKA")
# Keys every feed message must carry.
REQUIRED_KEYS = ("created_at", "text", "lang", "make", "model", "year")
# Sentiment lexicon: words scoring +1 and words scoring -1.
POSITIVE_WORDS = ("great", "fixed", "good", "thanks", "happy")
NEGATIVE_WORDS = ("worst", "never", "lawsuit", "fire", "stall", "broken", "refund", "waiting")


def parsed_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    f = table(spark, base_dir, "complaint_feed")
    return f.select("msg_id", "received_ts", payload_keys("payload").alias("keys"), parse_payload("payload").alias("p"))


def feed_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    f = parsed_feed(spark, base_dir)
    ok = F.col("keys").isNotNull()
    has_all = F.lit(True)
    for k in REQUIRED_KEYS:
        has_all = has_all & F.array_contains("keys", k)
    rules = {
        "parses": (F.lit(True), ok),
        "has_columns": (ok, has_all),
        "year_range": (ok, F.col("p.year").between(2009, 2023)),
        "make_in_set": (ok, F.col("p.make").isin(list(KNOWN_MAKES))),
    }
    return validate(f, rules)


def complaints_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed complaints from every payload that parses as a JSON object."""
    f = parsed_feed(spark, base_dir).where(F.col("keys").isNotNull())
    return f.select(
        "msg_id", iso_utc(F.col("p.created_at")).alias("created_at"), F.col("p.state").alias("state"),
        F.col("p.make").alias("make"), F.col("p.model").alias("model"), F.col("p.year").alias("year"),
        F.col("p.component").alias("component"), F.col("p.lang").alias("lang"), F.col("p.text").alias("text"),
    )


def load_complaints(spark: SparkSession, base_dir: str, target: str) -> tuple[int, int]:
    """Append newly seen complaints to the warehouse table at ``target``.

    Returns ``(rows appended, payloads skipped)``; rerunning on the same input
    appends nothing.
    """
    skipped = parsed_feed(spark, base_dir).where(F.col("keys").isNull()).count()
    appended = append_new(spark, complaints_table(spark, base_dir), target, "msg_id")
    return appended, skipped


def feed_complaint_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the feed into a fresh warehouse table under the checkpoint root; return it."""
    target = run_folder(spark, "complaints")
    load_complaints(spark, base_dir, target)
    return spark.read.parquet(target)


def sentiment_score(text_col: str) -> F.Column:
    toks = words(text_col, LETTER_PATTERN)
    pos = F.array(*[F.lit(w) for w in POSITIVE_WORDS])
    neg = F.array(*[F.lit(w) for w in NEGATIVE_WORDS])
    per = F.transform(toks, lambda w: F.when(F.array_contains(pos, w), 1).when(F.array_contains(neg, w), -1).otherwise(0))
    return F.aggregate(per, F.lit(0), lambda acc, x: acc + x)


def feed_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    f = parsed_feed(spark, base_dir).where(
        F.col("keys").isNotNull() & F.col("p.text").isNotNull() & (F.col("p.lang") == "en")
    )
    s = f.select(F.coalesce(F.col("p.component"), F.lit("UNKNOWN")).alias("component"), sentiment_score("p.text").alias("score"))
    return s.groupBy("component").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.avg("score").alias("mean_score"),
        F.avg(F.when(F.col("score") < 0, 1.0).otherwise(0.0)).alias("negative_share"),
    )
