"""Fingerprints of whole texts that stay alike when a text is edited.

Every three consecutive bytes are hashed into one of ``BUCKETS`` buckets.  Each bucket's
count is reduced to its quartile among all buckets, two bits, and the text's length to a
step on a logarithmic scale.  Two fingerprints are compared bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearbox.llm.common import read

BUCKETS = 1024
# Length steps per doubling, and how many steps apart count as entirely unlike lengths.
STEPS, FAR = 4, 32
BLOCK = 1 << 20


def _counts(data: bytes) -> np.ndarray:
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(data) - 2, BLOCK):
        b = np.frombuffer(data, np.uint8, min(BLOCK + 2, len(data) - at), at).astype(np.uint32)
        h = b[:-2] | b[1:-1] << 8 | b[2:] << 16
        h *= np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x85EBCA6B)
        counts += np.bincount(h >> np.uint32(22), minlength=BUCKETS)
    return counts


def digest(text: str) -> str:
    """Hexadecimal fingerprint: one byte for the length, then two bits for each bucket."""
    data = text.encode("utf-8", "surrogatepass")
    counts = _counts(data)
    ranked = np.sort(counts)
    marks = ranked[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    level = np.zeros(BUCKETS, dtype=np.uint8)
    for mark in marks:
        level += counts > mark
    packed = level[0::4] | level[1::4] << 2 | level[2::4] << 4 | level[3::4] << 6
    return f"{min(255, round(STEPS * np.log2(1 + len(data)))):02x}" + packed.tobytes().hex()


def _levels(digests: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), 1 + BUCKETS // 4)
    packed = raw[:, 1:]
    return raw[:, 0].astype(np.int16), np.stack([packed >> s & 3 for s in (0, 2, 4, 6)], axis=2).astype(np.int8)


def compare(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """Likeness of paired fingerprints, from 0 to 1: one less the mean quartile difference of
    the buckets and the length difference, the latter weighing a tenth."""
    (size_a, level_a), (size_b, level_b) = _levels(a), _levels(b)
    buckets = np.abs(level_a - level_b).sum(axis=(1, 2)) / (3 * BUCKETS)
    sizes = np.minimum(np.abs(size_a - size_b), FAR) / FAR
    return 1 - (0.9 * buckets + 0.1 * sizes)


def fingerprint(text: Column) -> Column:
    """The text's fingerprint; a NULL text has that of an empty one."""

    @F.arrow_udf("string")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([digest(t.as_py() or "") for t in texts], pa.string())

    return fingerprints(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns, 1 for equal ones; NULL if either is NULL."""

    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = list(zip(a.to_pylist(), b.to_pylist()))
        both = [p for p in pairs if None not in p]
        found = iter(compare(*zip(*both)) if both else ())
        return pa.array([None if None in p else float(next(found)) for p in pairs], pa.float64())

    return alike(a, b)


def with_next(df: DataFrame, order: str, col: str, out: str, buckets: int) -> DataFrame:
    """``col`` of the next row in descending ``order`` (a whole number), and for the last
    row that of the first, without sorting the table in one task.

    Rows are split into ``buckets`` ranges, and the row that begins a range is also sent to
    the range before it.  Rows with equal ``order`` follow by ``col``, NULL order comes last.
    """
    key = F.coalesce(F.col(order), F.lit(-(2**63)))
    cuts = df.select(F.percentile_approx(key, [i / buckets for i in range(1, buckets)] or [1.0], 10000)).first()[0]
    cuts = F.array(*map(F.lit, sorted(set(cuts or [])))).cast("array<bigint>")
    placed = df.withColumn("_key", key).withColumn("_range", F.size(F.filter(cuts, lambda c: c >= F.col("_key"))))
    heads = sorted(tuple(r) for r in placed.groupBy("_range").agg(F.max("_key")).collect())
    after = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    sent = df.sparkSession.createDataFrame(after, "_key bigint, _also int")
    own, also = (F.struct(F.col(c).alias("range"), F.lit(again).alias("again")) for c, again in (("_range", False), ("_also", True)))
    rows = placed.join(F.broadcast(sent), "_key", "left").withColumn(
        "_to", F.explode(F.when(F.col("_also").isNull(), F.array(own)).otherwise(F.array(own, also))))
    w = Window.partitionBy("_to.range").orderBy("_to.again", F.desc("_key"), col)
    return rows.withColumn(out, F.lead(col).over(w)).where("not _to.again").drop("_key", "_range", "_also", "_to")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay to an edited copy, whose second
    half is replaced by the beginning of the next document, and to that document itself."""
    docs = read(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    cut = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - cut), F.substring(F.col("next"), F.lit(1), cut))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = with_next(docs, "doc_id", "text", "next", ranges).select(
        "doc_id", n.cast("bigint").alias("n_chars"), "text", "next", edited.alias("edited"))
    marked = texts.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"),
        fingerprint(F.col("next")).alias("_next"))
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"))
