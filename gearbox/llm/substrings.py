"""Removal of long byte strings that stand earlier in the collection.

Every string of ``length`` bytes belongs to the smallest hash among its shorter grams.
Consecutive strings with the same smallest hash form a run; equal strings lie in runs with
equal hashes, so only those runs are ever compared:

1. A run whose whole text also stands earlier is a repeat as it is.  Tasks find most of these
   among the texts they read, so a passage of many copies doesn't gather in one place.
2. Runs that share a hash but differ in text may still have strings in common, and so may
   the parts of a run that repeats itself.  Their texts meet by hash.  Breadth-first
   backward extension on the Burrows-Wheeler transform of these texts splits their suffixes
   by common prefixes of increasing length and stops at ``length``; suffixes still together
   then begin with the same string.
3. Where the texts under one hash are too many for a task, as around a passage that much of
   the collection holds, their strings are dealt out one by one and meet by 128 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.llm.common import byte_slices, read, stored

GRAM = 20
MOST = 8 << 20  # sorting suffixes takes about 50 times the memory
RUN = np.dtype([("hash", "<u8"), ("text", "<u8"), ("doc", "<i8"), ("at", "<i4"), ("n", "<i4"), ("loops", "u1")])
GATHERED = 16 << 20  # bytes of runs that a task gathers before it sends them on
COPY = 2  # flag in ``loops``: the task that found the run has seen its text earlier
MARKS = "doc bigint, hash bigint, at int, n int, again boolean"
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def _stirred(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(32)
    h *= _ODD[0]
    h ^= h >> np.uint64(29)
    return h


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on, built by doubling."""
    whole, done, span = (data.astype(np.uint64) + np.uint64(1)) * _ODD[1], None, 1
    covered = 0
    while size:
        if size & 1:
            done = whole if done is None else _stirred(done[:len(whole) - covered] * _ODD[2] + whole[covered:][:len(done)])
            covered += span
        size >>= 1
        if size:
            whole = _stirred(whole[:-span] * _ODD[3] + whole[span:])
            span *= 2
    return done


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place on."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def text_runs(docs: list[int], texts: list[bytes], length: int) -> np.ndarray:
    """The runs (``RUN``) of some documents: place and number ``n`` of their strings."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return np.empty(0, RUN)
    gram = min(GRAM, length)
    grams = _grams(data, gram)
    least = _least(grams, length - gram + 1)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    valid = np.zeros(len(least) + 1, dtype=np.int8)
    for a, b in zip(starts.tolist(), ends.tolist()):
        if b - a >= length:
            valid[a:b - length + 1] = 1
    valid = valid[:-1].astype(bool)
    fresh = valid.copy()
    fresh[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    fresh[[a for a, b in zip(starts.tolist(), ends.tolist()) if b - a >= length]] = True
    first = np.flatnonzero(fresh)
    stops = np.flatnonzero(fresh | ~valid)
    after = np.searchsorted(stops, first, side="right")
    last = np.where(after < len(stops), np.append(stops, len(least))[after], len(least))
    # A text's hash is a polynomial in its gram hashes, taken from running sums and divided by
    # the power it starts with, so that it doesn't depend on where the run stands.
    powers = lambda base: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(len(grams), base, np.uint64)]))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * powers(int(_ODD[3]))[:-1], dtype=np.uint64)])
    runs = np.empty(len(first), RUN)
    runs["hash"], runs["n"] = least[first], last - first
    upto = last + (length - gram)
    runs["text"] = (total[upto] - total[first]) * powers(pow(int(_ODD[3]), -1, 2**64))[first]
    # Strings within a run can only be equal if its smallest gram stands in it twice.
    spans = upto - first
    each = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans - first, spans)
    same = np.concatenate([[0], np.cumsum(grams[each] == np.repeat(runs["hash"], spans))])
    runs["loops"] = np.diff(same[np.concatenate([[0], np.cumsum(spans)])]) > 1
    owner = np.searchsorted(ends, first, side="right")
    runs["doc"], runs["at"] = np.asarray(docs, dtype=np.int64)[owner], first - starts[owner]
    return runs


def _sorted_by_text(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs by hash, text and place, and where a new hash and a new text begin."""
    runs = runs[np.lexsort((runs["at"], runs["doc"], runs["n"], runs["text"], runs["hash"]))]
    new_hash = np.ones(len(runs), bool)
    new_hash[1:] = runs["hash"][1:] != runs["hash"][:-1]
    new_text = new_hash.copy()
    new_text[1:] |= (runs["text"][1:] != runs["text"][:-1]) | (runs["n"][1:] != runs["n"][:-1])
    return runs, new_hash, new_text


def _again(runs: np.ndarray, new_text: np.ndarray) -> np.ndarray:
    """Which runs stand somewhere else than the first with their text."""
    first = np.maximum.accumulate(np.where(new_text, np.arange(len(runs)), 0))
    return (runs["doc"] != runs["doc"][first]) | (runs["at"] != runs["at"][first])


def _known_copies(runs: np.ndarray) -> np.ndarray:
    """The runs, flagged ``COPY`` where their text stands earlier among them.  However often a
    passage occurs, only its first place in each gathering is then left to compare."""
    runs, _, new_text = _sorted_by_text(runs)
    runs["loops"][_again(runs, new_text)] |= COPY
    return runs


def _judged(runs: np.ndarray) -> pa.Table:
    """Runs that repeat an earlier one, and first runs whose hash has other texts too."""
    known = (runs["loops"] & COPY) > 0
    copies = runs[known]
    runs, new_hash, new_text = _sorted_by_text(runs[~known])
    again = _again(runs, new_text)
    group = np.cumsum(new_hash) - 1
    texts = np.bincount(group, new_text, minlength=1)
    keep = again | new_text & ((texts[group] > 1) | (runs["loops"] > 0))
    runs, again = np.concatenate([copies, runs[keep]]), np.concatenate([np.ones(len(copies), bool), again[keep]])
    return pa.table({"doc": runs["doc"], "hash": runs["hash"].view(np.int64), "at": runs["at"], "n": runs["n"], "again": again})


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Places of ``data`` (values up to 256) sorted by the ``length`` values from there on, or more."""
    n, span = len(data), 7
    key = np.zeros(n, np.int64)
    for i in range(span):  # the first seven values fit into one number
        key <<= 9
        key[:max(0, n - i)] += data[i:] + 1
    while True:
        order = np.argsort(key)
        ranked = key[order]
        step = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        if span >= length or step[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = step
        key = rank * (n + 1)
        key[:max(0, n - span)] += rank[span:] + 1
        span *= 2


def common_strings(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``places, group``: suffixes that share their first ``length`` values with another, in
    suffix order, numbered by what they share.  Zeros end a text and match nothing."""
    order = suffix_order(data, length)
    before = data[order - 1].astype(np.uint16)  # the transform: the value in front of each suffix
    # At length 0 all suffixes are one interval.  Extending an interval to the front by a value
    # moves its suffixes, in order, into that value's part of the table.
    source = np.argsort(before, kind="stable")
    lead = before[source]
    edge = np.ones(len(data) + 1, dtype=bool)
    parts = lead[1:] != lead[:-1]
    interval = np.zeros(len(data), np.int32)
    ended = np.count_nonzero(lead == 0)
    for _ in range(length):
        interval = interval[source]
        np.not_equal(interval[1:], interval[:-1], out=edge[1:-1])
        edge[1:-1] |= parts
        alone = edge[:-1] & edge[1:]
        alone |= interval < 0
        alone[:ended] = True
        interval = np.cumsum(edge[:-1], dtype=np.int32)
        interval[alone] = -1
    held = np.flatnonzero(interval >= 0)
    return order[held], interval[held]


def shared_strings(doc: np.ndarray, at: np.ndarray, texts: list[bytes], length: int) -> pa.Table:
    """Stretches ``doc, at, n`` of strings in ``texts`` that also start earlier."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(t + b"\0" for t in texts), np.uint8).astype(np.int64) + 1
    starts = np.cumsum(sizes + 1) - sizes - 1
    data[starts + sizes] = 0
    places, group = common_strings(data, length)
    owner = np.searchsorted(starts, places, side="right") - 1
    doc, at = doc[owner], at[owner] + places - starts[owner]
    order = np.lexsort((at, doc, group))
    doc, at, group = doc[order], at[order], group[order]
    first = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), np.arange(len(group)), 0)) if len(group) else group
    later = (doc != doc[first]) | (at != at[first])
    doc, at = doc[later], at[later]
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    edge = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1)])) if len(doc) else np.empty(0, int)
    last = np.append(edge[1:], len(doc))[:len(edge)] - 1
    return pa.table({"doc": doc[edge], "at": at[edge].astype(np.int32), "n": (at[last] - at[edge] + 1).astype(np.int32)})


def single_strings(texts: DataFrame, length: int) -> DataFrame:
    """Each string of ``length`` bytes in ``texts`` (``doc, at, text``), as its place and two hashes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in byte_slices(batch.column("text"), 1 << 20):
                doc, at = (batch.column(c).slice(done, len(part)).to_numpy(zero_copy_only=False) for c in ("doc", "at"))
                done += len(part)
                held = part.to_pylist()
                data, sizes = np.frombuffer(b"".join(held), np.uint8), np.array([len(t) for t in held])
                starts, counts = np.cumsum(sizes) - sizes, sizes - length + 1
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                each = within + np.repeat(starts, counts)
                yield pa.RecordBatch.from_pydict({
                    "doc": np.repeat(doc, counts), "at": (np.repeat(at, counts) + within).astype(np.int32),
                    "one": _grams(data, length)[each].view(np.int64), "two": _grams(~data, length)[each].view(np.int64)})

    return texts.select("doc", "at", "text").mapInArrow(split, "doc bigint, at int, one bigint, two bigint")


def repeated_strings(docs: DataFrame, length: int, most: int = MOST) -> DataFrame:
    """``doc, at, n``: in document ``doc`` the ``n`` strings of ``length`` bytes from byte ``at``
    on also start earlier.  ``docs`` has ``_id`` and ``_text`` without NULLs.  Texts that share
    a hash are compared in one task up to ``most`` bytes."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(runs: np.ndarray) -> pa.RecordBatch:
        runs = _known_copies(runs)
        # Copies need no comparing any more, so they are spread by where they stand.
        dealt = np.where(runs["loops"] & COPY, _stirred(runs["doc"].view(np.uint64) * _ODD[1]), runs["hash"])
        bucket = (dealt % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        runs, bucket = runs[order], bucket[order]
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        # Column by column, so that it compresses.
        parts = [b"".join(np.ascontiguousarray(runs[a:b][c]).tobytes() for c in RUN.names) for a, b in zip(first, np.append(first[1:], len(runs)))]
        return pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[first], pa.int32()), "runs": pa.array(parts, pa.binary())})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            at = 0
            for texts in byte_slices(batch.column("_text"), 1 << 20):
                held.append(text_runs(batch.column("_id").slice(at, len(texts)).to_pylist(), texts.cast(pa.binary()).to_pylist(), length))
                at += len(texts)
                size += held[-1].nbytes
                if size >= GATHERED:
                    yield packed(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield packed(np.concatenate(held))

    def judged(group: pa.Table) -> pa.Table:
        found = []
        for part in group["runs"].to_pylist():
            runs, at = np.empty(len(part) // RUN.itemsize, RUN), 0
            for c in RUN.names:
                runs[c] = np.frombuffer(part, RUN[c], len(runs), at)
                at += runs[c].nbytes
            found.append(runs)
        return _judged(np.concatenate(found))

    runs = docs.select("_id", "_text").mapInArrow(split, "bucket int, runs binary")
    marks = stored(runs.groupBy("bucket").applyInArrow(judged, MARKS), "runs")
    open_ = marks.where("not again")
    sizes = open_.groupBy("hash").agg(F.sum(F.col("n") + F.lit(length - 1)).alias("size"))
    large = [r.hash for r in sizes.where(F.col("size") > most).collect()]  # few: each has ``most`` bytes

    def cut_out(marks: DataFrame) -> DataFrame:
        held = marks.groupBy("doc").agg(F.collect_list(F.struct("hash", "at", "n")).alias("m"))
        return docs.join(held, F.col("_id") == F.col("doc")).select("doc", F.col("_text").cast("binary").alias("_data"), F.explode("m").alias("m")).select(
            "doc", "m.at", F.pmod("m.hash", F.lit(16 * buckets)).alias("bucket"), F.substring(F.col("_data"), F.col("m.at") + 1, F.col("m.n") + length - 1).alias("text"))

    def compared(group: pa.Table) -> pa.Table:
        return shared_strings(group["doc"].to_numpy(), group["at"].to_numpy().astype(np.int64), group["text"].to_pylist(), length)

    texts = cut_out(open_.where(~F.col("hash").isin(large)) if large else open_)
    found = marks.where("again").select("doc", "at", "n").unionByName(texts.groupBy("bucket").applyInArrow(compared, "doc bigint, at int, n int"))
    if not large:
        return found
    strings = single_strings(stored(cut_out(open_.where(F.col("hash").isin(large))), "common-texts"), length).withColumn("place", F.struct("doc", "at"))
    first = strings.groupBy("one", "two").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    # Written first, so that a string which many texts hold can be joined in several tasks.
    again = strings.join(stored(first.drop("last"), "first-strings"), ["one", "two"]).where("place > first")
    return found.unionByName(again.select("doc", "at", F.lit(1).alias("n")))


def drop_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100, most: int = MOST) -> DataFrame:
    """Per document ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    A byte goes if a string of ``length`` bytes around it also starts earlier: in a document
    with a smaller key, or further up in the same one.  NULL texts count as empty.  Rows
    that repeat a key should repeat its text and count as one document; rows without a key
    keep everything.  What is left may end inside a character, hence bytes.
    """
    known = docs.select(F.col(key).cast("bigint").alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    spans = repeated_strings(known.where("_id is not null"), length, most).groupBy("doc").agg(F.collect_list(F.struct("at", "n")).alias("spans"))

    @F.arrow_udf("struct<n_removed bigint, n_spans bigint, kept binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for data, found in zip(texts.cast(pa.binary()), spans):
            data, parts, at, removed, n = data.as_py(), [], 0, 0, 0
            for a, b in sorted((s["at"], s["at"] + s["n"] + length - 1) for s in found.as_py() or ()):
                if a > at or not n:
                    parts.append(data[at:a])
                    n, removed, at = n + 1, removed + b - a, b
                elif b > at:
                    removed, at = removed + b - at, b
            rows.append({"n_removed": removed, "n_spans": n, "kept": b"".join(parts) + data[at:]})
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    found = known.join(spans, F.col("_id") == F.col("doc"), "left").withColumn("c", cut(F.col("_text"), F.col("spans")))
    return found.select(F.col("_id").alias(key), F.octet_length("_text").cast("bigint").alias("n_bytes"), "c.n_removed", "c.n_spans", "c.kept")


def documents_without_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stand earlier."""
    found = drop_repeated_strings(read(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
