"""Near-duplicate documents by circulant MinHash with exact verification.

A document is the set of its runs of ``words`` words.  One permutation places the runs, a
second one ranks the places, and shifting the second one circularly gives every coordinate
of the signature.  Documents that agree on a band of coordinates become candidates, and
links are confirmed on the full sets.

Documents with equal sets are one candidate.  Candidates that bands connect form a
cluster, whose sets meet in one task; a cluster with more than ``BLOCK`` runs is split into
blocks, and each pair of blocks meets in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.llm.common import in_slices, read, stored
from gearbox.llm.components import components

PLACES = 1 << 20
ROWS = 6
BLOCK = 4_000_000
MARKS = pa.struct([("n", pa.int64()), ("digest", pa.string()), ("bands", pa.list_(pa.int64()))])
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def bands_for(percent: int, missed: float = 1e-5) -> int:
    """Bands needed to miss a pair at the threshold with at most this probability."""
    return math.ceil(math.log(missed) / math.log(1 - (percent / 100) ** ROWS))


@lru_cache(maxsize=2)
def _shifts(coordinates: int) -> np.ndarray:
    """Row p holds the second permutation from place p on: the ranks of p under each shift."""
    ranks = np.random.default_rng(20_11).permutation(PLACES).astype(np.uint32)
    return sliding_window_view(np.concatenate([ranks, ranks[:coordinates]]), coordinates)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * _ODD[0]
    return h ^ h >> np.uint64(29)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.  A shorter
    text is one run; a text without words has none.  Only A to Z lose their case, and only
    ASCII white space parts words."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    codes = split.flatten().dictionary_encode()
    table = np.array([xxhash.xxh3_64_intdigest(w) for w in codes.dictionary.to_pylist()], dtype=np.uint64)
    hashes = table[codes.indices.to_numpy()] if len(table) else table
    offsets = (split.offsets.to_numpy() - split.offsets[0].as_py()).tolist()
    blank = pc.equal(pc.binary_length(pc.ascii_trim_whitespace(texts)), 0).to_pylist()
    for start, end, none in zip(offsets, offsets[1:], blank):
        own = hashes[start:end]
        k = min(words, len(own))
        if none:
            yield own[:0]
            continue
        run = np.full(len(own) - k + 1, k, dtype=np.uint64)
        for i in range(k):
            run = _mix(run + own[i:len(own) - k + 1 + i])
        yield np.unique(run)


def signature(runs: np.ndarray, coordinates: int) -> np.ndarray:
    shifts, places = _shifts(coordinates), (runs >> np.uint64(44)).astype(np.int64)
    least = shifts[places[:2048]].min(axis=0)
    for at in range(2048, len(places), 2048):
        least = np.minimum(least, shifts[places[at:at + 2048]].min(axis=0))
    return least


def mark(text: Column, words: int, bands: int) -> Column:
    """Size and digest of the text's set, and one hash for each band of its signature."""

    def marks(texts: pa.Array) -> pa.Array:
        rows = []
        for runs in shingle_sets(texts, words):
            if len(runs):
                parts = signature(runs, bands * ROWS).reshape(bands, ROWS).astype(np.uint64)
                keys = np.zeros(bands, dtype=np.uint64)
                for column in parts.T:
                    keys = _mix(keys + column + _ODD[1])
                rows.append((len(runs), xxhash.xxh3_128_hexdigest(runs.tobytes()), keys.view(np.int64)))
            else:
                rows.append((0, None, None))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], MARKS[i].type) for i in range(3)], fields=list(MARKS))

    @F.arrow_udf("struct<n bigint, digest string, bands array<bigint>>")
    def marked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield in_slices(batch, marks, MARKS)

    return marked(text)


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose overlap is at least ``percent`` of their union, as a
    spanning forest: enough to find the components without listing every pair."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A set can only be linked if enough of it stands in any other set.
    alive = np.bincount(owner, often[code] > 1, len(sets)) * 100 >= percent * sizes
    keep = alive[owner]
    owner, code = owner[keep], code[keep]
    held = owner[np.argsort(code, kind="stable")]
    ends = np.cumsum(np.bincount(code, minlength=len(often)))
    own = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(sets)))])
    label, links = np.arange(len(sets)), []
    centrality = np.bincount(owner, often[code], len(sets)) / np.maximum(1, sizes)
    order = np.argsort(-centrality, kind="stable")
    for i in order:
        # Links that leave the component of the most central set are found from their other end.
        if not alive[i] or i != order[0] and label[i] == label[order[0]]:
            continue
        mine = code[own[i]:own[i + 1]]
        shared = np.bincount(np.concatenate([held[ends[c - 1] if c else 0:ends[c]] for c in mine]), minlength=len(sets))
        near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & alive)
        for other in np.unique(label[near]):
            if other != label[i]:
                links.append((int(i), int(near[label[near] == other][0])))
                label[label == other] = label[i]
    return links


def _verified(candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` within the groups of ``candidates`` (``_group, _id, _text``)."""

    def found(group: pa.Table) -> pa.Table:
        ids, sets = group["_id"].to_pylist(), []
        for chunk in group["_text"].chunks:
            sets += shingle_sets(chunk.cast(pa.string()), words)
        pairs = linked(sets, percent)
        return pa.table({"a": pa.array([ids[a] for a, _ in pairs], pa.int64()), "b": pa.array([ids[b] for _, b in pairs], pa.int64())})

    return candidates.groupBy("_group").applyInArrow(found, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` (its set's size), ``component_id`` (the
    smallest key it is linked to, over any number of links, itself included) and ``kept``,
    true for that smallest one.

    Documents without words are linked with nothing.  Rows that repeat a key are one
    document; rows without a key have no component and are kept.
    """
    known = docs.select(F.col(key).cast("bigint").alias("_id"), F.col(text).alias("_text"))
    marks = stored(known.select("_id", mark(F.col("_text"), words, bands_for(percent)).alias("m")), "signatures")
    sets = marks.where("_id is not null and m.n > 0").groupBy("m.digest").agg(
        F.min(F.struct("_id", "m.n", "m.bands")).alias("s"), F.count(F.lit(1)).alias("copies"))
    sets = stored(sets.select("digest", "copies", "s.*"), "sets")
    rows = sets.select("_id", F.posexplode("bands").alias("band", "bucket"))
    hubs = rows.groupBy("band", "bucket").agg(F.min("_id").alias("hub"), F.count(F.lit(1)).alias("size")).where("size > 1")
    clusters = components(rows.join(hubs, ["band", "bucket"]).select("_id", "hub").distinct(), "_id", "hub").withColumnRenamed("id", "_id")

    members = clusters.join(sets.select("_id", "n"), "_id")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.col("component"), F.least(k, F.col("_own")).alias("one"), F.greatest(k, F.col("_own")).alias("two")))
    # With several blocks, a block meets itself in its pairs with the others.
    pairs = F.filter(pairs, lambda p: (F.col("blocks") == 1) | (p.one != p.two))
    placed = members.join(blocks, "component").withColumn("_own", own).select("_id", F.explode(pairs).alias("_group"))
    links = components(_verified(known.join(placed, "_id"), words, percent), "a", "b")

    first = sets.where("copies > 1").select(F.col("digest"), F.col("_id").alias("_first"))
    result = marks.select("_id", F.col("m.n").alias("n_shingles"), F.col("m.digest").alias("digest")).join(first, "digest", "left")
    result = result.withColumn("_first", F.when(F.col("_id").isNotNull(), F.coalesce("_first", "_id")))
    result = result.join(links.withColumnRenamed("id", "_first"), "_first", "left")
    component = F.coalesce("component", "_first")
    return result.select(F.col("_id").alias(key), "n_shingles", component.alias("component_id"), F.col("_id").eqNullSafe(component).alias("kept"))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: runs of three words, 85% overlap."""
    return near_duplicates(read(spark, base_dir, "documents"), words=3, percent=85)
