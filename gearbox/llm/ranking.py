"""Ranked full-text search: the best documents for each query, by exact scores.

The index has a row for each shard, a batch of texts.  It holds a list for each term: which
texts hold it how often, in compressed blocks, and beside each block what its best entry may
be.  For a query, lists are read from the one that can add most.  Once texts that only later
lists hold can't reach the best found so far, those lists are asked only for texts that still
can, and only in blocks whose best entry would be enough.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from gearbox.llm.common import read, stored
from gearbox.llm.runs import runs_of

# Digits, letters and all signs beyond ASCII make terms.
TERM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
BLOCK = 64
# A shard takes megabytes, and a file's shards are in memory together.
SHARDS_PER_FILE = 4
SHARD = ("terms array<string>, texts array<int>, posts binary, starts binary, firsts binary, "
         "tops binary, top_counts binary, sizes binary, n_texts bigint, n_terms bigint")


def _compress(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits each, the lowest first; the last byte of each is below 128.
    Also says where each begins."""
    width = 1 + sum((values >= 1 << 7 * i).astype(np.int64) for i in range(1, 5))
    begin = np.cumsum(width) - width
    out = np.zeros(int(width.sum()), np.uint8)
    for i in range(int(width.max(initial=0))):
        at = np.flatnonzero(width > i)
        out[begin[at] + i] = values[at] >> 7 * i & 127 | np.where(width[at] > i + 1, 128, 0)
    return out, begin


def _decompress(data: np.ndarray) -> np.ndarray:
    last = np.flatnonzero(data < 128)
    begin = np.append(0, last[:-1] + 1)
    place = np.arange(len(data)) - np.repeat(begin, last - begin + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, begin)


def _shard(texts: pa.Array) -> tuple[np.ndarray, dict]:
    """The order in which a shard numbers its texts, from short to long, and its lists."""
    words, begin, _ = runs_of(texts, lambda data: TERM[data])
    offsets = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()))
    text = np.searchsorted(offsets, begin, "right") - 1
    sizes = np.bincount(text, minlength=len(texts))
    order = np.argsort(sizes, kind="stable")
    number = np.argsort(order)
    entries, count = np.unique(words.indices.to_numpy().astype(np.int64) * len(texts) + number[text], return_counts=True)
    term, doc = entries // max(len(texts), 1), entries % max(len(texts), 1)
    lists = np.bincount(term, minlength=len(words.dictionary))
    place = np.arange(len(term)) - np.repeat(np.cumsum(lists) - lists, lists)
    first = place % BLOCK == 0
    gaps = np.diff(doc, prepend=0)
    gaps[first] = 0
    posts, starts = _compress(np.stack([gaps, count], axis=1).ravel())
    # Texts get longer within a block, so only an entry that beats all before it can be the best.
    block = np.cumsum(first)
    high = np.maximum.accumulate(block * (count.max(initial=0) + 1) + count)
    best = np.flatnonzero(np.diff(high, prepend=0) > 0)
    return order, {
        "terms": words.dictionary, "texts": lists, "posts": posts, "starts": np.append(starts[::2][first], len(posts)),
        "firsts": doc[first], "tops": np.stack([count[best], sizes[order][doc[best]]]),
        "top_counts": np.bincount(block[best] - 1, minlength=int(first.sum())), "sizes": sizes[order],
        "n_texts": int((sizes > 0).sum()), "n_terms": len(text)}


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each shard of the texts.  An index may be extended by the rows of another.

    Terms are runs of digits, letters and signs beyond ASCII, only A-Z in lower case.  Each row
    of ``docs`` counts as a text of its own; NULL and empty texts have no terms.
    """
    id_type = docs.schema[key].dataType

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order, shard = _shard(batch.column(1).cast(pa.string()))
                ids = batch.column(0).take(pa.array(order))
                row = [pa.array([ids.to_pylist()], pa.list_(ids.type)), pa.array([shard.pop("terms").to_pylist()], pa.list_(pa.string())),
                       pa.array([shard.pop("texts").tolist()], pa.list_(pa.int32()))]
                row += [pa.array([x]) if isinstance(x, int) else pa.array([x.astype(np.uint8 if x.dtype == np.uint8 else np.int64).tobytes()], pa.binary())
                        for x in shard.values()]
                yield pa.RecordBatch.from_arrays(row, names=["ids", "terms", "texts", *shard])

    schema = StructType([StructField("ids", ArrayType(id_type)), *StructType.fromDDL(SHARD)])
    return docs.select(key, text).mapInArrow(shards, schema)


class _Lists:
    """The lists of one shard that some query needs, with the best score of each block."""

    def __init__(self, row: dict, wanted: pa.Array, n_texts: int, n_terms: int):
        numbers = {k: np.frombuffer(row[k], np.int64) for k in ("starts", "firsts", "tops", "top_counts", "sizes")}
        self.posts, self.starts, self.firsts = np.frombuffer(row["posts"], np.uint8), numbers["starts"], numbers["firsts"]
        self.lengths = 10 + 90 * numbers["sizes"] * n_texts // n_terms
        count, size = numbers["tops"].reshape(2, -1)
        scores = self.score(count, 10 + 90 * size * n_texts // n_terms)
        self.best = np.maximum.reduceat(scores, np.cumsum(numbers["top_counts"]) - numbers["top_counts"])
        blocks = np.append(0, np.cumsum(-(-np.array(row["texts"]) // BLOCK)))
        at = pc.index_in(wanted, pa.array(row["terms"], pa.string())).to_pylist()
        self.blocks = {term: (blocks[i], blocks[i + 1]) for term, i in enumerate(at) if i is not None}

    @staticmethod
    def score(count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds for each unit of its weight, in billionths."""
        return 1_000_000_000 * count // (1000 * count + 8 * length)

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts in these blocks, and what the term adds to each."""
        begin, end = self.starts[blocks], self.starts[blocks + 1]
        if end[-1] - begin[0] == (end - begin).sum():
            data = self.posts[begin[0] : end[-1]]
        else:
            data = np.concatenate([self.posts[a:b] for a, b in zip(begin, end)])
        gaps, count = _decompress(data).reshape(-1, 2).T
        place = np.cumsum(gaps)
        # A block begins with a gap of nothing, and no other entry has one.
        first = np.flatnonzero(gaps == 0)
        texts = place + np.repeat(self.firsts[blocks] - place[first], np.diff(np.append(first, len(gaps))))
        return texts, self.score(count, self.lengths[texts])


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _search(lists: _Lists, query: list[tuple[int, int]], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts that may be among the best ``k`` with at least ``floor``, and their scores."""
    found = [(weight * int(lists.best[a:b].max()), weight, a, b) for term, weight in query
             for a, b in [lists.blocks.get(term, (0, 0))] if a < b]
    found.sort(reverse=True)
    rest = sum(bound for bound, *_ in found)
    total = np.zeros(len(lists.lengths), np.int64)
    texts = None
    for bound, weight, a, b in found:
        if texts is None and rest < floor:
            # No text outside those met so far can get in any more.
            texts = np.flatnonzero(total)
        if texts is None:
            blocks = np.arange(a, b)
        else:
            block = np.searchsorted(lists.firsts[a:b], texts, "right") - 1
            most = np.where(block < 0, 0, weight * lists.best[a + np.maximum(block, 0)])
            enough = total[texts] + most + rest - bound >= floor
            texts = texts[enough]
            blocks = a + np.unique(block[enough & (block >= 0)])
        if len(blocks):
            held, score = lists.read(blocks)
            total[held] += weight * score
        rest -= bound
        floor = max(floor, _kth(total if texts is None else total[texts], k))
    texts = np.flatnonzero(total) if texts is None else texts
    texts = texts[total[texts] >= max(floor, 1)]
    return texts, total[texts]


def _merged(best: list[tuple], found: list[tuple], k: int) -> list[tuple]:
    return sorted([*best, *found], key=lambda x: (-x[0], x[1] is not None, x[1]))[:k]


def search(index: DataFrame, queries: DataFrame, k: int = 10, key: str = "item_id", text: str = "text", max_bytes: int = 8 << 20) -> DataFrame:
    """For each query the ``k`` best texts of a stored index: the query's ``key``, ``rank``, ``doc_id``
    and ``score``; equal scores follow by ``doc_id``.

    A text's score sums, over the query's distinct terms, the term's weight (rare ones weigh
    more) times a share that grows with its occurrences and shrinks with the text's length; it
    is in whole numbers, so no order of adding changes it.  Queries without a term that some
    text holds get no rows; rows with the same ``key`` are one query.  Queries of more than
    ``max_bytes`` are searched for in several parts.
    """
    id_field = StructField("doc_id", index.schema["ids"].dataType.elementType)
    schema = StructType([StructField("item", queries.schema[key].dataType), id_field, *StructType.fromDDL("score bigint")])
    n_texts, n_terms = index.agg(F.sum("n_texts"), F.sum("n_terms")).first()
    n_bytes = queries.agg(F.sum(F.length(text) + 64)).first()[0] or 0
    parts = -(-n_bytes // max_bytes) if n_terms else 0

    def found_by(query_rows: list) -> DataFrame:
        terms = defaultdict(set)
        for row in query_rows:
            terms[row[0]] |= set(runs_of(pa.array([row[1] or ""]), lambda data: TERM[data])[0].dictionary.to_pylist())
        vocabulary = sorted(set().union(*terms.values()))
        asked = index.sparkSession.createDataFrame([(t,) for t in vocabulary], "term string")
        lists = index.select(F.explode(F.arrays_zip("terms", "texts")).alias("l")).select(F.col("l.terms").alias("term"), "l.texts")
        holding = dict(map(tuple, lists.join(F.broadcast(asked), "term").groupBy("term").agg(F.sum("texts")).collect()))
        weight = [math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding.get(t, 0) + 1))) for t in vocabulary]
        number = {t: i for i, t in enumerate(vocabulary)}
        weighted = [(item, [(number[t], weight[number[t]]) for t in found if t in holding and weight[number[t]]]) for item, found in terms.items()]
        held = index.sparkSession.sparkContext.broadcast((vocabulary, weighted))

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, weighted = held.value
            wanted, top = pa.array(vocabulary, pa.string()), [[] for _ in weighted]
            for batch in batches:
                for i in range(len(batch)):
                    row = batch.slice(i, 1).to_pylist()[0]
                    if not row["n_terms"]:
                        continue
                    lists = _Lists(row, wanted, n_texts, n_terms)
                    for q, (_, query) in enumerate(weighted):
                        texts, scores = _search(lists, query, k, top[q][-1][0] if len(top[q]) == k else 0)
                        top[q] = _merged(top[q], [(s, row["ids"][t]) for t, s in zip(texts.tolist(), scores.tolist())], k)
            rows = [(item, doc, score) for (item, _), found in zip(weighted, top) for score, doc in found]
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow_types)], ["item", "doc_id", "score"])

        return index.mapInArrow(best, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    arrow_types = [to_arrow_type(f.dataType) for f in schema]
    found = index.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part).select(key, text).collect()
        found = found.unionByName(found_by(rows))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("item").alias(key), "rank", "doc_id", "score")


def document_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stored index of all documents."""
    return stored(build_index(read(spark, base_dir, "documents")), "search-index", SHARDS_PER_FILE)


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that are nearest in wording to each benchmark item, to review which
    of them give test questions away."""
    return search(document_index(spark, base_dir), read(spark, base_dir, "benchmark"))
