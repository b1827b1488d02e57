import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gearbox.llm.common import stored
from gearbox.llm.ranking import SHARDS_PER_FILE, _compress, _decompress, benchmark_matches, build_index, document_index, search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERMS.findall((text or "").encode().lower().decode())


def ranked_by_hand(docs, queries, k):
    """Every document scored for every query."""
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    out = []
    for item, text in queries:
        scores = []
        for doc, c in held:
            length = 10 + 90 * c.total() * n // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in x for _, x in held) + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in set(terms_of(text)) if t in c), doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


def found(spark, docs, queries, k, parts=4, **kwargs):
    index = stored(build_index(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(parts)), "index")
    return sorted(tuple(r) for r in search(index, spark.createDataFrame(queries, "item_id int, text string"), k, **kwargs).collect())


def test_same_as_scoring_everything(spark):
    random.seed(2)
    words = [f"w{int(random.paretovariate(0.7)) % 300}" for _ in range(5000)]
    docs = [(i, " ".join(random.choices(words, k=random.choice([3, 20, 90])))) for i in range(700)]
    docs += [(1000 + i, docs[i % 9][1].upper()) for i in range(60)]
    queries = [(i, " ".join(random.choices(words, k=12))) for i in range(25)]
    expected = ranked_by_hand(docs, queries, 5)
    assert found(spark, docs, queries, 5) == expected
    assert found(spark, docs, queries, 5, parts=1, max_bytes=400) == expected


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "?! --"), (4, "Über 42-mal"), (5, "über x"), (6, "a " * 5000 + "über"), (7, "日本語 b")]
    queries = [(1, "ÜBER über x"), (2, None), (3, "none of these"), (4, "日本語 a a"), (5, "Über")]
    got = found(spark, docs, queries, 3)
    assert got == ranked_by_hand(docs, queries, 3) and {r[0] for r in got} == {1, 4, 5}


def test_repeated_rows_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "cat dog", 1), ("b", "cat dog", 2), ("a", "cat", 3), ("c", "bird", 4)], "doc_id string, text string, terms int")
    queries = spark.createDataFrame([(1, "cat", "x"), (1, "dog", "y")], "item_id bigint, text string, ids string")
    index = stored(build_index(docs), "index")
    assert [(r["rank"], r.doc_id) for r in search(index, queries).orderBy("rank").collect()] == [(1, "b"), (2, "b"), (3, "a")]
    assert search(index, queries.limit(0)).collect() == []
    assert search(stored(build_index(docs.limit(0)), "index"), queries).collect() == []


def test_numbers_of_any_size_are_kept():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 5])
    data, begin = _compress(values)
    assert _decompress(data).tolist() == values.tolist() and begin[:4].tolist() == [0, 1, 2, 3]


def test_files_of_the_index_hold_few_shards(spark, tmp_path):
    # Parquet writers and readers hold many rows of a file at once, and a shard takes megabytes.
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        spark.createDataFrame([(i, f"cat w{i}") for i in range(40)], "doc_id bigint, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([("a", "w7 cat")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        index = document_index(spark, str(tmp_path))
        assert index.agg({"n_texts": "sum"}).first()[0] == 40
        assert 1 < index.groupBy(F.input_file_name()).count().agg({"count": "max"}).first()[0] <= SHARDS_PER_FILE
        assert [r.doc_id for r in benchmark_matches(spark, str(tmp_path)).where("rank < 3").orderBy("rank").collect()] == [7, 0]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
