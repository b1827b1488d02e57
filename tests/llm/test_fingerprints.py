import hashlib
import random

from pyspark.sql import functions as F

from gearbox.llm.fingerprints import BUCKETS, compare, digest, document_fingerprints, fingerprint, likeness, with_next


def words(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 8))) for _ in range(n))


def test_digest_counts_every_byte_triplet_of_a_long_text():
    text = words(1, 1000)
    long = text * 300
    assert len(long) > 1 << 20
    assert len(digest(long)) == len(digest("")) == 2 + BUCKETS // 2
    assert compare([digest(text)], [digest(long)])[0] > 0.85


def test_edited_text_stays_nearer_than_another():
    for seed in range(20):
        a, b = words(seed, 300), words(seed + 100, 300)
        edited = a[: len(a) // 2] + b[: len(a) // 2]
        assert compare([digest(a)], [digest(edited)])[0] > compare([digest(a)], [digest(b)])[0]
    assert compare([digest("x")], [digest("x")])[0] == 1


def test_columns_with_null_and_empty_texts(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "ab"), (4, "é" * 9)], "i int, text string")
    rows = df.select("i", fingerprint(F.col("text")).alias("f")).select("i", "f", likeness(F.col("f"), F.col("f")).alias("s"),
                                                                        likeness(F.col("f"), F.lit(None).cast("string")).alias("n")).collect()
    got = {r.i: r for r in rows}
    assert got[1].f == got[2].f == digest("")
    assert all(r.s == 1 and r.n is None for r in rows)


def test_next_row_across_ranges(spark):
    ids = random.Random(3).sample(range(1000), 60)
    rows = [(i, str(i)) for i in ids] + [(None, "none"), (ids[0], "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    order = sorted(rows, key=lambda r: (-(r[0] if r[0] is not None else -1), r[1]))
    want = sorted((a[1], b[1]) for a, b in zip(order, order[1:] + order[:1]))
    for buckets in (1, 2, 7, 40):
        assert sorted((r.text, r.after) for r in with_next(df, "doc_id", "text", "after", buckets).collect()) == want
    one = spark.createDataFrame([(1, "only")], df.schema)
    assert [r.after for r in with_next(one, "doc_id", "text", "after", 4).collect()] == ["only"]
    assert with_next(df.limit(0), "doc_id", "text", "after", 4).collect() == []


def test_document_report(spark, tmp_path):
    rows = [(1, "abcdef"), (2, "xyé"), (3, None), (5, words(5, 50))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    edited = {1: "abc" + rows[3][1][:3], 2: "xya", 3: "", 5: rows[3][1][: -(len(rows[3][1]) // 2)]}
    for i, text in edited.items():
        assert got[i].edited_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert got[i].edited_fingerprint == digest(text)
