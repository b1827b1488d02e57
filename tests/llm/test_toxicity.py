import random

from pyspark.sql import functions as F

from gearbox.llm.toxicity import FEATURES, document_toxicity, features, fit_toxicity, plain_word

SCHEMA = "doc_id long, text string, toxic int"


def invented(n: int, seed: int) -> list[tuple]:
    """Texts made up for the test: random syllables; toxic ones hold inflected forms of two
    invented swear words that no list knows."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice(("ka", "lo", "mi", "ren", "tus", "e", "vor")) for _ in range(rnd.randint(1, 4)))
    rows = []
    for i in range(n):
        toxic = int(rnd.random() < 0.2)
        words = [word() for _ in range(rnd.randint(20, 80))]
        for _ in range(toxic * rnd.randint(1, 4)):
            words[rnd.randrange(len(words))] = rnd.choice(("zzarb", "qwumpf")) + word()
        rows.append((i, " ".join(words), toxic))
    return rows


def test_disguised_words():
    assert plain_word("St0p!") == ("stop", True)
    assert plain_word("(Idiot)!!") == ("idiot", False)
    assert plain_word("2024") == ("2024", False)
    assert plain_word("$$$") == ("", False)


def test_features_look_at_each_text_alone(spark):
    texts = ["you are an IDIOT!", "you", "idiot", None, "", "a " * 50 + "idiot", "1d1ot you"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1)
    got = {r.i: dict(zip(FEATURES, r.f)) for r in df.select("i", features(F.col("text"), {"idiot": 5.0}).alias("f")).collect()}
    assert got[0]["near_you"] > 0 and got[0]["capitals"] == 0.25 and got[0]["exclaims"] == 0.25
    assert got[2]["hits"] > 0 and got[2]["near_you"] == 0
    assert set(got[3].values()) == set(got[4].values()) == {0.0}
    assert got[5]["strongest"] == 5 and got[5]["density"] == 1 / 51
    assert got[6]["disguised_hits"] > 0 and got[6]["near_you"] > 0


def test_held_out_accuracy(spark):
    learn, unseen = invented(1500, 1), invented(400, 2)
    model = fit_toxicity(spark.createDataFrame(learn, SCHEMA))
    df = spark.createDataFrame(unseen + [(-1, None, 0), (-2, "", 0)], SCHEMA).withColumn("score", F.lit("clash"))
    rows = model.score(df).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.5) == r.toxic for r in rows) >= 0.97 * len(rows)


def test_few_labels_fall_back_on_the_lexicon(spark, tmp_path):
    spark.createDataFrame([(1, "you idiot"), (2, "a fine day"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.doc_id: r.predicted for r in document_toxicity(spark, str(tmp_path)).collect()} == {1: 1, 2: 0, 3: 0}
