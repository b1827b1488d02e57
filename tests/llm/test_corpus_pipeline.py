import random

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES
from gearbox.llm.common import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def test_stages_in_turn(spark, tmp_path):
    """Documents made up for the test: plain ones, copies, an insult, personal data, odd rows."""
    rnd = random.Random(1)
    line = lambda: " ".join("".join(rnd.choice("abcdefg") for _ in range(5)) for _ in range(9))
    texts = {i: "\n".join(line() for _ in range(6)) for i in range(20)}
    texts |= {30: texts[3] + " more", 31: "you idiot you idiot", 32: "mail jo.doe@example.com now please", 33: None, 34: ""}
    rows = [(i, t, "en", None, None, "x") for i, t in texts.items()]
    rows += [(5, texts[5], "en", None, None, "repeated"), (34, "", "en", None, None, "repeated")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == list(COLUMNS)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(texts) - set(kept["toxicity"]) == {31}
    assert set(range(20)) | {32, 33, 34} <= set(kept["near duplicates"])
    assert all(kept["personal data"][i] == texts[i] for i in range(20))
    assert "jo.doe" not in kept["personal data"][32] and kept["personal data"][32].endswith("@example.com now please")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in packed.collect()) == sorted(kept["personal data"])
    assert packed.select("sequence_id").distinct().count() == 1


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
