import os

import pytest
from pyspark.sql import functions as F

from gearbox.llm.pieces import encode_pieces, piece_count, piece_ids

# Texts made up for the test: empty, white space in runs, line ends, markers, rare letters.
TEXTS = [None, "", " ", "  ", "a", "a ", " a", "a  b", "a   b\n\n  c ", "\n", "\n\n", "a\nb", "a \n b", "▁", "a▁▁b",
         "tab\there", "　x", "ﬁn", "\x00a", "naïve café ñandú 日本語 🙂", "x" * 5000, "the same the same the same"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_ids_and_text_as_the_library(spark, model):
    from sentencepiece import SentencePieceProcessor

    lib = SentencePieceProcessor(model_file=model)
    df = spark.createDataFrame(list(enumerate(TEXTS * 2)), "i int, text string").repartition(3)
    got = {r.i: r for r in df.withColumn("p", encode_pieces(F.col("text"), model))
           .select("i", piece_ids(F.col("p.ids")).alias("ids"), "p.decoded", piece_count(F.col("p.ids")).alias("n")).collect()}
    for i, text in enumerate(TEXTS * 2):
        ids = lib.encode(text or "")
        assert got[i].ids == ids, repr(text)
        assert got[i].decoded == lib.decode(ids), repr(text)
        assert got[i].n == len(ids)


def test_empty_table(spark, model):
    df = spark.createDataFrame([], "text string")
    assert df.select(encode_pieces(F.col("text"), model).alias("p")).collect() == []
