import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gearbox.llm.bytepairs import BytePairs, Utf8Stream, decode_bytes, document_tokens, encode_bytes, packed

# The split rule of the public rank files, as their library takes it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts made up for the test: white space in runs, endings after anything, rare signs, long words.
TEXTS = [None, "", " ", "  ", "a", " a", "a  b", "a \n b", "\n\n  c ", "we're they'll 'd ''s 's's it's'", "x'S", "\t'tis",
         "１２ Ⅷ² ½", "naïve 日本語 🙂🙂 é", "\x00\x1c\x85\xa0　", "<|endoftext|>", "a" * 5000, " " * 700, "the the the"]


def ranks_file(name="byte_bpe_50k.tiktoken"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def pair(request):
    import tiktoken

    own = BytePairs(ranks_file(request.param))
    return own, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.transducer.ranks, special_tokens={})


def same(pair, texts):
    own, library = pair
    ids = own.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(t) for t in texts]
    assert own.decode(ids, block=7).to_pylist() == texts


def test_same_ids_as_the_library(pair):
    same(pair, [t or "" for t in TEXTS])


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(st.sampled_from("abehilnrstv '\n\t.,!1²é日🙂 ")) | st.text(), max_size=5))
def test_same_ids_for_any_texts(pair, texts):
    same(pair, [t.encode("utf-8", "replace").decode() for t in texts])


def test_steps_may_be_forgotten_at_any_time(pair):
    own, _ = pair
    own.transducer.max_steps, kept = 0, own.transducer.max_steps
    same(pair, [t or "" for t in TEXTS])
    own.transducer.max_steps = kept


@given(st.binary(max_size=12), st.integers(1, 5))
def test_stream_equals_decoding_at_once(data, size):
    stream = Utf8Stream()
    parts = [stream.feed(data[i : i + size]) for i in range(0, len(data), size)]
    assert "".join([*parts, stream.end()]) == data.decode("utf-8", "replace")


def test_columns(spark):
    import tiktoken

    path = ranks_file()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=BytePairs(path).transducer.ranks, special_tokens={})
    df = spark.createDataFrame(list(enumerate(TEXTS * 2)), "i int, text string").repartition(3)
    df = df.withColumn("ids", encode_bytes(F.col("text"), path))
    for r in df.select("text", "ids", packed(F.col("ids")).alias("p"), decode_bytes(F.col("ids"), path).alias("d")).collect():
        assert r.ids == library.encode_ordinary(r.text or "")
        assert r.p == b"".join(i.to_bytes(4, "little") for i in r.ids)
        assert r.d == (r.text or "")
    lists = spark.createDataFrame([(None,), ([],), ([50000, 0],)], "ids array<int>")
    assert [r.d for r in lists.select(decode_bytes(F.col("ids"), path).alias("d")).collect()][:2] == [None, ""]


def test_empty_table_and_other_columns(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string, ids string, tokens int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert document_tokens(spark, str(tmp_path)).collect() == []
