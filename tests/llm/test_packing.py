import os
import random
import zlib
from array import array
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gearbox.llm.packing import Capacity, pack, packed_documents, plan_bins

# Texts made up for the test.
TEXTS = [None, "", " ", "Hello, World. It's we'll 12x 3.5!", "naïve  Ünder\tstraße\n\nİstanbul ΣΑΣ", "<|endoftext|> <|ENDOFTEXT|> a",
         "é ẛ̣  x y\x1cz 日本語 🙂", "a b c " * 900, "word. " * 20, "x"]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_keep_their_tokens_and_fill_windows_without_gaps(spark, file):
    from tokenizers import Tokenizer

    lib = Tokenizer.from_file(file)
    texts = TEXTS * 3
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("sequence_id", F.lit("clash"))
    rows = packed_documents(df.repartition(3), file, tokens=512).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        bins[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = lib.encode(text or "", add_special_tokens=False).ids + [1]
        got = sorted(pieces[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in got] == [(k, s, min(512, len(ids) - s)) for k, s in enumerate(range(0, len(ids), 512))]
        assert [r.ids_crc32 for r in got] == [zlib.crc32(array("I", ids[r.start:r.start + r.length]).tobytes()) for r in got], repr(text)
    for held in bins.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:k]) for k in range(len(held))]
        assert sum(r.length for r in held) <= 512
    assert len(bins) <= -(-sum(r.length for r in rows) // 512) + 1


@pytest.mark.parametrize("rule", ["residual", "dot"])
def test_every_capacity_holds(spark, rule):
    rnd = random.Random(1)
    sizes = [rnd.choice([1, 2, 2, 2, 5, 17, 40, 63, 64, 100]) for _ in range(700)]
    df = spark.createDataFrame([(str(i), n) for i, n in enumerate(sizes)], "item string, n int")
    rows = pack(df, "item", "n", Capacity(100, 8, 6000 + 4000), rule).collect()
    assert len(rows) == len(sizes)
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append(r)
    for held in bins.values():
        assert sum(r.n for r in held) <= 100 and len(held) <= 8 and sum(r.n**2 for r in held) <= 10000
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.n for x in held[:k]) for k in range(len(held))]


def test_same_bins_as_placing_items_one_by_one():
    rnd = random.Random(2)
    for _ in range(20):
        sizes = sorted((rnd.randint(1, 50) for _ in range(rnd.randint(1, 80))), reverse=True)
        free = []
        for n in sizes:
            fits = [k for k, f in enumerate(free) if f >= n]
            if fits:
                free[min(fits, key=lambda k: free[k])] -= n
            else:
                free.append(50 - n)
        slots = plan_bins([(n, sizes.count(n)) for n in set(sizes)], Capacity(50), weights=(1, 0, 0))
        bins = {s[3] + k for s in slots for k in range((s[2] - s[1]) // s[4])}
        assert len(bins) == len(free)


def test_too_long_item_and_empty_table(spark, file):
    with pytest.raises(ValueError):
        plan_bins([(11, 1)], Capacity(10))
    assert packed_documents(spark.createDataFrame([], "doc_id long, text string"), file).collect() == []


def test_words_encoded_together_keep_their_own_ids(file):
    from gearbox.llm.packing import WordTable

    table = WordTable(file)
    words = ["the", "Überstraße", "x", "naïveté", "INTERNATIONALISATION", "zzyzx", "ÿ"] * 20
    calls = []
    plain = table._ids
    table._ids = lambda texts: calls.append(len(texts)) or plain(texts)
    assert table._word_ids(words) == plain(words) and table._word_ids([]) == [] and calls == []
