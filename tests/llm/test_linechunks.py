import random
from collections import defaultdict

from pyspark.sql import functions as F

from gearbox.llm.linechunks import chunk_lines, drop_repeated_lines


def lines(seed: int, n: int) -> list[str]:
    """Random lines made up for the test."""
    rnd = random.Random(seed)
    return [" ".join(str(rnd.randrange(10**6)) for _ in range(6)) for _ in range(n)]


def test_chunks_give_the_text_again_and_survive_a_shift(spark):
    passage = lines(1, 60)
    texts = ["\n".join(passage), "\n".join(lines(2, 3) + passage), "", "one", "a\n", "\n\n\n", None, "a\nb"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", "text", chunk_lines(F.col("text")).alias("c")).collect()
    got = {r.i: r for r in rows}
    for r in rows:
        if r.text is None:
            assert r.c is None
        else:
            assert "\n".join(c.chunk for c in r.c) == r.text
            assert [c.n_lines for c in r.c] == [c.chunk.count("\n") + 1 for c in r.c]
    first, second = ({c.chunk for c in got[i].c} for i in (0, 1))
    assert len(first) > 5 and len(first - second) <= 1


def test_later_copies_go_and_everything_else_stays(spark):
    shared = lines(3, 40)
    docs = {i: lines(100 + i, 5) + shared + lines(200 + i, 5) for i in range(30)}
    rows = [(i, "\n".join(t), "kept", "clash") for i, t in docs.items()]
    rows += [(50, None, None, None), (51, "", None, None), (52, "one line", None, None), (53, "one line", None, None), (None, "x\ny", "k", None)]
    rows += [(60, "\n".join(lines(60, 30)), "twice", None)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, _chunk string, n_cut string").repartition(5)
    got = defaultdict(list)
    for r in drop_repeated_lines(df).collect():
        got[r.doc_id].append(r)
    assert sum(map(len, got.values())) == len(rows)
    assert got[0][0].text == rows[0][1] and got[0][0].n_cut == 0
    for i in range(1, 30):
        left = got[i][0].text.split("\n")
        own = [x for x in docs[i] if x not in shared]
        assert [x for x in left if x not in shared] == own
        assert len(left) == len(docs[i]) - got[i][0].n_cut < len(docs[i]) - 25
    assert [got[i][0].text for i in (50, 51, 52, 53, None)] == [None, "", "one line", "one line", "x\ny"]
    assert [r.text for r in got[60]] == [rows[-1][1]] * 2


def test_repeats_within_a_text_and_empty_table(spark):
    block = lines(5, 50)
    df = spark.createDataFrame([(1, "\n".join(block * 3))], "doc_id long, text string")
    left = drop_repeated_lines(df).first()
    assert set(left.text.split("\n")) == set(block) and 80 <= left.n_cut <= 100
    assert drop_repeated_lines(df.limit(0)).collect() == []


def test_every_passage_of_over_fifty_words_goes_to_the_line(spark):
    """Passages made up for the test: one long line, a few lines, blank lines between."""
    words = lambda seed, n: " ".join(str(random.Random(seed).randrange(10**6)) + f"w{i}" for i in range(n))
    docs, want = [], {}
    for i, sizes in enumerate([(51,), (60,), (26, 25), (20, 20, 11), (51, 1, 1), (1, 1, 51), (1, 0, 49, 0, 1), (1,) * 51, (9,) * 7, (30, 30, 30, 2)] * 3):
        passage = [words(1000 * i + k, n) for k, n in enumerate(sizes)]
        own = [[words(10**6 + 10 * i + k, 7)] for k in range(4)]
        docs += [(i, "\n".join(own[0] + passage + own[1])), (100 + i, "\n".join(own[2] + passage + own[3]))]
        want |= {i: docs[-2][1], 100 + i: "\n".join(own[2] + own[3])}
    short = words(5, 50)
    docs += [(300, short), (301, short)]
    want |= {300: short, 301: short}
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.text for r in drop_repeated_lines(df).collect()} == want
