import random

from gearbox.plans.sequences import repeats, sequence_repeats, word_places

OTHER = {"A": "T", "C": "G", "G": "C", "T": "A"}


def brute(seq: str, least: int) -> set:
    """Each pair of places, made longer symbol by symbol."""
    s, found = seq.upper().replace("U", "T"), set()
    get = lambda i: s[i] if 0 <= i < len(s) else None
    same = lambda i, j: get(i) in OTHER and get(i) == get(j)
    pairs = lambda i, j: get(i) in OTHER and OTHER[get(i)] == get(j)
    for i in range(len(s)):
        for j in range(len(s)):
            if i < j and same(i, j) and not same(i - 1, j - 1):
                n = 1
                while same(i + n, j + n):
                    n += 1
                if n >= least:
                    found.add(("direct", i + 1, j + 1, n))
            if pairs(i, j) and not pairs(i - 1, j + 1):  # j is where the second stretch ends
                n = 1
                while pairs(i + n, j - n):
                    n += 1
                if n >= least and i <= j - n + 1:
                    found.add(("inverted", i + 1, j - n + 2, n))
    return found


def test_same_repeats_as_comparing_all_places(spark):
    rnd = random.Random(1)
    seqs = ["TTGACCAAAGGTCTT", "GAATTC", "", None, "ACG", "A" * 30, "acgu" * 9, "NNNNNNNNNN", "ACGTNACGTNACGT", "AT" * 12 + "-" + "AT" * 5]
    seqs += ["".join(rnd.choices("ACGTN", [9, 9, 9, 9, 1], k=rnd.randint(20, 150))) for _ in range(15)]
    long = "".join(rnd.choices("ACGT", k=1400))
    rows = [(i, s, "x") for i, s in enumerate(seqs)] + [(1, "GAATTC", "x")]
    df = spark.createDataFrame(rows, "id int, seq string, length string").repartition(3)
    got = [tuple(r) for r in repeats(df, ["id"], min_length=4).collect()]
    want = {(i, *r) for i, s in enumerate(seqs) if s for r in brute(s, 4)}
    assert len(got) == len(set(got)) and set(got) == want
    assert (0, "inverted", 3, 10, 4) in want and (1, "inverted", 1, 1, 6) in want
    one = spark.createDataFrame([(1, long + long[300:500])], "id int, seq string")
    assert {tuple(r)[1:] for r in repeats(one, ["id"], min_length=9).collect()} == brute(long + long[300:500], 9)
    assert repeats(df.limit(0), ["id"]).collect() == []


def test_repeats_of_stored_sequences(spark, sf0001):
    rows = sequence_repeats(spark, sf0001)
    assert rows.columns == ["file_id", "record_no", "kind", "start1", "start2", "length"]
    assert rows.where("length < 10 or start1 > start2").count() == 0 < rows.count()


def test_only_words_that_stand_again_leave_their_sequence():
    rnd = random.Random(2)
    for length in (4, 33, 70):
        part = "".join(rnd.choices("ACGT", k=length + 1))
        seq = part + "N" + "".join(rnd.choices("ACGT", k=300)) + part[1:] + "-" + "".join(OTHER[c] for c in reversed(part))
        turned, at, word, _, _ = word_places(seq, length)
        strands = seq, "".join(OTHER.get(c, "-") for c in reversed(seq))
        texts = [strands[t][i - 1:i - 1 + length] for t, i in zip(turned.tolist(), at.tolist())]
        every = [s[i:i + length] for s in strands for i in range(len(s) - length + 1)]
        assert sorted(texts) == sorted(w for w in every if set(w) <= set("ACGT") and w in strands[0] and every.count(w) > 1)
        assert len(set(zip(texts, word.tolist()))) == len(set(texts)) == len(set(word.tolist()))
