import random
import re
from collections import Counter

from gearbox.llm.spellings import count_words, near_words, spelling_groups


def near_by_hand(words):
    """All pairs, compared letter by letter."""
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    return {w: [x for x in words if near(w, x)] for w in words}


def groups_by_hand(n, lead=2):
    near, form, out = near_by_hand(n), {}, set()
    for w, others in near.items():
        top = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = top if top is not None and n[top] >= lead * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def test_groups_equal_all_pairs(spark):
    random.seed(4)
    words = {"".join(random.choice("abé") for _ in range(random.randint(1, 6))) for _ in range(250)} | {"aaaaaa", "zzzzz", "日本"}
    n = {w: 2 ** random.randint(0, 9) for w in words}
    df = spark.createDataFrame(list(n.items()), "word string, n bigint").repartition(5)
    assert {tuple(r) for r in spelling_groups(df).collect()} == groups_by_hand(n)


def test_vocabulary_in_parts(spark):
    words = sorted({f"{i:04}" for i in range(0, 3000, 7)})
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n bigint")
    pairs = [(r.word, r.near) for r in near_words(df, max_bytes=500).collect()]
    expected = {frozenset((w, x)) for w, near in near_by_hand(words).items() for x in near}
    assert len(pairs) == len(expected) and {frozenset(p) for p in pairs} == expected


def test_repeated_rows_nulls_and_other_columns(spark):
    rows = [("colour", 3, "x"), ("colour", 2, None), ("color", 10, "y"), (None, 9, "z"), ("", 4, "z")]
    got = {tuple(r) for r in spelling_groups(spark.createDataFrame(rows, "word string, n int, near string")).collect()}
    assert got == {("colour", "color", "color", 5, 1, 10), ("color", None, "color", 10, 1, None), ("", None, "", 4, 0, None)}
    assert spelling_groups(spark.createDataFrame([], "word string, n int")).collect() == []


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "École école ÉCOLE", "naïve×naïve", "ab", "cd", "Ābcde", "x1y2", "the The THE", "long " * 20000, "日本語 the"]
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts * 3)], "text string, n int").repartition(3)
    got = {r.word: r.n for r in count_words(df, min_length=1, min_count=1).collect()}
    assert got == {w: 3 * n for w, n in counts.items()}
    assert {r.word for r in count_words(df, min_length=3, min_count=9).collect()} == {w for w, n in counts.items() if len(w) > 2 and n > 2}
