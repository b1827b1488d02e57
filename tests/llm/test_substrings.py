import random

import numpy as np

from gearbox.llm import substrings
from gearbox.llm.substrings import common_strings, drop_repeated_strings


def brute(rows: list[tuple], length: int) -> dict:
    seen, out = set(), {}
    for i, text in sorted((i, (t or "").encode()) for i, t in rows):
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            window = text[at:at + length]
            if window in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(window)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out[i] = (len(text), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), kept)
    return out


def test_common_strings_against_comparing_all():
    rng = np.random.default_rng(1)
    for length in (1, 2, 3, 5, 9):
        for _ in range(15):
            data = rng.integers(0, 4, 80)
            data[-1] = 0
            places, group = common_strings(data, length)
            want = {}
            for i in range(80 - length + 1):
                if 0 not in data[i:i + length]:
                    want.setdefault(tuple(data[i:i + length]), set()).add(i)
            got = {}
            for p, g in zip(places.tolist(), group.tolist()):
                got.setdefault(g, set()).add(p)
            assert sorted(map(sorted, got.values())) == sorted(sorted(v) for v in want.values() if len(v) > 1)


def test_same_bytes_as_looking_up_every_string(spark):
    """Texts made up for the test: shared passages, edited copies, runs of one letter."""
    rnd = random.Random(2)
    letters = lambda n: "".join(rnd.choice("abcdeé ") for _ in range(n))
    passages = [letters(n) for n in (99, 100, 101, 150, 400)]
    rows = [(0, None), (1, ""), (2, "x" * 99), (3, "x" * 500), (4, "x" * 150), (5, "xy" * 200)]
    for i in range(10, 90):
        text = letters(rnd.randint(0, 200)).join(rnd.choices(passages, k=rnd.randint(0, 3)) + [letters(30)])
        if rnd.random() < 0.4 and text:
            cut = rnd.randrange(len(text))
            rows.append((200 - i, text[:cut] + "#" + text[cut + 1:]))
        rows.append((i, text))
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_bytes int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_strings(df).collect()}
    want = brute(rows, 100)
    assert {i for i in want if got[i] != want[i]} == set()
    assert drop_repeated_strings(df.limit(0)).collect() == []


def test_texts_around_a_common_passage_need_no_single_task(spark, monkeypatch):
    """Texts made up for the test: one passage in all of them, between letters of their own."""
    rnd = random.Random(3)
    letters = lambda n: "".join(rnd.choice("abcdeé ") for _ in range(n))
    passage = letters(300)
    rows = [(i, letters(rnd.randint(0, 150)) + passage + letters(rnd.randint(0, 150))) for i in range(150)] + [(500, "x" * 400)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)

    def bounded(doc, at, texts, length, compare=substrings.shared_strings):
        assert sum(map(len, texts)) < 8000
        return compare(doc, at, texts, length)

    monkeypatch.setattr(substrings, "shared_strings", bounded)
    want = brute(rows, 100)
    for most in (0, 2000):
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_strings(df, most=most).collect()}
        assert got == want


def test_copies_of_a_passage_dont_gather_in_one_place(spark, monkeypatch):
    """Texts made up for the test: 400 copies of a passage, and runs sent on in small parts."""
    rnd = random.Random(4)
    letters = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    passage = letters(600)
    rows = [(i, passage if i % 4 else letters(300)) for i in range(540)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)

    def bounded(runs, judge=substrings._judged):
        left = runs[(runs["loops"] & substrings.COPY) == 0]
        assert np.unique(left[["hash", "text"]], return_counts=True)[1].max(initial=0) <= 150
        return judge(runs)

    monkeypatch.setattr(substrings, "_judged", bounded)
    want = brute(rows, 100)
    for gathered in (16 << 20, 1000):
        monkeypatch.setattr(substrings, "GATHERED", gathered)
        monkeypatch.setattr(substrings, "byte_slices", lambda texts, limit: [texts.slice(i, 8) for i in range(0, len(texts), 8)])
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_strings(df).collect()}
        assert got == want
