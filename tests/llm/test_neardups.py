import random
import re

import numpy as np
import pytest

from gearbox.llm import neardups
from gearbox.llm.components import components
from gearbox.llm.neardups import linked, near_duplicates


def brute(rows: list[tuple], words: int, percent: int) -> dict:
    """Every pair compared, components by repeated merging."""
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def corpus(seed: int) -> list[tuple]:
    """Random words made up for the test, with copies edited in none to a fifth of their words."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(4))
    texts = [None, "", " \n", "one", "One", "one two", "one two three", "ONE two three", "é É", "É É"]
    for _ in range(8):
        base = [word() for _ in range(rnd.randint(30, 200))]
        for _ in range(rnd.choice((1, 2, 40))):
            copy = [word() if rnd.random() < rnd.choice((0, 0.01, 0.02, 0.05)) else w for w in base]
            texts.append(rnd.choice((" ", "\n", "  ")).join(copy))
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, neardups.BLOCK), (5, 80, 2000)])
def test_same_components_as_comparing_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(neardups, "BLOCK", block)
    rows = corpus(words)
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df, words=words, percent=percent).collect()}
    assert got == brute(rows, words, percent)


def test_links_of_random_sets():
    rnd = np.random.default_rng(1)
    for _ in range(30):
        base = rnd.choice(10_000, 60, replace=False)
        sets = [np.unique(np.where(rnd.random(60) < rnd.choice([0, 0.03, 0.1, 0.3]), rnd.integers(0, 10**9, 60), base)).astype(np.uint64) for _ in range(25)]
        label = list(range(25))
        for a, b in linked(sets, 85):
            label = [label[a] if x == label[b] else x for x in label]
        want = list(range(25))
        for a in range(25):
            for b in range(a):
                n = len(np.intersect1d(sets[a], sets[b]))
                if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n):
                    want = [want[a] if x == want[b] else x for x in want]
        assert len({*zip(label, want)}) == len(set(label)) == len(set(want))


def test_long_chain_and_missing_keys(spark):
    ids = random.Random(1).sample(range(1000), 200)
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    assert {r.component for r in components(chain, "a", "b").collect()} == {min(ids)}
    df = spark.createDataFrame([(None, "a b c d e"), (1, "a b c d e")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(df).collect()} == {(None, None, True), (1, 1, True)}
    assert near_duplicates(df.limit(0)).collect() == []
