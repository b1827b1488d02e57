"""Groups words with the spelling that most texts use, in steps of one letter.

Of each word all strings with one letter less or one letter replaced are generated and
looked up in small filters of the vocabulary, one for each word length, that every executor
holds.  Only strings that a filter lets through meet the vocabulary itself, in a join that
also removes the few that it let through by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearbox.llm.common import byte_slices, stored
from gearbox.llm.runs import runs_of

# A block of a filter has 64 bits, for two words on average; each word sets up to five, by one
# of these masks.
WORDS_A_BLOCK = 2
MASKS = np.bitwise_or.reduce(np.uint64(1) << np.random.default_rng(0).integers(0, 64, (1 << 12, 5), np.uint64), axis=1)
CHUNK = 1 << 13
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
PAIR = "near string, word string, n bigint"


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a-z or to U+00C0 to U+00FF, which are the byte C3 and one more."""
    letter = (data >= ord("a")) & (data <= ord("z"))
    accented = np.flatnonzero(data == 0xC3)
    letter[accented] = letter[accented + 1] = True
    return letter


def count_words(texts: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``min_length``
    letters that occur ``min_count`` times.  A word is a run of Latin letters up to U+00FF, of
    which only A-Z become lower case; NULL has no words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(pc.fill_null(batch.column(0), ""), 1 << 20):
                words, _, _ = runs_of(part, latin_letters)
                n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                found = pa.RecordBatch.from_arrays([words.dictionary, pa.array(n)], ["word", "n"])
                yield found.filter(pc.greater_equal(pc.utf8_length(words.dictionary), min_length))

    words = texts.select(F.col(text).alias("text")).mapInArrow(counted, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each word length the places of its words, and their letters as a matrix."""
    texts = np.array(words.to_pylist(), dtype=object)
    sizes = np.array([len(t) for t in texts], np.int64)
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        yield at, texts[at].astype(f"U{size}").view(np.uint32).reshape(len(at), size)


def _powers(size: int) -> np.ndarray:
    return np.array([pow(BASE, i, 1 << 64) for i in range(size)], np.uint64)


def _places(sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of words in a filter of so many blocks, from the sums of their letters."""
    mixed = (sums ^ sums >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), MASKS[mixed >> np.uint64(20) & np.uint64(len(MASKS) - 1)]


def _filters(words: DataFrame, blocks: dict[int, int]) -> dict[int, np.ndarray]:
    """The filters, by word length; each executor makes chunks of them."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0)):
                size = letters.shape[1]
                block, bits = _places((letters * _powers(size)).sum(axis=1, dtype=np.uint64), blocks[size])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), size, np.int32)), pa.array(block.view(np.int64) // CHUNK), pa.array(block.view(np.int64) % CHUNK), pa.array(bits.view(np.int64))],
                    ["size", "chunk", "block", "bits"])

    def filled(key: tuple, rows: pa.Table) -> pa.Table:
        chunk = np.zeros(CHUNK, np.int64)
        np.bitwise_or.at(chunk, rows["block"].to_numpy(), rows["bits"].to_numpy())
        return pa.table([pa.array([key[0]]), pa.array([key[1]]), pa.array([chunk.tobytes()])], ["size", "chunk", "bits"])

    rows = words.select("word").mapInArrow(placed, "size int, chunk bigint, block bigint, bits bigint")
    chunks = rows.groupBy("size", "chunk").applyInArrow(filled, "size int, chunk bigint, bits binary")
    found = {size: np.zeros(-(-n // CHUNK) * CHUNK, np.uint64) for size, n in blocks.items()}
    for size, chunk, bits in chunks.toLocalIterator():
        found[size][chunk * CHUNK : (chunk + 1) * CHUNK] = np.frombuffer(bits, np.uint64)
    return found


def _edits(letters: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray], blocks: dict[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``letters`` and the edited words that the filters let through.  A letter is only
    left out at the end of a run of it, and only replaced by a later one, so that each two
    words that are near meet once."""

    def known(sums: np.ndarray, size: int) -> np.ndarray:
        block, bits = _places(sums, blocks[size])
        return filters[size][block] & bits == bits

    size = letters.shape[1]
    powers = _powers(size)
    parts = letters * powers
    sums = np.cumsum(parts, axis=1, dtype=np.uint64)
    for i in range(size):
        if size - 1 in filters:
            shorter = sums[:, i] - parts[:, i] + (sums[:, -1] - sums[:, i]) * np.uint64(UNBASE)
            own = letters[:, i] != letters[:, i + 1] if i + 1 < size else True
            rows = np.flatnonzero(known(shorter, size - 1) & own)
            yield rows, np.delete(letters[rows], i, axis=1)
        order = np.argsort(letters[:, i], kind="stable")
        rest = (sums[:, -1] - parts[:, i])[order]
        for letter, n in zip(alphabet, np.searchsorted(letters[order, i], alphabet)):
            rows = order[:n][known(rest[:n] + letter * powers[i : i + 1], size)]
            edited = letters[rows]
            edited[:, i] = letter
            yield rows, edited


def near_words(words: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Every two words (``word``, ``n``) that differ by one inserted, deleted or replaced
    letter, once: ``word``, ``n``, ``near``, ``near_n``.

    ``words`` holds each word once and is read several times.  Filters take four bytes a
    word; a vocabulary that needs more than ``max_bytes`` is looked up in several parts.
    """
    spark = words.sparkSession
    sizes = words.groupBy(F.length("word").alias("size")).agg(F.count("*").alias("n")).where("size > 0").collect()
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().where("letter <> ''").collect()
    alphabet = np.array(sorted(ord(r.letter) for r in letters), np.uint64)
    parts = max(1, -(-sum(8 * r.n // WORDS_A_BLOCK for r in sizes) // max_bytes))
    blocks = {r["size"]: r.n // (WORDS_A_BLOCK * parts) + 1 for r in sizes}

    def looked_up(held) -> DataFrame:
        def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, matrix in _by_length(batch["word"]):
                    found = [(rows, edits) for rows, edits in _edits(matrix, alphabet, held.value, blocks) if len(rows)]
                    for size in {edits.shape[1] for _, edits in found}:
                        rows = at[np.concatenate([r for r, e in found if e.shape[1] == size])]
                        edits = np.ascontiguousarray(np.concatenate([e for _, e in found if e.shape[1] == size]))
                        near = pa.array(edits.view(f"U{size}").ravel().tolist(), pa.string())
                        yield pa.RecordBatch.from_arrays([near, batch["word"].take(pa.array(rows)), batch["n"].take(pa.array(rows))], ["near", "word", "n"])

        return words.select("word", "n").mapInArrow(edited, PAIR)

    found = None
    for part in range(parts):
        known = words.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == part)
        let_through = looked_up(spark.sparkContext.broadcast(_filters(known, blocks)))
        pairs = let_through.join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        found = pairs if found is None else found.unionByName(pairs)
    return found.select("word", "n", "near", "near_n")


def spelling_groups(words: DataFrame, lead: int = 2) -> DataFrame:
    """Each word's usual spelling, from ``words`` with ``word`` and its count ``n``.

    A word's ``form`` is the commonest word near it (ties: the first in code-point order) if
    that occurs at least ``lead`` times as often, else NULL; ``root`` is what following forms
    leads to, the word itself if it has no form.  ``n_near`` counts the words near it.  Words
    that are NULL are left out, and the counts of repeated rows are added up.
    """
    words = words.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    words = stored(words, "words")
    both = F.explode(F.array(
        F.struct("word", "n", F.col("near").alias("other"), F.col("near_n").alias("other_n")),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    near = near_words(words).select(both.alias("p")).select("p.*").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("top"))
    usual = -F.col("top.n") >= lead * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("top.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, -F.col("top.n")).alias("form_n")), "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles how far a root lies from its word.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        if roots.where("_moved").isEmpty():
            break
        roots = roots.drop("_moved")
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
