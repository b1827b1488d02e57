"""Removal of repeated passages.

Two kinds of passages go wherever an earlier place in the collection holds the same bytes:

* Passages of whole lines with more than ``MOST_WORDS`` words, a single long line included.
  Each line with words starts the shortest stretch that has so many words and ends another
  one.  A longer passage is made up of such stretches, so all of it goes, to the line.
* Chunks of two lines or more, however short.  A chunk ends where a hash rolled over the last
  ``WINDOW`` line hashes hits one value in ``mean_lines``, so boundaries depend on the lines
  around them alone, also after lines were added before them.

Everything runs as Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.llm.common import once, read, stored

WINDOW = 2
MOST_WORDS = 50
_SHIFT = 1 << 31


def _chunk_ends(lines: Column, mean_lines: int) -> Column:
    """The places of the last line of each chunk, after a -1."""

    def ends(hashes: Column) -> Column:
        rolled = lambda i: F.xxhash64(*(hashes[i - k] for k in reversed(range(WINDOW))))
        inner = F.filter(F.sequence(F.lit(WINDOW - 1), F.size(hashes)), lambda i: (i < F.size(hashes) - 1) & (F.pmod(rolled(i), F.lit(mean_lines)) == 0))
        return F.concat(F.array(F.lit(-1)), F.when(F.size(hashes) > WINDOW, inner).otherwise(F.array().cast("array<int>")), F.array(F.size(hashes) - 1))

    return once(F.transform(lines, lambda line: F.xxhash64(line)), ends)


def chunk_lines(text: Column, mean_lines: int = 4) -> Column:
    """The text's chunks in order, as ``array<struct<n_lines, chunk>>``; joined by line feeds
    they give the text again.  NULL stays NULL."""

    def cut(lines: Column) -> Column:
        def between(e: Column) -> Column:
            pairs = F.zip_with(F.slice(e, F.lit(1), F.size(e) - 1), F.slice(e, F.lit(2), F.size(e) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
            return F.transform(pairs, lambda p: F.struct(
                (p.b - p.a).alias("n_lines"), F.array_join(F.slice(lines, p.a + 2, p.b - p.a), "\n").alias("chunk")))

        return once(_chunk_ends(lines, mean_lines), between)

    return F.when(text.isNotNull(), once(F.split(text, "\n", -1), cut))


def _stretch(first: Column, last: Column) -> Column:
    """The lines from ``first`` to ``last`` as one number, ordered by the first."""
    return first.cast("bigint") * _SHIFT + (last - first + 1)


def _wordy_stretches(lines: Column, most: int) -> Column:
    """For each line with words the shortest stretches from it on and up to it that have more
    than ``most`` words, as ``array<bigint>``."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(most.bit_length()))))

    def found(own: Column) -> Column:
        # Running totals by doubling; ``own`` has the place and the words of lines with words.
        doubling = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda s: s < F.size(own))
        totals = F.aggregate(doubling, F.transform(own, lambda x: x.n), lambda t, s: F.transform(t, lambda x, i: x + F.when(i >= s, F.get(t, i - s)).otherwise(0)))

        def both(total: Column) -> Column:
            before = lambda i: F.get(total, i) - F.get(own, i).n
            # So many lines have ``most`` words at most; the next one goes beyond.
            down = lambda i: F.aggregate(steps, i - 1, lambda at, s: F.when(
                (at + s < F.size(own)) & (F.get(total, at + s) - before(i) <= most), at + s).otherwise(at)) + 1
            up = lambda i: F.aggregate(steps, i + 1, lambda at, s: F.when(
                (at >= s) & (F.get(total, i) - before(at - s) <= most), at - s).otherwise(at)) - 1
            place = lambda i: F.get(own, i).at
            # A place outside the text gives NULL: too few words are left on that side.
            pairs = F.transform(own, lambda x, i: F.array(_stretch(x.at, place(down(i))), _stretch(place(up(i)), x.at)))
            return F.filter(F.flatten(pairs), lambda r: r.isNotNull())

        return once(totals, both)

    counted = F.transform(lines, lambda line, i: F.struct(i.alias("at"), F.regexp_count(line, F.lit(r"\S+")).alias("n")))
    return once(F.filter(counted, lambda x: x.n > 0), found)


def passages(text: Column, mean_lines: int = 4, most_words: int = MOST_WORDS) -> Column:
    """The stretches of lines to look for elsewhere, as ``array<struct<lines, digest>>``.  The
    SHA-256 digest of a stretch stands for its bytes."""

    def found(lines: Column) -> Column:
        chunks = once(_chunk_ends(lines, mean_lines), lambda e: F.filter(F.zip_with(
            F.slice(e, F.lit(1), F.size(e) - 1), F.slice(e, F.lit(2), F.size(e) - 1), lambda a, b: F.when(b - a > 1, _stretch(a + 1, b))), lambda r: r.isNotNull()))
        digest = lambda r: F.unhex(F.sha2(F.array_join(F.slice(lines, (r / _SHIFT).cast("int") + 1, (r % _SHIFT).cast("int")), "\n").cast("binary"), 256))
        return F.transform(F.array_distinct(F.concat(chunks, _wordy_stretches(lines, most_words))), lambda r: F.struct(r.alias("lines"), digest(r).alias("digest")))

    return once(F.split(text, "\n", -1), found)


def repeated_lines(docs: DataFrame, key: str, text: str, mean_lines: int = 4, most_words: int = MOST_WORDS) -> DataFrame:
    """Per text the places of the lines to remove: ``_key, _text_hash, _again array<int>``.

    The first of equal passages is the one in the smallest ``key``, then the earliest.
    """
    known = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("_key"), F.xxhash64(text).alias("_text_hash"), F.explode_outer(passages(F.col(text), mean_lines, most_words)).alias("_p"))
    # The outer kind, as Spark works out the array of the other one again to filter by its size.
    found = known.where("_p is not null").select(F.struct("_key", "_text_hash", F.col("_p.lines").alias("_lines")).alias("_at"), F.col("_p.digest").alias("_digest"))
    first = found.groupBy("_digest").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last")).where("_first < _last")
    # Written first, so that a passage which many texts hold can be joined in several tasks.
    again = found.join(stored(first.drop("_last"), "first-passages"), "_digest").where("_at > _first").select("_at.*")
    start = F.floor(F.col("_lines") / _SHIFT).cast("int")
    places = F.sequence(start, start + (F.col("_lines") % _SHIFT).cast("int") - 1)
    return again.groupBy("_key", "_text_hash").agg(F.array_distinct(F.flatten(F.collect_list(places))).alias("_again"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", mean_lines: int = 4, most_words: int = MOST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and the number of lines cut in ``n_cut``.

    All rows stay, also those left with an empty text; NULL texts stay NULL.  Rows equal in
    ``key`` and ``text`` count as one text, so neither loses what the other holds.
    """
    again = repeated_lines(docs, key, text, mean_lines, most_words)
    found = docs.withColumn("_row_hash", F.xxhash64(text)).join(
        again, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_row_hash") == F.col("_text_hash")), "left")

    def cleaned(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_again"))
        return once(left, lambda kept: F.struct(
            F.array_join(F.transform(kept, lambda i: lines[i]), "\n").alias("text"), (F.size(lines) - F.size(kept)).alias("n_cut")))

    clean = F.when(F.col("_again").isNotNull(), once(F.split(text, "\n", -1), cleaned))
    others = [c for c in docs.columns if c not in (text, "n_cut")]
    return found.withColumn("_clean", clean).select(
        *others, F.coalesce("_clean.text", text).alias(text), F.coalesce("_clean.n_cut", F.lit(0)).alias("n_cut"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without passages that an earlier place already holds."""
    return drop_repeated_lines(read(spark, base_dir, "documents").select("doc_id", "text"))
