"""Biological sequence records: length, symbol counts, GC share and motif counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Nucleotide symbols counted individually; anything else is counted as other.
NUCLEOTIDES = ("A", "C", "G", "T")
# Numbers of the symbols by character code, each with its complement adding up to 3.
NO_SYMBOL = 4
SYMBOLS = np.full(256, NO_SYMBOL, dtype=np.int8)
SYMBOLS[[ord(c) for c in NUCLEOTIDES]] = range(4)


def _count_char(seq, ch: str):
    return F.length(seq) - F.length(F.replace(seq, F.lit(ch), F.lit("")))


def sequence_stats(seqs: DataFrame, motif: str, alphabet: Sequence[str] = NUCLEOTIDES,
                   key: str = "seq_id", col: str = "seq") -> DataFrame:
    """Per record: length, symbol counts (as a map, plus ``other``), GC percentage and the
    number of ``motif`` occurrences without overlap (leftmost first) and with overlap.

    All counts are column expressions over the whole sequence, so no record is
    exploded into characters.
    """
    s = F.upper(F.col(col))
    counts = F.create_map(*[x for ch in alphabet for x in (F.lit(ch), _count_char(s, ch))])
    known = sum((_count_char(s, ch) for ch in alphabet), F.lit(0))
    # a zero-width look-ahead matches at every start position, so overlaps are counted
    overlapping = F.regexp_count(s, F.lit(f"(?={_escape(motif.upper())})"))
    gc = _count_char(s, "G") + _count_char(s, "C")
    return seqs.select(
        key,
        F.length(s).cast("int").alias("length"),
        counts.alias("symbol_counts"),
        (F.length(s) - known).cast("int").alias("other"),
        F.when(F.length(s) > 0, 100.0 * gc / F.length(s)).alias("gc_pct"),
        F.lit(motif.upper()).alias("motif"),
        F.regexp_count(s, F.lit(_escape(motif.upper()))).cast("int").alias("motif_count"),
        overlapping.cast("int").alias("motif_count_overlapping"),
    )


def _escape(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in text)


def complement_and_translate(seqs: DataFrame, col: str = "seq") -> DataFrame:
    """Complement, reverse complement and RNA transcription of each sequence."""
    s = F.upper(F.col(col))
    comp = F.translate(s, "ACGT", "TGCA")
    return seqs.select("*", comp.alias("complement"), F.reverse(comp).alias("reverse_complement"),
                       F.translate(s, "T", "U").alias("rna"))


def hamming(a: str, b: str) -> F.Column:
    """Positions where two equal-length sequences differ (NULL when lengths differ)."""
    x, y = F.col(a), F.col(b)
    pos = F.sequence(F.lit(1), F.greatest(F.length(x), F.lit(1)))
    diff = F.size(F.filter(pos, lambda i: F.substring(x, i, 1) != F.substring(y, i, 1)))
    return F.when(F.length(x) == F.length(y), F.when(F.length(x) == 0, F.lit(0)).otherwise(diff))


def anagram_groups(words: DataFrame, col: str = "word") -> DataFrame:
    """Words with the same sorted letters, in groups of two or more distinct words."""
    key = F.array_join(F.array_sort(F.split(F.lower(F.col(col)), "")), "")
    g = words.select(F.lower(F.col(col)).alias("w"), key.alias("key")).distinct().groupBy("key").agg(
        F.array_sort(F.collect_list("w")).alias("words"))
    return g.where(F.size("words") >= 2)


# The standard genetic code: DNA codon -> amino acid letter ('*' marks a stop codon).
GENETIC_CODE = {
    "TTT": "F", "TTC": "F", "TTA": "L", "TTG": "L", "CTT": "L", "CTC": "L", "CTA": "L", "CTG": "L",
    "ATT": "I", "ATC": "I", "ATA": "I", "ATG": "M", "GTT": "V", "GTC": "V", "GTA": "V", "GTG": "V",
    "TCT": "S", "TCC": "S", "TCA": "S", "TCG": "S", "CCT": "P", "CCC": "P", "CCA": "P", "CCG": "P",
    "ACT": "T", "ACC": "T", "ACA": "T", "ACG": "T", "GCT": "A", "GCC": "A", "GCA": "A", "GCG": "A",
    "TAT": "Y", "TAC": "Y", "TAA": "*", "TAG": "*", "CAT": "H", "CAC": "H", "CAA": "Q", "CAG": "Q",
    "AAT": "N", "AAC": "N", "AAA": "K", "AAG": "K", "GAT": "D", "GAC": "D", "GAA": "E", "GAG": "E",
    "TGT": "C", "TGC": "C", "TGA": "*", "TGG": "W", "CGT": "R", "CGC": "R", "CGA": "R", "CGG": "R",
    "AGT": "S", "AGC": "S", "AGA": "R", "AGG": "R", "GGT": "G", "GGC": "G", "GGA": "G", "GGG": "G",
}


def translate_codons(seqs: DataFrame, col: str = "seq") -> DataFrame:
    """Protein translation of each sequence in frame 1 (unknown codons give ``X``), and the
    pieces between stop codons."""
    code = F.create_map(*[x for k, v in GENETIC_CODE.items() for x in (F.lit(k), F.lit(v))])
    s = F.upper(F.col(col))
    n = F.floor(F.length(s) / 3).cast("int")
    starts = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    aa = F.transform(starts, lambda i: F.coalesce(F.element_at(code, F.substring(s, i * 3 + 1, 3)), F.lit("X")))
    protein = F.array_join(aa, "")
    return seqs.select("*", protein.alias("protein"), F.filter(F.split(protein, r"\*"), lambda p: p != "").alias("peptides"))


def lcs_length(a: str, b: str) -> int:
    """Longest common subsequence length (the match-only global alignment score), by the
    bit-parallel recurrence ``V = (V + U) | (V - U)`` with ``U = V & match(c)``."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    m = len(b)
    full = (1 << m) - 1
    masks: dict[str, int] = {}
    for i, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    v = full
    for ch in a:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return m - bin(v).count("1")


@pandas_udf(T.IntegerType())
def _lcs_udf(x: pd.Series, y: pd.Series) -> pd.Series:
    return pd.Series([None if p is None or q is None else lcs_length(p.upper(), q.upper()) for p, q in zip(x, y)],
                     dtype="Int64")


def compare_sequences(pairs, a: str = "seq_a", b: str = "seq_b", k: int = 3):
    """Per pair: Hamming distance (equal lengths), alignment score (LCS length) and the
    number of distinct shared k-mers."""
    def kmers(c):
        s = F.upper(F.col(c))
        starts = F.when(F.length(s) >= k, F.sequence(F.lit(1), F.length(s) - k + 1)).otherwise(F.array().cast("array<int>"))
        return F.array_distinct(F.transform(starts, lambda i: F.substring(s, i, k)))

    return pairs.select("*", hamming(a, b).alias("hamming"), _lcs_udf(F.col(a), F.col(b)).alias("alignment_score"),
                        F.size(F.array_intersect(kmers(a), kmers(b))).alias("shared_kmers"))


def sequence_records(files):
    """``(file_id, record, seq_id, seq)`` of every record in the files' text.  A record begins at
    a line that starts with ``>``; blank lines and line ends are no part of a sequence."""
    text = F.concat(F.lit("\n"), F.regexp_replace("content", "\r", ""))
    parts = files.select("file_id", F.posexplode(F.split(text, "\n>")).alias("record", "r")).where("record > 0")
    head = F.split("r", "\n", 2)
    return parts.select("file_id", "record", F.regexp_extract(head[0], r"^\S*", 0).alias("seq_id"),
                        F.regexp_replace(F.coalesce(F.get(head, F.lit(1)), F.lit("")), r"\s", "").alias("seq"))


def laboratory_sequence_stats(spark, base_dir: str, motif: str = "ATA"):
    """Statistics of every record in the laboratory's sequence files."""
    from gearbox.plans.common import table

    records = sequence_records(table(spark, base_dir, "sequence_files")).withColumn("_at", F.struct("file_id", "record", "seq_id"))
    return sequence_stats(records, motif, key="_at").select("_at.*", "*").drop("_at")


def sequence_proteins(spark, base_dir: str, min_length: int = 20):
    """Proteins that each stored sequence codes for, as pieces between stop codons, longer than
    ``min_length``: candidates for a search in protein databases."""
    from gearbox.plans.common import table

    records = sequence_records(table(spark, base_dir, "sequence_files"))
    dna = F.translate(F.upper("seq"), "U", "T")
    whole = translate_codons(records.select("file_id", "record", dna.alias("seq")))
    pieces = whole.select("file_id", F.col("record").alias("record_no"), F.posexplode(F.split("protein", r"\*")).alias("piece_no", "protein"))
    return pieces.where(F.length("protein") > min_length).select(
        "file_id", "record_no", (F.col("piece_no") + 1).alias("piece_no"), "protein", F.length("protein").alias("n_amino"))


def word_places(sequence: str, length: int) -> tuple[np.ndarray, ...]:
    """Where words of ``length`` symbols begin that stand again in the sequence or, ``turned``, in
    its reverse complement: ``turned``, the place from 1, a number for the word, and the symbols
    before and after it."""
    own = SYMBOLS[np.frombuffer(sequence.encode("ascii", "replace"), dtype=np.uint8)]
    gap = np.array([NO_SYMBOL], dtype=np.int8)
    both = np.concatenate([gap, own, gap, np.where(own < NO_SYMBOL, 3 - own, own)[::-1], gap])
    width = min(length, 31)  # as many symbols as a 64-bit number holds
    word = np.zeros(max(len(both) - width + 1, 0), dtype=np.int64)
    for i in range(width):
        word = word * 4 + (both[i:i + len(word)] & 3)
    while width < length:
        step = min(width, length - width)
        short = np.unique(word, return_inverse=True)[1]
        word, width = short[:-step] * len(short) + short[step:], width + step
    gaps = np.concatenate([[0], np.cumsum(both == NO_SYMBOL)])
    at = np.flatnonzero(gaps[length:] == gaps[:-length])
    _, kind, n = np.unique(word[at], return_inverse=True, return_counts=True)
    turned = at > len(own)
    again = (n > 1) & (np.bincount(kind[~turned], minlength=len(n)) > 0)
    at, turned, kind = (x[again[kind]] for x in (at, turned, kind))
    return turned, at - turned * (len(own) + 1), kind, both[at - 1], both[at + length]


def repeated_words(seq: Column, length: int) -> Column:
    """The places that ``word_places`` finds in each sequence (upper case, not NULL)."""
    kind = pa.struct([("turned", pa.bool_()), ("at", pa.int32()), ("word", pa.int64()), ("before", pa.int8()), ("after", pa.int8())])

    @F.arrow_udf("array<struct<turned boolean, at int, word bigint, before tinyint, after tinyint>>")
    def found(seqs: pa.Array) -> pa.Array:
        rows = [word_places(s.as_py(), length) for s in seqs]
        ends = np.cumsum([0, *(len(r[0]) for r in rows)])
        columns = [pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*rows), kind)] if rows else [pa.array([], f.type) for f in kind]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(kind)))

    return found(seq)


def repeats(records: DataFrame, key: list[str], seq: str = "seq", min_length: int = 10) -> DataFrame:
    """Stretches of at least ``min_length`` nucleotides that occur again in their sequence, as
    they are (``direct``) or as reverse complement (``inverted``), and can't be made longer.

    Columns: ``key``, ``kind, start1, start2, length``, places from 1.  Case makes no difference
    and U counts as T; other symbols match nothing.  Rows with equal keys should be one record.

    Only words of ``min_length`` symbols that stand more than once in a sequence leave it.  Each
    place is known by the word that begins there and the symbol before it.  Two
    places with equal symbols but different ones before them begin a repeat; so only these
    pairs are formed, as many as there are repeats.  Read backwards, the same gives the
    ends.  With both places shifted alike, beginnings and ends take turns.
    """
    whole = records.select(*key, F.translate(F.upper(seq), "U", "T").alias("_s")).distinct().where(F.length("_s") >= min_length)
    places = whole.select(*key, F.length("_s").alias("_size"), F.explode(repeated_words(F.col("_s"), min_length)).alias("_w"))
    sides = F.array(F.struct(F.lit(False).alias("is_end"), F.col("_w.before").alias("beside")), F.struct(F.lit(True).alias("is_end"), F.col("_w.after").alias("beside")))
    words = places.select(*key, "_size", "_w.turned", "_w.at", "_w.word", F.inline(sides))
    # Symbols that differ from the one beside; no symbol differs from all, itself included.
    others = F.filter(F.array(*map(F.lit, range(NO_SYMBOL + 1))), lambda c: (c == NO_SYMBOL) | (c != F.col("beside")))
    one = words.where("not turned").select(*key, "_size", "word", "is_end", F.col("at").alias("a"), F.explode(others).alias("_other"))
    two = words.select(*key, "word", "is_end", "turned", F.col("at").alias("b"), F.col("beside").cast("int").alias("_other"))
    # Spark guesses sizes from the stored texts, which can be far smaller than their words.
    edges = one.join(two.hint("merge"), [*key, "word", "is_end", "_other"]).where("turned or a < b").select(
        *key, "_size", "turned", (F.col("b") - F.col("a")).alias("shift"), "a", "is_end")

    turns = Window.partitionBy(*key, "turned", "shift").orderBy("a", "is_end")
    found = edges.withColumn("last", F.lead("a").over(turns)).where("not is_end")
    length = F.col("last") - F.col("a") + min_length
    start2 = F.when(F.col("turned"), F.col("_size") - (F.col("a") + F.col("shift")) - length + 2).otherwise(F.col("a") + F.col("shift"))
    return found.select(*key, F.when(F.col("turned"), "inverted").otherwise("direct").alias("kind"), F.col("a").cast("int").alias("start1"),
                        start2.cast("int").alias("start2"), length.cast("int").alias("length")).where("start1 <= start2")


def sequence_repeats(spark, base_dir: str, min_length: int = 10):
    """Repeats inside each stored sequence, where copying slips and strands fold back."""
    from gearbox.plans.common import table

    records = sequence_records(table(spark, base_dir, "sequence_files")).withColumnRenamed("record", "record_no")
    return repeats(records, ["file_id", "record_no"], min_length=min_length)
