"""Packing token sequences into training windows by vector best fit.

An item needs tokens, one document slot and attention work (the square of its length).
All three follow from its length, so items of one length are alike: the placement is
worked out on the histogram of lengths, at most ``tokens`` rows however large the corpus,
and then dealt out to the items in parallel.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.llm.chunks import ChunkTable
from gearbox.llm.common import in_slices, read, stored, tokenizer_file
from gearbox.operators.window import group_index

# Letters that neither lower-casing nor composing turns into anything but one letter.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
COUNTED = pa.struct([("n_tokens", pa.int64()), ("crcs", pa.list_(pa.int64()))])
SLOTS = "_length int, _from bigint, _to bigint, _bin bigint, _copies bigint, _start bigint"


class WordTable:
    """Token ids of texts, as little-endian 32-bit numbers in a row."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        steps = spec.get("pre_tokenizer") or {}
        first = (steps.get("pretokenizers") or [steps])[0]
        # White space is dropped and letters are kept apart from marks: words are independent.
        self.by_word = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") is True \
            and first["pattern"].get("Regex", "").endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        norms = (spec.get("normalizer") or {}).get("normalizers", [])
        self.any_case = any(n.get("type") == "Lowercase" for n in norms)
        self.special = [t["content"].lower() for t in spec.get("added_tokens", [])]
        suffix = spec["model"].get("end_of_word_suffix")
        self.ends = np.array([bool(suffix) and token.endswith(suffix) for token, _ in sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])])
        self.table = ChunkTable(self._segment, (pa.binary(),), max_entries=600_000)

    def _ids(self, texts: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _word_ids(self, words: list[str], together: int = 50) -> list[bytes]:
        """The ids of Latin words, many in a text, which takes half the time of one by one.  Where
        a word ends is seen from its last token."""
        found = self.tokenizer.encode_batch_fast([" ".join(words[i:i + together]) for i in range(0, len(words), together)], add_special_tokens=False)
        ids = np.array(list(chain.from_iterable(e.ids for e in found)), dtype="<u4")
        ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        if len(ends) != len(words):
            return self._ids(words)
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def _segment(self, words: list[str]) -> list[tuple[bytes]]:
        """Words that differ only in closing marks share their letters' ids."""
        known, ids, cut, latin, other = self.table.known, {}, [], [], []
        for word in words:
            letters = word.rstrip(punctuation)
            plain = letters.isalpha()
            pair = (letters, word[len(letters):]) if plain else (word, "")
            cut.append(pair)
            for part in pair:
                if part not in ids:
                    if part in known:
                        ids[part] = known[part][0]
                    else:
                        ids[part] = b""
                        (latin if plain and part is letters and LATIN(part) else other).append(part)
        ids.update(zip(latin, self._word_ids(latin)))
        ids.update(zip(other, self._ids(other)))
        return [(ids[a] + ids[b],) for a, b in cut]

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return self._ids(texts.to_pylist())
        low = pc.ascii_lower(texts)
        if self.any_case and not any(pc.any(pc.match_substring(low, s)).as_py() for s in self.special):
            texts = low
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        return self.table.join(words, (b"",))[0].to_pylist()


@lru_cache(maxsize=2)
def _table(file: str) -> WordTable:
    return WordTable(file)


def count_tokens(text: Column, file: str, end_id: int, piece: int) -> Column:
    """A struct of ``n_tokens``, the text's ids and a closing ``end_id`` together, and ``crcs``,
    a checksum of the ids of each ``piece`` tokens.  NULL counts as an empty text."""
    end = array("I", [end_id]).tobytes()

    def pieces(table: WordTable, texts: pa.Array) -> pa.Array:
        ids = [x + end for x in table.encode(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([len(x) // 4 for x in ids], pa.int64()),
             pa.array([[zlib.crc32(x[i:i + 4 * piece]) for i in range(0, len(x), 4 * piece)] for x in ids], COUNTED[1].type)],
            fields=list(COUNTED))

    @F.arrow_udf("struct<n_tokens bigint, crcs array<bigint>>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(file)
        for batch in batches:
            yield in_slices(batch, lambda texts: pieces(table, texts), COUNTED)

    return counted(text)


@dataclass(frozen=True)
class Capacity:
    """What one bin holds.  ``None`` leaves documents or attention work unlimited."""

    tokens: int
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=np.int64)


def plan_bins(histogram: Sequence[tuple[int, int]], capacity: Capacity, rule: str = "residual",
              weights: Sequence[float] = (1.0, 0.05, 0.05)) -> list[tuple]:
    """Where the items of each length go, longest first: rows as in ``SLOTS``.

    Among the open bins that hold an item under every capacity, ``residual`` takes the one
    left with the smallest weighted norm of what remains, ``dot`` the one whose free
    capacity has the largest weighted dot product with the item.  Bins with equal contents
    are kept as one entry with a count, so the work follows the number of lengths.  An item
    that exceeds a capacity on its own raises ``ValueError``.
    """
    full, weight = capacity.vector(), np.asarray(weights, dtype=float)
    free = np.empty((0, 3), dtype=np.int64)  # of each group of equal bins
    first, count = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    bins, slots, todo = 0, [], sorted(((n, k) for n, k in histogram if k), reverse=True)
    for length, left in todo:
        need = np.array([length, 1, length**2], dtype=np.int64)
        if (need > full).any():
            raise ValueError(f"an item of {length} tokens exceeds the capacity of a bin")
        rank, keep = 0, free[:, 0] >= todo[-1][0]
        free, first, count = free[keep], first[keep], count[keep]
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if len(fits):
                room = free[fits]
                score = -(((room - need) / full) ** 2 @ weight) if rule == "residual" else (room / full * (need / full)) @ weight
                at = int(fits[np.argmax(score)])
                room, start, n = free[at], int(first[at]), int(count[at])
            else:
                at, room, start, n = None, full, bins, left
            copies = min(left, int((room // need).min()))
            used = min(n, left // copies)
            slots.append((length, rank, rank + used * copies, start, copies, int(full[0] - room[0])))
            rank, left = rank + used * copies, left - used * copies
            changed = (room - copies * need, start, used)
            if at is None:
                bins += used
                free, first, count = np.vstack([free, changed[0]]), np.append(first, start), np.append(count, used)
            elif used == n:
                free[at] = changed[0]
            else:
                first[at], count[at] = start + used, n - used
                free, first, count = np.vstack([free, changed[0]]), np.append(first, start), np.append(count, used)
    return slots


def pack(items: DataFrame, key: str, length: str, capacity: Capacity, rule: str = "residual") -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: the bin and the place in it.

    Items of a bin follow one another without a gap.  ``length`` must be positive, and
    ``key`` (a column) identifies an item, which makes the result repeatable.  Only the
    counts per length pass through the driver.
    """
    histogram = [tuple(r) for r in items.groupBy(length).count().collect()]
    slots = items.sparkSession.createDataFrame(plan_bins(histogram, capacity, rule), SLOTS)
    ranked = group_index(items, [length], key, out="_rank")
    at = F.col("_rank") - F.col("_from")
    hit = (F.col(length) == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return ranked.join(slots, hit).select(
        *[ranked[c] for c in items.columns],
        (F.col("_bin") + F.floor(at / F.col("_copies"))).cast("bigint").alias("sequence_id"),
        (F.col("_start") + at % F.col("_copies") * F.col(length)).cast("bigint").alias("offset"),
    )


def packed_documents(docs: DataFrame, file: str, tokens: int = 4096, end_id: int = 1, documents: int | None = None,
                     attention: int | None = None, rule: str = "residual") -> DataFrame:
    """Every document's tokens, closed by ``end_id``, laid into windows of ``tokens`` tokens.

    Only documents longer than a window are cut, into pieces of a full window and a rest.
    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Repeated ``doc_id`` values stay separate documents; NULL texts hold the end id alone.
    """
    counted = docs.select("doc_id", count_tokens(F.col("text"), file, end_id, tokens).alias("t"))
    pieces = counted.select("doc_id", F.col("t.n_tokens").alias("n"), F.posexplode("t.crcs").alias("piece", "ids_crc32"))
    start = F.col("piece").cast("bigint") * tokens
    items = stored(pieces.select("doc_id", "piece", start.alias("start"), F.least(F.lit(tokens), F.col("n") - start).alias("length"),
                                 "ids_crc32", F.concat_ws(" ", "doc_id", "piece").alias("_item")), "packing")
    return pack(items, "_item", "length", Capacity(tokens, documents, attention), rule).drop("_item")


def document_sequences(spark: SparkSession, base_dir: str, file: str | None = None) -> DataFrame:
    """All documents packed into as few training sequences of 4,096 tokens as possible."""
    return packed_documents(read(spark, base_dir, "documents"), file or tokenizer_file("word_bpe_49k.json"))
