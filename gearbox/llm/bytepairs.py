"""Byte-level BPE encoding by a finite-state transducer, and decoding as a stream.

A text is split into words, and each word's bytes run through a transducer.  Its state holds
every way in which the bytes since the last certain token may still end: the tokens so far,
and the beginning of the next one.  A token leaves as soon as all ways agree on it, which is
at most a few bytes later.  States and their steps are worked out when a word first needs
them, then kept.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.llm.common import in_slices, read, tokenizer_file

SPACE, LETTER, NUMBER, OTHER, EDGE = range(5)
# Endings that are words of their own after a letter, a number or a line's beginning.
ENDINGS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
NONE, END = -1, 256


class Transducer:
    """Words to tokens by the ranks of one vocabulary, which must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int], max_steps: int = 400_000):
        self.ranks, self.max_steps = ranks, max_steps
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.child: dict[int, int] = {}
        self.token, self.inner = [NONE], [True]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.inner[node] = True
                node = self.child.setdefault(node << 8 | byte, len(self.token))
                if node == len(self.token):
                    self.token.append(NONE)
                    self.inner.append(False)
            self.token[node] = rank
        self.edges: tuple[dict, dict] = {}, {}
        self.met: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        """Only the start remains: no token is certain and nothing has been read."""
        start = (NONE, ((0, ()),))
        self.states, self.number = [start], {start: 0}
        # Steps by state and next byte: their keys in order, their numbers, and what each leads to.
        self.keys, self.numbers = np.full(1, -1), np.zeros(1, np.int32)
        self.after, self.certain = np.zeros(1, np.int64), pa.array([[]], pa.list_(pa.int32()))

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes a token of several bytes."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            i = joined.index(min(joined))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int, float]]:
        """What stands at a token's left (0) or right (1) end while it is being merged: each
        part, with the ranks between which it stands there."""
        if token not in self.edges[side]:
            part, until, found = self.bytes_of[token], float("inf"), []
            while len(part) > 1:
                found.append((part, self.ranks[part], until))
                part, until = self._halves(part)[side], self.ranks[part]
            self.edges[side][token] = [*found, (part, NONE, until)]
        return self.edges[side][token]

    def _apart(self, left: int, right: int) -> bool:
        """Whether no merge ever crosses the border between two neighbouring tokens.  Of equal
        ranks the leftmost merges first."""
        if left == NONE:
            return True
        if (left, right) not in self.met:
            self.met[left, right] = not any(
                rank is not None and max(rank, a_from, b_from) < a_until and max(rank, a_from, b_from) <= b_until
                for a, a_from, a_until in self._edge(left, 1)
                for b, b_from, b_until in self._edge(right, 0)
                for rank in (self.ranks.get(a + b),))
        return self.met[left, right]

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after one more byte, and the tokens that are certain from then on."""
        before, ways = self.states[state]
        if byte == END:
            return 0, ways[-1][1]
        open_ways, whole = [], None
        for node, tokens in ways:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token[node]
            if whole is None and token != NONE and self._apart(tokens[-1] if tokens else before, token):
                whole = (0, (*tokens, token))
            if self.inner[node]:
                open_ways.append((node, tokens))
        open_ways.append(whole)
        certain = commonprefix([tokens for _, tokens in open_ways])
        if certain:
            before = certain[-1]
            open_ways = [(node, tokens[len(certain):]) for node, tokens in open_ways]
        if all(tokens for _, tokens in open_ways):
            before = NONE
        after = (before, tuple(open_ways))
        number = self.number.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        return number, certain

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the steps with these keys; those that are new are worked out first."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        new = np.unique(keys[self.keys[at] != keys])
        if len(new):
            after, certain = zip(*(self._step(key >> 9, key & 511) for key in new.tolist()))
            place = np.searchsorted(self.keys, new)
            self.numbers = np.insert(self.numbers, place, np.arange(len(new), dtype=np.int32) + len(self.after))
            self.keys = np.insert(self.keys, place, new)
            self.after = np.append(self.after, after)
            self.certain = pa.concat_arrays([self.certain, pa.array(certain, self.certain.type)])
            at = np.searchsorted(self.keys, keys)
        return self.numbers[at]

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """The tokens of each word.  All words advance together, a byte at a time."""
        if len(self.after) > self.max_steps:
            self._forget()
        offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1, 4 * words.offset).astype(np.int64)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        begin, sizes = offsets[:-1][order], sizes[order]
        # A word has a step for each byte and one for its end.
        bounds = offsets - offsets[0] + np.arange(len(offsets))
        steps, state = np.empty(bounds[-1], np.int32), np.zeros(len(words), np.int64)
        for i in range(sizes[0] + 1 if len(words) else 0):
            n, going = np.searchsorted(-sizes, (-i, -i - 1), "right")
            signs = np.full(n, END)
            signs[:going] = data[begin[:going] + i]
            step = self._find(state[:n] << 9 | signs)
            steps[bounds[order[:n]] + i] = step
            state[:n] = self.after[step]
        tokens = self.certain.take(pa.array(steps))
        return pa.ListArray.from_arrays(tokens.offsets.take(pa.array(bounds)), tokens.values)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of every code point: white space, letter, number or other."""
    import regex

    every = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(every), OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def split_words(texts: Iterable[str]) -> tuple[pa.BinaryArray, np.ndarray]:
    """The words of all texts, and how many each text has.

    A word is a run of letters, numbers or other signs, with one blank before it if there is
    one, or a run of white space up to that blank; ``ENDINGS`` stand alone.
    """
    texts = [*texts, ""]
    joined = "\n".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    data = np.frombuffer(joined.encode(), np.uint8)
    kinds = _kinds()[points]
    edges = np.cumsum([len(t) + 1 for t in texts[:-1]], dtype=np.int64) - 1
    kinds[edges] = EDGE
    starts = np.ones(len(points), bool)
    starts[1:] = kinds[1:] != kinds[:-1]
    spaces = kinds == SPACE
    # The last of several white-space signs stands alone, or with the word after it if it is a blank.
    last = np.flatnonzero(spaces[:-1] & (kinds[1:] != SPACE) & (kinds[1:] != EDGE))
    starts[last] = True
    starts[last[points[last] == ord(" ")] + 1] = False
    marks = np.flatnonzero(starts & (points == ord("'")))
    for ending in ENDINGS:
        at = marks[marks + len(ending) < len(points)]
        for i, sign in enumerate(ending[1:], 1):
            at = at[points[at + i] == ord(sign)]
        starts[at + 1] = False
        starts[at + len(ending)] = True
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    begin = np.flatnonzero(starts)
    offsets = np.append(lead[begin], len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    own = kinds[begin] != EDGE
    return words.filter(pa.array(own)), np.bincount(np.searchsorted(edges, begin[own]), minlength=len(edges))


class Utf8Stream:
    """Turns bytes that arrive in pieces into text.  It keeps the beginning of a code point
    whose rest is still to come; bytes that can be part of none become U+FFFD."""

    def __init__(self) -> None:
        self.kept = b""

    @staticmethod
    def _open(data: bytes) -> int:
        """How many bytes at the end may begin a code point that isn't complete."""
        for n, byte in enumerate(reversed(data[-3:]), 1):
            if byte >= 0xC0:
                return n if n < (2 if byte < 0xE0 else 3 if byte < 0xF0 else 4) else 0
            if byte < 0x80:
                break
        return 0

    def feed(self, data: bytes) -> str:
        data = self.kept + data
        whole = len(data) - self._open(data)
        self.kept = data[whole:]
        return data[:whole].decode("utf-8", "replace")

    def end(self) -> str:
        rest, self.kept = self.kept, b""
        return rest.decode("utf-8", "replace")


class BytePairs:
    """Encodes and decodes Arrow arrays with the vocabulary of one file of ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = ranks
        known = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array([known.get(i) for i in range(max(known) + 1)], pa.binary())

    @cached_property
    def transducer(self) -> Transducer:
        """Built when a text is encoded first; decoding needs none."""
        return Transducer(self.ranks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; every distinct word of the array runs through once."""
        words, counts = split_words(texts.to_pylist())
        words = words.dictionary_encode()
        ids = self.transducer.encode(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(np.append(0, np.cumsum(counts)))), ids.values)

    def decode(self, ids: pa.ListArray, block: int = 1 << 18) -> pa.Array:
        """The text of each list of ids.  Tokens become bytes block by block, wherever a block ends."""
        bounds, texts, parts, stream = ids.offsets.to_numpy(), [], [], Utf8Stream()
        for at in range(bounds[0], max(bounds[-1], bounds[0] + 1), block):
            tokens = self.tokens.take(ids.values[at : min(at + block, bounds[-1])])
            offsets, data = np.frombuffer(tokens.buffers()[1], np.int32), memoryview(tokens.buffers()[2] or b"")
            while len(texts) < len(ids):
                start, end = bounds[len(texts)], bounds[len(texts) + 1]
                here = slice(offsets[max(start - at, 0)], offsets[min(end - at, len(tokens))])
                parts.append(stream.feed(bytes(data[here])))
                if end > at + block:
                    break
                texts.append("".join([*parts, stream.end()]))
                parts = []
        return pa.array(texts, pa.string())


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> BytePairs:
    return BytePairs(path)


def encode_bytes(text: Column, ranks: str) -> Column:
    """The ids of a whole text, as an array; NULL and empty texts have none.

    ``ranks`` is the path of a file with a token (base64) and its rank in each line, which
    every executor can read.  Text that looks like a special token is ordinary text.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            yield in_slices(batch, vocabulary.encode, pa.list_(pa.int32()), limit=1 << 20)

    return encoded(text)


def decode_bytes(ids: Column, ranks: str) -> Column:
    """The text that ids stand for; bytes that are no UTF-8 become U+FFFD, NULL stays NULL."""

    @F.arrow_udf("string")
    def decoded(batch: pa.Array) -> pa.Array:
        return pc.if_else(batch.is_valid(), _vocabulary(ranks).decode(batch), None)

    return decoded(ids)


def packed(ids: Column) -> Column:
    """Ids as bytes, four for each, the lowest first: the form in which token files store them."""

    @F.arrow_udf("binary")
    def stored(batch: pa.Array) -> pa.Array:
        places = pc.multiply(batch.offsets, 4).cast(pa.int32())
        values = batch.values.cast(pa.int32())
        return pa.Array.from_buffers(pa.binary(), len(batch), [None, places.buffers()[1], values.buffers()[1]])

    return stored(ids)


def document_tokens(spark: SparkSession, base_dir: str, ranks: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document, to
    check stored token files against the texts that they were made from."""
    ranks = ranks or tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read(spark, base_dir, "documents").select("doc_id", encode_bytes(F.col("text"), ranks).alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(packed(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(decode_bytes(F.col("ids"), ranks).cast("binary"), 256).alias("decoded_sha256"))
