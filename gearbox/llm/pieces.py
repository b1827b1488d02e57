"""SentencePiece encoding and decoding by a table of distinct marked words.

No piece of the vocabularies meant here has a white-space marker after another character,
so a text can be cut before each run of markers, and each distinct word segmented once.
A line feed that is part of no longer piece allows a further cut before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.llm.chunks import ChunkTable
from gearbox.llm.common import in_slices, read, tokenizer_file

MARK = "▁"
RESULT = pa.struct([("ids", pa.string()), ("decoded", pa.string())])


class PieceTable:
    """Encodes Arrow arrays of texts with one model."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        crossing = any(MARK in p.lstrip(MARK) for p in pieces)
        # The cuts also need a marker in front of every text, and a model that keeps white space.
        self.separable = not crossing and self.model.normalize(" a  a ") == f"{MARK * 2}a{MARK * 2}a{MARK}"
        self.mark_id = self.model.piece_to_id(MARK)
        self.by_line = not any("\n" in p for p in pieces)
        self.cut = re.compile(f"{MARK}+[^{MARK}\n]*|\n[^{MARK}\n]*" if self.by_line else f"{MARK}+[^{MARK}]*")
        self.table = ChunkTable(self._segment, (pa.string(), pa.string()))

    def _segment(self, chunks: list[str]) -> list[tuple[str, str]]:
        """Chunks come without their first marker; the model puts it back.  A chunk that
        starts at a line feed has none, so that marker's id goes again."""
        ids = self.model.encode(chunks, num_threads=1)
        ids = [[self.mark_id] if not c else x[1:] if c[0] == "\n" else x for c, x in zip(chunks, ids)]
        # A leading word makes the model keep the chunk's own marker as a space.
        texts = self.model.decode([[self.mark_id, *x] for x in ids], num_threads=1)
        return [(",".join(map(str, x)), t) for x, t in zip(ids, texts)]

    def _whole(self, texts: list[str]) -> pa.Array:
        ids = self.model.encode(texts, num_threads=1)
        return pa.StructArray.from_arrays(
            [pa.array([",".join(map(str, x)) for x in ids], pa.string()),
             pa.array(self.model.decode(ids, num_threads=1) if ids else [], pa.string())], fields=list(RESULT))

    def encode(self, texts: pa.Array) -> pa.Array:
        """For each text its ids, as decimal numbers joined by commas, and what they decode to."""
        if not self.separable:
            return self._whole(texts.to_pylist())
        marked = self.model.normalize(texts.to_pylist())
        plain, runs, order = [], [], [[], []]
        for i, text in enumerate(marked):
            in_run = MARK * 2 in text
            order[in_run].append(i)
            if in_run:
                runs.append([c.removeprefix(MARK) if c[:2] != "\n" else c for c in self.cut.findall(text)])
            else:
                plain.append((text.replace("\n", MARK + "\n") if self.by_line else text)[1:])
        chunks = pc.split_pattern(pa.array(plain, pa.string()), MARK)
        if runs:
            chunks = pa.concat_arrays([chunks, pa.array(runs, pa.list_(pa.string()))])
        ids, decoded = self.table.join(chunks, (",", ""))
        back = pc.sort_indices(pa.array(order[0] + order[1], pa.int64()))
        none = pc.equal(pa.array(marked, pa.string()), "")
        # The first marker stands for no space of the text.
        return pa.StructArray.from_arrays(
            [pc.if_else(none, "", ids.take(back)), pc.if_else(none, "", pc.utf8_slice_codeunits(decoded.take(back), 1))],
            fields=list(RESULT))


@lru_cache(maxsize=2)
def _table(model: str) -> PieceTable:
    return PieceTable(model)


def encode_pieces(text: Column, model: str) -> Column:
    """A struct of ``ids`` (decimal, joined by commas) and ``decoded`` (their text again).

    NULL and empty texts have no ids and decode to an empty text.  ``model`` is a path that
    every executor can read.  Whole texts are encoded, exactly as the model does it.
    """

    @F.arrow_udf("struct<ids string, decoded string>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(model)
        for batch in batches:
            yield in_slices(batch, table.encode, RESULT)

    return encoded(text)


def piece_ids(ids: Column) -> Column:
    """The ids of ``encode_pieces`` as an array of numbers."""
    return F.when(ids == "", F.array().cast("array<int>")).otherwise(F.split(ids, ",").cast("array<int>"))


def piece_count(ids: Column) -> Column:
    """How many ids ``encode_pieces`` gave."""
    commas = F.length(ids) - F.length(F.translate(ids, ",", ""))
    return F.when(ids == "", 0).otherwise(commas + 1).cast("bigint")


def document_pieces(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document, to
    compare two tokenizer releases or to prove that a corpus survives encoding."""
    model = model or tokenizer_file("piece_bpe_32k.model")
    docs = read(spark, base_dir, "documents").select("doc_id", encode_pieces(F.col("text"), model).alias("p"))
    return docs.select(
        "doc_id", piece_count(F.col("p.ids")).alias("n_tokens"),
        F.sha2(F.col("p.ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("p.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
