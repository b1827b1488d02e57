"""A table of distinct text chunks: what a chunk maps to is worked out once, then joined
back to every place where the chunk stands."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc


class ChunkTable:
    """Keeps the values of chunks met so far, up to ``max_entries``; beyond that it starts
    anew, which costs time but changes no result.

    ``compute`` gets distinct new chunks and returns one tuple of values for each.
    """

    def __init__(self, compute: Callable[[list[str]], Sequence[tuple]], types: Sequence[pa.DataType],
                 max_entries: int = 250_000):
        self.compute, self.types, self.max_entries = compute, types, max_entries
        self.known: dict[str, tuple] = {}

    def join(self, chunks: pa.ListArray, separators: Sequence) -> list[pa.Array]:
        """For each kind of value, the values of every list's chunks, joined in order."""
        words = chunks.flatten().dictionary_encode()
        keys = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # many times as fast as to_pylist
        new = [k for k in keys if k not in self.known]
        if len(self.known) + len(new) > self.max_entries:
            self.known, new = {}, keys
        if new:
            self.known.update(zip(new, self.compute(new)))
        columns = zip(*(self.known[k] for k in keys)) if keys else ((),) * len(self.types)
        offsets = pc.subtract(chunks.offsets, chunks.offsets[0])
        return [
            pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(values, kind).take(words.indices)), pa.scalar(sep, kind))
            for values, kind, sep in zip(columns, self.types, separators)
        ]
