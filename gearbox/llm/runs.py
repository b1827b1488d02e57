"""Words of many texts at once, as runs of bytes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def runs_of(texts: pa.Array, letters: Callable[[np.ndarray], np.ndarray]) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words of all texts, A-Z in lower case, and where each begins and ends in the bytes of
    the texts.  ``letters`` says which of these bytes belong to words; no word crosses texts."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(bytes(memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]).lower(), np.uint8)
    letter = letters(data)
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    edges = np.unique(offsets[1:-1] - offsets[0])
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = letter[edges]
    ends[edges - 1] = letter[edges - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # Words and what lies between them, in turn.
    bounds = np.append(np.stack([begin, end], axis=1).ravel(), len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), 2 * len(begin), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return words.take(pa.array(np.arange(0, 2 * len(begin), 2))).dictionary_encode(), begin, end
