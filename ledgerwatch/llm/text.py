"""Helpers for Arrow batches of texts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut each batch into runs of rows whose texts hold about ``max_bytes``
    together, so a task's memory does not depend on how long texts are. A row
    longer than that is a run of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Rows of consecutive ``values``, as many in each as ``lengths`` says."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def merge_spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Spans sorted by start, with those that touch or overlap joined."""
    end = np.maximum.accumulate(end)
    new = np.concatenate([[True], start[1:] > end[:-1]])
    return np.stack([start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]], axis=1)


def cut_words(text: bytes, spans: np.ndarray, words: Iterable[re.Match[bytes]]) -> bytes:
    """The text without the words of ``spans`` and what stands between them."""
    starts = [m.start() for m in words] + [len(text)]
    kept, at = [], 0
    for first, end in spans.tolist():
        kept.append(text[at : starts[first]])
        at = starts[end]
    return b"".join([*kept, text[at:]])
