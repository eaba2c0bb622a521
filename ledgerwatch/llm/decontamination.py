"""Find benchmark passages in training texts with an FM-index per shard.

Each task indexes the texts of its rows, shard by shard: the Burrows-Wheeler
transform of the words in a wavelet matrix, and every few positions of the
suffix array. All benchmark windows are searched backwards at once, their
occurrences are located through the sampled positions, and overlapping ones
are merged into spans to remove.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.stored import plain_names
from ledgerwatch.llm.text import cut_words, merge_spans, text_slices, utf8

WINDOW = 10
SAMPLED = 16
#: A benchmark is broadcast to every task, so its texts may hold this much at most.
MAX_BENCHMARK_BYTES = 256 << 20
#: Lower-cases A to Z; ASCII characters other than letters and digits become spaces.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


class FmIndex:
    """An FM-index over runs of words (ids from 1), each run ended by a 0."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        ends = symbols == 0
        # Suffixes are compared up to the end of their run: ends are all different.
        first = np.where(ends, np.cumsum(ends), symbols.astype(np.int64) + int(ends.sum()))
        order = np.argsort(first, kind="stable")
        rank = _ranks(first[order], order)
        reach = 1
        while rank.max(initial=0) < n - 1:
            following = np.zeros(n, np.int64)
            following[: n - reach] = rank[reach:] + 1
            both = rank * (n + 1) + following
            order = np.argsort(both, kind="stable")
            rank = _ranks(both[order], order)
            reach *= 2
        self.levels: list[np.ndarray] = []
        column = symbols[order - 1]
        counts = np.bincount(symbols, minlength=1)
        self.smaller = np.concatenate([[0], np.cumsum(counts)])
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.last = column
        for bit in range(self.bits - 1, -1, -1):
            ones = (column >> bit) & 1
            self.levels.append(np.concatenate([[0], np.cumsum(ones)]))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        run_starts = np.concatenate([[True], ends[:-1]]) if n else ends
        kept = run_starts[order] | (order % SAMPLED == 0)
        self.position = np.where(kept, order, -1)

    def occurrences_before(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform above each row."""
        start = np.zeros_like(row)
        for level, ones in zip(range(self.bits - 1, -1, -1), self.levels, strict=True):
            bit, zeros = (symbol >> level) & 1, len(ones) - 1 - ones[-1]
            row = np.where(bit, zeros + ones[row], row - ones[row])
            start = np.where(bit, zeros + ones[start], start - ones[start])
        return row - start

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows from which to which suffixes start with each pattern; patterns
        stand at the right of their row."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last))
        known = len(self.smaller) - 1
        for step in range(patterns.shape[1]):
            symbol = patterns[:, patterns.shape[1] - 1 - step]
            active = (step < lengths) & (low < high)
            there = np.where(symbol < known, symbol, 0)
            base = self.smaller[there]
            low = np.where(active, base + self.occurrences_before(there, low), low)
            high = np.where(active, base + self.occurrences_before(there, high), high)
            high = np.where(active & (symbol >= known), low, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to the next sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(self.position[rows] < 0)
        while len(open_):
            symbol = self.last[rows[open_]]
            rows[open_] = self.smaller[symbol] + self.occurrences_before(symbol, rows[open_])
            steps[open_] += 1
            open_ = open_[self.position[rows[open_]] < 0]
        return self.position[rows] + steps


def _ranks(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    rank = np.empty(len(order), np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])]) if len(order) else order
    return rank


@dataclass(frozen=True)
class Benchmark:
    """The windows of all benchmark items, as word ids."""

    ids: dict[bytes, int]
    windows: np.ndarray  # a row per window, its words at the right
    lengths: np.ndarray
    items: list[np.ndarray]  # for every window, the numbers of the items that hold it
    names: np.ndarray

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Number of words of each text, and per text the merged spans of hit words
        (``start, end`` rows) and the numbers of the items found."""
        words = [t.translate(WORDS).split() for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        nothing = (np.zeros((0, 2), np.int64), np.zeros(0, np.int64))
        found = [nothing] * len(texts)
        if not len(self.windows):
            return sizes, found
        get = self.ids.get
        flat = itertools.chain.from_iterable([*map(get, w, itertools.repeat(0)), 0] for w in words)
        symbols = np.fromiter(flat, np.int32, int(sizes.sum()) + len(words))
        # Only runs of benchmark words that a window fits into are indexed.
        ends = np.flatnonzero(symbols == 0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        long = ends - starts >= self.lengths.min()
        starts, ends = starts[long], ends[long]
        if not len(starts):
            return sizes, found
        spans = ends + 1 - starts
        shift = np.repeat(starts - (np.cumsum(spans) - spans), spans)
        place = np.arange(len(shift)) + shift
        index = FmIndex(symbols[place])
        low, high = index.search(self.windows, self.lengths)
        count = high - low
        which = np.repeat(np.arange(len(count)), count)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
        position = place[index.locate(rows)]
        firsts = np.concatenate([[0], np.cumsum(sizes + 1)])
        text = np.searchsorted(firsts, position, side="right") - 1
        order = np.lexsort((position, text))
        cuts = np.flatnonzero(np.diff(text[order])) + 1
        for group in np.split(order, cuts) if len(order) else []:
            k = int(text[group[0]])
            start = position[group] - firsts[k]
            items = np.unique(np.concatenate([self.items[w] for w in np.unique(which[group])]))
            found[k] = (merge_spans(start, start + self.lengths[which[group]]), items)
        return sizes, found


def read_benchmark(items: DataFrame, window: int = WINDOW) -> Benchmark:
    """Gather the windows of ``window`` words of all ``items`` (``item_id``, ``text``);
    an item of fewer words is one window, one without words has none."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"benchmark texts hold {size} bytes, over {MAX_BENCHMARK_BYTES}; pass them in parts")
    rows = items.where("text is not null").select(F.col("item_id").cast("string"), F.encode("text", "utf-8")).collect()
    ids: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set[int]] = {}
    names = sorted({r[0] or "" for r in rows})
    number = {name: k for k, name in enumerate(names)}
    for name, text in rows:
        words = [ids.setdefault(w, len(ids) + 1) for w in bytes(text).translate(WORDS).split()]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            holders.setdefault(tuple(words[i : i + window]), set()).add(number[name or ""])
    lengths = np.array([len(w) for w in holders], np.int64)
    windows = np.array([(0,) * (window - len(w)) + w for w in holders], np.int64).reshape(-1, window)
    return Benchmark(ids, windows, lengths, [np.array(sorted(x)) for x in holders.values()], np.array(names, object))


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Benchmark passages in every whole text: ``doc_id``, ``n_words``, ``spans``
    (first word and number of words of each merged hit) and ``items`` (ids of the
    items found, as strings, sorted).

    Null and empty texts have no words. Repeated rows are reported each; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(benchmark)
    span = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, found = shared.value.find(utf8(batch.column("text")))
            spans = [[{"start": a, "length": b - a} for a, b in s.tolist()] for s, _ in found]
            items = [shared.value.names[k].tolist() for _, k in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(spans, span), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "n_words", "spans", "items"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {doc_id}, n_words long, spans array<struct<start: int, length: int>>, items array<string>"
    )


def remove_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``; all rows and columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(benchmark)
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = utf8(batch.column("text"))
            _, found = shared.value.find(texts)
            hit = {k: cut_words(texts[k], s, _WORD.finditer(texts[k].translate(WORDS))) for k, (s, _) in enumerate(found) if len(s)}
            if hit:
                new = batch.column("text").to_pylist()
                for k, text in hit.items():
                    new[k] = text.decode(errors="replace")
                batch = batch.set_column(place, "text", pa.array(new, pa.string()))
            yield batch

    plain = docs.toDF(*plain_names(docs.columns))
    return plain.mapInArrow(clean, plain.schema).toDF(*docs.columns)
