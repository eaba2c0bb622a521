"""Remove passages that occur more than once, by recompression.

A text is a string of words. Recompression shortens it in rounds: first runs
of one word, then pairs of neighbours get a name of their own. A name follows
from what it stands for, and whether two neighbours pair up from their names
alone, so equal passages get equal names inside, in whatever text and task
they stand. Every window of words is known by the longest symbol that lies
safely inside it; only windows whose symbol occurs again are looked at closer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.llm.stored import RefFilter, columns_of, plain_names, row_ref, stored
from ledgerwatch.llm.text import cut_words, merge_spans, text_slices, utf8, word_hashes

WINDOW = 35
ROUNDS = 3
#: A symbol counts only if the words that decided on it are at most this many.
REACH = 12
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_FAR = 1 << 40


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Fingerprints:
    """Fingerprints of any stretches of a sequence of word hashes."""

    def __init__(self, words: np.ndarray):
        powers = np.multiply.accumulate(np.full(len(words), _ODD))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words) * powers)])
        self.inverse = np.concatenate(
            [np.ones(1, np.uint64), np.multiply.accumulate(np.full(len(words), _ODD_INVERSE))]
        )

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64)
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + length).view(np.int64)


def parse(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """The symbols after all rounds: name, number of words, and from which word to
    which they depend on. ``text`` is the number of each word's text."""
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(words)))
    name, text = mix(words[first] + (size - 1).astype(np.uint64) * _ODD), text[first]
    low, high = first - 1, first + size + 1
    for salt in range(1, ROUNDS + 1):
        opens = mix(name + np.uint64(salt)) >> np.uint64(63) == 1
        beside = text[1:] == text[:-1]
        joins = np.append(opens[:-1] & ~opens[1:] & beside, False)
        joined = np.append(False, joins[:-1])
        # A symbol left alone depends on the neighbour it could have joined.
        next_high = np.append(np.where(beside, high[1:], _FAR), _FAR)
        last_low = np.append(-_FAR, np.where(beside, low[:-1], -_FAR))
        high = np.where(opens, np.maximum(high, next_high), high)
        low = np.where(~opens & ~joined, np.minimum(low, last_low), low)
        after = np.flatnonzero(joins) + 1
        name, size = name.copy(), size.copy()
        name[joins] = mix(name[joins] * _ODD + name[after])
        size[joins] += size[after]
        left = ~joined
        name, size, low, high, text = name[left], size[left], low[left], high[left], text[left]
    return name, size, low, high, text


def window_symbols(words: np.ndarray, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word, the symbol that the window starting there is known by (0:
    none lies safely inside), and whether it may stand for several places nearby."""
    name, size, low, high, of = parse(words, text)
    starts = np.concatenate([[0], ends[:-1]])
    safe = (high - low <= REACH) & (low >= starts[of]) & (high <= ends[of])
    low, value = low[safe], np.minimum(size[safe], 31).astype(np.uint64) << np.uint64(58) | name[safe] >> np.uint64(6)
    best = np.zeros(len(words) + WINDOW, np.uint64)
    np.maximum.at(best, low, value)
    place = np.flatnonzero(best)
    order = np.lexsort((place, best[place]))
    near = (np.diff(best[place][order]) == 0) & (np.diff(place[order]) <= WINDOW)
    periodic = np.unique(best[place][order][1:][near])
    span, width = WINDOW - REACH + 1, 1
    while 2 * width <= span:
        best[:-width] = np.maximum(best[:-width], best[width:])
        width *= 2
    best[: len(words)] = np.maximum(best[: len(words)], best[span - width : span - width + len(words)])
    best = best[: len(words)]
    return best, np.isin(best, periodic) | (best == 0)


def find_stretches(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Stretches of neighbouring windows known by one symbol (``key``): their text,
    first window, number of windows and a fingerprint of all their words."""
    split = [t.split() for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    words, ends = word_hashes([w for x in split for w in x]), np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)
    key, again = window_symbols(words, text, ends)
    at = np.flatnonzero(np.arange(len(words)) + WINDOW <= ends[text])
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(text[at]) != 0) | (key[at][1:] != key[at][:-1])
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(at)))
    start = at[first]
    return {
        "text": text[start],
        "key": key[start].view(np.int64),
        "words": Fingerprints(words).of(start, start + n - 1 + WINDOW),
        "first": (start - (ends - sizes)[text[start]]).astype(np.int32),
        "n": n.astype(np.int32),
        "again": again[start],
    }


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found = find_stretches(utf8(batch.column("text")))
        yield pa.RecordBatch.from_pydict(
            {"ref": batch.column("ref").take(pa.array(found.pop("text"))), **{k: pa.array(v) for k, v in found.items()}}
        )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every window of the stretches listed beside a text."""
    for batch in text_slices(batches):
        refs, listed = batch.column("ref").to_pylist(), batch.column("stretches").to_pylist()
        for ref, text, stretches in zip(refs, utf8(batch.column("text")), listed, strict=True):
            at = np.concatenate([np.arange(s["first"], s["first"] + s["n"]) for s in stretches])
            open_ = np.repeat([s["open"] for s in stretches], [s["n"] for s in stretches])
            prints = Fingerprints(word_hashes(text.split())).of(at, at + WINDOW)
            yield pa.RecordBatch.from_pydict(
                {"ref": np.full(len(at), ref), "words": prints, "first": at.astype(np.int32), "open": open_}
            )


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Where windows of ``WINDOW`` words start that also start elsewhere, in the same
    text or another: ``ref`` of the row, ``first`` word and number ``n`` of windows in a row."""
    keyed = docs.select(row_ref().alias("ref"), "text")
    stretches = stored(
        keyed.mapInArrow(_stretches, "ref long, key long, words long, first int, n int, again boolean")
    )
    keys = stretches.groupBy("key").agg(F.count("*").alias("places"), F.max("again").alias("any_again"))
    shared = stored(stretches.join(keys.where("places > 1 or any_again").select("key"), "key"))

    # Stretches with all words alike are repeated as a whole.
    alike = shared.groupBy("key", "words").agg(
        F.count("*").alias("places"), F.max("again").alias("again"), F.min(F.struct("ref", "first", "n")).alias("one")
    )
    whole = shared.join(alike.where("places > 1").select("key", "words"), ["key", "words"])

    # Others may still share some windows: compare one of each kind, window by window.
    mixed = alike.groupBy("key").agg(
        F.count("*").alias("kinds"), F.min("places").alias("fewest"), F.max("again").alias("any_again")
    )
    unsure = alike.join(mixed.where("fewest = 1 and (kinds > 1 or any_again)").select("key"), "key")
    to_check = stored(
        unsure.select("one.*", (F.col("places") == 1).alias("open"))
        .groupBy("ref")
        .agg(F.collect_list(F.struct("first", "n", "open")).alias("stretches"))
    )
    texts = keyed.where(RefFilter(to_check).may_hold(F.col("ref")))
    windows = stored(
        texts.join(to_check, "ref").mapInArrow(_windows, "ref long, words long, first int, open boolean")
    )
    twice = windows.groupBy("words").agg(F.count("*").alias("places")).where("places > 1").select("words")
    single = windows.where("open").join(twice, "words").select("ref", "first", F.lit(1).alias("n"))
    return whole.select("ref", "first", "n").unionByName(single)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the words of repeated windows in ``text``, plus ``n_words``
    before and ``n_removed``.

    Every window of ``WINDOW`` words whose words also start elsewhere is removed, at
    all its places; what is repeated is judged on the texts as given. All rows and
    columns stay; null texts stay null and count no words. Of rows repeated with id
    and text, each loses what they share, which is everything from ``WINDOW`` words
    on. Columns named like the two new ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    cuts = stored(
        repeated_windows(docs).groupBy("ref").agg(F.collect_set(F.struct("first", "n")).alias("cuts"))
    )
    keyed = docs.select(F.struct(*columns_of(docs)).alias("doc"), row_ref().alias("ref"))
    touched = RefFilter(cuts).may_hold(F.col("ref"))
    no_cuts = F.lit(None).cast(cuts.schema["cuts"].dataType)
    names = plain_names(docs.columns)
    rows = keyed.where(touched).join(cuts, "ref", "left").select("doc.*", "cuts").union(
        keyed.where(~touched).select("doc.*", no_cuts)
    ).toDF(*names, "cuts")
    place = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, new = utf8(batch.column("text")), batch.column("text").to_pylist()
            n_words, n_removed = [len(t.split()) for t in texts], [0] * len(texts)
            for k, cuts in enumerate(batch.column("cuts").to_pylist()):
                if cuts:
                    spans = np.array(sorted((c["first"], c["first"] + c["n"] - 1 + WINDOW) for c in cuts))
                    spans = merge_spans(spans[:, 0], spans[:, 1])
                    new[k] = cut_words(texts[k], spans, _WORD.finditer(texts[k])).decode(errors="replace")
                    n_removed[k] = int((spans[:, 1] - spans[:, 0]).sum())
            columns = batch.columns[:-1]
            columns[place] = pa.array(new, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], [*names, *counts]
            )

    counts = ["n_words", "n_removed"]
    schema = T.StructType([*rows.schema[:-1], *(T.StructField(name, T.LongType()) for name in counts)])
    return rows.mapInArrow(cut, schema).toDF(*docs.columns, *counts)
