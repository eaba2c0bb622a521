"""Byte-pair encoding and decoding with a published vocabulary.

A word starts as a doubly linked list of symbols. A priority queue holds the
merge rank of every adjacent pair; the best pair is merged, its new neighbours
are queued, and entries whose symbols have changed meanwhile are skipped.

No token crosses a space, so each distinct stretch between spaces is encoded once and
its ids are then gathered for all places where it stands.
"""

from __future__ import annotations

import heapq
import itertools
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from ledgerwatch.llm.text import list_array, text_slices, utf8

#: White space as the vocabulary's split pattern means it, but for the plain space.
_BLANKS = regex.compile(r"[\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
CACHED_WORDS = 200_000


#: Letters and numbers that came with Unicode 17. The ``regex`` module knows them; the
#: published tokenizer, whose classes follow Unicode 16, takes them for marks.
NEW_LETTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2
1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
NEW_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
#: Capitals newer than Python's own tables, which the tokenizer does lower, and their small letters.
NEW_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B}
NEW_CAPITALS |= {c: c + 0x20 for c in range(0x10D50, 0x10D66)} | {c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}


def without(kind: str, ranges: str) -> str:
    """A set of the characters of ``kind`` that are not in ``ranges``."""
    ends = [r.split("-") for r in ranges.split()]
    return f"[{kind}--[{''.join(rf'\U{int(e[0], 16):08x}-\U{int(e[-1], 16):08x}' for e in ends)}]]"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    its own Latin-1 character if that is visible, else the next one from U+0100 on."""
    spare = itertools.count(256)
    return [chr(b if 33 <= b <= 126 or 161 <= b <= 255 and b != 173 else next(spare)) for b in range(256)]


class BpeTokenizer(dict):
    """Encodes texts to token ids and back. As a mapping it holds the ids of the
    stretches between spaces met so far and works out missing ones."""

    def __init__(self, definition: str):
        """``definition``: the JSON text of a vocabulary file with lower-cased
        words, a word-end suffix and byte-level characters."""
        super().__init__()
        self.older: dict[str, list[int]] = {}
        spec = json.loads(definition)
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"] or not spec["model"]["end_of_word_suffix"]:
            raise ValueError("not a lower-case vocabulary with word ends")
        self.ids = spec["model"]["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.word_end = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = {i: s for s, i in (self.ids | self.special).items()}
        self.strings = pa.array([strings.get(i) for i in range(max(strings, default=-1) + 1)], pa.string())
        self.characters = byte_characters()
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\x20")
        for kind, new in ((r"\p{L}", NEW_LETTERS), (r"\p{N}", NEW_NUMBERS)):
            pattern = pattern.replace(kind, without(kind, new))
        self.words = regex.compile(pattern, regex.V1).findall
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def __missing__(self, stretch: str) -> list[int]:
        if len(self) >= CACHED_WORDS:
            # What is met again soon comes back from the older half.
            self.older = dict(self)
            self.clear()
        if stretch in self.older:
            self[stretch] = ids = self.older[stretch]
            return ids
        words = self.words(stretch if stretch.isascii() else stretch.translate(NEW_CAPITALS))
        if words == [stretch]:
            ids = [self.ids[s] for s in self.merge(stretch) if s in self.ids]
        else:
            ids = [i for word in words for i in self[word]]
        self[stretch] = ids
        return ids

    def merge(self, word: str) -> list[str]:
        """The word's symbols after all merges."""
        rank_of, characters = self.ranks.get, self.characters
        symbols = [characters[b] for b in word.encode()]
        symbols[-1] += self.word_end
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        pairs = enumerate(itertools.pairwise(symbols))
        queue = [(rank, left, *pair) for left, pair in pairs if (rank := rank_of(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            _, left, first, second = heapq.heappop(queue)
            right = after[left]
            if symbols[left] != first or right < 0 or symbols[right] != second:
                continue  # merged meanwhile
            symbols[left], symbols[right] = first + second, ""
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            for at, other in ((left, after[left]), (before[left], left)):
                if at >= 0 <= other and (rank := rank_of((symbols[at], symbols[other]))) is not None:
                    heapq.heappush(queue, (rank, at, symbols[at], symbols[other]))
        return [s for s in symbols if s]

    def _stretches(self, text: str) -> list[str | int]:
        """What stands between spaces, as the vocabulary writes it. Strings of special
        tokens become their ids."""
        found = self.specials.search(text)
        if found:
            before, after = text[: found.start()], text[found.end() :]
            return [*self._stretches(before), self.special[found[0]], *self._stretches(after)]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # never a final sigma
        return _BLANKS.sub(" ", text).lower().split(" ")

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        rows = [self._stretches(text) for text in texts]
        numbers: dict[str | int, int] = defaultdict(itertools.count().__next__)
        places = np.fromiter(map(numbers.__getitem__, itertools.chain.from_iterable(rows)), np.int64)
        ids = [[s] if isinstance(s, int) else self[s] for s in numbers]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(itertools.chain.from_iterable(ids), np.int32)
        # Each place takes its stretch's ids, which follow each other in ``flat``.
        taken = sizes[places]
        ends = np.cumsum(taken)
        values = flat[np.repeat((np.cumsum(sizes) - sizes)[places] - ends + taken, taken) + np.arange(taken.sum())]
        row_ends = np.cumsum([len(row) for row in rows], dtype=np.int64)
        return list_array(pa.array(values), np.diff(np.append(0, ends)[np.append(0, row_ends)]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' strings of each row, joined by spaces; unknown ids are left out."""
        values, rows = ids.flatten(), pc.list_parent_indices(ids)
        known = pc.and_(pc.greater_equal(values, 0), pc.less(values, len(self.strings)))
        strings = self.strings.take(pc.if_else(known, values, None))
        kept = pc.is_valid(strings)
        lengths = np.bincount(rows.filter(kept).to_numpy(), minlength=len(ids))
        return pc.binary_join(list_array(strings.filter(kept), lengths), " ")


def read_tokenizer(path: str) -> BpeTokenizer:
    """Load a vocabulary file that the driver can open."""
    with open(path, encoding="utf-8") as file:
        return BpeTokenizer(file.read())


def encode_texts(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``. Null and empty texts
    have none. Columns other than ``doc_id`` and ``text`` are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [text.decode(errors="replace") for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), shared.value.encode(texts)], ["doc_id", "ids"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``; null ids give an empty text.
    Keeps ``doc_id`` and ``ids`` and ignores other columns."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                yield pa.RecordBatch.from_arrays([*part.columns, shared.value.decode(part.column("ids"))], ["doc_id", "ids", "decoded"])

    doc_id = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {doc_id}, ids array<int>, decoded string")
