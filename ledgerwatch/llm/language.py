"""Language identification with string kernels.

Two texts are alike by the character n-grams that occur in both, whatever
their number (a blended-spectrum presence kernel): ``shared / sqrt(own *
other)``. A few texts of each language serve as Nyström landmarks; a text is
described by its kernel values with them, and one ridge regression per
language tells that language from the rest. Scoring a batch of texts is two
matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerwatch.llm.samples import labelled_texts
from ledgerwatch.llm.text import text_slices, utf8

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
UNKNOWN = "und"
ROWS = 128
_OTHER = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")


def gram_presence(texts: list[bytes]) -> np.ndarray:
    """A row per text: 1 where one of its n-grams falls, else 0. Letters are
    lower-cased and whatever stands between words counts as one space. Texts
    without a letter have an empty row."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts, strict=True):
        words = _OTHER.sub(" ", text.decode(errors="replace").lower())
        if not _LETTER.search(words):
            continue
        letters = np.frombuffer(f" {words.strip()} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
        code = np.zeros(len(letters), np.uint64)
        for n in range(1, max(ORDERS) + 1):
            code = code[: len(letters) - n + 1] * np.uint64(0x100000001B3) + letters[n - 1 :] + np.uint64(1)
            if n in ORDERS:
                row[(code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)] = 1
    return out


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # n-gram presence, a row per landmark
    weights: np.ndarray  # a row per landmark and one for the constant; a column per language

    def scores(self, presence: np.ndarray) -> np.ndarray:
        """A column per language: about 1 for texts in it, about 0 for others."""
        return _with_constant(kernel(presence, self.landmarks)) @ self.weights


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    size = np.sqrt(np.outer(a.sum(axis=1), b.sum(axis=1)))
    return (a @ b.T) / np.maximum(size, 1)


def _with_constant(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def fit(texts: list[bytes], languages: list[str], landmarks: int = 32, ridge: float = 0.1) -> LanguageModel:
    """Ridge regressions on Nyström features, ``landmarks`` texts a language."""
    names, of = np.unique(np.array(languages, dtype=object).astype(str), return_inverse=True)
    chosen = np.concatenate([np.flatnonzero(of == k)[:landmarks] for k in range(len(names))])
    marks = gram_presence([texts[i] for i in chosen])
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(np.float64))
    kept = values > 1e-6 * values.max(initial=1e-9)
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    near = [kernel(gram_presence(texts[i : i + ROWS]), marks) for i in range(0, len(texts), ROWS)]
    x = _with_constant(np.concatenate(near) @ to_features)
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 0
    solved = np.linalg.lstsq(x.T @ x + penalty, x.T @ np.eye(len(names))[of], rcond=None)[0]
    weights = np.vstack([to_features @ solved[:-1], solved[-1:]])
    return LanguageModel(list(names), marks, weights.astype(np.float32))


def train_languages(
    docs: DataFrame, labels: DataFrame, per_language: int = 400, max_bytes: int = 20_000
) -> LanguageModel | None:
    """Fit on a sample of ``docs``: at most ``per_language`` texts of each language
    in ``labels`` (``doc_id``, ``label``), none longer than ``max_bytes``. None
    without labelled texts."""
    sample = labelled_texts(docs, labels, per_language, max_bytes)
    return None if sample.empty else fit(list(sample["text"]), list(sample["label"]))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when there is no model. Equal scores go to the language first in
    the alphabet. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches):
            for batch in (part.slice(i, ROWS) for i in range(0, part.num_rows, ROWS)):
                names, best = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
                if model:
                    presence = gram_presence(utf8(batch.column("text")))
                    scores, known = model.scores(presence), presence.any(axis=1)
                    first = scores.argmax(axis=1)
                    names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(first, known, strict=True)]
                    best = np.where(known, np.clip(scores.max(axis=1), 0, 1), 0).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(best)],
                    ["doc_id", "lang_pred", "score"],
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {doc_id}, lang_pred string, score double")
