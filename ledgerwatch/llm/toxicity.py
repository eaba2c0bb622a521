"""Toxicity scores learned from document labels by multiple-instance learning.

A document is a bag of sentences. Each sentence gets a probability from a
logistic model over its words, and the document is toxic if any sentence is
(noisy-or): ``1 - prod(1 - p_sentence)``. Labels exist for documents only, so
the sentence model is trained through the noisy-or, and it then tells which
sentences offend.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerwatch.llm.samples import labelled_texts
from ledgerwatch.llm.stored import plain_names
from ledgerwatch.llm.text import text_slices, utf8, word_hashes

BUCKETS = 1 << 20
#: Besides whole words, their first bytes are features, so an insult is known in all its forms.
PREFIXES = (4, 6)
THRESHOLD = 0.3
#: Chances that ordinary sentences reach. Thousands of them say nothing about a long text.
ORDINARY = 0.05
SENTENCE_END = b".!?\n\r"
#: Upper case to lower case, ends of sentences to line ends, other ASCII
#: characters that are not letters or digits to spaces; every byte keeps its place.
CLEAN = bytes(
    10 if b in SENTENCE_END else b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
    for b in range(256)
)


@dataclass(frozen=True)
class Sentences:
    """The words of many texts, sentence by sentence. Empty sentences count."""

    features: np.ndarray  # buckets of every word and its prefixes
    lengths: np.ndarray  # features in each sentence
    per_text: np.ndarray  # sentences in each text

    @classmethod
    def of(cls, texts: list[bytes]) -> Sentences:
        sentences = [t.translate(CLEAN).split(b"\n") for t in texts]
        words = [s.split() for t in sentences for s in t]
        flat = list(itertools.chain.from_iterable(words))
        hashes = [word_hashes(flat), *(word_hashes([w[:n] + b"*" for w in flat]) for n in PREFIXES)]
        return cls(
            (np.stack(hashes, axis=1).ravel() & np.uint64(BUCKETS - 1)).astype(np.int32),
            np.fromiter(map(len, words), np.int64, len(words)) * len(hashes),
            np.fromiter(map(len, sentences), np.int64, len(sentences)),
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Total word weight of each sentence."""
        sentence = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.bincount(sentence, weights[self.features], len(self.lengths))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def sentence_scores(self, sentences: Sentences) -> np.ndarray:
        logit = sentences.sums(self.weights) + self.bias
        return np.where(sentences.lengths > 0, 1 / (1 + np.exp(-np.clip(logit, -40, 30))), 0.0)


def noisy_or(scores: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Probability that at least one of a text's sentences is toxic.

    The likeliest sentence counts in full, others as far as they exceed ``ORDINARY``: a
    text doesn't become toxic by its length."""
    if not len(per_text):
        return np.zeros(0)
    text = np.repeat(np.arange(len(per_text)), per_text)
    likeliest = np.maximum.reduceat(scores, np.cumsum(per_text) - per_text)

    def clean(chance: np.ndarray) -> np.ndarray:
        return np.log1p(-np.minimum(chance, 1 - 1e-12))

    def beyond(chance: np.ndarray) -> np.ndarray:
        return np.maximum(chance - ORDINARY, 0) / (1 - ORDINARY)

    others = np.bincount(text, clean(beyond(scores)), len(per_text)) - clean(beyond(likeliest))
    return -np.expm1(others + clean(likeliest))


def fit(
    texts: list[bytes],
    labels: np.ndarray,
    importance: np.ndarray,
    rounds: int = 125,
    min_texts: int = 4,
    wrong_labels: float = 0.05,
    shrink: float = 0.04,
) -> ToxicityModel:
    """Train the sentence model on labelled texts by gradient ascent (Adam).

    ``importance`` weighs each text, so a sample balanced by label still gives
    probabilities for the corpus. Words of fewer than ``min_texts`` texts get
    no weight. ``wrong_labels`` is the assumed share of clean texts labelled
    toxic; it keeps them from teaching the model random words. ``shrink`` pulls weights to
    0 and counts less the more texts there are.
    """
    bags = Sentences.of(texts)
    sentence = np.repeat(np.arange(len(bags.lengths), dtype=np.int32), bags.lengths)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), bags.per_text)
    seen = np.unique(text[sentence] * np.int64(BUCKETS) + bags.features) % BUCKETS
    known = np.flatnonzero(np.bincount(seen, minlength=BUCKETS) >= min_texts)
    column = np.full(BUCKETS, -1, np.int32)
    column[known] = np.arange(len(known))
    feature = column[bags.features]
    sentence, feature = sentence[feature >= 0], feature[feature >= 0]
    del seen

    n = len(bags.lengths)
    w, bias = np.zeros(len(known) + 1), -5.0
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    toxic, used = labels[text] == 1, bags.lengths > 0
    scale = importance / importance.sum()
    for step in range(1, rounds + 1):
        logit = np.bincount(sentence, w[:-1][feature], n) + bias + w[-1]
        p = np.where(used, 1 / (1 + np.exp(-np.clip(logit, -40, 30))), 0.0)
        clean = np.exp(np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)))
        pull = (1 - wrong_labels) * clean / (wrong_labels + (1 - wrong_labels) * (1 - clean))
        slope = np.where(toxic, pull[text], -1.0) * p * scale[text]
        grad = np.append(np.bincount(feature, slope[sentence], len(known)), slope.sum())
        grad[:-1] -= shrink / len(texts) * w[:-1]
        mean = 0.9 * mean + 0.1 * grad
        spread = 0.99 * spread + 0.01 * grad**2
        # Small steps first: all words of a sentence move together until they differ.
        w = w + 0.2 * min(1, step / 50) * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
    weights = np.zeros(BUCKETS)
    weights[known] = w[:-1]
    return ToxicityModel(weights, float(bias + w[-1]))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, per_label: int = 2000, max_bytes: int = 20_000
) -> ToxicityModel:
    """Fit the model on a sample of ``docs`` labelled by ``labels`` (``doc_id``,
    ``label`` 0 or 1): at most ``per_label`` texts of each label, none longer
    than ``max_bytes``. Without labelled texts every score is 0."""
    sample = labelled_texts(docs, labels, per_label, max_bytes)
    if sample.empty:
        return ToxicityModel(np.zeros(BUCKETS), -40.0)
    return fit(list(sample["text"]), sample["label"].to_numpy(), sample["importance"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Score every text: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from
    ``threshold`` on) and ``offending``, the sentences that reach it alone.

    Null and empty texts score 0. Columns other than ``doc_id`` and ``text`` are
    ignored; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("sentence", pa.int32()), ("text", pa.string()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = utf8(batch.column("text"))
            sentences = Sentences.of(texts)
            each = shared.value.sentence_scores(sentences)
            total = noisy_or(each, sentences.per_text)
            firsts = np.cumsum(sentences.per_text) - sentences.per_text
            offending = [[] for _ in texts]
            for k in np.flatnonzero(each >= threshold):
                row = int(np.searchsorted(firsts, k, side="right")) - 1
                offending[row].append((int(k - firsts[row]), float(each[k])))
            found = [_with_text(text, hits) for text, hits in zip(texts, offending, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(total),
                    pa.array((total >= threshold).astype(np.int32)),
                    pa.array(found, kind),
                ],
                ["doc_id", "score", "predicted", "offending"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score,
        f"doc_id {doc_id}, score double, predicted int, "
        "offending array<struct<sentence: int, text: string, score: double>>",
    )


def _with_text(text: bytes, hits: list[tuple[int, float]]) -> list[dict]:
    if not hits:
        return []
    ends = [-1, *(i for i, b in enumerate(text.translate(CLEAN)) if b == 10), len(text)]
    return [
        {"sentence": k, "text": text[ends[k] + 1 : ends[k + 1]].decode(errors="replace").strip(), "score": p}
        for k, p in hits
    ]


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sentences = Sentences.of(utf8(batch.column("text")))
            scores = noisy_or(shared.value.sentence_scores(sentences), sentences.per_text)
            yield batch.filter(pc.less(pa.array(scores), threshold))

    plain = docs.toDF(*plain_names(docs.columns))
    return plain.mapInArrow(keep, plain.schema).toDF(*docs.columns)
