"""Toxic documents, and the sentences that make them so, from document labels alone.

Labels say only whether a document is toxic somewhere. Multiple-instance
learning gives every sentence a probability from its words and calls a
document toxic when at least one sentence is: the sentences combine by
noisy-or, 1 - prod(1 - p). Fitting that combination to the document labels
teaches the sentence scores, which then locate the offending sentences.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webcells.llm.sampling import labelled_sample

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")

SAMPLE_DOCS = 4_000
# Documents that a rare label has in the sample, if there are as many.
LEAST_DOCS = 200
MIN_DOCS = 5
CLEARLY = 4.0
PREFIX = 4
STEPS = 300
# Distinct words that a task remembers before it starts afresh.
REMEMBERED = 500_000
PENALTY = 2e-5
TOXIC = 0.5


class ToxicityModel(NamedTuple):
    """Weights of cues in a sentence's log-odds; absent cues weigh nothing."""

    bias: float
    weights: dict[str, float]


def sentences(text: str) -> list[str]:
    """Parts of a text between sentence ends or line ends."""
    return SENTENCE_END.split(text)


def cues(sentence: str) -> set[str]:
    """Distinct words of a lower-case sentence, and their openings, which inflected forms share."""
    words = set(WORD.findall(sentence))
    return words | {word[:PREFIX] + "~" for word in words}


class WordCues(dict):
    """The weighted cues of each word seen so far."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.weights = model.weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = tuple(cue for cue in (word, word[:PREFIX] + "~") if cue in self.weights)
        return found


def sentence_scores(text: str, model: ToxicityModel, word_cues: WordCues) -> np.ndarray:
    """Probability of being toxic for every sentence of a text."""
    lower = text.lower()
    parts = sentences(lower)
    odds = np.full(len(parts), model.bias)
    marked = [word for word in set(WORD.findall(lower)) if word_cues[word]]
    # Most texts have no weighted word; the others are searched sentence by sentence.
    for i, part in enumerate(parts if marked else ()):
        odds[i] += sum(model.weights[cue] for cue in {cue for word in WORD.findall(part) for cue in word_cues[word]})
    return 1 / (1 + np.exp(-odds))


def fit(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fit word weights to document labels by gradient steps on the noisy-or likelihood."""
    numbers: dict[str, int] = {}
    cue_ids, sentence_ids, doc_ids = array("i"), array("i"), array("i")
    for doc, text in enumerate(texts):
        for sentence in sentences(text.lower()):
            found = cues(sentence)
            cue_ids.extend([numbers.setdefault(cue, len(numbers)) for cue in found])
            sentence_ids.extend([len(doc_ids)] * len(found))
            doc_ids.append(doc)
    cue, sentence, doc = np.array(cue_ids, np.int64), np.array(sentence_ids, np.int64), np.array(doc_ids, np.int64)
    # Only cues clearly more common in toxic documents can mark a sentence.
    cue_of, doc_of = np.divmod(np.unique(cue * len(texts) + doc[sentence]), len(texts))
    total, toxic = np.bincount(cue_of, minlength=len(numbers)), np.bincount(cue_of, labels[doc_of], len(numbers))
    share = labels.mean()
    telling = (total >= MIN_DOCS) & (toxic - share * total >= CLEARLY * np.sqrt(share * (1 - share) * total))
    kept = telling[cue]
    cue, sentence = (np.cumsum(telling) - 1)[cue[kept]], sentence[kept]
    names = [name for name, i in numbers.items() if telling[i]]
    weights = np.append(np.zeros(len(names)), -6.0)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        odds = weights[-1] + np.bincount(sentence, weights[cue], len(doc))
        p = 1 / (1 + np.exp(-odds))
        # Minus log of the chance that no sentence of the document is toxic.
        clean = np.bincount(doc, np.logaddexp(0, odds), len(texts))
        toxic = -np.expm1(-clean)
        slope = np.where(labels == 1, -(1 - toxic) / np.maximum(toxic, 1e-9), 1.0)[doc] * p
        gradient = np.append(np.bincount(cue, slope[sentence], len(names)), slope.sum()) / len(texts)
        gradient[:-1] += PENALTY * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        weights -= 0.2 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(float(weights[-1]), dict(zip(names, weights[:-1].tolist())))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit on about ``sample_docs`` labelled documents that are ``usable``.

    A rare label takes part with about ``LEAST_DOCS`` documents, null labels
    with none. Without a toxic or without a clean example the
    model has no weights and calls nothing toxic.
    """
    known = labels.select(key, label).where(F.col(label).isNotNull() & usable)
    chosen = labelled_sample(known, key, label, sample_docs, LEAST_DOCS)
    # The sample's bound is the proof that it can be broadcast.
    rows = docs.select(key, text).join(F.broadcast(chosen), key).toPandas()
    truth = rows[label].to_numpy(np.int64)
    if not 0 < truth.sum() < len(truth):
        return ToxicityModel(-20.0, {})
    return fit(rows[text].fillna("").tolist(), truth)


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that a whole text is toxic and its worst sentence.

    Column ``into`` holds ``score``, ``sentence`` (its number from 0) and
    ``sentence_score``. Null and empty texts score as one sentence without
    words. Other columns pass through; ``into`` replaces one of that name.
    """
    @F.pandas_udf("score double, sentence int, sentence_score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        word_cues = WordCues(model)
        for texts in batches:
            rows = []
            for value in texts:
                p = sentence_scores(value or "", model, word_cues)
                worst = int(p.argmax())
                rows.append((float(-np.expm1(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())), worst, float(p[worst])))
            yield pd.DataFrame(rows, columns=["score", "sentence", "sentence_score"])

    return docs.select(*[c for c in docs.columns if c != into], scored(text).alias(into))
