"""Language of texts by labelling every word with a linear-chain conditional random field.

Words are scored from their openings, endings, inner letter sequences and, for
frequent words, themselves. Learned transition weights carry the context from
word to word, so a switch of language inside a line needs evidence on both of
its sides. Forward and backward passes give each word's probability for every
language; a document's language is the one with the largest share of its words.

Every line is a chain of its own. Chains run side by side in one array
operation for each position, the long ones on as the short ones end.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webcells.llm.sampling import labelled_sample

# A letter, then letters and their marks; numerals of any script are no words.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNDETERMINED = "und"

SAMPLE_DOCS = 400
# Documents that a rare language has in the sample, if there are as many.
LEAST_DOCS = 10
STEPS = 30
PENALTY = 1e-4
# Words rarer than this in the sample are not features of themselves.
MIN_WORDS = 3
# Lines of different languages are joined at this rate in training, so that switches are seen.
SWITCHES = 0.2
# Words that one array step works on, and distinct words that a task remembers.
CHUNK = 500_000
REMEMBERED = 400_000


class LanguageModel(NamedTuple):
    """Languages with each feature's weight for every language, and transition weights."""

    languages: list[str]
    weights: dict[str, tuple[float, ...]]
    transitions: np.ndarray


def features(word: str) -> set[str]:
    """A word's affixes, letter sequences and the word itself."""
    whole = f"<{word}>"
    return {whole, whole[:3], whole[:4], whole[-3:], whole[-4:], *[whole[i:i + 3] for i in range(len(whole) - 2)]}


class WordScores(dict):
    """Row of each word's language scores in a growing table."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.none = model, (0.0,) * len(model.languages)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.fresh, self.settled = [], np.zeros((0, len(self.none)))

    def __missing__(self, word: str) -> int:
        weights = self.model.weights
        found = [weights[f] for f in features(word) if f in weights]
        self[word] = row = len(self.settled) + len(self.fresh)
        self.fresh.append([sum(column) for column in zip(*found)] if found else self.none)
        return row

    def table(self) -> np.ndarray:
        if self.fresh:
            self.settled, self.fresh = np.concatenate([self.settled, np.array(self.fresh)]), []
        return self.settled


@lru_cache(maxsize=2)
def _word_scores(pickled: bytes) -> WordScores:
    """Kept by a worker from one task to the next."""
    return WordScores(pickle.loads(pickled))


class Chains:
    """Order that puts the words of many lines side by side: all first words, all second words and so on."""

    def __init__(self, lengths: np.ndarray):
        longest = np.argsort(-lengths, kind="stable")
        starts, ordered = (np.cumsum(lengths) - lengths)[longest], lengths[longest]
        self.alive = np.searchsorted(-ordered, -np.arange(lengths.max(initial=0)), side="left")
        step = np.repeat(np.arange(len(self.alive)), self.alive)
        self.ends = np.cumsum(self.alive)
        self.order = starts[np.arange(len(step)) - np.repeat(self.ends - self.alive, self.alive)] + step


def forward_backward(scores: np.ndarray, transitions: np.ndarray, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities and the expected number of each transition."""
    scores = scores[chains.order]
    emitted, moves = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(transitions)
    ahead, behind = np.empty_like(emitted), np.ones_like(emitted)
    steps = [(end - n, end) for end, n in zip(chains.ends.tolist(), chains.alive.tolist())]
    last = None
    for low, high in steps:
        reached = emitted[low:high] if last is None else emitted[low:high] * (last[:high - low] @ moves)
        last = ahead[low:high] = reached / reached.sum(axis=1, keepdims=True)
    expected = np.zeros_like(moves)
    for (before, _), (low, high) in zip(reversed(steps[:-1]), reversed(steps[1:])):
        # Any common factor of a word's messages cancels when they are normalised.
        coming = emitted[low:high] * behind[low:high]
        back, past = coming @ moves.T, ahead[before:before + high - low]
        chance = (past * back).sum(axis=1, keepdims=True)
        behind[before:before + high - low] = back / chance
        expected += past.T @ (coming / chance)
    together = ahead * behind
    p = np.empty_like(together)
    p[chains.order] = together / together.sum(axis=1, keepdims=True)
    return p, expected * moves


def fit(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel:
    """Fit by gradient steps on the likelihood of the words' languages given the words."""
    languages = sorted(set(labels))
    numbers: dict[str, int] = {}
    lines = [(languages.index(label), [numbers.setdefault(w, len(numbers)) for w in WORD.findall(line)])
             for text, label in zip(texts, labels) for line in text.lower().split("\n")]
    lines = [line for line in lines if line[1]]
    rng = np.random.default_rng(seed)
    lines = [lines[i] for i in rng.permutation(len(lines))]
    word = np.concatenate([np.array(ids) for _, ids in lines])
    truth = np.repeat([label for label, _ in lines], [len(ids) for _, ids in lines])
    # Some neighbouring lines, now in random order, become one chain.
    heads = np.append(True, rng.random(len(lines) - 1) >= SWITCHES)
    lengths = np.add.reduceat([len(ids) for _, ids in lines], np.nonzero(heads)[0])
    chains = Chains(lengths)
    often = np.bincount(word, minlength=len(numbers))
    names: dict[str, int] = {}
    found = [[names.setdefault(f, len(names)) for f in features(w) if n >= MIN_WORDS or f != f"<{w}>"]
             for w, n in zip(numbers, often.tolist())]
    owner, column = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found).astype(np.int64)
    k = len(languages)
    starts = np.zeros(len(word), bool)
    starts[np.cumsum(lengths) - lengths] = True
    inner = np.nonzero(~starts)[0]
    seen_moves = np.bincount(truth[inner - 1] * k + truth[inner], minlength=k * k).reshape(k, k)
    parameters = np.zeros((len(names) + k, k))
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        of_word = np.stack([np.bincount(owner, parameters[column, j], len(found)) for j in range(k)], axis=1)
        p, moves = forward_backward(of_word[word], parameters[len(names):], chains)
        p[np.arange(len(word)), truth] -= 1
        by_word = np.stack([np.bincount(word, p[:, j], len(found)) for j in range(k)], axis=1)
        by_name = np.stack([np.bincount(column, by_word[owner, j], len(names)) for j in range(k)], axis=1)
        gradient = np.concatenate([by_name, moves - seen_moves]) / len(word) + PENALTY * parameters
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        parameters -= 0.1 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = dict(zip(names, map(tuple, parameters[:len(names)].tolist())))
    return LanguageModel(languages, weights, parameters[len(names):])


def fit_languages(docs: DataFrame, usable: Column, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  sample_docs: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Fit on about ``sample_docs`` documents that are ``usable`` and have a language; None without any word.

    Every language takes part, rare ones with about ``LEAST_DOCS`` documents.
    """
    worded = F.col(text).rlike(r"\p{L}")
    labelled = docs.where(usable & F.col(lang).isNotNull() & worded).select(key, text, lang)
    rows = labelled_sample(labelled, key, lang, sample_docs, LEAST_DOCS).select(text, lang).toPandas()
    rows = rows[rows[text].map(lambda t: bool(WORD.search(t)))]
    return fit(rows[text].tolist(), rows[lang].tolist()) if len(rows) else None


def document_shares(texts: list[str], model: LanguageModel, known: WordScores) -> np.ndarray:
    """Mean word probability of each language for every text; zeros for texts without a letter."""
    shares = np.zeros((len(texts), len(model.languages)))
    ids: list[int] = []
    lengths: list[int] = []
    owners: list[int] = []

    def settle() -> None:
        if ids:
            p, _ = forward_backward(known.table()[ids], model.transitions, Chains(np.array(lengths)))
            doc = np.repeat(owners, lengths)
            for j in range(p.shape[1]):
                shares[:, j] += np.bincount(doc, p[:, j], len(texts))
        ids.clear(), lengths.clear(), owners.clear()
        if len(known) > REMEMBERED:
            known.forget()

    for number, text in enumerate(texts):
        for line in text.lower().split("\n"):
            if words := WORD.findall(line):
                ids.extend(map(known.__getitem__, words))
                lengths.append(len(words))
                owners.append(number)
        if len(ids) > CHUNK:
            settle()
    settle()
    return shares / np.maximum(shares.sum(axis=1, keepdims=True), 1e-12)


def label_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with the language of each whole text and its share of the words.

    Column ``into`` holds ``name`` and ``share``. Null texts and texts without
    a letter are ``und`` with share 0, as is every text without a model. Other
    columns pass through; ``into`` replaces one of that name.
    """
    pickled = pickle.dumps(model)

    @F.pandas_udf("name string, share double")
    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _word_scores(pickled) if model else None
        for texts in batches:
            shares = document_shares(texts.fillna("").tolist(), model, known) if model else np.zeros((len(texts), 1))
            names = np.array(model.languages if model else [UNDETERMINED], object)[shares.argmax(axis=1)]
            best = shares.max(axis=1)
            yield pd.DataFrame({"name": np.where(best > 0, names, UNDETERMINED), "share": np.clip(best, 0, 1)})

    return docs.select(*[c for c in docs.columns if c != into], labelled(text).alias(into))
