"""Toxicity from a bag of subwords.

A word is represented by the vectors of its character n-grams, a passage by the mean
over its words, and a linear softmax on top gives the probability that it is toxic.
Vectors and softmax are trained together. A misspelt word shares most n-grams with
the word it stands for, so it need not have been seen.

A document is scored by its worst passage of ``PASSAGE`` words, so a few insults in
a long text count as much as in a short one. A text without words is one empty passage.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import id_remainder, labelled_sample, map_rows

#: Labelled documents of each class that a model is fitted on.
SAMPLE_PER_CLASS = 1200
#: Characters of the longest documents in the sample, which is fitted in one place.
LONGEST_SAMPLED = 30_000
#: Length of the vectors, and documents of the sample that an n-gram must occur in to have one.
DIMENSIONS, MIN_DOCUMENTS = 8, 6
NGRAMS = (3, 5)
PASSAGE = 100
#: Shorter passages count as if neutral words filled them up to this length.
SHORTEST = 30
#: Words whose weight a task remembers.
KNOWN_WORDS = 200_000
_WORD = re.compile(r"\w+")


def subwords(word: str) -> list[str]:
    """Character n-grams of a lower-case word with marks at its ends, and the word itself."""
    marked = f"<{word}>"
    return [marked, *(marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1))]


def word_bag(text: str | None) -> list[str]:
    """Lower-case words in order; a word repeated at once counts once, so that stuttering text isn't all one word."""
    return [word for word, _ in groupby(_WORD.findall((text or "").lower()))]


def passages(text: str | None) -> list[list[str]]:
    """A text's words in passages that overlap by half; the last one reaches the end."""
    words = word_bag(text)
    if len(words) <= PASSAGE:
        return [words]
    starts = [*range(0, len(words) - PASSAGE, PASSAGE // 2), len(words) - PASSAGE]
    return [words[at:at + PASSAGE] for at in starts]


@dataclass(frozen=True)
class SubwordModel:
    """The trained vectors seen through the softmax: one log-odds weight for each n-gram."""
    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from a text to its probability, which remembers words."""
        known: dict[str, float] = {}
        odds = self.weights.get

        def weight(word: str) -> float:
            value = known.get(word)
            if value is None:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                grams = subwords(word)
                value = known[word] = sum(odds(g, 0.0) for g in grams) / len(grams)
            return value

        def score(text: str | None) -> float:
            words = word_bag(text)
            sums = np.concatenate([[0.0], np.cumsum([weight(w) for w in words])])
            if len(words) <= PASSAGE:
                logit = sums[-1] / max(SHORTEST, len(words))
            else:
                starts = np.append(np.arange(0, len(words) - PASSAGE, PASSAGE // 2), len(words) - PASSAGE)
                logit = ((sums[starts + PASSAGE] - sums[starts]) / PASSAGE).max()
            return float(1 / (1 + np.exp(-np.clip(logit + self.bias, -50, 50))))

        return score


def _frequent_grams(grams: list[list[str]], words: np.ndarray, documents: np.ndarray) -> dict[str, int]:
    """Numbers for the n-grams that occur in enough documents; rarer ones would only be learnt by heart."""
    found: Counter[str] = Counter()
    pairs = np.unique(np.stack([documents, words], axis=1), axis=0)
    for own in np.split(pairs[:, 1], np.flatnonzero(np.diff(pairs[:, 0])) + 1):
        found.update({g for word in own for g in grams[word]})
    return {g: at for at, g in enumerate(sorted(g for g, n in found.items() if n >= MIN_DOCUMENTS))}


def fit_subwords(texts: list[str], labels: np.ndarray, steps: int = 80, rate: float = 0.3,
                 penalty: float = 1e-5) -> SubwordModel:
    """Train n-gram vectors and softmax together, full batch, with Adam.

    A document's loss is that of its worst passage under the current model, which is
    how documents are scored later.
    """
    index: dict[str, int] = {}
    words, of_passage, of_document = [], [], []
    for document, text in enumerate(texts):
        for passage in passages(text):
            words += [index.setdefault(w, len(index)) for w in passage]
            of_passage += [len(of_document)] * len(passage)
            of_document.append(document)
    words, of_passage, of_document = (np.array(x, np.int32) for x in (words, of_passage, of_document))
    grams = [subwords(w) for w in index]
    sizes = np.array([len(g) for g in grams])
    used = _frequent_grams(grams, words, of_document[of_passage])
    flat = np.array([used[g] for gs in grams for g in gs if g in used], np.int32)
    of_word = np.repeat(np.arange(len(grams), dtype=np.int32), [sum(g in used for g in gs) for gs in grams])
    lengths = np.maximum(SHORTEST, np.bincount(of_passage, minlength=len(of_document)))
    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.1, (len(used), DIMENSIONS))
    softmax, bias = random.normal(0, 1, (DIMENSIONS, 2)), 0.0
    first, second = np.zeros((len(used), DIMENSIONS)), np.zeros((len(used), DIMENSIONS))
    moments = np.zeros((2, DIMENSIONS * 2 + 1))
    share = 0.5 / np.maximum(1, np.bincount(labels, minlength=2))[labels]
    for step in range(1, steps + 1):
        direction = softmax[:, 1] - softmax[:, 0]
        gram_odds = vectors @ direction
        word_odds = np.bincount(of_word, gram_odds[flat], len(grams)) / sizes
        odds = np.bincount(of_passage, word_odds[words], len(of_document)) / lengths + bias
        order = np.lexsort((odds, of_document))
        worst = order[np.append(np.flatnonzero(np.diff(of_document[order])), len(order) - 1)]
        error = np.zeros(len(of_document))
        error[worst] = (labels - 1 / (1 + np.exp(-np.clip(odds[worst], -50, 50)))) * share
        to_word = np.bincount(words, (error / lengths)[of_passage], len(grams)) / sizes
        to_gram = np.bincount(flat, to_word[of_word], len(used))
        to_direction = vectors.T @ to_gram
        gradient = to_gram[:, None] * direction - penalty * vectors
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        vectors += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
        flat_gradient = np.concatenate([np.stack([-to_direction, to_direction], axis=1).ravel(), [error.sum()]])
        moments = np.stack([0.9 * moments[0] + 0.1 * flat_gradient, 0.99 * moments[1] + 0.01 * flat_gradient**2])
        move = rate / 3 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-7)
        softmax, bias = softmax + move[:-1].reshape(-1, 2), bias + move[-1]
    return SubwordModel(dict(zip(used, (vectors @ (softmax[:, 1] - softmax[:, 0])).tolist())), float(bias))


def learns(doc_id: Column) -> Column:
    """Whether a document's label may be learnt from; the others are held out."""
    return id_remainder(doc_id, 5) != 0


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 where the score is 0.5 or more) for every document.

    Without labelled documents of both classes, each text gets a score of 0.5.
    """
    sample = labelled_sample(documents, labels, "toxic", SAMPLE_PER_CLASS, learns, LONGEST_SAMPLED).toPandas()
    model = fit_subwords(list(sample.text), sample.label.to_numpy(np.int64)) if sample.label.nunique() > 1 \
        else SubwordModel({}, 0.0)

    def start():
        score = model.scorer()

        def row(values: tuple) -> Iterator[tuple]:
            yield values[0], score(values[1])
        return row

    return map_rows(documents.select("doc_id", "text"), "doc_id long, score double", start).select(
        "doc_id", (~learns(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
