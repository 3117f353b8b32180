"""Document quality from a linear-chain conditional random field over lines.

Every line gets features of its own, of the line before and of the line after. The
field labels the lines of a document jointly as good or bad; the marginal
probabilities of its forward-backward pass, weighted by line length, make up the
document's score.

Only documents carry labels, so in training each line takes its document's. Texts
are never cut: a document of one line is a chain of one, and a null or empty text
is scored as one empty line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import beside_documents, id_remainder, labelled_sample, map_rows

#: Labelled documents of each class that a model is fitted on.
SAMPLE_PER_CLASS = 1500
#: Training works on chains of at most this many lines; longer documents give several.
CHAIN = 32
_SYMBOLS = "#*$%&|<>"
OWN_FEATURES = 12


def line_features(line: str, earlier: set[str]) -> list[float]:
    """Features of one line, each between 0 and about 1, in no language's own terms."""
    words = line.split()
    n = len(words)
    if not n:
        return [1.0] + [0.0] * (OWN_FEATURES - 1)
    chars = len(line)
    joined = "".join(words)
    copied = line in earlier
    earlier.add(line)
    return [0.0, min(n, 200) / 200, len(joined) / n / 10, len(set(words)) / n,
            sum(map(str.isupper, joined)) / chars if joined != joined.lower() else 0.0,
            min(1.0, sum(map(line.count, _SYMBOLS)) / n), min(1.0, line.count("!") / n),
            min(1.0, line.count("|") / n), float(copied), sum(len(w) < 4 for w in words) / n,
            sum(a == b for a, b in zip(words, words[1:])) / n,
            1 - len(set(zip(words, words[1:]))) / max(1, n - 1)]


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line that holds a word, and the lines' lengths."""
    lines = [line for line in (text or "").split("\n") if line.strip()] or [""]
    earlier: set[str] = set()
    own = np.array([line_features(line, earlier) for line in lines])
    edge = np.zeros((1, OWN_FEATURES))
    return (np.hstack([np.ones((len(own), 1)), own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]),
            np.array([max(1, len(line)) for line in lines], float))


def _messages(unary: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log messages into each position from the left; unary is (chains, lines, 2)."""
    out = np.zeros_like(unary)
    for t in range(1, unary.shape[1]):
        out[:, t] = np.logaddexp.reduce((out[:, t - 1] + unary[:, t - 1])[:, :, None] + pairs, axis=1)
        out[:, t] -= out[:, t].max(axis=1, keepdims=True)
    return out


@dataclass(frozen=True)
class LineField:
    """Weights of the features for label good, and log potentials of label pairs."""
    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """Probability that each line of one document is good."""
        unary = np.zeros((1, len(features), 2))
        unary[0, :, 1] = features @ self.weights
        total = unary + _messages(unary, self.pairs) + _messages(unary[:, ::-1], self.pairs.T)[:, ::-1]
        return 1 / (1 + np.exp(np.clip(total[0, :, 0] - total[0, :, 1], -50, 50)))

    def score(self, text: str | None) -> float:
        features, lengths = text_features(text)
        return float(np.average(self.marginals(features), weights=lengths))


def fit_field(features: np.ndarray, lines: np.ndarray, labels: np.ndarray,
              steps: int = 250, rate: float = 0.1, penalty: float = 1e-3) -> LineField:
    """Fit by gradient ascent on the likelihood of the lines' labels.

    ``features`` is (chains, CHAIN, features), ``lines`` the number of lines in use in
    each chain, ``labels`` 0 or 1 for each chain. Padding stands at the end of a
    chain and has no potentials.
    """
    used = np.arange(features.shape[1]) < lines[:, None]
    linked = used[:, 1:]
    weights, pairs = np.zeros(features.shape[2]), np.zeros((2, 2))
    observed = np.zeros((len(labels), 2, 2))
    observed[np.arange(len(labels)), labels, labels] = linked.sum(axis=1)
    moments = [np.zeros(weights.size + 4), np.zeros(weights.size + 4)]
    for step in range(1, steps + 1):
        unary = np.zeros((*used.shape, 2))
        unary[:, :, 1] = (features @ weights) * used
        left = _messages(unary, pairs)
        right = np.zeros_like(unary)
        for t in range(used.shape[1] - 2, -1, -1):
            into = np.logaddexp.reduce((right[:, t + 1] + unary[:, t + 1])[:, None, :] + pairs, axis=2)
            right[:, t] = np.where(linked[:, t, None], into - into.max(axis=1, keepdims=True), 0)
        total = unary + left + right
        good = 1 / (1 + np.exp(np.clip(total[:, :, 0] - total[:, :, 1], -50, 50)))
        joint = (unary + left)[:, :-1, :, None] + pairs + (unary + right)[:, 1:, None, :]
        joint = np.exp(joint - joint.max(axis=(2, 3), keepdims=True))
        joint *= linked[:, :, None, None] / joint.sum(axis=(2, 3), keepdims=True)
        n = used.sum()
        gradient = np.concatenate([
            np.einsum("cl,clf->f", (labels[:, None] - good) * used, features) / n - penalty * weights,
            ((observed.sum(axis=0) - joint.sum(axis=(0, 1))) / n - penalty * pairs).ravel()])
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, pairs = weights + move[:-4], pairs + move[-4:].reshape(2, 2)
    return LineField(weights, pairs)


def train_line_field(sample: DataFrame) -> LineField:
    """Fit on a bounded sample with columns text and label.

    Features are computed in tasks; the process that plans the job receives
    numbers only. Without documents of both classes the field knows nothing and
    gives each text a score of 0.5.
    """
    def start():
        def row(values: tuple) -> Iterator[tuple]:
            text, label = values
            features = text_features(text)[0].astype(np.float32)
            for at in range(0, len(features), CHAIN):
                yield features[at:at + CHAIN].tobytes(), label
        return row

    width = 1 + 3 * OWN_FEATURES
    # longest chains apart, so that their number stays bounded by the sample and not by a text
    chains = map_rows(sample.select("text", "label"), "features binary, label int", start) \
        .orderBy(F.xxhash64("features"), "label").limit(8 * SAMPLE_PER_CLASS).toPandas()
    if chains.label.nunique() < 2:
        return LineField(np.zeros(width), np.zeros((2, 2)))
    rows = [np.frombuffer(f, np.float32).reshape(-1, width) for f in chains.features]
    features = np.zeros((len(rows), CHAIN, width), np.float32)
    for at, row in enumerate(rows):
        features[at, :len(row)] = row
    return fit_field(features, np.array([len(r) for r in rows]), chains.label.to_numpy(np.int64))


def learns(doc_id: Column) -> Column:
    """Whether a document's label may be learnt from; the others are held out."""
    return id_remainder(doc_id, 3) != 1


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 where the score is 0.5 or more) for every document."""
    field = train_line_field(labelled_sample(documents, labels, "quality", SAMPLE_PER_CLASS, learns))

    def start():
        def row(values: tuple) -> Iterator[tuple]:
            yield values[0], field.score(values[1])
        return row

    return map_rows(documents.select("doc_id", "text"), "doc_id long, score double", start).select(
        "doc_id", (~learns(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good_documents(documents: DataFrame, examples: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of a table, in its own columns, that a field learnt from labelled examples finds good."""
    field = train_line_field(labelled_sample(examples, labels, "quality", SAMPLE_PER_CLASS, learns))
    return beside_documents(documents, "score double", lambda: lambda text: (field.score(text),)) \
        .where("score >= 0.5").select("document.*")
