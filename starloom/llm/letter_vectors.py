"""Language identification with high-dimensional random vectors.

Each letter has a random vector of +1 and -1. An n-gram's vector is the product of its
letters' vectors, each rotated by its place, so the order of letters counts. A text's
profile is the sum of its n-grams' vectors, a language's prototype the sum of its
sample texts' profiles scaled to length one. A text has the language whose prototype
has the largest cosine with the profile.

A text that is null or has no letter is ``und`` with score 0. With no labelled text
at all, every text is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import id_remainder, map_rows

DIMENSIONS = 512
NGRAM = 3
#: Texts that a language's prototype is learnt from, about; the rate follows from the language's count.
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"
#: N-grams whose vectors a task remembers: 64 MB at most.
KNOWN_NGRAMS = 32_768
#: Marks such as vowel signs belong to the letters before them.
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+|(?<!\p{L}\p{M}*)\p{M}+")


def letter_vector(code: int) -> np.ndarray:
    """The fixed random vector of a letter, made from its code point."""
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def profiler() -> Callable[[str | None], np.ndarray | None]:
    """A function from a text to its profile, or None for a text without letters."""
    rows: dict[int, int] = {}
    vectors = np.empty((KNOWN_NGRAMS, DIMENSIONS), np.float32)

    def ngram_vector(key: int) -> np.ndarray:
        out = np.ones(DIMENSIONS, np.int8)
        for place in range(NGRAM):
            out *= np.roll(letter_vector(key >> 21 * place & 0x1FFFFF), place)
        return out

    def profile(text: str | None) -> np.ndarray | None:
        letters = _NOT_LETTERS.sub(" ", text or "").strip().lower()
        if not letters:
            return None
        codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        grams, counts = np.unique(codes[2:] | codes[1:-1] << 21 | codes[:-2] << 42, return_counts=True)
        out = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(grams), KNOWN_NGRAMS):
            part = grams[at:at + KNOWN_NGRAMS].tolist()
            new = [g for g in part if g not in rows]
            if len(rows) + len(new) > KNOWN_NGRAMS:
                rows.clear()
                new = part
            for gram in new:
                rows[gram] = len(rows)
                vectors[rows[gram]] = ngram_vector(gram)
            out += counts[at:at + KNOWN_NGRAMS].astype(np.float32) @ vectors[[rows[g] for g in part]]
        return out

    return profile


def _unit(vector: np.ndarray) -> np.ndarray:
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def learn_prototypes(documents: DataFrame) -> dict[str, np.ndarray]:
    """A prototype for each language of the documents given (doc_id, text, lang).

    Languages are counted first; then a share of each one's documents, drawn by hashed id,
    is profiled in tasks. Only sums of profiles reach the process that plans the job.
    """
    known = documents.where("lang is not null").select("doc_id", "text", "lang")
    counts = {row.lang: row.n for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    rate = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))))
    sample = known.where(spread < rate[F.col("lang")] * 1_000_000).select("lang", "text")

    def start():
        profile = profiler()

        def row(values: tuple) -> Iterator[tuple]:
            lang, text = values
            vector = profile(text)
            if vector is not None:
                yield from ((lang, k, float(v)) for k, v in enumerate(_unit(vector)))
        return row

    sums = map_rows(sample, "lang string, k int, v double", start).groupBy("lang", "k").agg(F.sum("v").alias("v"))
    prototypes: dict[str, np.ndarray] = {}
    for lang, k, v in sums.collect():
        prototypes.setdefault(lang, np.zeros(DIMENSIONS, np.float32))[k] = v
    return {lang: _unit(vector) for lang, vector in sorted(prototypes.items())}


def learns(doc_id: Column) -> Column:
    """Whether a document's language may be learnt from; the others are held out."""
    return id_remainder(doc_id, 3) != 1


def identify_languages(documents: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score (the winning cosine, at least 0) for every document."""
    prototypes = learn_prototypes(documents.where(learns(F.col("doc_id"))))

    def start():
        profile, names = profiler(), list(prototypes)
        matrix = np.array([prototypes[n] for n in names])

        def row(values: tuple) -> Iterator[tuple]:
            doc_id, text = values
            vector = profile(text) if names else None
            if vector is None:
                yield doc_id, UNKNOWN, 0.0
            else:
                cosines = matrix @ _unit(vector)
                best = int(cosines.argmax())
                yield doc_id, names[best], float(min(1.0, max(0.0, cosines[best])))
        return row

    return map_rows(documents.select("doc_id", "text"), "doc_id long, lang_pred string, score double", start).select(
        "doc_id", (~learns(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")
