"""Stretches of text that repeat themselves at once, again and again: generation loops, stuck
templates, lists of one entry.

A run is a stretch of consecutive words with smallest period q (words q apart are identical)
that no neighbouring word extends. Runs of at least three periods and 24 words count.

1. Each task works on many texts at once, as one sequence of word numbers with an end mark
   after every text. Ranks of the stretches of 1, 2, 4, ... words from each place on give the
   suffix array, its inverse and the common prefixes of neighbouring suffixes.
2. Each boundary between neighbouring suffixes parts an interval of suffixes with a common
   prefix of some depth. For every suffix of the smaller part, the inverse array tells whether the
   suffix ``depth`` words before or after it lies in the other part. If so, a square starts
   there, two equal stretches of ``depth`` words, which the next word breaks off. No tree is built.
3. The square is rotated to the left as long as the words agree. This gives the whole run, once for
   each multiple of its period, of which the smallest stays.

A run that counts repeats 16 words of its text. Texts that don't are left out of steps 1 to 3.

Words are runs of characters other than ASCII white space; letter case counts. Defined cases: a null
or empty text has no words, no runs and an empty collapsed text. A text is held by one task,
with about 300 bytes for each of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
#: Words that every run repeats: 24 less a period of 8, or two of three longer periods.
REPEATED_WORDS = 16
#: Words from which on a task starts to work on the texts that it has read.
BATCH_WORDS = 200_000
SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed binary"


def _places_within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of the given sizes, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _texts_with_repeats(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each text holds some 16 words twice, or seems to; words are numbers."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    stretch = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    span = 1
    while span < REPEATED_WORDS:
        stretch ^= stretch >> np.uint64(29)
        stretch = stretch[:-span] * np.uint64(0xBF58476D1CE4E5B9) + stretch[span:]
        span *= 2
    inside = text[:len(stretch)] == text[REPEATED_WORDS - 1:]
    stretch, text = stretch[inside], text[:len(stretch)][inside]
    stretch = stretch ^ (text.astype(np.uint64) * np.uint64(0x94D049BB133111EB))
    ordered = np.sort(stretch)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    found = np.zeros(len(sizes), bool)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, stretch), len(twice) - 1)
        found[text[twice[at] == stretch]] = True
    return found


def _suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and the ranks of the stretches of 1, 2, 4, ... symbols from each place on.

    The last ranks tell all suffixes apart, and so are the inverse of the suffix array.
    """
    number = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.ones(number, bool)
    first[1:] = symbols[order[1:]] != symbols[order[:-1]]
    rank = np.empty(number, np.int32)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(number), 0))
    levels, span = [rank], 1
    while True:
        open_ = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(open_):
            return order, levels
        suffixes = order[open_]
        keys = rank[suffixes].astype(np.int64) * number + rank[suffixes + span]
        turn = np.argsort(keys, kind="stable")
        order[open_], keys = suffixes[turn], keys[turn]
        first[open_[1:]] = keys[1:] != keys[:-1]
        rank = rank.copy()
        rank[order[open_]] = np.maximum.accumulate(np.where(first[open_], open_, 0))
        levels.append(rank)
        span *= 2


def _common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Length of the common prefix of each suffix in the array and the one before it; 0 for the first."""
    a, b = order[:-1].copy(), order[1:].copy()
    start = a.copy()
    for level in reversed(range(len(levels))):
        equal = levels[level][a] == levels[level][b]
        a += equal << level
        b += equal << level
    return np.concatenate([[0], a - start]).astype(np.int32)


def _interval_parts(prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The boundaries with a common prefix, and the first and last place of the interval that each parts.

    Up to the boundary, prefixes are at least as long as its own; after it they are longer. So each two
    suffixes of an interval are parted by one boundary.
    """
    number = len(prefixes)
    least = [prefixes]  # of 1, 2, 4, ... prefixes from each place on
    while 2 << len(least) <= number:
        span = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-span], least[-1][span:]))
    cut = np.flatnonzero(prefixes)
    depth, first, last = prefixes[cut], cut.copy(), cut + 1
    for level in reversed(range(len(least))):
        span, table = 1 << level, least[level]
        before = first - span
        first = np.where((before >= 0) & (table[np.maximum(before, 0)] >= depth), before, first)
        room = last < len(table)
        last = np.where(room & (table[np.minimum(last, len(table) - 1)] > depth), last + span, last)
    return cut, first - 1, last - 1


def _squares(order: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square whose next word breaks the period."""
    prefixes, inverse, number = _common_prefixes(order, levels), levels[-1], len(order)
    cut, first, last = _interval_parts(prefixes)
    left_smaller = cut - first <= last - cut + 1
    begin = np.where(left_smaller, first, cut)
    sizes = np.where(left_smaller, cut - first, last - cut + 1)
    other_first, other_last = np.where(left_smaller, cut, first), np.where(left_smaller, last, cut - 1)
    suffix = order[np.repeat(begin, sizes) + _places_within(sizes)]
    depth, low, high = (np.repeat(v, sizes) for v in (prefixes[cut].astype(np.int64), other_first, other_last))
    starts, periods = [], []
    for partner in (suffix + depth, suffix - depth):
        rank = inverse[np.clip(partner, 0, number - 1)]
        hit = (partner >= 0) & (partner < number) & (rank >= low) & (rank <= high)
        starts.append(np.minimum(suffix, partner)[hit])
        periods.append(depth[hit])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of text, start, length and period for every run that counts, in this order.

    ``words`` holds the word numbers of all texts, ``sizes`` the number of words of each text.
    """
    chosen = np.flatnonzero(_texts_with_repeats(words, sizes)) if len(words) >= MIN_WORDS else np.empty(0, np.int64)
    if not len(chosen):
        return np.empty((0, 4), np.int64)
    lengths = sizes[chosen]
    ends = np.cumsum(lengths + 1) - 1  # places of the end marks
    begins = ends - lengths
    symbols = np.empty(ends[-1] + 1, np.int64)
    from_ = np.repeat((np.cumsum(sizes) - sizes)[chosen], lengths) + _places_within(lengths)
    text = np.repeat(np.arange(len(chosen)), lengths)
    # texts do not share numbers, so no interval reaches over two of them
    symbols[np.repeat(begins, lengths) + _places_within(lengths)] = (words.max() + 2) * text + words[from_]
    symbols[ends] = (words.max() + 2) * np.arange(len(chosen)) + words.max() + 1
    order, levels = _suffixes(symbols)
    start, period = _squares(order, levels)
    end = start + 2 * period
    for level in reversed(range(len(levels))):
        before = start - (1 << level)
        safe = np.maximum(before, 0)
        start = np.where((before >= 0) & (levels[level][safe] == levels[level][safe + period]), before, start)
    length = end - start
    counts = (length >= MIN_WORDS) & (length >= MIN_PERIODS * period)
    start, length, period = start[counts], length[counts], period[counts]
    # a run shows once for each multiple of its period
    turn = np.lexsort((period, length, start))
    start, length, period = start[turn], length[turn], period[turn]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    turn = np.lexsort((period, start))
    start, length, period = start[turn], length[turn], period[turn]
    of = np.searchsorted(ends, start)
    return np.column_stack([chosen[of], start - begins[of], length, period]).astype(np.int64)


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats: of each run, only the first period stays."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 1] + runs[:, 2], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0))


def collapse_runs(documents: DataFrame) -> DataFrame:
    """doc_id, the ``runs`` of every text by start and period, and the text with each run ``collapsed`` to its first period."""
    def work(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts])
        words = pd.factorize(np.array([w for t in texts for w in t], object))[0] if sizes.sum() else np.empty(0, np.int64)
        runs = find_runs(words, sizes)
        parts = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
        return pa.record_batch({
            "doc_id": pa.array(ids, pa.int64()),
            "runs": pa.ListArray.from_arrays(pa.array(parts, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])),
            "collapsed": pa.array([_collapsed(t, runs[a:b]) for t, a, b in zip(texts, parts, parts[1:])], pa.binary()),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                ids.append(doc_id.as_py())
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1])
                if held >= BATCH_WORDS or len(ids) >= 10_000:
                    yield work(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield work(ids, texts)

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, SCHEMA) \
        .withColumn("collapsed", F.col("collapsed").cast("string"))


def digest_runs(documents: DataFrame) -> DataFrame:
    """One row for each document: how many runs it has, the one with most repetitions, and digests of its runs
    and of its collapsed text."""
    def most_repeated(a, b):
        # lengths over periods, compared exactly; of equal ones the earlier run stays
        return F.when(a["period"].isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a)

    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    most = F.aggregate("runs", none, most_repeated)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(documents).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
