"""The manifest, run detection and the shingle join against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import dataset_manifest, grouped_links, periodic_runs, shingle_join

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, place string, tree string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, **found):
    values = {**dict(zip(["doc_id", "source", "lang", "n_chars", "text"], row)), **found}
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values.values()])


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _manifest(rows):
    """leaf, subroot, root and hash of the siblings for every doc_id."""
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs}
    trees = {lang: _tree([_leaf(r) for r in members[lang]]) for lang in langs}
    top = _tree([trees[lang][-1][0] for lang in langs])
    found = {}
    for place, lang in enumerate(langs):
        for i, row in enumerate(members[lang]):
            siblings = []
            for levels, at in ((trees[lang], i), (top, place)):
                for nodes in levels[:-1]:
                    siblings += nodes[at ^ 1:(at ^ 1) + 1]
                    at //= 2
            found[row[0]] = (trees[lang][0][i], trees[lang][-1][0], top[-1][0], _hash(*siblings))
    return found


@pytest.mark.parametrize("number", [1, 2, 700])
def test_manifest_matches_a_sorted_tree(spark, number):
    rng = random.Random(number)
    ids = rng.sample(range(2000), number - number // 3) + [rng.randrange(-2**63, 2**63) for _ in range(number // 3)]
    rows = [(i, rng.choice([None, "s"]), rng.choice([None, "", "de", "en", "\u00fc"]) if number > 2 else "en",
             rng.choice([None, 5]), rng.choice([None, "", "text", "\u00e4\U0001f600"]), "x", "y") for i in ids]
    got = dataset_manifest.prove_documents(spark.createDataFrame(rows, DOCUMENTS).repartition(3)).collect()
    want = _manifest(rows)
    assert len(got) == number and all(tuple(r)[1:5] == want[r.doc_id] and r.folded_root == r.root and r.verified for r in got)


def test_changed_documents_are_not_verified(spark):
    rows = [(i, "s", "en", i, "t", "x", "y") for i in range(300)]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    got = dataset_manifest.prove_documents(frame, {"text": F.when(F.col("doc_id") % 10 == 3, "T").otherwise(F.col("text"))}).collect()
    assert {r.doc_id for r in got if not r.verified} == set(range(3, 300, 10))
    assert {r.leaf for r in got} == {_leaf(r) for r in rows}


def test_manifest_with_repeated_and_null_ids(spark):
    rows = [(1, "s", "en", 1, "a", "", ""), (1, "s", "en", 1, "a", "", ""), (1, "s", "en", 1, "b", "", ""),
            (None, "s", "en", 1, "a", "", ""), (2, "s", "en", 1, "a", "", ""), (1, "s", "de", 1, "a", "", "")]
    got = dataset_manifest.prove_documents(spark.createDataFrame(rows, DOCUMENTS)).collect()
    standing, other = sorted([_leaf(rows[0]), _leaf(rows[2])])
    assert sorted(r.leaf for r in got) == sorted(map(_leaf, rows))
    assert all(r.verified == (r.leaf != other) for r in got)
    english = _tree([_leaf(rows[3]), standing, _leaf(rows[4])])[-1][0]
    assert {r.root for r in got} == {_hash(_leaf(rows[5]), english)}
    assert dataset_manifest.prove_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(24, 3 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_a_plain_search():
    rng = random.Random(5)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 6)):
            text = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.choice([0, 1, 23, 24, 60, 200]))]
            for _ in range(rng.randint(0, 3) if text else 0):
                start, period = rng.randrange(len(text)), rng.randint(1, 12)
                for i in range(start + period, min(len(text), start + rng.randint(10, 90))):
                    text[i] = text[i - period]
            texts.append(text)
        got = periodic_runs.find_runs(np.array([w for t in texts for w in t], np.int64), np.array([len(t) for t in texts]))
        assert [tuple(r) for r in got.tolist()] == [(i, *run) for i, t in enumerate(texts) for run in _plain_runs(t)]


def test_run_digests(spark):
    repeated = "a b " * 12
    texts = [None, "", " \n ", "one two", "x " + repeated + "y", ("q " * 30 + "r ") * 3]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: tuple(r)[1:] for r in periodic_runs.digest_runs(frame).collect()}
    none = (0, None, None, None, None, _hash(""))
    assert [got[i] for i in range(4)] == [none + (_hash(t),) for t in ("", "", "", "one two")]
    assert got[4] == (1, 1, 24, 2, 12000, _hash("1,24,2\n"), _hash("x a b y"))
    assert got[5] == (4, 0, 30, 1, 30000, _hash("0,30,1\n0,93,31\n31,30,1\n62,30,1\n"), _hash("q r"))
    assert periodic_runs.digest_runs(frame.where("false")).count() == 0


def _plain_components(texts, size=3, percent=90):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    return {i: (i, len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def _families(rng):
    """Made-up texts: families of copies with a few changed words, and pages that share much but too little."""
    texts = [None, "", " \n", "a", "A", "a b", "A b C"]
    for _ in range(40):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 9, 11, 12, 20, 40, 100, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, len(base) // 30])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            texts.append(" ".join(copy))
    texts += [" ".join([f"c{i}" for i in range(300)] + [f"p{p}q{i}" for i in range(30)]) for p in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("elements", [1 << 20, 1 << 14])
def test_similar_documents_match_all_pairs(spark, monkeypatch, elements):
    """Also where a group is dealt to many blocks."""
    monkeypatch.setattr(grouped_links, "BLOCK_ELEMENTS", elements)
    texts = _families(random.Random(elements))
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(4)
    got = {r.doc_id: tuple(r) for r in shingle_join.similar_documents(frame).collect()}
    assert got == _plain_components(texts)


def test_linked_sets_have_a_part_in_common():
    rng = np.random.default_rng(7)
    for size in [9, 10, 11, 12, 15, 16, 19, 20, 21, 40, 150, 700, 3000]:
        for _ in range(60):
            whole = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            fewer = np.sort(rng.permutation(whole)[:-(-size * 9 // 10)])
            assert np.isin(shingle_join.part_keys(whole), shingle_join.part_keys(fewer)).any()


def test_similar_documents_without_ids_or_rows(spark):
    text = " ".join(map(str, range(30)))
    frame = spark.createDataFrame([(None, text), (4, text), (4, "other"), (3, text + " x"), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, shingle_join.similar_documents(frame).collect()), key=str)
    assert got == sorted([(None, 28, 3), (4, 28, 3), (4, 1, 4), (3, 29, 3), (None, 0, None)], key=str)
    assert shingle_join.similar_documents(frame.where("false")).count() == 0
