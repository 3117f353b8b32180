"""Operators on documents: odd rows, and results against plain or held-out ones. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import (byte_tokens, jobs, letter_vectors, line_quality, near_duplicates, packing, piece_tokens, rule_ledger,
                          shingles, subword_toxicity, token_files)
from starloom.session import new_scratch_path

SCHEMA = "doc_id long, text string, lang string, n_words string, score string, cell string"


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and very long texts, copies, repeated rows, and columns named as results are."""
    words = "the quick brown fox jumps over a lazy dog while seven grey geese look on ".split()
    draw = random.Random(5)
    prose = " ".join(draw.choice(words) + str(draw.randrange(90)) for _ in range(300))
    texts = [None, "", " \n\t ", "one", "two words", prose, prose.upper(), prose + " end", "long " * 40_000,
             "é ß ☃ \U0001F600 <|endoftext|> ▁x", prose.replace("fox", "cat")]
    rows = [(i, t, "en" if i % 2 else None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, None if i == 3 else 1 - i % 2) for i in range(9)],
                                 "doc_id long, quality int, toxic int")


OPERATORS = {
    "quality": line_quality.score_quality,
    "toxicity": subword_toxicity.score_toxicity,
    "language": lambda d, _: letter_vectors.identify_languages(d),
    "rules": lambda d, _: rule_ledger.judge_documents(d),
    "copies": lambda d, _: near_duplicates.near_duplicate_components(d),
    "pieces": lambda d, _: piece_tokens.digest_pieces(d, jobs.tokenizer_file(jobs.PIECE_MODEL)),
    "files": lambda d, _: token_files.read_token_files(token_files.write_token_files(
        d, jobs.tokenizer_file(jobs.BYTE_TOKENIZER), new_scratch_path(d.sparkSession, "test"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(odd, labels, name):
    found = sorted(r.doc_id for r in OPERATORS[name](odd, labels).collect())
    assert found == sorted(r.doc_id for r in odd.collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(odd, labels, name):
    assert OPERATORS[name](odd.limit(0), labels.limit(0)).collect() == []


def test_filters_keep_the_columns(odd, labels):
    for kept in (rule_ledger.keep_documents(odd), line_quality.keep_good_documents(odd, odd, labels),
                 near_duplicates.drop_near_duplicates(odd)):
        assert kept.columns == odd.columns
        assert set(kept.collect()) <= set(odd.collect())


def test_measurements():
    names = [m.split()[0] for m in rule_ledger.MEASURES.split(", ")]
    got = dict(zip(names, rule_ledger.measure_text("a b c a b c\nx #|\nx #|\n\n")))
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"]) == (10, 12, 4, 1)
    # a b c, b c a and so on: only the first and second "a b c" repeat, and "x #| x" does not
    assert got["n_repeat_words"] == 6


def test_long_text_of_few_words_fails(spark):
    few, many = " ".join(f"w{i * i % 11}" for i in range(5000)), " ".join(f"w{i * i % 9973}" for i in range(5000))
    ledger = rule_ledger.build_ledger(spark.createDataFrame([(1, few), (2, many)], "doc_id long, text string"))
    bit = 1 << [r.name for r in rule_ledger.rules()].index("few_distinct_words")
    assert {r.doc_id: bool(r.failures & bit) for r in ledger.collect()} == {1: True, 2: False}


def test_rules_match_plain_counts():
    """Against counts written from the rules' definitions, on made-up texts."""
    draw = random.Random(8)
    names = [m.split()[0] for m in rule_ledger.MEASURES.split(", ")]
    for _ in range(300):
        text = "".join(draw.choice(["a", "b", "a b ", " ", "\n", "\t", "#", "|", "\u00a0", "\u00fc", "\r\n"]) for _ in range(draw.randrange(60)))
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in lines if re.search(r"[^\x20\x09-\x0D]", line)]
        got = dict(zip(names, rule_ledger.measure_text(text)))
        assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), text


def test_pages_with_too_little_in_common_give_no_links():
    """900 made-up pages that share 82 % of their runs."""
    common = np.arange(300, dtype=np.uint64)
    pages = [np.concatenate([common, np.arange(33, dtype=np.uint64) + np.uint64(1000 + 50 * n)]) for n in range(900)]
    pages = [np.sort(shingles.mixed(p)) for p in pages]
    assert near_duplicates.linking_pairs(85)(pages, np.arange(900), np.ones(900, bool)) == []
    assert len(near_duplicates.linking_pairs(80)(pages, np.arange(900), np.ones(900, bool))) == 899


def test_numerals_are_no_letters():
    profile = letter_vectors.profiler()
    assert [profile(t) is None for t in ("\u00bd \u00b2", "\u2462", "\u2167", "12 _", "a\u00bd", "\u0e01\u0e33")] == [True] * 4 + [False] * 2


def test_long_parts_are_not_remembered():
    """Text without spaces consists of long parts."""
    part = "\u6c49\u5b57" * 30
    encoder = byte_tokens.byte_encoder(jobs.tokenizer_file(jobs.BYTE_TOKENIZER))
    codec = piece_tokens.piece_codec(jobs.tokenizer_file(jobs.PIECE_MODEL))
    plain = Tokenizer.from_file(jobs.tokenizer_file(jobs.BYTE_TOKENIZER))
    text = f"one {part} two"
    assert encoder.ids(text, 0).tolist() == plain.encode(text, add_special_tokens=False).ids + [0]
    assert codec.encode([text])[0] == codec.library.encode(text)
    assert not any(part in key for key in [*encoder, *codec._known])


def test_ids_match_the_libraries_on_odd_white_space():
    """Made-up texts of words, marks and all kinds of white space, alone and in rows."""
    encoder = byte_tokens.byte_encoder(jobs.tokenizer_file(jobs.BYTE_TOKENIZER))
    codec = piece_tokens.piece_codec(jobs.tokenizer_file(jobs.PIECE_MODEL))
    plain = Tokenizer.from_file(jobs.tokenizer_file(jobs.BYTE_TOKENIZER))
    draw = random.Random(4)
    parts = [" ", " ", "  ", "\n", "\t", "\r", "\u00a0", "\u2003", "\x1c", "\x85", "a", "the", "Z\u00e9", "\u00df", "\u65e5\u672c", ".", ",", "'s", "12", "###"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(5000)]
    for text in texts:
        assert encoder.ids(text, 0).tolist() == plain.encode(text, add_special_tokens=False).ids + [0], repr(text)
    assert codec.encode(texts) == codec.library.encode(texts)


def test_piece_digests_match_the_library(spark):
    texts = ["Some words, 12 of them", None, "", "  \u6c49\u5b57\u2581x\n\ny "]
    library = piece_tokens.piece_codec(jobs.tokenizer_file(jobs.PIECE_MODEL)).library
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in piece_tokens.digest_pieces(frame, jobs.tokenizer_file(jobs.PIECE_MODEL)).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert tuple(row)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))


def test_line_field_marginals_match_all_labellings():
    draw = np.random.default_rng(2)
    field, features = line_quality.LineField(draw.normal(size=3), draw.normal(size=(2, 2))), draw.normal(size=(6, 3))
    odds, weights = features @ field.weights, {}
    for labelling in product((0, 1), repeat=6):
        weights[labelling] = np.exp(odds @ labelling + sum(field.pairs[a, b] for a, b in zip(labelling, labelling[1:])))
    good = [sum(w for y, w in weights.items() if y[line]) / sum(weights.values()) for line in range(6)]
    assert np.allclose(field.marginals(features), good)


def test_ablation_counts(odd):
    ledger = rule_ledger.build_ledger(odd).cache()
    found = {r.rule: r for r in rule_ledger.ablation(ledger, "v1").collect()}
    assert found["few_words"].failed == ledger.where("n_words < 50").count()
    assert sum(r.only_this_rule for r in found.values()) <= ledger.where("failures != 0").count()


def _components(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    """Smallest linked doc_id by comparing all pairs."""
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and least[a] < least[b]:
                    least[b], changed = least[a], True
    return least


@pytest.mark.parametrize("percent", [80, 85])
def test_copies_match_all_pairs(spark, percent):
    draw = random.Random(3)
    texts: dict[int, str | None] = {}
    for group in range(6):
        words = [str(draw.randrange(10**6)) for _ in range(120)]
        for _ in range(12):
            own = list(words)
            for at in draw.sample(range(120), draw.randrange(5)):
                own[at] = "changed" + str(draw.randrange(99))
            texts[len(texts) * 7 % 101] = " ".join(own)
    texts |= {200: None, 201: "", 202: "Just  three words", 203: "just three\nWORDS"}
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), percent)
    assert {r.doc_id: r.component_id for r in found.collect()} == _components(texts, percent)
    assert found.where("kept != (doc_id = component_id)").count() == 0


def test_copies_without_an_id(spark):
    text = " ".join(f"word{n}" for n in range(100))
    rows = [(None, text), (4, text), (3, text), (5, f"{text} end"), (None, "alone here"), (None, "Alone  here"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_components(table).where("n_shingles > 90").collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {(None, 3, False), (4, 3, False), (3, 3, True), (5, 3, False)}
    left = [tuple(r) for r in near_duplicates.drop_near_duplicates(table).collect()]
    assert len(left) == 3 and (3, text) in left and (None, None) in left


def test_repeated_ids_are_judged_by_their_texts(spark):
    rows = [(1, "a text that comes twice"), (2, "a text that comes twice"), (2, "another text"), (2, "another text"), (3, ""), (3, "")]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == [rows[0], rows[2], rows[4], rows[5]]


def test_packing_is_gapless_and_tight(odd):
    pieces = packing.pack_documents(odd, jobs.tokenizer_file(jobs.BYTE_TOKENIZER)).toPandas()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= packing.CAPACITY
    for _, own in pieces.drop_duplicates(["doc_id", "piece"]).sort_values("piece").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.length[1:]) <= {packing.CAPACITY}


def test_packing_plan_places_every_piece_once():
    draw = random.Random(1)
    counts = {length: draw.randrange(1, 40) for length in draw.sample(range(1, 101), 60)}
    filled: dict[int, list[tuple[int, int]]] = {}
    ranks = {length: [] for length in counts}
    for run in packing.plan_runs(counts, 100):
        for rank in range(run.first, run.last + 1):
            n = rank - run.first
            filled.setdefault(run.sequence + n // run.each, []).append((run.offset + n % run.each * run.length, run.length))
            ranks[run.length].append(rank)
    assert all(sorted(r) == list(range(counts[length])) for length, r in ranks.items())
    for own in filled.values():
        ends = [start + length for start, length in sorted(own)]
        assert [start for start, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 100
    assert len(filled) <= 1.1 * sum(k * n for k, n in counts.items()) / 100 + 1


def test_token_files_hold_the_tokenizers_ids(spark, odd):
    from tokenizers import Tokenizer
    path, folder = jobs.tokenizer_file(jobs.BYTE_TOKENIZER), new_scratch_path(spark, "test")
    files = token_files.write_token_files(odd, path, folder, length=16)
    library = Tokenizer.from_file(path)
    expected = {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 0] for r in odd.collect()}
    start = 0
    for row in sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start):
        ids = expected[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    first = token_files.TokenFile(files.orderBy("first_doc").first().path + ".arrow")
    assert first.sequence(0)[0].tolist() == first.tokens(0, 16).tolist()


def test_many_short_lines_match_the_library():
    from tokenizers import Tokenizer
    path = jobs.tokenizer_file(jobs.BYTE_TOKENIZER)
    library = Tokenizer.from_file(path)
    draw = random.Random(6)
    for lines in (["word"] * 5000, ["12.5"] * 5000, ["\u8a9e\u6587"] * 5000, [draw.choice(["a", "b,", "", " ", "7", "c d", "\t"]) for _ in range(5000)]):
        text = "A heading\n" + "\n".join(lines)
        assert byte_tokens.ByteEncoder(path).ids(text, 0).tolist() == [*library.encode(text, add_special_tokens=False).ids, 0]


def test_names_of_special_tokens_match_the_library():
    from tokenizers import Tokenizer
    path = jobs.tokenizer_file(jobs.BYTE_TOKENIZER)
    library, encoder = Tokenizer.from_file(path), byte_tokens.ByteEncoder(path)
    for text in ("a <|endoftext|> b", "a  <|endoftext|>\n<|endoftext|><|endoftext|>b c", "<|endoftext|>", "x\ny<|endoftext|>, z"):
        assert encoder.ids(text, 0).tolist() == [*library.encode(text, add_special_tokens=False).ids, 0]


def test_pieces_match_the_library():
    codec = piece_tokens.PieceCodec(jobs.tokenizer_file(jobs.PIECE_MODEL))
    draw = random.Random(4)
    texts = ["".join(draw.choice("  ▁abthe\t\n\0é☃.,ﬁ\U0001F600") for _ in range(draw.randrange(25))) for _ in range(500)]
    assert codec.encode(texts) == codec.library.encode(texts)
    assert codec.encode([None, ""]) == [[], []]


def _held_out(spark, data_root, job, labels_table, column):
    folder = f"{data_root}/sf0.1"
    found = job(spark, folder).where("held_out")
    return found.join(spark.read.parquet(f"{folder}/{labels_table}.parquet").select("doc_id", F.col(column).alias("truth")), "doc_id") \
        .where("truth is not null").toPandas()


def test_held_out_accuracy(spark, data_root):
    quality = _held_out(spark, data_root, jobs.document_quality, "labels", "quality")
    assert (quality.predicted == quality.truth).mean() > 0.97
    language = _held_out(spark, data_root, jobs.document_language, "documents", "lang")
    assert (language.lang_pred == language.truth).mean() > 0.98
    toxic = _held_out(spark, data_root, jobs.document_toxicity, "labels", "toxic")
    assert (toxic.predicted == toxic.truth).mean() > 0.93


def test_misspelt_insult_is_near_the_word():
    calm = ["we walk along the river and talk about old bridges", "bread is baked early in the morning here"] * 10
    rude = [f"{t} you horrible blockhead" for t in calm]
    score = subword_toxicity.fit_subwords(calm + rude, np.array([0] * 20 + [1] * 20)).scorer()
    assert score("the river blockheadd runs") > score("the river bridge runs")
