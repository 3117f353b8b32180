"""Quality rules kept as a ledger: one pass measures every text and stores, per
document, which rules it fails as bits of one integer. Policies are bit masks, so
a new policy, or the question what a rule costs, needs no second look at a text.

Measured texts: words are runs of characters other than ASCII white space. A null
text has no words. A document without words fails ``FEW_WORDS`` and passes all
rules on ratios.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import beside_documents, map_rows

MEASURES = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
            "n_repeat_words long, n_distinct_words long, n_upper long, n_exclaims long, n_pipes long")

_WORD_SPLIT = str.maketrans("\t\n\v\f\r", "     ")
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A named test; its bit is set where ``fails`` is true."""
    name: str
    fails: Column


def rules() -> list[Rule]:
    """The rules in the order of their bits. Append new ones; never reorder."""
    c, words = F.col, F.greatest(F.col("n_words"), F.lit(1))
    return [
        Rule("few_words", c("n_words") < 50),
        Rule("repeated_words", 100 * c("n_repeat_words") > 50 * c("n_words")),
        Rule("many_symbols", 10 * c("n_symbols") > words),
        Rule("repeated_lines", 10 * c("n_dup_lines") > 5 * c("n_lines")),
        Rule("shouting", 10 * c("n_upper") > 4 * c("word_chars")),
        Rule("exclamations", 10 * c("n_exclaims") > 2 * words),
        Rule("table_rows", 10 * c("n_pipes") > 2 * words),
        Rule("long_words", c("word_chars") > 15 * words),
        Rule("short_words", 2 * c("word_chars") < 3 * c("n_words")),
        # a text's vocabulary grows with the square root of its length, or faster
        Rule("few_distinct_words", c("n_distinct_words") * c("n_distinct_words") < 4 * c("n_words")),
    ]


#: Policies by version, each a tuple of rule names. Old versions stay, so that a
#: past selection can be made again from the stored bits.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "shouting",
           "exclamations", "table_rows", "long_words", "short_words", "few_distinct_words"),
}


def failure_bits() -> Column:
    """The bits of all rules that a row of measurements fails."""
    return sum((F.when(rule.fails, F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
                for bit, rule in enumerate(rules())), F.lit(0).cast("long"))


def policy_mask(version: str) -> int:
    """The bits of a policy's rules."""
    bits = {rule: 1 << bit for bit, rule in enumerate(r.name for r in rules())}
    return sum(bits[name] for name in POLICIES[version])


def measure_text(text: str | None) -> tuple[int, ...]:
    """The counts named in ``MEASURES`` for one text."""
    text = text or ""
    words = text.translate(_WORD_SPLIT).split(" ")
    words = [w for w in words if w]
    n = len(words)
    repeated = 0
    if n > 3:
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        if len(often) < len(windows):
            covered_to = 0
            for at, window in enumerate(windows):
                if often[window] > 1:
                    repeated += at + 3 - max(at, covered_to)
                    covered_to = at + 3
    lines = [line for line in text.split("\n") if line.translate(_WORD_SPLIT).strip(" ")]
    joined = "".join(words)
    return (n, len(joined), sum(map(text.count, _SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            repeated, len(set(words)), sum(map(str.isupper, joined)) if joined != joined.lower() else 0,
            text.count("!"), text.count("|"))


def build_ledger(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, the measurements and ``failures``, the bits of the rules it fails.

    One row for each input row, repeated ids included.
    """
    def start():
        def row(values: tuple) -> Iterator[tuple]:
            doc_id, text = values
            yield doc_id, *measure_text(text)
        return row

    measured = map_rows(documents.select("doc_id", "text"), f"doc_id long, {MEASURES}", start)
    return measured.withColumn("failures", failure_bits())


def fails_policy(version: str) -> Column:
    """Whether a ledger row fails a rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version)).cast("long")) != 0


def ablation(ledger: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those that it alone rejects.

    The ledger is first summed by its bits, so the work after it grows with the
    number of different bit patterns, not with the documents.
    """
    mask = F.col("failures").bitwiseAND(F.lit(policy_mask(version)).cast("long"))
    patterns = ledger.groupBy(mask.alias("pattern")).agg(F.count("*").alias("documents"))
    bits = F.array(*(F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                     for bit, rule in enumerate(rules()) if rule.name in POLICIES[version]))
    fails = F.col("pattern").bitwiseAND(F.col("r.bit")) != 0
    return patterns.select("pattern", "documents", F.explode(bits).alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(fails, F.col("documents")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("documents")).otherwise(0)).alias("only_this_rule"))


def judge_documents(documents: DataFrame, version: str = "v1") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, the verdicts of the base policy and of ``version``."""
    return build_ledger(documents).withColumns({
        "base_failed": fails_policy("base"),
        "kept": ~(fails_policy("base") | fails_policy(version))})


def keep_documents(documents: DataFrame, version: str = "v1") -> DataFrame:
    """The rows of a table, in its own columns, whose text passes a policy."""
    judged = beside_documents(documents, MEASURES, lambda: measure_text).withColumn("failures", failure_bits())
    return judged.where(~fails_policy(version)).select("document.*")
