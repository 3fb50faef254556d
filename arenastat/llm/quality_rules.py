"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured
and one bit per failed rule, so a changed policy, or the question what a rule
costs, needs the small ledger and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenastat.llm.text import WORD, computed_once, words

# Rule name -> condition over the measurements; its position is its bit. Append new rules, never reorder.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "100 * n_upper > 40 * word_chars",
    "overlong_words": "word_chars > 20 * n_words",
}
BASE = ("too_few_words", "repeated_phrases")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper")


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules that reject a document."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return mask(self.rules)


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in set(rules))


BASE_POLICY = Policy("base", 1, BASE)
WEB_POLICY = Policy("web", 1, tuple(RULES))


def _removed(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` match the one-character ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice.

    Windows are sorted by hash, so equal ones are neighbours. The start
    positions of the repeated ones, in order, then give the covered words:
    each window adds at most three, less what the previous one covered.
    """
    at = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.sort_array(F.transform(at, lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))
    return F.when(F.size(words) >= 3, windows)


def measure(docs: DataFrame, text: str = "text", name: str = "measured") -> DataFrame:
    """Add ``name``, a struct of the ``MEASURES`` of each text (longs, 0 for a null text)."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    staged = docs.select(F.struct("*").alias("_row"), body.alias("_text"), words(body).alias("_words"), lines.alias("_lines"))
    staged = staged.select("*", _repeat_words(F.col("_words")).alias("_sorted"))
    windows = F.col("_sorted")
    repeated = F.filter(windows, lambda w, k: F.coalesce(
        (w["h"] == F.get(windows, k - 1)["h"]), F.lit(False)) | F.coalesce(w["h"] == F.get(windows, k + 1)["h"], F.lit(False)))
    starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda so_far, i: F.struct(i.alias("last"), (so_far["n"] + F.least(F.lit(3), i - so_far["last"])).alias("n")),
        lambda so_far: so_far["n"])
    values = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": _removed(F.col("_text"), r"[#*$%&|<>]"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_upper": _removed(F.col("_text"), r"\p{Lu}"),
    }
    measured = F.struct(*[values[m].cast("long").alias(m) for m in MEASURES])
    return computed_once(staged, "_measured", measured).select("_row.*", F.col("_measured").alias(name))


def ledger(docs: DataFrame, text: str = "text", measured: str = "measured", failed: str = "failed") -> DataFrame:
    """``docs`` with its measurements and ``failed``, a long with one bit per failed rule.

    A null, empty or wordless text measures 0 throughout and fails
    ``too_few_words``. Every input row gives one row; an input column that is
    named like a new one is replaced. No Python runs on the executors.
    """
    held = measure(docs.drop(measured, failed), text, measured)
    bits = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        bound = F.expr(_over(condition, measured))
        bits = bits.bitwiseOR(F.when(bound, F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return held.withColumn(failed, bits)


def _over(condition: str, struct: str) -> str:
    """``condition`` with each measurement read from ``struct``."""
    return " ".join(f"`{struct}`.{token}" if token in MEASURES else token for token in condition.split())


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a document fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy, failed: str = "failed") -> DataFrame:
    """What each rule of ``policy`` rejects, and what it alone rejects.

    The ledger is first counted by bit pattern, of which there are at most
    2**len(RULES) whatever the corpus, and only those counts are combined.
    """
    patterns = entries.groupBy(F.col(failed).bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    order = list(RULES)
    rules = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << order.index(rule)).cast("long").alias("bit")) for rule in policy.rules]))
    return patterns.select("bits", "n", rules.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_alone"))
