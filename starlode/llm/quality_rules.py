"""Heuristic quality rules, recorded in a ledger of text metrics and failure bitmasks.

The text is scanned once to build the ledger. Policies and ablations then need only the bitmasks,
so evaluating a new policy on the full corpus scans a single integer column. This module uses only
built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regex character sets for word separators and symbols.
SPACES = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"

WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRule:
    """A named rule with its ledger bit and a SQL failure predicate over the text metrics."""

    bit: int
    name: str
    fails_if: str


# Persisted ledgers depend on these bit positions. Assign a new bit and name when changing a rule.
RULES = (
    QualityRule(0, "few_words", "n_words < 10"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    QualityRule(3, "shouting", "100 * n_capitals > 60 * n_letters"),
    QualityRule(4, "few_letters", "100 * n_letters < 50 * word_chars"),
    QualityRule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(6, "short_words", "word_chars < 3 * n_words"),
    QualityRule(7, "long_words", "word_chars > 12 * n_words"),
    QualityRule(8, "short_lines", "n_words < 3 * n_lines"),
)


def rule_bitmask(rule_names: Iterable[str]) -> int:
    """Return the combined bitmask for the named rules."""
    bit_by_name = {rule.name: rule.bit for rule in RULES}
    return sum(1 << bit_by_name[name] for name in set(rule_names))


@dataclass(frozen=True)
class QualityPolicy:
    """A filter that allows no ``hard`` rule failures and up to ``tolerated`` ``soft`` failures."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        n_soft_failures = F.bit_count(failed_bits.bitwiseAND(rule_bitmask(self.soft)))
        return (failed_bits.bitwiseAND(rule_bitmask(self.hard)) == 0) & (
            n_soft_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, hard=("few_words", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    2,
    hard=(*BASE_POLICY.hard, "many_symbols", "shouting", "few_letters"),
    soft=("repeated_lines", "short_words", "long_words", "short_lines"),
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if lambdas reference it."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length ``WINDOW_WORDS`` that occur more than once."""

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *[words[start + offset] for offset in range(WINDOW_WORDS)]
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_entries, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(F.lit(WINDOW_WORDS), start - F.get(starts, index - 1))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        n_covered = _evaluate_once(
            _evaluate_once(F.sort_array(entries), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), build_ngram
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, _evaluate_once(ngrams, count_from_ngrams)
    ).otherwise(0)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the metrics used by the quality rules, computed over the full text.

    All metrics are 0 for null text. Lengths are in code points. Blank lines are ignored, and a
    line is a duplicate if it equals an earlier line.
    """

    def build_metrics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        joined_words = F.concat_ws("", parts["words"])
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(joined_words),
            "n_symbols": F.regexp_count(parts["text"], F.lit(SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": F.length(
                F.regexp_replace(joined_words, r"[^\p{L}\p{M}]+", "")
            ),
            "n_capitals": F.regexp_count(parts["text"], F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    return _evaluate_once(
        F.struct(text.alias("text"), words.alias("words"), lines.alias("lines")),
        build_metrics,
    )


def _with_quality_ledger(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # Filters on generator output are never pushed down, so they cannot recompute the metrics.
    metrics = docs.select(
        passthrough_col, F.inline(F.array(compute_text_metrics(F.col("text"))))
    )
    failure_masks = [
        F.shiftleft(F.expr(rule.fails_if).cast("long"), rule.bit) for rule in RULES
    ]
    return metrics.withColumn(
        "failed_bits", reduce(lambda a, b: a.bitwiseOR(b), failure_masks)
    )


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id``, text metrics and ``failed_bits`` for each row, without a shuffle.

    See ``compute_text_metrics`` for the metrics. Null or empty text has no words and fails
    ``few_words``. Duplicate rows and rows with a null id are preserved, other columns are ignored,
    and empty input returns an empty ledger.
    """
    return _with_quality_ledger(docs, F.col("doc_id"))


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``policy_version`` and the policy's pass/fail flag, ``kept``, to the ledger."""
    return ledger.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "kept": policy.keeps(F.col("failed_bits")),
        }
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return rows that pass the policy, with all input columns. Null and empty texts are dropped."""
    ledger = _with_quality_ledger(docs, F.struct("*").alias("document"))
    return apply_policy(ledger, policy).filter("kept").select("document.*")


def rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each ``rule`` from each ``policy_version``.

    ``n_failed`` counts documents that fail the rule, and ``n_kept`` those that pass the policy.
    ``n_rescued`` and ``words_rescued`` count the additional documents and words that would pass
    without the rule. ``always_with`` and ``ever_with`` are the bitwise AND and OR of the failing
    documents' bitmasks. An empty ledger returns no rows.
    """
    counts_by_bitmask = ledger.groupBy("failed_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    failed_bits = F.col("failed_bits")
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            (failed_bits.bitwiseAND(1 << rule.bit) != 0).alias("fails"),
            policy.keeps(failed_bits).alias("kept"),
            policy.keeps(failed_bits.bitwiseAND(~(1 << rule.bit))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in RULES
    ]
    fails_rule = F.col("fails")
    passes_policy = F.col("kept")
    is_recovered = F.col("kept_without") & ~passes_policy

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        counts_by_bitmask.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("n_docs", fails_rule).alias("n_failed"),
            sum_if("n_docs", passes_policy).alias("n_kept"),
            sum_if("n_docs", is_recovered).alias("n_rescued"),
            sum_if("n_words", is_recovered).alias("words_rescued"),
            F.bit_and(F.when(fails_rule, failed_bits)).alias("always_with"),
            F.bit_or(F.when(fails_rule, failed_bits)).alias("ever_with"),
        )
    )
