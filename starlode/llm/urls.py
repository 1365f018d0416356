"""Classify URLs by the words in their host and path.

Host names concatenate words, as in ``bestcasinobonus``. A unigram model segments them with the
Viterbi algorithm, and multinomial naive Bayes scores the host and path words. Explicit rules
override that score.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.llm.batches import map_texts, sum_features_by_class
from starlode.plans.lineage import measure, scratch_scope

ALLOW, BLOCK = "allow", "block"

# Words that flag a host as gambling, drug sales, adult content, advertising or fraud.
SUSPECT_WORDS = tuple(
    "casino poker bets betting slots jackpot pills viagra adult porn xxx escort "
    "ads adserver spam malware phishing warez".split()
)

# Words that are common in URLs but rare in prose.
COMMON_URL_WORDS = tuple(
    "www com net org edu gov blog shop mail html php index".split()
)

MAX_WORD_CHARS = 24

_ALNUM_RUN_PATTERN = re.compile(r"([^\W\d_]+)|\d+")
_NUMBER_TOKEN = "0"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule name reported in the output."""
        return self.host + self.path


def split_url(url: Column | str = "url") -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path; both are empty if there is no ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


@dataclass(frozen=True)
class Segmenter:
    """A unigram word segmenter whose ``costs`` are negative log probabilities.

    An out-of-vocabulary substring costs ``unknown_cost`` plus ``letter_cost`` per letter.
    """

    costs: dict[str, float]
    unknown_cost: float
    letter_cost: float = math.log(10)

    def segment(self, text: str) -> list[str]:
        """Return the minimum-cost segmentation of a run of letters, in linear time."""
        best, unknown = [(0.0, 0)], (
            math.inf,
            0,
        )  # Each state is (cost, start of the last word)
        for end in range(1, len(text) + 1):
            cost, start = min(unknown, (best[-1][0] + self.unknown_cost, end - 1))
            unknown = (cost + self.letter_cost, start)
            known = [
                (best[start][0] + self.costs[word], start)
                for start in range(max(0, end - MAX_WORD_CHARS), end)
                if (word := text[start:end]) in self.costs
            ]
            best.append(min([unknown, *known]))
        words, end = [], len(text)
        while end:
            words.append(text[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def split_all(self, texts: Sequence[str]) -> list[list[str]]:
        """Tokenise hosts or paths into lowercase words, mapping all numbers to the same token."""
        segment = cache(lambda letters: self.segment(letters) or [_NUMBER_TOKEN])
        return [
            [
                word
                for letters in _ALNUM_RUN_PATTERN.findall(text.lower())
                for word in segment(letters)
            ]
            for text in texts
        ]

    def words(self, text: Column | str) -> Column:
        """Apply ``split_all`` to a column; null values yield an empty array."""
        arrow_type = pa.list_(pa.string())
        return map_texts(
            text,
            lambda texts: pa.array(self.split_all(texts), arrow_type),
            "array<string>",
        )


def _extract_candidate_words(urls: DataFrame) -> DataFrame:
    """Return every ``word`` the segmenter could look up in the host and path of any ``url``."""
    arrow_type = pa.list_(pa.string())

    def extract_letter_runs(addresses: list[str]) -> pa.Array:
        return pa.array(
            [_ALNUM_RUN_PATTERN.findall(address.lower()) for address in addresses],
            arrow_type,
        )

    def extract_sliding_windows(runs: list[str]) -> pa.Array:
        return pa.array(
            [[run[i : i + MAX_WORD_CHARS] for i in range(len(run))] for run in runs],
            arrow_type,
        )

    parts = urls.select(F.concat(*split_url()).alias("part"))
    for extract in (extract_letter_runs, extract_sliding_windows):
        extracted = parts.select(
            map_texts("part", extract, "array<string>").alias("parts")
        )
        parts = extracted.select(F.explode("parts").alias("part")).distinct()
    with_prefix_sizes = parts.withColumn(
        "size", F.explode(F.sequence(F.lit(1), F.length("part")))
    )
    return with_prefix_sizes.select(F.left("part", "size").alias("word")).distinct()


def fit_segmenter(
    texts: DataFrame,
    extra_words: Sequence[str] = SUSPECT_WORDS + COMMON_URL_WORDS,
    urls: DataFrame | None = None,
) -> Segmenter:
    """Fit a unigram segmenter from the relative word frequencies in the ``text`` column.

    If ``urls`` is given, only words that occur in the host or path of some ``url`` are collected
    to the driver. Those URLs are segmented exactly as with the full vocabulary, so ``urls`` must
    include every URL that will be used for training or classification.

    ``extra_words`` get a probability of at least 1 in 10,000. They are the entire vocabulary if
    ``texts`` is empty or contains only null texts.
    """
    words = texts.select(F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word"))
    counts = (
        words.filter(F.length("word").between(1, MAX_WORD_CHARS))
        .groupBy("word")
        .count()
    )
    with scratch_scope(texts.sparkSession):
        counts, metrics = measure(counts, total=F.sum("count"))
        if urls is not None:
            counts = counts.join(_extract_candidate_words(urls), "word", "left_semi")
        vocabulary = counts.toArrow().to_pydict()
    total = metrics["total"]
    extra_cost = math.log(10_000)
    costs = {
        word: math.log(total / n)
        for word, n in zip(vocabulary["word"], vocabulary["count"])
    }
    costs |= {word: min(costs.get(word, math.inf), extra_cost) for word in extra_words}
    return Segmenter(costs, unknown_cost=extra_cost)


def label_by_suspect_words(
    pages: DataFrame, segmenter: Segmenter, suspect_words: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Generate weak labels: a ``url`` is ``blocked`` if its host contains a suspect word.

    Use when no labels exist. The classifier also learns words that co-occur with suspect words.
    """
    suspect_array = F.array(*map(F.lit, suspect_words)).cast("array<string>")
    is_suspect = F.arrays_overlap(segmenter.words(split_url()[0]), suspect_array)
    return pages.select("url", is_suspect.alias("blocked"))


def _hash_url_words(
    addresses: list[str], segmenter: Segmenter, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the words of each host + path string, using separate seeds for host and path."""
    hosts, _, paths = zip(*[address.partition("/") for address in addresses])
    coordinates = [
        (row, zlib.crc32(word.encode(), seed) % n_buckets)
        for seed, texts in enumerate((hosts, paths))
        for row, words in enumerate(segmenter.split_all(texts))
        for word in words
    ]
    rows, buckets = np.array(coordinates, np.int64).reshape(-1, 2).T
    return rows, buckets, np.ones_like(rows)


@dataclass(frozen=True)
class UrlModel:
    """A naive Bayes model: log odds of blocking are ``prior`` plus ``evidence`` per hashed word."""

    segmenter: Segmenter
    prior: float
    evidence: np.ndarray

    def block_probability(self, url: Column | str = "url") -> Column:
        """Return the probability of blocking, which is the prior if the URL has no known words."""
        return map_texts(F.concat(*split_url(url)), self._probabilities, "double")

    def _probabilities(self, addresses: list[str]) -> pa.Array:
        rows, buckets, _ = _hash_url_words(
            addresses, self.segmenter, len(self.evidence)
        )
        log_odds = self.prior + np.bincount(
            rows, self.evidence[buckets], len(addresses)
        )
        return pa.array((1 + np.tanh(log_odds / 2)) / 2)


def fit_url_model(
    examples: DataFrame,
    segmenter: Segmenter,
    hash_bits: int = 18,
    smoothing: float = 1.0,
) -> UrlModel:
    """Fit naive Bayes on ``url`` words and ``blocked`` labels, with additive ``smoothing``.

    Rows with a null label are ignored, a null URL contributes only to the prior, and rows are not
    deduplicated. With no examples, the model always predicts 0.5.
    """
    n_buckets = 1 << hash_bits

    def extract_word_and_row_counts(addresses: list[str]) -> tuple[np.ndarray, ...]:
        rows = np.arange(len(addresses))
        row_counts = (rows, np.full_like(rows, n_buckets), np.ones_like(rows))
        return tuple(
            map(np.append, _hash_url_words(addresses, segmenter, n_buckets), row_counts)
        )

    labelled = examples.filter(F.col("blocked").isNotNull()).select(
        F.col("blocked").cast("int").alias("class_index"),
        F.concat(*split_url()).alias("text"),
    )
    counts = sum_features_by_class(
        labelled, extract_word_and_row_counts, 2, n_buckets + 1
    )
    (n_allowed, n_blocked), nonempty_buckets = counts[:, -1], np.flatnonzero(
        counts[:, :-1].sum(0)
    )
    smoothed = counts[:, nonempty_buckets] + smoothing
    log_prob_allowed, log_prob_blocked = np.log(
        smoothed / smoothed.sum(1, keepdims=True)
    )
    evidence = np.zeros(n_buckets)
    if n_allowed and n_blocked:
        evidence[nonempty_buckets] = log_prob_blocked - log_prob_allowed
    return UrlModel(segmenter, math.log((n_blocked + 1) / (n_allowed + 1)), evidence)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule applies, with block rules winning ties; the model is the fallback.
    Rules compile to a single expression, so they suit hundreds of overrides rather than a full
    blocklist. There is no shuffle, so host skew has no effect.

    A null or malformed URL has an empty host and path and is scored by the prior. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input yields no rows.
    """
    host, path = split_url()
    scored = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        model.block_probability().alias("score"),
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    dotted_host = F.concat(F.lit("."), "host")
    matched_rule = F.coalesce(
        *[
            F.when(
                dotted_host.endswith(f".{rule.host}")
                & F.col("path").startswith(rule.path),
                F.array(F.lit(rule.name), F.lit(rule.verdict)),
            )
            for rule in sorted_rules
        ],
        F.lit(None).cast("array<string>"),
    )
    model_verdict = F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        matched_rule[0].alias("rule"),
        F.coalesce(matched_rule[1], model_verdict).alias("verdict"),
        F.col("score").alias("block_probability"),
    )
