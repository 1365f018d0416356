"""Language identification for documents that may mix several languages.

A document is modelled as a mixture of per-language n-gram distributions (Lui, Lau and Baldwin, TACL
2014). Expectation-maximisation (EM) estimates the mixture weights, and a language is selected only
if its log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.llm.batches import map_texts, sum_features_by_class
from starlode.llm.features import count_char_ngrams

UNDETERMINED = "und"

# Maximum model size (languages x hash buckets), since every task holds the table in memory.
MAX_MODEL_CELLS = 1 << 24

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-3

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_ARROW_SHARES_TYPE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
_ARROW_RESULT_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "languages": _ARROW_SHARES_TYPE}
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram ``likelihoods`` by hash bucket and language, with the most frequent language first.

    Each additional language in a document is penalised by ``min_gain`` nats per n-gram, on top of
    the Bayesian information criterion.
    """

    languages: tuple[str, ...]
    sizes: tuple[int, ...]
    bits: int
    likelihoods: np.ndarray
    min_gain: float = 0.02

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``languages`` for each row's full text.

        ``languages`` lists the selected languages by descending share, and ``lang_pred`` is the
        first. ``score`` is its share in the mixture over all known languages. Ties go to the more
        frequent language. A text that is null or has no letters gets ``und``, 0 and an empty list,
        as does every text if the model has no languages.
        """
        return map_texts(text, self._identify, _RESULT_SCHEMA)

    def _identify(self, texts: list[str]) -> pa.Array:
        rows, buckets, counts = count_char_ngrams(texts, self.sizes, self.bits)
        bounds = pairwise(np.searchsorted(rows, np.arange(len(texts) + 1)).tolist())
        results = [
            (
                self._mixture(buckets[start:end], counts[start:end])
                if self.languages and any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0, [])
            )
            for text, (start, end) in zip(texts, bounds)
        ]
        return pa.array(results, _ARROW_RESULT_TYPE)

    def _mixture(self, buckets: np.ndarray, counts: np.ndarray) -> tuple:
        n_ngrams = counts.sum()
        likelihoods = self.likelihoods.take(buckets, 0)
        weights = counts / n_ngrams
        full_shares, max_loglik = estimate_mixture_weights(likelihoods, weights)
        order = np.argsort(-full_shares.round(9), kind="stable")

        # Scale the penalty because overlapping n-grams count each character several times.
        penalty = self.min_gain + sum(self.sizes) * math.log(n_ngrams + 1) / (
            2 * n_ngrams
        )
        best_score, best_shares = -math.inf, None
        for n_languages in range(1, len(order) + 1):
            if max_loglik - n_languages * penalty <= best_score:
                break
            shares, loglik = estimate_mixture_weights(
                likelihoods[:, order[:n_languages]], weights
            )
            if loglik - n_languages * penalty > best_score:
                best_score = loglik - n_languages * penalty
                best_shares = shares

        ranked = sorted(
            zip(order.tolist(), best_shares.tolist()), key=lambda pair: -pair[1]
        )
        top_idx = ranked[0][0]
        language_shares = [
            (self.languages[lang_idx], share) for lang_idx, share in ranked
        ]
        return self.languages[top_idx], min(1.0, full_shares[top_idx]), language_shares


def estimate_mixture_weights(
    likelihoods: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate the columns' mixture weights by EM and return them with the mean log-likelihood.

    ``likelihoods`` has one row per n-gram, and the row ``weights`` must sum to 1.
    """
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_MAX_ITERATIONS if len(shares) > 1 else 0):
        prev_shares = shares
        shares = shares * ((weights / (likelihoods @ shares)) @ likelihoods)
        if np.abs(shares - prev_shares).max() < _TOLERANCE:
            break
    return shares, float(weights @ np.log(likelihoods @ shares))


def fit_language_model(
    docs: DataFrame,
    sizes: Sequence[int] = (3, 5),
    bits: int = 18,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit a language identification model on the n-gram counts of ``text``, grouped by ``lang``.

    Each language's distribution is interpolated with the mean of all languages by ``smoothing``,
    so an unseen n-gram favours none of them. For more than 64 languages, lower ``bits``.

    Rows with a null ``lang`` or a null or empty text add no n-grams; duplicate rows count each
    time. Other columns are ignored. Empty input returns a model with no languages.
    """
    sizes, limit = tuple(sizes), MAX_MODEL_CELLS >> bits
    labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(limit + 1)
    )
    if len(lang_counts) > limit:
        raise ValueError(
            f"{bits} bits leave room for {limit} languages, but there are more"
        )
    languages = tuple(row["lang"] for row in lang_counts)
    if not languages:
        return LanguageModel(languages, sizes, bits, np.empty((0, 0)))

    class_index = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    counts = sum_features_by_class(
        labelled.withColumn("class_index", class_index),
        lambda texts: count_char_ngrams(texts, sizes, bits),
        len(languages),
        1 << bits,
    )
    frequencies = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    background = (1 - smoothing) * frequencies.mean(0) + smoothing / (1 << bits)
    likelihoods = (1 - smoothing) * frequencies + smoothing * background
    return LanguageModel(languages, sizes, bits, np.ascontiguousarray(likelihoods.T))
