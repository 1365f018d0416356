"""Data selection by importance resampling (DSIR; Xie, Santurkar, Ma and Liang, NeurIPS 2023).

The target and raw corpora are each modelled as a bag of hashed word n-grams. A document's weight
is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the
top ``k`` samples ``k`` documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.llm.batches import map_texts, sum_features_by_class
from starlode.llm.features import count_word_ngrams
from starlode.llm.tables import document_key
from starlode.plans.lineage import materialize
from starlode.plans.ranking import number_rows

_UNIFORM_BITS = 52


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target probability to raw probability, one per hash bucket."""

    bits: int
    log_ratios: np.ndarray

    def log_weight(self, text: Column | str = "text") -> Column:
        """Return the log importance weight of each full text, or 0 if it is null or empty."""
        return map_texts(text, self._log_weights, "double")

    def _log_weights(self, texts: list[str]) -> pa.Array:
        rows, buckets, counts = count_word_ngrams(texts, self.bits)
        log_weights = np.bincount(rows, counts * self.log_ratios[buckets], len(texts))
        return pa.array(log_weights, pa.float64())


def fit_importance_model(
    target: DataFrame, raw: DataFrame, bits: int = 14, smoothing: float = 0.01
) -> ImportanceModel:
    """Fit an importance model on the unigram and bigram counts of ``text`` in both inputs.

    The target distribution is interpolated with the raw one by ``smoothing``, which bounds the
    penalty from any single n-gram. Null and empty texts contribute nothing, duplicate rows count
    each time and other columns are ignored. If either input has no tokens, all weights are equal.
    """
    docs = raw.select(F.lit(0).alias("class_index"), "text").union(
        target.select(F.lit(1), "text")
    )
    counts = sum_features_by_class(
        docs, lambda texts: count_word_ngrams(texts, bits), 2, 1 << bits
    )
    totals = counts.sum(1, keepdims=True)
    if not totals.all():
        return ImportanceModel(bits, np.zeros(1 << bits))
    p_raw, p_target = counts / totals + 1 / totals.min()
    return ImportanceModel(bits, np.log((1 - smoothing) * p_target / p_raw + smoothing))


def gumbel_noise(key: Column, seed: int) -> Column:
    """Derive standard Gumbel noise from the key and seed, so task retries are deterministic."""
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - _UNIFORM_BITS)
    return -F.log(-F.log((hash_bits + 0.5) / float(1 << _UNIFORM_BITS)))


def resample(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 0
) -> DataFrame:
    """Sample ``k`` documents, returning ``doc_id``, ``log_weight``, ``place`` and ``kept`` per row.

    ``place`` is the 1-based sampling rank. It comes from a distributed sort of numeric columns, so
    ``k`` may be as large as the corpus; with fewer than ``k`` rows, all are kept. Ties go to the
    lower id, duplicate rows get consecutive ranks, and a row with a null id derives its noise from
    its text. Other columns are ignored, and empty input returns no rows.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    noise = gumbel_noise(document_key(), seed).alias("noise")
    weighted = materialize(
        docs.select("doc_id", model.log_weight().alias("log_weight"), noise)
    )
    ranked = number_rows(
        weighted, [F.desc(F.col("log_weight") + F.col("noise")), "doc_id"]
    )
    return ranked.select(
        "doc_id", "log_weight", "place", (F.col("place") <= k).alias("kept")
    )
