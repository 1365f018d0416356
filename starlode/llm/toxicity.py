"""Toxicity scoring with a linear classifier on character n-grams scaled by naive Bayes ratios.

Follows Wang and Manning (ACL 2012). The log-count ratio measures how much more likely an n-gram is
in toxic than in clean texts. Scaling by it lets a regularised logistic regression use
discriminative n-grams even when they are rare.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starlode.llm.batches import to_list_array, map_texts, sum_features_by_class
from starlode.llm.features import count_char_ngrams
from starlode.llm.tables import join_document_metrics
from starlode.plans.lineage import measure, scratch_scope

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.7

# Critical value for the G-test of independence between an n-gram and the label, at p = 0.01.
_CHI2_CRITICAL_VALUE = 6.63

_EXAMPLES_PER_TASK = 15_000


@dataclass(frozen=True)
class ScaledNgrams:
    """Selected n-grams and their ratios; ``columns`` maps hash buckets to features (-1: unused)."""

    sizes: tuple[int, ...]
    bits: int
    columns: np.ndarray
    ratios: np.ndarray

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (rows, columns, values), where value = count * ratio / sqrt(length)."""
        rows, buckets, counts = count_char_ngrams(texts, self.sizes, self.bits)
        lengths = np.bincount(rows, counts)
        columns = self.columns.take(buckets)
        selected = np.flatnonzero(columns >= 0)
        rows, columns = rows[selected], columns[selected]
        return (
            rows,
            columns,
            counts[selected] * self.ratios[columns] / np.sqrt(lengths[rows]),
        )

    def vectors(self, texts: list[str]) -> pa.Array:
        """Return the features as MLlib sparse vectors."""
        rows, columns, values = self.of(texts)
        n_texts = len(texts)
        lengths = np.bincount(rows, minlength=n_texts)
        header = [
            np.zeros(n_texts, np.int8),
            np.full(n_texts, len(self.ratios), np.int32),
        ]
        fields = [
            *header,
            to_list_array(lengths, columns),
            to_list_array(lengths, values),
        ]
        vector_type = to_arrow_type(VectorUDT())
        return pa.StructArray.from_arrays(fields, vector_type.names).cast(vector_type)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier whose size is bounded by its settings, not by the training data."""

    features: ScaledNgrams
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Score each row's full text from 0 to 1, where higher means more toxic.

        Texts that are null, empty or have no letters are scored by the intercept alone.
        """
        return map_texts(text, self._scores, "double")

    def _scores(self, texts: list[str]) -> pa.Array:
        rows, columns, values = self.features.of(texts)
        margins = self.intercept + np.bincount(
            rows, values * self.weights[columns], len(texts)
        )
        return pa.array((1 + np.tanh(margins / 2)) / 2)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    ngram_sizes: Sequence[int] = (4, 5, 6),
    hash_bits: int = 20,
    max_features: int = 20_000,
    l2_penalty: float = 0.003,
    toxic_weight: float = 3.0,
) -> ToxicityModel:
    """Train on the ``docs`` (``doc_id``, ``text``) whose ``toxic`` value in ``labels`` is 0 or 1.

    The model uses the ``max_features`` n-grams that best discriminate between the classes.
    ``l2_penalty`` is the regularisation strength relative to the summed loss, in which toxic
    examples are weighted by ``toxic_weight``.

    Rows with a null id or label are skipped, a document with both labels is treated as toxic, and
    documents are not deduplicated. Other columns are ignored. If a class is missing or no n-gram
    is significant, the model scores every text 0.5.
    """
    ngram_sizes = tuple(ngram_sizes)

    def extract_binary_features(
        texts: list[str],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, buckets, counts = count_char_ngrams(texts, ngram_sizes, hash_bits)
        return rows, buckets, np.ones_like(counts)

    label = F.col("toxic").cast("int")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("class_index"))
    )
    with scratch_scope(docs.sparkSession):
        examples = join_document_metrics(docs.select("doc_id", "text"), doc_labels)
        counts = sum_features_by_class(
            examples, extract_binary_features, 2, 1 << hash_bits
        )
        buckets = _select_significant_buckets(counts, max_features)
        columns = np.full(1 << hash_bits, -1, np.int32)
        columns[buckets] = np.arange(len(buckets))
        features = ScaledNgrams(
            ngram_sizes, hash_bits, columns, log_count_ratios(counts, buckets)
        )
        if not len(buckets):
            return ToxicityModel(features, np.empty(0), 0.0)

        vectors, metrics = measure(
            examples.select(
                F.col("class_index").alias("label"),
                F.when(F.col("class_index") == 1, toxic_weight)
                .otherwise(1.0)
                .alias("weight"),
                map_texts("text", features.vectors, VectorUDT()).alias("features"),
            ),
            weight=F.sum("weight"),
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=l2_penalty / metrics["weight"],
            standardization=False,
            maxIter=60,
        ).fit(vectors.coalesce(math.ceil(metrics["rows"] / _EXAMPLES_PER_TASK)))
    return ToxicityModel(
        features, regression.coefficients.toArray(), regression.intercept
    )


def log_count_ratios(
    counts: np.ndarray, buckets: np.ndarray, smoothing: float = 2.0
) -> np.ndarray:
    """Compute naive Bayes ratios for ``buckets`` from the clean and toxic rows of ``counts``.

    ``smoothing`` is split in proportion to class size, so an unseen n-gram has a ratio of 0.
    """
    totals = np.maximum(counts.sum(1, keepdims=True), 1)
    clean, toxic = np.log(counts[:, buckets] / (totals / totals.sum()) + smoothing)
    return toxic - clean


def _select_significant_buckets(counts: np.ndarray, max_features: int) -> np.ndarray:
    nonempty_buckets = np.flatnonzero(counts.sum(0))
    observed = counts[:, nonempty_buckets]
    expected = np.outer(counts.sum(1) / max(counts.sum(), 1), observed.sum(0))
    ratios = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    g_statistic = 2 * (observed * np.log(ratios)).sum(0)
    top_indices = np.argsort(-g_statistic, kind="stable")[:max_features]
    return np.sort(
        nonempty_buckets[top_indices[g_statistic[top_indices] > _CHI2_CRITICAL_VALUE]]
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, preserving all columns."""
    return docs.filter(model.score() < threshold)
