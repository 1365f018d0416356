"""Test importance weights against hand-computed values and resampling against its probabilities."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starlode.llm import queries
from starlode.llm.features import count_word_ngrams
from starlode.llm.importance import ImportanceModel, fit_importance_model, resample
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.llm.texts import create_documents_df, build_edge_case_rows


def test_weight_equals_likelihood_ratio(spark):
    target_df = create_documents_df(spark, enumerate(["good"] * 3 + ["junk"]))
    raw_df = create_documents_df(spark, enumerate(["good"] * 2 + ["junk"] * 6))
    model = fit_importance_model(target_df, raw_df, smoothing=0.1)
    good_log_weight, junk_log_weight = (
        math.log(0.9 * ratio + 0.1) for ratio in (1 / (1 / 2), (1 / 2) / 1)
    )
    docs_df = create_documents_df(
        spark, enumerate(["GOOD", "junk", "good good junk", "unseen", None])
    )
    expected = [
        good_log_weight,
        junk_log_weight,
        2 * good_log_weight + junk_log_weight,
        0.0,
        0.0,
    ]
    assert_rows_equal(docs_df.select("doc_id", model.log_weight()), enumerate(expected))


def test_samples_documents_in_proportion_to_weight(spark, as_if_large):
    log_ratios = np.zeros(1 << 10)
    log_ratios[count_word_ngrams(["heavy"], 10).buckets] = math.log(3)
    model = ImportanceModel(10, log_ratios)
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'heavy', '') AS text"
    )
    sampled_df = resample(docs_df.coalesce(2), model, k=1_000).filter("kept")
    assert sampled_df.count() == 1_000
    assert sampled_df.filter("doc_id % 2 = 0").count() == pytest.approx(750, abs=45)
    assert_rows_equal(
        resample(docs_df.repartition(3), model, k=1_000).filter("kept"), sampled_df
    )


@pytest.mark.parametrize(
    "rows, k", [(build_edge_case_rows(), 4), (build_edge_case_rows()[:3], 99), ([], 3)]
)
def test_assigns_unique_rank_to_every_row(spark, rows, k):
    docs_df = create_documents_df(spark, rows)
    ranked_df = resample(
        docs_df, fit_importance_model(docs_df.filter("doc_id = 50"), docs_df), k
    )
    assert_rows_equal(ranked_df.select("doc_id"), [row[:1] for row in rows])
    assert_rows_equal(
        ranked_df.select("place", "kept"), [(n + 1, n < k) for n in range(len(rows))]
    )
    assert all(math.isfinite(row.log_weight) for row in ranked_df.collect())


def test_importance_sample_keeps_high_quality_and_drops_low_quality(
    spark, sample_folder
):
    result_pdf = queries.importance_sample(spark, sample_folder).toPandas()
    labelled_pdf = result_pdf.merge(brute_force.read(sample_folder, "labels"))
    assert labelled_pdf[labelled_pdf.quality == 1].kept.mean() >= 0.95
    assert labelled_pdf[labelled_pdf.quality == 0].kept.mean() <= 0.1
