"""Test language identification on mixtures with known proportions and on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from starlode.llm import queries
from starlode.llm.language import estimate_mixture_weights, fit_language_model
from tests import brute_force
from tests.llm.texts import (
    SYLLABLES,
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(n, 200, language))
        for language in SYLLABLES
        for n in range(8)
    ]
    rows += [("south", None), ("south", ""), (None, generate_text(1, 50)), rows[0]]
    return fit_language_model(
        with_conflicting_columns(
            spark.createDataFrame(rows, LABELLED_SCHEMA).coalesce(2)
        )
    )


def identify(spark, model, rows):
    return [
        row[0]
        for row in create_documents_df(spark, rows).select(model.identify()).collect()
    ]


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.array([[0.7, 0.05], [0.25, 0.15], [0.05, 0.8]])
    weights = np.array([0.5, 0.2, 0.3])
    grid = np.linspace(0, 1, 1_001)
    grid_log_likelihoods = weights @ np.log(likelihoods @ np.stack([grid, 1 - grid]))
    shares, log_likelihood = estimate_mixture_weights(likelihoods, weights)
    assert shares[0] == pytest.approx(grid[grid_log_likelihoods.argmax()], abs=0.005)
    assert log_likelihood == pytest.approx(grid_log_likelihoods.max(), abs=1e-5)


def test_identifies_languages_and_shares_in_mixed_text(spark, model):
    mixtures = [
        {"east": 300},
        {"north": 210, "south": 90},
        {"south": 150, "east": 90, "north": 50},
    ]
    doc_segments = [
        {lang: generate_text(77, n, lang) for lang, n in mixture.items()}
        for mixture in mixtures
    ]
    results = identify(
        spark,
        model,
        enumerate("\n".join(segments.values()) for segments in doc_segments),
    )
    for segments, result in zip(doc_segments, results):
        lengths = np.array([len(text) for text in segments.values()])
        assert [language.lang for language in result.languages] == list(segments)
        shares = [language.share for language in result.languages]
        assert shares == pytest.approx(lengths / lengths.sum(), abs=0.04)
        assert result.lang_pred == next(iter(segments))


def test_penalty_prevents_single_foreign_word_from_adding_a_language(spark, model):
    (result,) = identify(
        spark, model, [(0, f"{generate_text(5, 400)} {generate_text(5, 1, 'east')}")]
    )
    assert result.languages == [("north", 1.0)]
    assert 0.99 < result.score < 1


def test_edge_case_rows_get_valid_predictions(spark, model):
    results = identify(
        spark, model, [*build_edge_case_rows(), (60, "漢"), (61, "\u0301")]
    )
    assert all(0 <= result.score <= 1 for result in results)
    assert results[:4] + results[-1:] == [("und", 0.0, [])] * 5
    assert all(result.lang_pred in SYLLABLES for result in results[4:-1])
    assert [result.lang_pred for result in results[-6:-1]] == ["north"] * 4 + ["south"]


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    empty_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identify(spark, empty_model, [(0, "words")]) == [("und", 0.0, [])]
    assert identify(spark, empty_model, []) == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="room for 64 languages"):
        fit_language_model(
            spark.range(65).selectExpr("string(id) AS lang", "'a' AS text")
        )


def test_accuracy_on_held_out_sample_documents(spark, sample_folder):
    predictions_pdf = queries.document_languages(spark, sample_folder).toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.held_out].merge(
        brute_force.read(sample_folder, "documents")
    )
    assert (holdout_pdf.lang_pred == holdout_pdf.lang).mean() >= 0.98
