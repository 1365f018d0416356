"""Test the toxicity classifier's held-out accuracy and edge-case handling."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest

from starlode.llm import queries
from starlode.llm.toxicity import drop_toxic, fit_toxicity_model, log_count_ratios
from tests import brute_force
from tests.llm.texts import create_documents_df, build_edge_case_rows, generate_text

# A synthetic insult.
TOXIC_PHRASE = " you grobnitz"
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (100 + n, generate_text(n, 60) + TOXIC_PHRASE * (n % 4 == 0))
        for n in range(120)
    ]
    labels = [(doc_id, int(TOXIC_PHRASE in text)) for doc_id, text in rows]
    labels += [
        (100, 0),
        (101, 0),
        (None, 1),
        (102, None),
        (0, 0),
        (1, 0),
        (9, 0),
        (999, 1),
    ]
    return fit_toxicity_model(
        create_documents_df(spark, rows + build_edge_case_rows()),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_log_count_ratios_compare_normalized_class_counts():
    counts = np.array([[30, 0, 60, 0], [0, 5, 5, 0]])
    expected = [
        math.log(2 / (30 / 0.9 + 2)),
        math.log(52 / 2),
        math.log(52 / (60 / 0.9 + 2)),
        0,
    ]
    assert log_count_ratios(counts, np.arange(4)) == pytest.approx(expected)


def test_classifies_unseen_texts_case_insensitively(spark, model):
    rows = [
        (n, generate_text(1_000 + n, 50) + TOXIC_PHRASE.upper() * (n % 2))
        for n in range(40)
    ]
    docs_df = create_documents_df(spark, rows)
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == list(range(0, 40, 2))


def test_detects_toxicity_at_end_of_long_text(spark, model):
    rows = [
        (0, generate_text(7, 90_000)),
        (1, generate_text(7, 90_000) + TOXIC_PHRASE * 1_500),
    ]
    assert [
        row.doc_id
        for row in drop_toxic(create_documents_df(spark, rows), model).collect()
    ] == [0]


def test_edge_case_rows_score_below_toxicity_threshold(spark, model):
    scores = [
        row[0]
        for row in create_documents_df(spark, build_edge_case_rows())
        .select(model.score())
        .collect()
    ]
    assert len(scores) == len(build_edge_case_rows())
    assert all(0 <= score < 0.7 for score in scores)
    assert scores[:4] == pytest.approx([1 / (1 + math.exp(-model.intercept))] * 4)


@pytest.mark.parametrize("labels", [[], [(5, 0)], [(5, 1)], [(0, 1), (1, 0)]])
def test_scores_are_one_half_with_uninformative_training_data(spark, labels):
    docs_df = create_documents_df(spark, build_edge_case_rows()[:6])
    model = fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert {row[0] for row in docs_df.select(model.score()).collect()} == {0.5}


def test_classifies_held_out_sample_documents(spark, sample_folder):
    scores_pdf = queries.toxicity_scores(spark, sample_folder).toPandas()
    assert sorted(scores_pdf.doc_id) == sorted(
        brute_force.read(sample_folder, "documents").doc_id
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores_pdf.doc_id
    ]
    assert list(scores_pdf.predicted) == list(scores_pdf.score >= 0.7)
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        brute_force.read(sample_folder, "labels")
    )
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() >= 0.7
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() <= 0.02
