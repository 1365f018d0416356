"""Test the pipeline on a synthetic corpus with rows for every filter stage to remove."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from starlode.plans.lineage import materialize
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, create_documents_df, generate_text

# Synthetic toxic phrase and benchmark item.
INSULT = " you grobnitz"
ITEM = generate_text(1, 25, "south")

CLEAN_ROWS = [(n, generate_text(n, 150)) for n in range(60)] + [
    (60, generate_text(60, 60_000)),
    (None, generate_text(61, 50)),
]
REMOVED_ROWS_BY_STAGE = {
    "toxicity": [
        (100 + n, generate_text(100 + n, 150) + INSULT * 2) for n in range(20)
    ],
    "quality_rules": [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(62, 80).upper()], 200)
    ],
    "near_duplicates": [
        (300, CLEAN_ROWS[1][1]),
        (301, f"{CLEAN_ROWS[2][1]} and more"),
        CLEAN_ROWS[3],
    ],
    "decontamination": [(400, f"{generate_text(63, 150)} {ITEM}")],
}


def write_input_tables(spark, folder, rows, labels, benchmark_items) -> str:
    tables = {
        "documents": create_documents_df(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_removes_expected_rows_and_remainder_is_packed(
    spark, tmp_path, encode
):
    rows = sum(REMOVED_ROWS_BY_STAGE.values(), CLEAN_ROWS)
    labels = [(n, 0) for n in range(20, 61)] + [(100 + n, 1) for n in range(15)]
    folder = write_input_tables(spark, tmp_path, rows, labels, [(1, ITEM)])
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(REMOVED_ROWS_BY_STAGE)
    for name, stage in filters:
        docs_df = materialize(stage(spark, docs_df, folder))
        for row in REMOVED_ROWS_BY_STAGE[name]:
            rows.remove(row)
        assert docs_df.columns == input_df.columns
        assert_rows_equal(docs_df.select("doc_id", "text"), rows)

    token_ids = {doc_id: [] for doc_id, _ in CLEAN_ROWS}
    for piece in pack(spark, docs_df, folder).orderBy("start").collect():
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids == {doc_id: [*encode(text), 1] for doc_id, text in CLEAN_ROWS}


def test_empty_tables_run_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
