"""Test when text tables are repartitioned, and that repartitioning preserves their rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starlode.llm import tables
from tests.compare import assert_rows_equal
from tests.llm.texts import generate_text

ROWS = [(n % 30 or None, generate_text(n % 40, 30)) for n in range(80)] + [(99, None)]


def write_and_read(spark, folder, n_files):
    input_df = spark.createDataFrame(ROWS, "doc_id long, text string").coalesce(1)
    input_df.repartition(n_files).write.parquet(f"{folder}/documents.parquet")
    return tables.read_texts(spark, str(folder))


def test_single_large_file_is_repartitioned_across_all_cores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_TASK_BYTES", 100)
    docs_df = write_and_read(spark, tmp_path, n_files=1)
    assert_rows_equal(docs_df, ROWS)
    n_nonempty_partitions = docs_df.select(F.spark_partition_id()).distinct().count()
    assert n_nonempty_partitions == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("n_files, min_task_bytes", [(1, 1 << 20), (8, 100)])
def test_skips_shuffle_for_small_input_or_many_files(
    spark, tmp_path, monkeypatch, capsys, n_files, min_task_bytes
):
    monkeypatch.setattr(tables, "MIN_TASK_BYTES", min_task_bytes)
    write_and_read(spark, tmp_path, n_files).explain()
    assert "Exchange" not in capsys.readouterr().out
