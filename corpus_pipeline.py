"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the auxiliary tables. The four filter stages preserve all input columns; the final stage returns
the segments of the packed sequences. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.llm.decontamination import drop_contaminated
from starlode.llm.near_duplicates import drop_near_duplicates
from starlode.llm.packing import pack_documents
from starlode.llm.quality_rules import drop_low_quality
from starlode.llm.tables import read_corpus_table, read_texts
from starlode.llm.tokenizer import BroadcastTokenizer
from starlode.llm.toxicity import drop_toxic, fit_toxicity_model
from starlode.plans.lineage import IterationCheckpointer, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in ``sf_dir``.

    Each row is classified on its text alone, ignoring other columns. Null text is treated as empty.
    """
    training_docs = read_texts(spark, sf_dir)
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_toxic(docs, fit_toxicity_model(training_docs, labels))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the current quality policy, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents with at least 80% 5-word shingle overlap.

    Identical rows are deduplicated, and a row with an id takes precedence over a duplicate with a
    null id. Texts with no words are not considered duplicates of each other.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Rows that share an id are kept or dropped together, and rows
    with a null id are evaluated individually.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating null text as empty, and pack into 2048-token sequences."""
    return pack_documents(docs, BroadcastTokenizer(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by
    the next stage, so losing an executor only requires rerunning tasks from the current stage.
    """
    docs = read_texts(spark, sf_dir)
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        with checkpointer.next_pass():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
