"""Predefined queries over the corpus tables, each a function of ``(spark, folder)``.

Where a result can be expressed in SQL, a constant next to the query holds a reference
implementation in DuckDB SQL, written for clarity rather than scale. The tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.llm.decontamination import find_leaks
from starlode.llm.importance import fit_importance_model, resample
from starlode.llm.language import fit_language_model
from starlode.llm.near_duplicates import find_near_duplicates
from starlode.llm.packing import pack_documents
from starlode.llm.quality_rules import (
    BASE_POLICY,
    apply_policy,
    build_ledger,
    rule_ablations,
)
from starlode.llm.signatures import SimilaritySettings
from starlode.llm.tables import (
    is_held_out,
    join_document_metrics,
    read_corpus_table,
    read_texts,
)
from starlode.llm.tokenizer import BroadcastTokenizer
from starlode.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from starlode.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_segmenter,
    fit_url_model,
    classify_urls,
    label_by_suspect_words,
)

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, excluding held-out labels from training."""
    docs = read_texts(spark, folder)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the languages of every document, excluding held-out documents from training."""
    docs = read_texts(spark, folder)
    prediction = (
        fit_language_model(docs.filter(~is_held_out())).identify().alias("found")
    )
    return docs.select("doc_id", prediction).select(
        "doc_id", is_held_out().alias("held_out"), "found.*"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece with a checksum."""
    pieces = pack_documents(read_texts(spark, folder), BroadcastTokenizer(spark))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight documents by similarity to those labelled high quality and flag the sampled rows.

    The sampling fraction is the fraction of quality labels that are positive, or 1.0 if there are
    no positive labels.
    """
    docs = read_texts(spark, folder).select("doc_id", "text")
    labels = read_corpus_table(spark, folder, "labels")
    is_high_quality = F.col("quality") == 1
    target_docs = join_document_metrics(
        docs, labels.filter(is_high_quality).select("doc_id"), "left_semi"
    )
    fraction = labels.agg(F.avg(is_high_quality.cast("int"))).first()[0] or 1.0
    return resample(
        docs, fit_importance_model(target_docs, docs), k=round(fraction * docs.count())
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_texts(spark, folder)
    return find_near_duplicates(
        docs, SimilaritySettings(shingle_words=3, threshold=0.85)
    ).drop("n_rows")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[i : i + 2], ' ') AS shingle
    FROM worded, unnest(range(1, greatest(len(words) - 1, 2))) AS starts(i)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 85 * (a.n + b.n - n_shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics for every document and evaluate the base and current policies."""
    ledger = apply_policy(build_ledger(read_texts(spark, folder)))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(F.col("failed_bits"))).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
        "n_lines",
        "n_letters",
        "n_capitals",
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents recovered by removing each rule from each policy version."""
    return rule_ablations(build_ledger(read_texts(spark, folder)))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a classifier on URL words.

    The vocabulary is built from the page text, and training labels are derived from suspect words.
    """
    pages = read_texts(spark, folder, "pages")
    texts = pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    segmenter = fit_segmenter(texts, urls=pages)
    return classify_urls(
        pages,
        fit_url_model(label_by_suspect_words(pages, segmenter), segmenter),
        URL_RULES,
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's number of leaked benchmark items and the location of the first."""
    docs = read_texts(spark, folder)
    leak = F.struct("item_id", "start", "end", "edits")
    leaks_by_doc = (
        find_leaks(docs, read_corpus_table(spark, folder, "benchmark"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_leaks"), F.min(leak).alias("first_leak"))
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .fillna(0, "n_leaks")
        .select(
            "doc_id",
            (F.col("n_leaks") > 0).alias("contaminated"),
            "n_leaks",
            "first_leak",
        )
    )
