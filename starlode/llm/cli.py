"""Command-line interface: ``python -m starlode.llm <command> ...``.

Every command reads Parquet tables and writes one Parquet table, so commands can be chained.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starlode.cli import TablePath, run_job, make_command_adder
from starlode.llm import (
    chat,
    decontamination,
    packing,
    quality_rules,
    token_counts,
    toxicity,
    urls,
)
from starlode.llm.importance import fit_importance_model, resample
from starlode.llm.language import fit_language_model
from starlode.llm.near_duplicates import drop_near_duplicates
from starlode.llm.signatures import SimilaritySettings
from starlode.llm.tokenizer import BroadcastTokenizer
from starlode.plans.lineage import scratch_scope
from starlode.session import get_session, get_submitted_settings
from starlode.sources.filesystem import Folder

_POLICIES = {policy.version: policy for policy in quality_rules.POLICIES}
_CURRENT_VERSION = quality_rules.CURRENT_POLICY.version


def _drop_toxic(
    docs: DataFrame,
    examples: DataFrame,
    toxic_from: float = toxicity.TOXICITY_THRESHOLD,
) -> DataFrame:
    """Drop toxic documents, training on examples with ``doc_id``, ``text`` and ``toxic``."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_model(examples, examples), toxic_from
    )


def _drop_low_quality(docs: DataFrame, version: int = _CURRENT_VERSION) -> DataFrame:
    """Drop documents rejected by the given quality policy version."""
    return quality_rules.drop_low_quality(docs, _POLICIES[version])


def _drop_near_duplicates(docs: DataFrame, **likeness: float) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, SimilaritySettings(**likeness))


def _apply_policy(ledger: DataFrame, version: int = _CURRENT_VERSION) -> DataFrame:
    """Apply the given quality policy version to a stored ledger without reading any text."""
    return quality_rules.apply_policy(ledger, _POLICIES[version])


def _identify_languages(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Identify each document's languages, training on examples with ``text`` and ``lang``."""
    prediction = fit_language_model(examples).identify().alias("found")
    return docs.select("doc_id", prediction).select("doc_id", "found.*")


def _resample_documents(
    docs: DataFrame, target: DataFrame, k: int, seed: int = 0
) -> DataFrame:
    """Flag ``k`` documents selected by importance resampling toward the target corpus."""
    return resample(docs, fit_importance_model(target, docs), k, seed)


def _classify_urls(
    pages: DataFrame, examples: DataFrame, texts: DataFrame
) -> DataFrame:
    """Classify pages as allowed or blocked, training on examples with ``url`` and ``blocked``.

    Names in URLs are segmented into words using the vocabulary of ``texts``.
    """
    segmenter = urls.fit_segmenter(
        texts, urls=pages.select("url").union(examples.select("url"))
    )
    return urls.classify_urls(pages, urls.fit_url_model(examples, segmenter))


def _count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Count each document's tokens and build the token trees used for incremental updates."""
    return token_counts.build_token_trees(
        docs, BroadcastTokenizer(docs.sparkSession, tokenizer)
    )


def _apply_edits(
    trees: DataFrame, edits: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Apply edits to stored token trees, re-tokenizing only the affected text."""
    return token_counts.apply_edits(
        trees, edits, BroadcastTokenizer(trees.sparkSession, tokenizer)
    )


def _pack_sequences(
    docs: DataFrame, length: int = packing.SEQUENCE_LENGTH, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into padded training sequences."""
    segments = packing.pack_documents(
        docs, BroadcastTokenizer(docs.sparkSession, tokenizer), length
    )
    return packing.assemble_sequences(segments, length)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per step, each taking its output directory last."""
    parser = argparse.ArgumentParser(
        prog="starlode.llm", description="Prepare training text."
    )
    add_subparser = make_command_adder(parser)

    def add_command(name: str, job: Callable[..., DataFrame], **arg_types: type):
        return add_subparser(name, job, **arg_types, output_path=str)

    toxicity_parser = add_command(
        "drop-toxic", _drop_toxic, docs=TablePath, examples=TablePath
    )
    toxicity_parser.add_argument("--toxic-from", type=float)
    dedup_parser = add_command(
        "drop-near-duplicates", _drop_near_duplicates, docs=TablePath
    )
    dedup_parser.add_argument("--shingle-words", type=int)
    dedup_parser.add_argument("--threshold", type=float)
    add_command(
        "drop-contaminated",
        decontamination.drop_contaminated,
        docs=TablePath,
        benchmark=TablePath,
    )
    add_command(
        "leaks", decontamination.find_leaks, docs=TablePath, benchmark=TablePath
    )

    for policy_parser in (
        add_command("drop-low-quality", _drop_low_quality, docs=TablePath),
        add_command("policy", _apply_policy, ledger=TablePath),
    ):
        policy_parser.add_argument("--version", type=int, choices=_POLICIES)
    add_command("ledger", quality_rules.build_ledger, docs=TablePath)
    add_command("ablations", quality_rules.rule_ablations, ledger=TablePath)

    add_command("languages", _identify_languages, docs=TablePath, examples=TablePath)
    resample_parser = add_command(
        "resample", _resample_documents, docs=TablePath, target=TablePath, k=int
    )
    resample_parser.add_argument("--seed", type=int)
    add_command(
        "urls", _classify_urls, pages=TablePath, examples=TablePath, texts=TablePath
    )
    add_command("chat", chat.format_conversations, events=TablePath)

    count_parser = add_command("count-tokens", _count_tokens, docs=TablePath)
    edit_parser = add_command(
        "apply-edits", _apply_edits, trees=TablePath, edits=TablePath
    )
    pack_parser = add_command("pack", _pack_sequences, docs=TablePath)
    pack_parser.add_argument("--length", type=int)
    for subparser in (count_parser, edit_parser, pack_parser):
        subparser.add_argument(
            "--tokenizer", help="the path of a byte-level BPE tokenizer file"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command. The output directory must be new or empty."""
    args = vars(build_parser().parse_args(argv))
    spark = spark or get_session(settings=get_submitted_settings())
    output = Folder(spark, args.pop("output_path"))
    output.require_empty()
    with scratch_scope(spark):
        run_job(spark, **args).write.mode("append").parquet(output.path)
