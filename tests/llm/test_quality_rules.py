"""Test the quality ledger against plain Python, and ablations against each leave-one-out policy."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter
from functools import reduce
from operator import and_, or_

from starlode.llm import queries
from starlode.llm.quality_rules import (
    POLICIES,
    RULES,
    build_ledger,
    drop_low_quality,
    rule_bitmask,
    rule_ablations,
)
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    words,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    categories = [unicodedata.category(character) for character in text]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        ),
        len(lines),
        sum(category[0] in "LM" for category in categories),
        categories.count("Lu"),
    )


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(3), [
        "a ",
        "a ",
        "B\n",
        "a\t",
        "#😀 ",
        "\n",
        "\r\n",
        "a\u00a0",
    ]
    rows = [
        (100 + n, "".join(rng.choices(fragments, k=n % 70))) for n in range(300)
    ] + build_edge_case_rows()
    ledger_df = build_ledger(create_documents_df(spark, rows)).drop("failed_bits")
    assert_rows_equal(ledger_df, [(doc_id, *measure(text)) for doc_id, text in rows])


def test_each_rule_sets_its_bit_and_policy_tolerates_one_soft_failure(spark):
    cases = [
        (generate_text(1, 10), [], True),
        (generate_text(1, 9), ["few_words"], False),
        (f"{generate_text(1, 45)} {generate_text(1, 5)}", [], True),
        (f"{generate_text(1, 44)} {generate_text(1, 5)}", ["repeated_passages"], False),
        ("# ".join(words(1, 30)), ["many_symbols"], False),
        (generate_text(1, 30).upper(), ["shouting"], False),
        (" ".join(map(str, range(1_000, 1_030))), ["few_letters"], False),
        (generate_text(1, 30) + "\nhome\nmenu\nhome\nmenu", ["repeated_lines"], True),
        (" ".join("abcdefghijkl"), ["short_words"], True),
        (" ".join(word * 4 for word in words(1, 30)), ["long_words"], True),
        ("\n".join("abcdefghijkl"), ["short_words", "short_lines"], False),
        (None, ["few_words"], False),
    ]
    docs_df = create_documents_df(spark, enumerate(text for text, _, _ in cases))
    expected_bits = enumerate(
        rule_bitmask(failed_rules) for _, failed_rules, _ in cases
    )
    assert_rows_equal(
        build_ledger(docs_df).select("doc_id", "failed_bits"), expected_bits
    )
    expected_df = create_documents_df(
        spark, [(n, text) for n, (text, _, is_kept) in enumerate(cases) if is_kept]
    )
    assert drop_low_quality(docs_df).columns == docs_df.columns
    assert_rows_equal(drop_low_quality(docs_df), expected_df)


def test_ablations_match_reevaluating_policy_without_each_rule(spark):
    rng = random.Random(5)
    failures = [
        {rule.name for rule in RULES if rng.random() < 0.15} for _ in range(200)
    ]
    ledger_df = spark.createDataFrame(
        [(rule_bitmask(f), 7) for f in failures], "failed_bits long, n_words long"
    )

    def count_passing(policy, excluded_rule):
        hard = set(policy.hard) - {excluded_rule}
        soft = set(policy.soft) - {excluded_rule}
        return sum(
            not failed_rules & hard and len(failed_rules & soft) <= policy.tolerated
            for failed_rules in failures
        )

    expected = []
    for policy in POLICIES:
        for rule in RULES:
            masks = [
                rule_bitmask(failed_rules)
                for failed_rules in failures
                if rule.name in failed_rules
            ]
            n_kept = count_passing(policy, None)
            n_recovered = count_passing(policy, rule.name) - count_passing(policy, None)
            counts = (len(masks), n_kept, n_recovered, 7 * n_recovered)
            expected.append(
                (
                    policy.version,
                    rule.name,
                    *counts,
                    reduce(and_, masks),
                    reduce(or_, masks),
                )
            )
    assert_rows_equal(rule_ablations(ledger_df), expected)


def test_empty_input_returns_no_ablations(spark):
    assert rule_ablations(build_ledger(create_documents_df(spark, []))).isEmpty()


def test_filters_sample_in_one_pass_without_python_udfs(spark, sample_folder, capsys):
    drop_low_quality(spark.read.parquet(f"{sample_folder}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("array_remove") == 1
    )

    ledger_pdf = queries.quality_ledger(spark, sample_folder).toPandas()
    base_failed = (ledger_pdf.n_words < 10) | (
        100 * ledger_pdf.n_repeat_words > 20 * ledger_pdf.n_words
    )
    assert (
        list(ledger_pdf.base_failed) == list(base_failed)
        and not ledger_pdf[base_failed].kept.any()
    )
    labelled_pdf = ledger_pdf[~base_failed].merge(
        brute_force.read(sample_folder, "labels")
    )
    assert (labelled_pdf.kept == labelled_pdf.quality).mean() >= 0.98
    ablations_df = queries.quality_rule_ablations(spark, sample_folder).filter(
        "policy_version = 2"
    )
    assert {row.n_kept for row in ablations_df.collect()} == {ledger_pdf.kept.sum()}
