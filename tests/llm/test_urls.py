"""Test segmentation against brute force, and naive Bayes and rules against hand-computed results. All URLs are synthetic."""

from __future__ import annotations

import math
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlode.llm import queries
from starlode.llm.urls import (
    Segmenter,
    fit_segmenter,
    fit_url_model,
    classify_urls,
    label_by_suspect_words,
)
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.llm.texts import create_documents_df, with_conflicting_columns

EXAMPLES_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def segmenter(spark) -> Segmenter:
    texts = ["Best bonus: lucky garden roads, news and tools. Example games!", None, ""]
    return fit_segmenter(create_documents_df(spark, enumerate(texts)))


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string").coalesce(2)
    )


@given(st.text("abc", min_size=1, max_size=9))
@settings(deadline=None)
def test_viterbi_finds_minimum_cost_segmentation(name):
    model = Segmenter(
        {"a": 3.0, "ab": 2.0, "bc": 2.5, "abca": 6.0, "cc": 20.0}, 4.0, 1.5
    )

    def compute_cost(segments):
        return sum(
            min(model.costs.get(segment, 99), 4 + 1.5 * len(segment))
            for segment in segments
        )

    candidate_splits = [
        [0, *[i for i, is_boundary in enumerate(mask, 1) if is_boundary], len(name)]
        for mask in product((False, True), repeat=len(name) - 1)
    ]
    assert "".join(model.segment(name)) == name
    assert compute_cost(model.segment(name)) == min(
        compute_cost(name[a:b] for a, b in pairwise(c)) for c in candidate_splits
    )


def test_splits_hostnames_into_known_words_and_unknown_segments(segmenter):
    assert segmenter.split_all(["BestCasinoBonus24.qzkwroads.com", ""]) == [
        ["best", "casino", "bonus", "0", "qzkw", "roads", "com"],
        [],
    ]


def test_segmenter_uses_rarest_words_in_large_vocabulary(spark):
    word_expr = "translate(cast(id AS string), '0123456789', 'abcdefghij')"
    common_words_df = spark.range(100_500, numPartitions=2).selectExpr(
        f"repeat({word_expr} || ' ', 2) AS text"
    )
    model = fit_segmenter(
        common_words_df.union(spark.sql("SELECT 'zymurgists quizzically'"))
    )
    assert model.segment("zymurgistsquizzically") == ["zymurgists", "quizzically"]
    assert model.costs["zymurgists"] == pytest.approx(math.log(201_002))


def test_prunes_vocabulary_to_url_words_without_changing_costs(spark):
    docs_df = create_documents_df(
        spark, enumerate([f"roads été news news garden tools a {'x' * 24}", None])
    )
    urls = [f"http://7ÉTÉRoads.com/q{'x' * 30}news?tools", "garden", None]
    model = fit_segmenter(docs_df, (), create_pages_df(spark, list(enumerate(urls))))
    costs = fit_segmenter(docs_df, ()).costs
    assert model.costs == {
        word: costs[word] for word in ("roads", "été", "news", "a", "x" * 24)
    }


def test_naive_bayes_matches_hand_computed_probabilities(spark, segmenter):
    rows = [
        ("x://luckybonus/news", True),
        ("x://news", False),
        ("x://news", False),
        ("x://a", None),
    ]
    model = fit_url_model(spark.createDataFrame(rows, EXAMPLES_SCHEMA), segmenter)
    odds = (2 / 3) * ((2 / 7) / (1 / 6)) ** 2 * (1 / 7) / (3 / 6)
    classified_df = classify_urls(
        create_pages_df(spark, [(1, "x://luckyluckynews/tools"), (2, None)]), model
    )
    assert_rows_equal(
        classified_df.select("page_id", "block_probability"),
        [(1, odds / (1 + odds)), (2, 0.4)],
    )


def test_words_cooccurring_with_suspect_words_block_unseen_hosts(spark, segmenter):
    hosts = [
        "luckycasinobonus",
        "bestpokerbonus",
        "luckyslots",
        "gardentools",
        "roadsnews",
    ] * 4
    pages_df = create_pages_df(
        spark, [(n, f"http://{host}.example/") for n, host in enumerate(hosts)]
    )
    model = fit_url_model(label_by_suspect_words(pages_df, segmenter), segmenter)
    unseen_df = create_pages_df(
        spark, [(1, "http://bonuslucky.example"), (2, "http://gardenroads.example")]
    )
    assert_rows_equal(
        classify_urls(unseen_df, model).select("page_id", "verdict"),
        [(1, "block"), (2, "allow")],
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "ab" * 50_000
    cases = [
        (
            "http://A.Example.ORG/es/x?y#z",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
        ("://com/de/\nÉ", "com", "/de/\nÉ", "com/de/", "block"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        (f"http://{long_host}", long_host, "", None, "allow"),
        *[(url, "", "", None, "allow") for url in ("a.com/de/", "", None, None)],
    ]
    model = fit_url_model(
        spark.createDataFrame([], EXAMPLES_SCHEMA),
        fit_segmenter(create_documents_df(spark, [])),
    )
    classified_df = classify_urls(
        create_pages_df(spark, [(None, case[0]) for case in cases]),
        model,
        queries.URL_RULES,
    )
    assert_rows_equal(classified_df, [(None, *case[1:], 0.5) for case in cases])
    assert classify_urls(create_pages_df(spark, []), model).isEmpty()


def test_model_blocks_exactly_the_suspect_hosts_in_sample(spark, sample_folder):
    classified_pdf = queries.url_verdicts(spark, sample_folder).toPandas()
    assert sorted(classified_pdf.page_id) == sorted(
        brute_force.read(sample_folder, "pages").page_id
    )
    model_verdicts_pdf = classified_pdf[classified_pdf.rule.isna()]
    is_suspect = model_verdicts_pdf.host.str.contains(
        "casino|bets|pills|adult|spam|ads-"
    )
    assert is_suspect.any() and list(model_verdicts_pdf.verdict == "block") == list(
        is_suspect
    )
