"""Test the filtered, banded edit distance search against a full dynamic programming reference."""

from __future__ import annotations

import random

import pytest

from starlode.llm import decontamination, queries
from starlode.llm.decontamination import (
    MatchSettings,
    PassageIndex,
    drop_contaminated,
    find_leaks,
)
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def min_edit_distance(passage: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@pytest.mark.parametrize("stride", [1, 10])
@pytest.mark.parametrize("hits_at_once", [1 << 20, 25])
def test_finds_exactly_the_passages_within_max_edit_distance(
    monkeypatch, hits_at_once, stride
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(2)
    settings = MatchSettings(30, stride, 12, error_rate=0.14, q=4)

    def random_letters(count: int) -> str:
        return "".join(rng.choices("abcd", k=count))

    def mutate(text: str) -> str:
        for _ in range(rng.randrange(11)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + random_letters(rng.randrange(3))
                + text[pos + rng.randrange(3) :]
            )
        return (
            random_letters(rng.choice([0, 15]))
            + text
            + random_letters(rng.choice([0, 15]))
        )

    items = list(
        enumerate(
            [random_letters(22), random_letters(30), random_letters(47), "ab" * 16]
        )
    )
    texts = [mutate(rng.choice(items)[1]) for _ in range(250)]
    matches = PassageIndex(items, settings).search(texts).to_pylist()
    assert 50 < sum(map(bool, matches)) < 230
    for text, leaks in zip(texts, matches):
        expected = {}
        for item_id, item in items:
            passages = [
                item[start:][:size] for start, size in settings.passages(len(item))
            ]
            edits = min(min_edit_distance(passage, text) for passage in passages)
            if edits <= int(0.14 * len(passages[0])):
                expected[item_id] = edits
        assert {leak["item_id"]: leak["edits"] for leak in leaks} == expected


@pytest.mark.parametrize("n_edits", [0, 6, 7])
def test_max_edit_distance_is_independent_of_passage_offset(n_edits):
    # The benchmark item is synthetic, and its excerpts are deliberately corrupted.
    item = generate_text(1, 50).replace(" ", "")
    excerpts = [list(item[start : start + 80]) for start in range(len(item) - 79)]
    for excerpt in excerpts:
        excerpt[9 : 10 * n_edits : 10] = "7" * n_edits
    index = PassageIndex([(0, generate_text(2, 8, "east")), (1, item)], MatchSettings())
    expected_leaks = (
        [{"item_id": 1, "start": 0, "end": 80, "edits": n_edits}]
        if n_edits <= 6
        else []
    )
    assert index.search(list(map("".join, excerpts))).to_pylist() == [
        expected_leaks
    ] * len(excerpts)


def test_finds_leaks_that_are_altered_partial_or_at_end_of_long_text(spark):
    question = generate_text(1, 40, "south")
    answer = generate_text(2, 8, "east")
    filler = generate_text(3, 90_000)
    items = [
        (1, question),
        (1, question),
        (None, answer),
        (3, "Two words"),
        (4, None),
        (5, ""),
    ]
    rows = [
        (100, f"😀 {question}!"),
        (101, question.upper().replace(" ", ",\n")),
        (102, f"{filler} {answer}"),
        (103, question[100:210]),
        (104, "".join("7" if pos % 25 == 12 else c for pos, c in enumerate(question))),
        (105, question[:50]),
        (106, question[50:100]),
    ]
    docs_df = create_documents_df(spark, rows + build_edge_case_rows())
    leaks = sorted(
        find_leaks(
            docs_df, create_benchmark_df(spark, items), shard_chars=100
        ).collect()
    )
    assert [leak[:2] for leak in leaks] == [
        (100, 1),
        (101, 1),
        (102, None),
        (103, 1),
        (104, 1),
    ]
    assert leaks[0][2:] == (2, 2 + len(question), 0)
    assert leaks[2][2:] == (len(filler) + 1, len(rows[2][1]), 0)
    assert leaks[4].edits == 3


def test_drops_only_contaminated_documents(spark):
    item = generate_text(1, 20, "south")
    docs_df = create_documents_df(
        spark, [*build_edge_case_rows(), (None, item), (70, item), (70, item)]
    )
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, [(1, item)]))
    assert_rows_equal(clean_df, create_documents_df(spark, build_edge_case_rows()))
    assert find_leaks(docs_df, create_benchmark_df(spark, [])).isEmpty()
    assert find_leaks(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, item)])
    ).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, sample_folder):
    items = [
        " ".join(text.split())
        for text in brute_force.read(sample_folder, "benchmark").text
    ]
    result_pdf = queries.contaminated_documents(spark, sample_folder).toPandas()
    result_pdf = result_pdf.merge(brute_force.read(sample_folder, "documents"))
    texts = result_pdf.text.map(lambda text: " ".join(text.split()))
    contains_item = texts.map(lambda text: any(item in text for item in items))
    assert contains_item.any() and result_pdf[contains_item].contaminated.all()
    assert result_pdf[~contains_item].contaminated.mean() <= 0.003
