"""End-to-end tests of every CLI command, chaining Parquet outputs into subsequent commands."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starlode.llm import cli
from tests.llm.texts import generate_text

# A made-up insult.
TOXIC_PHRASE = " you grobnitz"


@pytest.fixture
def table(tmp_path):
    def write_table(name: str, **columns) -> None:
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    """Run a command, expanding ``@name`` to a table path, and return its output columns."""

    def run_command(command: str, sort_key: str = "doc_id") -> dict[str, list]:
        paths = {
            arg: f"{tmp_path}/{arg[1:]}.parquet"
            for arg in command.split()
            if arg[0] == "@"
        }
        cli.main([paths.get(arg, arg) for arg in command.split()], spark)
        return pq.read_table([*paths.values()][-1]).sort_by(sort_key).to_pydict()

    return run_command


def test_filter_pipeline_produces_packed_sequences(table, run, encode):
    first = generate_text(1, 80)
    second = generate_text(2, 80)
    benchmark_text = generate_text(3, 20, "south")
    rejected_texts = [
        generate_text(4, 60) + TOXIC_PHRASE * 2,
        None,
        f"{first} more",
        f"{generate_text(5, 40)} {benchmark_text}",
    ]
    table(
        "docs",
        doc_id=range(6),
        text=[first, second, *rejected_texts],
        source=list("abcdef"),
    )
    toxic_labels = [int(n % 4 == 0) for n in range(80)]
    examples = [
        generate_text(100 + n, 60) + TOXIC_PHRASE * label
        for n, label in enumerate(toxic_labels)
    ]
    table("examples", doc_id=range(80), text=examples, toxic=toxic_labels)
    table("benchmark", item_id=[7], text=[benchmark_text])

    assert run("drop-toxic @docs @examples @polite")["doc_id"] == [0, 1, 3, 4, 5]
    assert run("drop-low-quality @polite @good")["doc_id"] == [0, 1, 4, 5]
    assert run("drop-near-duplicates @good @unique --threshold 0.9")["doc_id"] == [
        0,
        1,
        5,
    ]
    assert run("leaks @unique @benchmark @leaks")["item_id"] == [7]
    assert run("drop-contaminated @unique @benchmark @clean")["source"] == ["a", "b"]
    packed = run("pack @clean @sequences --length 64", "sequence_id")
    sequences = [np.frombuffer(ids, "<u4").tolist() for ids in packed["ids"]]
    assert set(map(len, sequences)) == {64}
    ids = [token for ids, n in zip(sequences, packed["n_tokens"]) for token in ids[:n]]
    assert sorted(ids) == sorted([*encode(first), 1, *encode(second), 1])


def test_saved_ledger_is_reusable_across_policy_versions(table, run):
    table(
        "docs",
        doc_id=range(3),
        text=[generate_text(1, 50), generate_text(2, 50).upper(), "short"],
    )
    run("ledger @docs @ledger")
    assert run("policy @ledger @old --version 1")["kept"] == [True, True, False]
    assert run("policy @ledger @new")["kept"] == [True, False, False]
    ablations = run("ablations @ledger @costs", "policy_version")
    rescued_counts = [
        n
        for rule, n in zip(ablations["rule"], ablations["n_rescued"])
        if rule == "shouting"
    ]
    assert rescued_counts == [0, 1]
    with pytest.raises(FileExistsError):
        run("ledger @docs @ledger")


def test_applies_successive_edit_batches_to_saved_trees(table, run, encode):
    text = generate_text(1, 300)
    table("docs", doc_id=[1], text=[text])
    table("edits", doc_id=[1], seq=[0], start=[500], n_deleted=[3], inserted=["?"])
    assert run("count-tokens @docs @trees")["n_tokens"] == [len(encode(text))]
    run("apply-edits @trees @edits @once")
    edited = run("apply-edits @once @edits @twice")
    assert edited["n_tokens"] == [len(encode(f"{text[:500]}?{text[505:]}"))]


def test_languages_and_resample_train_on_separate_tables(table, run):
    languages = ["north", "south", "east"]
    table(
        "docs",
        doc_id=range(3),
        text=[generate_text(1, 200, lang) for lang in languages],
    )
    table(
        "examples",
        lang=languages,
        text=[generate_text(2, 500, lang) for lang in languages],
    )
    table("target", text=[generate_text(1, 400, "south")])
    assert run("languages @docs @examples @languages")["lang_pred"] == languages
    assert run("resample @docs @target 1 @drawn")["kept"] == [False, True, False]


def test_classifies_urls_by_their_words(table, run):
    # These URLs are synthetic test data.
    table("texts", text=["big best garden news"])
    table(
        "examples",
        url=["x://bigcasino.test", "x://biggarden.test"],
        blocked=[True, False],
    )
    table("pages", page_id=[1, 2], url=["x://bestcasino.test", "x://gardennews.test"])
    assert run("urls @pages @examples @texts @judged", "page_id")["verdict"] == [
        "block",
        "allow",
    ]


def test_renders_chat_event_log(table, run):
    # These chat events are synthetic test data.
    message = {
        "conv_id": [1, 1],
        "turn": [0, 0],
        "message_id": [0, 0],
        "role": ["user", None],
    }
    table("log", **message, seq=[0, 1], kind=["message", "delta"], text=["Hel", "lo"])
    rendered = run("chat @log @rendered", "conv_id")
    assert rendered["text"] == ["<|im_start|>user<|im_sep|>Hello<|im_end|>"]


def test_help_lists_commands():
    assert "drop-near-duplicates" in cli.build_parser().format_help()
