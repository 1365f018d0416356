"""Test incremental token counts against re-encoding the full edited text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from starlode.llm.token_counts import (
    TokenTree,
    apply_edits,
    build_token_trees,
    encode_leaves,
)
from starlode.plans.lineage import materialize
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

EDITS_SCHEMA = "doc_id long, seq long, start long, n_deleted long, inserted string"
FRAGMENTS = [
    *"   \n\t\x1c\u00a0",
    "'s",
    "'",
    "the",
    "re",
    "12",
    "😀",
    "!",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@given(
    TEXT_STRATEGY,
    st.lists(st.tuples(st.floats(0, 1), st.integers(0, 25), TEXT_STRATEGY)),
    st.integers(1, 9),
)
@settings(deadline=None, max_examples=300)
def test_root_count_matches_full_encoding_after_each_edit(
    tokenizer, encode, text, edits, leaf_chars
):
    tree = TokenTree(text, [], [])
    tree.lay_out(encode_leaves(text, tokenizer.encoder(), leaf_chars))
    for start_fraction, n_deleted, inserted in edits:
        start = round(start_fraction * len(text))
        end = min(start + n_deleted, len(text))
        text = text[:start] + inserted + text[end:]
        tree.replace(start, end, inserted, tokenizer.encoder(), leaf_chars)
        assert (tree.text, tree.char_sums[1]) == (text, len(text))
        assert tree.token_sums[1] == len(encode(text))


def test_edit_batches_update_stored_trees_incrementally(spark, tokenizer, encode):
    text = generate_text(1, 90_000)
    trees_df = build_token_trees(create_documents_df(spark, [(1, text)]), tokenizer)
    for start in (300_001, 17):
        edits_df = spark.createDataFrame([(1, 0, start, 5, "'s new")], EDITS_SCHEMA)
        trees_df = materialize(apply_edits(trees_df, edits_df, tokenizer))
        previous_text = text
        text = text[:start] + "'s new" + text[start + 5 :]
        (row,) = trees_df.collect()
        assert (row.tokens_before, row.n_tokens) == (
            len(encode(previous_text)),
            len(encode(text)),
        )
        assert row.text == text and 0 < row.reencoded_chars < 1_000


def test_handles_edge_case_rows_and_edits(spark, tokenizer, encode):
    rows = [*build_edge_case_rows(), (70, "one two"), (70, "three"), (None, "")]
    edits = [
        (0, 1, 99, 99, "filled"),
        (4, 2, 0, 1, "c"),
        (4, None, None, None, "b"),
        (5, 1, -3, 3, None),
        *[(70, 1, 0, -1, inserted) for inserted in "yxx"],
        (None, 1, 0, 9, "lost"),
        (999, 1, 0, 0, "lost"),
    ]
    expected_changes = {None: ("filled", 1), "a": ("cb", 2), "Two words": (" words", 1)}
    expected_changes |= {text: (f"yxx{text}", 3) for text in ("one two", "three")}
    expected = [
        (doc_id, *expected_changes.get(text, (text, 0)), len(encode(text)))
        for doc_id, text in rows
    ]
    trees_df = with_conflicting_columns(
        build_token_trees(create_documents_df(spark, rows), tokenizer)
    )
    edited_df = apply_edits(
        trees_df,
        with_conflicting_columns(spark.createDataFrame(edits, EDITS_SCHEMA)),
        tokenizer,
    )
    assert_rows_equal(
        edited_df.select("doc_id", "text", "n_edits", "tokens_before", "n_tokens"),
        [(*row, len(encode(row[1]))) for row in expected],
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    trees_df = build_token_trees(create_documents_df(spark, []), tokenizer)
    assert apply_edits(
        trees_df, spark.createDataFrame([], EDITS_SCHEMA), tokenizer
    ).isEmpty()
