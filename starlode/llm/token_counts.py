"""Incrementally maintain exact token counts under edits without re-encoding whole documents.

Each document is split at pre-token boundaries into the leaves of a segment tree, whose nodes store
the character and token counts of their subtrees. An edit locates the affected leaves by character
offset, re-encodes only those leaves, and propagates the updated counts to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.llm.batches import map_sorted_groups, map_partition_rows, sanitize_text
from starlode.llm.tokenizer import SAFE_SPLIT_PATTERN, Encoder, BroadcastTokenizer
from starlode.plans.branches import union_all

LEAF_CHARS = 256

_TREES_SCHEMA = "doc_id long, text string, n_tokens long, char_sums array<int>, token_sums array<int>"
_EDITED_TREES_SCHEMA = (
    f"{_TREES_SCHEMA}, tokens_before long, n_edits long, reencoded_chars long"
)

Leaf = tuple[int, int]


def encode_leaves(text: str, encoder: Encoder, leaf_chars: int) -> list[Leaf]:
    """Split text into segments and return the character and token counts of each.

    A segment ends at the first safe split point after ``leaf_chars`` characters. A short remainder
    is merged into the last segment so that small edits do not split a leaf.
    """
    leaves, start = [], 0
    while start < len(text):
        split_match = SAFE_SPLIT_PATTERN.search(
            text, start + leaf_chars, len(text) - leaf_chars // 2
        )
        end = split_match.start() if split_match else len(text)
        leaves.append((end - start, len(encoder.encode(text[start:end]))))
        start = end
    return leaves


@dataclass
class TokenTree:
    """A text with a segment tree of its character and token counts.

    The arrays use a binary heap layout: the root is at index 1 and the leaves fill the second half.
    """

    text: str
    char_sums: list[int]
    token_sums: list[int]
    reencoded_chars: int = 0

    def lay_out(self, leaves: list[Leaf]) -> None:
        """Rebuild the tree, padding the bottom level to a power of two with empty leaves."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * width + leaves + [(0, 0)] * (width - len(leaves))
        self.char_sums, self.token_sums = map(list, zip(*nodes))
        for sums in (self.char_sums, self.token_sums):
            for node in range(width - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]

    def replace(
        self, start: int, end: int, replacement: str, encoder: Encoder, leaf_chars: int
    ) -> None:
        """Replace ``text[start:end]`` with ``replacement`` and update the counts.

        The re-encoded region includes the leaves containing the characters just before and after
        the edit. The characters around its boundaries are unchanged, so both splits remain safe.
        """
        first_leaf, region_start = self._leaf_at(start - 1)
        last_leaf, region_end = self._leaf_at(end)
        region_end += self.char_sums[last_leaf]
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.reencoded_chars += len(region)

        leaves = encode_leaves(region, encoder, leaf_chars)
        n_slots = last_leaf + 1 - first_leaf
        if len(leaves) <= n_slots:
            for node, leaf in enumerate(
                leaves + [(0, 0)] * (n_slots - len(leaves)), first_leaf
            ):
                self._set_leaf(node, leaf)
        else:
            nodes = list(zip(self.char_sums, self.token_sums))
            spliced = (
                nodes[len(nodes) // 2 : first_leaf] + leaves + nodes[last_leaf + 1 :]
            )
            self.lay_out([leaf for leaf in spliced if leaf[0]])

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing, or nearest to, ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.char_sums):
            node *= 2
            if position >= start + self.char_sums[node] and self.char_sums[node + 1]:
                start += self.char_sums[node]
                node += 1
        return node, start

    def _set_leaf(self, node: int, leaf: Leaf) -> None:
        char_delta = leaf[0] - self.char_sums[node]
        token_delta = leaf[1] - self.token_sums[node]
        while node:
            self.char_sums[node] += char_delta
            self.token_sums[node] += token_delta
            node //= 2

    def as_row(self, doc_id: int | None) -> tuple:
        """Return the tree as a row matching ``_TREES_SCHEMA``."""
        return doc_id, self.text, self.token_sums[1], self.char_sums, self.token_sums


def build_token_trees(
    docs: DataFrame, tokenizer: BroadcastTokenizer, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Count the tokens in each row and build the trees that ``apply_edits`` updates.

    The columns are ``doc_id``, ``text``, ``n_tokens``, ``char_sums`` and ``token_sums``. Null text
    becomes an empty string with 0 tokens. Duplicate rows and rows with a null id are preserved,
    other columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")

    def build_partition_trees(records: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in records:
            tree = TokenTree(text, [], [])
            tree.lay_out(encode_leaves(text, tokenizer.encoder(), leaf_chars))
            yield tree.as_row(doc_id)

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return map_partition_rows(texts, build_partition_trees, _TREES_SCHEMA)


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    tokenizer: BroadcastTokenizer,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply edits to the trees, adding ``tokens_before``, ``n_edits`` and ``reencoded_chars``.

    An edit has ``doc_id``, ``seq``, ``start``, ``n_deleted`` and ``inserted``. Positions are
    zero-based code point offsets into the text after all earlier edits, clamped to its bounds.
    Each edit depends on the previous one, so a document's edits stream through a single task.

    Edits are ordered by ``seq``, nulls first, with ties broken by the other fields. Duplicate edits
    are each applied. A null ``start`` means the end of the text, a null ``n_deleted`` deletes
    nothing, and a null ``inserted`` inserts nothing. Edits with a null or unmatched id are ignored,
    as are other columns. Rows of ``trees`` that share an id all receive its edits. Trees with no
    edits are returned unchanged.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")

    def edit_document(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        versions, n_edits = [], 0
        for row in rows:
            if not row.is_edit:
                if not versions or versions[-1]["tree"].text != row.text:
                    tree = TokenTree(row.text, row.char_sums, row.token_sums)
                    versions.append(
                        {"tree": tree, "before": row.token_sums[1], "copies": 0}
                    )
                versions[-1]["copies"] += 1
                continue
            n_edits += 1
            for tree in (version["tree"] for version in versions):
                text_length = len(tree.text)
                start = (
                    text_length
                    if row.start is None
                    else min(max(row.start, 0), text_length)
                )
                end = min(start + max(row.n_deleted or 0, 0), text_length)
                tree.replace(start, end, row.text, tokenizer.encoder(), leaf_chars)
        for tree, tokens_before, n_copies in map(dict.values, versions):
            for _ in range(n_copies):
                yield *tree.as_row(key[0]), tokens_before, n_edits, tree.reencoded_chars

    tree_rows = trees.select(
        "doc_id", "text", "char_sums", "token_sums", F.lit(False).alias("is_edit")
    )
    edit_rows = edits.filter(F.col("doc_id").isNotNull()).select(
        "doc_id",
        "seq",
        "start",
        "n_deleted",
        sanitize_text("inserted").alias("text"),
        F.lit(True).alias("is_edit"),
    )
    null_id_salt = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    rows = union_all([tree_rows, edit_rows]).withColumn("salt", null_id_salt)
    sort_cols = ["is_edit", "seq", "start", "n_deleted", "text"]
    return map_sorted_groups(
        rows, ["doc_id", "salt"], sort_cols, edit_document, _EDITED_TREES_SCHEMA
    )
