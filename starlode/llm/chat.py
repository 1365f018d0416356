"""Rebuild conversations from their event logs and render them as training text.

The log records each message's history: streamed deltas, edits, regenerations and deletions.
Replaying a message's events in order produces its final text. A chat template then delimits the
turns, and the spans of assistant text are recorded for the loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.llm.batches import map_sorted_groups, sanitize_text

# Event types.
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

# Turns of a conversation processed per block, and the target characters per output row.
BLOCK_TURNS = 256
PART_CHARS = 500_000

_PARTS_SCHEMA = (
    "conv_id long, block long, part long, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_LAST_BLOCK = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    These delimiters and the ``reserved`` strings are control strings. Any that occur in a role or
    text are escaped by inserting a backslash after their first character, even if backslashes are
    already there. Escaping is reversible and leaves all other text unchanged.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        other_chars = {
            character for control in self.controls for character in control[1:]
        }
        has_prefix_conflict = any(
            sum(b.startswith(a) for b in self.controls) > 1 for a in self.controls
        )
        if (
            min(map(len, self.controls)) < 2
            or first_chars & other_chars
            or "\\" in first_chars | other_chars
            or has_prefix_conflict
        ):
            raise ValueError(
                "control strings must be unable to overlap, and have no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must be escaped in roles and message text."""
        return self.opening, self.separator, self.closing, *self.reserved

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(text[0])}\\*{re.escape(text[1:])}"
                for text in self.controls
            )
        )

    def escape(self, text: str) -> str:
        """Escape all control strings in ``text``."""
        return self._control.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return self._control.sub(lambda match: match[0].replace("\\", "", 1), text)

    def render(
        self, turns: Iterable[tuple[str, str]], loss_roles: Sequence[str]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered ``(role, text)`` turns and the message spans of ``loss_roles``."""
        rendered_turns, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role) + self.separator
            body = self.escape(text)
            if role in loss_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            rendered_turns.append(header + body + self.closing)
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse text produced by ``render`` back into ``(role, text)`` turns."""
        turns = (
            turn.removeprefix(self.opening)
            for turn in rendered.split(self.closing)[:-1]
        )
        return [tuple(map(self.unescape, turn.split(self.separator))) for turn in turns]


def replay_message_events(events: Iterable[tuple]) -> tuple[str, str] | None:
    """Return a message's final role and text, or ``None`` if it is deleted or was never created."""
    role = ""
    chunks = []
    exists = False
    is_deleted = False
    for event in events:
        if event.kind in (MESSAGE, EDIT, REGENERATE):
            chunks = [event.text]
            exists = True
            is_deleted = False
        elif event.kind == DELTA:
            chunks.append(event.text)
            exists = True
        elif event.kind == DELETE:
            is_deleted = True
        else:
            continue
        role = event.role or role
    return (role, "".join(chunks)) if exists and not is_deleted else None


def _chunk_turns(
    turns: Iterable[tuple[str, str]], part_chars: int
) -> Iterator[list[tuple[str, str]]]:
    part, n_chars = [], 0
    for role, text in turns:
        part.append((role, text))
        n_chars += len(role) + len(text) + 1
        if n_chars >= part_chars:
            yield part
            part, n_chars = [], 0
    if part:
        yield part


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_block: int = BLOCK_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render a conversation event log as training text.

    ``events`` has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``.
    Messages are keyed and ordered by ``turn`` and ``message_id``. Their events are applied in
    ``seq`` order: ``message``, ``edit`` and ``regenerate`` replace the text, ``delta`` appends to
    it and ``delete`` removes the message. The latest non-empty role is used.

    Returns ``conv_id``, ``block``, ``part``, ``n_turns``, ``text`` and ``loss_spans``. Spans are
    zero-based, end-exclusive code point offsets. Most conversations produce one row. Long ones are
    distributed across tasks in blocks of turns and split at turn boundaries after about
    ``part_chars`` characters; concatenate ``text`` in ``block``, ``part`` order to reassemble them.

    Events are deduplicated, and remaining ties on ``seq`` are broken by kind, role and text. A null
    role or text is treated as empty, a null turn, message id or ``seq`` sorts last, and events with
    a null ``conv_id`` form one conversation. Events with a null or unknown kind are ignored, as are
    extra columns. An empty log or a conversation with no messages produces no rows.
    """
    if turns_per_block < 1:
        raise ValueError("turns_per_block must be positive")

    def render_block(key: tuple, block_events: Iterator[tuple]) -> Iterator[tuple]:
        distinct_events = (event for event, _ in groupby(block_events))
        messages = groupby(
            distinct_events, lambda event: (event.turn, event.message_id)
        )
        turns = filter(
            None, (replay_message_events(history) for _, history in messages)
        )
        for part_index, part in enumerate(_chunk_turns(turns, part_chars)):
            yield *key, part_index, len(part), *template.render(part, loss_roles)

    normalized_events = events.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.expr(f"turn div {turns_per_block:d}"), F.lit(_LAST_BLOCK)).alias(
            "block"
        ),
        "turn",
        "message_id",
        "seq",
        *[sanitize_text(name).alias(name) for name in ("kind", "role", "text")],
    )
    position_keys = [F.asc_nulls_last(name) for name in ("turn", "message_id", "seq")]
    kind_rank = F.array_position(
        F.lit([MESSAGE, REGENERATE, EDIT, DELTA, DELETE]), F.col("kind")
    )
    order_by = [*position_keys, kind_rank, "role", "text"]
    return map_sorted_groups(
        normalized_events, ["conv_id", "block"], order_by, render_block, _PARTS_SCHEMA
    )
