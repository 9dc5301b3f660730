"""Chat formatting for training data, with a loss flag on every segment.

A template defines the markers around a turn, the roles included in the loss, and a finite-state
machine that validates role order. The state is just the previous role, so validation recovers after
an out-of-order turn, and long conversations can be processed in parallel blocks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from movemerit.llm.batches import Batches, map_arrow_batches
from movemerit.llm.frames import with_columns_once, text_or_empty

START, END = "(start)", "(end)"

# For each state, the roles allowed next and whether the conversation may end.
ROLE_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant", "tool"),
}

_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, well_ordered boolean"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``begin``, role, ``separator``, text, ``end``.

    Within roles and text, the ``escape`` character and the three markers are replaced with that
    character and a digit, so content cannot inject a turn boundary. ``loss_on_end`` also includes
    the end marker of ``loss_roles`` turns in the loss, which teaches the model to stop.
    """

    begin: str = "<turn>"
    separator: str = "<says>"
    end: str = "</turn>"
    escape: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False
    order: Mapping[str, tuple[str, ...]] = field(default_factory=ROLE_TRANSITIONS.copy)

    def __post_init__(self) -> None:
        escape, *markers = self._reserved
        is_invalid = len(escape) != 1 or escape.isdigit() or len(set(markers)) < 3
        if is_invalid or any(
            not marker or escape in marker or marker[0].isdigit() for marker in markers
        ):
            raise ValueError(
                "need one escape character and three markers without it or a leading digit"
            )
        suffixes = [
            (marker[start:], marker)
            for marker in markers
            for start in range(len(marker))
        ]
        for suffix, marker in suffixes:
            others = (other for other in markers if (suffix, other) != (marker, marker))
            if any(
                other.startswith(suffix) or suffix.startswith(other) for other in others
            ):
                raise ValueError(
                    f"the marker {marker!r} can overlap another, which a text could exploit"
                )

    @property
    def _reserved(self) -> tuple[str, ...]:
        return self.escape, self.begin, self.separator, self.end

    def escaped(self, text: Column) -> Column:
        """Escape all markers and escape characters in the text."""
        for code, reserved in enumerate(self._reserved):
            text = F.replace(text, F.lit(reserved), F.lit(f"{self.escape}{code}"))
        return text

    def unescaped(self, text: Column) -> Column:
        """Restore the original text from the output of ``escaped``."""
        restored = text
        for code, reserved in reversed(list(enumerate(self._reserved))):
            restored = F.replace(
                restored, F.lit(f"{self.escape}{code}"), F.lit(reserved)
            )
        return F.when(text.contains(self.escape), restored).otherwise(text)

    def allows(self, state: Column, next_state: Column) -> Column:
        """Check whether ``state`` can transition to ``next_state``, which is a role or ``END``."""
        allowed = F.lit(False)
        for source, targets in self.order.items():
            allowed |= (state == source) & next_state.isin(*targets)
        return allowed

    def segments(self, role: Column, text: Column) -> Column:
        """Build a turn's header, content and end segments, each with ``text`` and ``loss``."""
        is_loss_role = role.isin(*self.loss_roles)
        header = F.concat(F.lit(self.begin), self.escaped(role), F.lit(self.separator))
        parts = (
            (header, F.lit(False)),
            (self.escaped(text), is_loss_role),
            (F.lit(self.end), is_loss_role & F.lit(self.loss_on_end)),
        )
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into the ``role`` and ``text`` of each turn."""

        def split_on(text: Column, marker: str) -> Column:
            return F.split(text, rf"\Q{marker}\E")

        def parse_turn(fields: Column) -> Column:
            role = F.get(fields, 0)
            text = F.get(split_on(F.get(fields, 1), self.end), 0)
            return F.struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        turns = F.filter(split_on(formatted, self.begin), lambda _, index: index > 0)
        return F.transform(
            F.transform(turns, lambda turn: split_on(turn, self.separator)), parse_turn
        )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), block_turns: int = 1024
) -> DataFrame:
    """Apply the template to each row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row has ``conv_id``, a consecutive zero-based ``position``, ``segments`` and
    ``in_order``: whether the role transition is valid and, on the last turn, the conversation may
    end. Out-of-order turns are still formatted, so the caller decides what to drop. Other columns
    are dropped.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are separate turns. Rows with a null ``conv_id`` form one
    conversation. Conversations of any length are processed in blocks of ``block_turns`` turn
    numbers.
    """
    turn = F.col("turn").cast("long")
    rows = turns.select(
        F.struct("conv_id").alias("chat"),
        F.coalesce(F.floor(turn / block_turns), F.lit(2**63 - 1)).alias("block"),
        turn.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    block_window = Window.partitionBy("chat").orderBy("block")
    block_metadata = (
        rows.groupBy("chat", "block")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("turn", "role")).role.alias("last"),
        )
        .select(
            "chat",
            "block",
            (F.sum("size").over(block_window) - F.col("size")).alias("earlier"),
            F.sum("size").over(Window.partitionBy("chat")).alias("length"),
            F.lag("last", default=START).over(block_window).alias("entry"),
        )
    )
    turn_window = Window.partitionBy("chat", "block").orderBy("turn", "role", "text")
    role = F.col("role")
    position = F.col("earlier") + F.row_number().over(turn_window) - 1
    state = F.coalesce(F.lag(role).over(turn_window), "entry")
    is_end_valid = (position < F.col("length") - 1) | template.allows(role, F.lit(END))
    return rows.join(block_metadata, ["chat", "block"]).select(
        "chat.conv_id",
        position.alias("position"),
        template.segments(role, F.col("text")).alias("segments"),
        (template.allows(state, role) & is_end_valid).alias("in_order"),
    )


def digest_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and summarize each conversation for auditing.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text included in the loss. Hashing is sequential, so
    each conversation streams through one task, which holds only the hash state.
    """
    text = F.array_join("segments.text", "")
    loss_texts = F.transform(
        F.filter("segments", lambda segment: segment.loss), lambda segment: segment.text
    )
    parsed = with_columns_once(formatted, turns=template.parse(text))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    rows = parsed.select(
        "conv_id",
        "position",
        "in_order",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        template.unescaped(F.array_join(loss_texts, "")).alias("learned"),
        F.length(text).alias("chars"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return map_arrow_batches(
        ordered,
        _digest_batches,
        f"conv_id {dict(rows.dtypes)['conv_id']}, {_DIGEST_SCHEMA}",
    )


def _digest_batches(batches: Batches) -> Batches:
    id_type = None

    def iter_turns():
        nonlocal id_type
        for batch in batches:
            id_type = batch["conv_id"].type
            yield from batch.to_pylist()

    summaries = (
        _summarize_conversation(*chat)
        for chat in groupby(iter_turns(), itemgetter("conv_id"))
    )
    while chunk := list(islice(summaries, 1000)):
        batch = pa.RecordBatch.from_pylist(chunk)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(id_type))


def _summarize_conversation(conv_id: object, rows) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    well_ordered = True
    for row in rows:
        turns_hash.update(row["lines"].encode())
        loss_hash.update(row["learned"].encode())
        n_turns += row["n_turns"]
        loss_chars += len(row["learned"])
        formatted_chars += row["chars"]
        well_ordered &= row["in_order"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "well_ordered": well_ordered,
    }
