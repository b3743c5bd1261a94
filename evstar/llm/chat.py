"""Chat formatting: conversations as training text with a loss mask.

A declarative template says how a turn is marked, which roles may follow each
other and which role's texts are trained on.  A finite-state machine walks
through the turns of a conversation and emits text segments, each with its
loss flag.  Control strings inside a text are escaped, so the turns can be read
back from the formatted text exactly.

Turns are sorted within their partition and stream through the machine; no
conversation is ever held as a whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and in which order roles may speak ("" is the start)."""

    opening: str = "### "
    after_role: str = ": "
    closing: str = " </turn>\n"
    trained: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })

    def escape(self, text: str) -> str:
        """``text`` with a backslash before each backslash and each start of a control string."""
        marks = [m.strip() for m in (self.opening, self.after_role, self.closing)]
        # marks are looked for ahead, so that overlapping ones are all found
        starts = "|".join(map(re.escape, marks))
        return re.sub(rf"\\|(?={starts})", lambda m: "\\" + m[0], text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's segments: its marks carry no loss, a trained role's text does."""
        return [(self.opening + self.escape(role) + self.after_role, False),
                (self.escape(text), role in self.trained), (self.closing, False)]

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) pairs of formatted turns."""
        plain = r"((?:\\.|[^\\])*?)"
        turn = re.escape(self.opening) + plain + re.escape(self.after_role) + plain + re.escape(self.closing)
        return [(self.unescape(r), self.unescape(t)) for r, t in re.findall(turn, formatted, re.DOTALL)]


TEMPLATE = ChatTemplate()


def format_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Segments (conv_id, turn, segment, text, loss, in_order) of every conversation.

    A conversation's segments stand together and in order; joined, their texts are
    the training text.  ``in_order`` is false from the first turn whose role may not
    speak there; such turns are still written, for the caller to judge.  Null roles
    and texts count as empty.  Rows with equal turn numbers follow each other by role
    and text, so repeated rows give repeated turns.
    """
    def machine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, state, in_order = None, "", True
        for batch in batches:
            rows = []
            for conv, turn, role, text in zip(*(batch[c].array for c in ("conv_id", "turn", "role", "text"))):
                conv, turn = (None if pd.isna(x) else int(x) for x in (conv, turn))
                if conv != conversation:
                    conversation, state, in_order = conv, "", True
                role, text = role or "", text or ""
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                rows += [(conv, turn, i, part, loss, in_order)
                         for i, (part, loss) in enumerate(template.render(role, text))]
            yield pd.DataFrame(rows, columns=["conv_id", "turn", "segment", "text", "loss", "in_order"]).astype(
                {"conv_id": "Int64", "turn": "Int64"})

    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInPandas(
        machine, "conv_id long, turn long, segment int, text string, loss boolean, in_order boolean")


class _Digest:
    """What one conversation's segments say when they are read back."""

    def __init__(self, conv_id: int | None, template: ChatTemplate):
        self.conv_id, self.template = conv_id, template
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.in_order, self.pending = True, ""

    def add(self, text: str, loss: bool, in_order: bool) -> None:
        self.formatted_chars += len(text)
        self.in_order = self.in_order and in_order
        self.pending += text
        if loss:
            plain = self.template.unescape(text)
            self.loss_chars += len(plain)
            self.loss.update(plain.encode())
        elif text == self.template.closing:
            for role, said in self.template.read(self.pending):
                self.n_turns += 1
                self.turns.update(f"{role}\n{said}\n".encode())
            self.pending = ""

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.formatted_chars, self.in_order)


def read_back(segments: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Per conversation, what its formatted segments hold: turns, loss text and length.

    ``segments`` come as ``format_conversations`` returns them, a conversation's in
    order and together.
    """
    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, " \
              "formatted_chars long, in_order boolean"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: _Digest | None = None
        names = [c.split()[0] for c in columns.split(", ")]
        for batch in batches:
            rows = []
            for conv, text, loss, in_order in zip(*(batch[c].array for c in ("conv_id", "text", "loss", "in_order"))):
                conv = None if pd.isna(conv) else int(conv)
                if current is None or conv != current.conv_id:
                    if current is not None:
                        rows.append(current.row())
                    current = _Digest(conv, template)
                current.add(text, loss, in_order)
            yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
        if current is not None:
            yield pd.DataFrame([current.row()], columns=names).astype({"conv_id": "Int64"})

    return segments.mapInPandas(read, columns)
