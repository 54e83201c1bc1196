"""Conversations as training text, with the parts that count for the loss marked.

A template declares how each role's turn opens and closes, which roles a model learns
to write, and which role may follow which.  The text of a turn cannot pass for markup:
an escape character goes into every control string found in it and doubles where the
text already has it, so reading back returns the texts unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

START = ""


@dataclass(frozen=True)
class Template:
    """``marks``: text around a role's turn; ``other``: the same for any further role, which it names.

    ``follows``: the states of a machine over roles; a role may come after the state
    that lists it, and then is the state itself.  No closing mark may begin as it ends.  ``learnt``: roles under the loss.
    """

    marks: dict[str, tuple[str, str]]
    other: tuple[str, str, str]
    follows: dict[str, tuple[str, ...]]
    learnt: frozenset[str]
    escape: str = "⁠"

    @cached_property
    def controls(self) -> re.Pattern:
        marks = {m.strip() for pair in (*self.marks.values(), self.other) for m in pair} - {""}
        return re.compile("|".join(re.escape(m) for m in sorted(marks, key=len, reverse=True)))

    def escaped(self, text: str) -> str:
        text = text.replace(self.escape, 2 * self.escape)
        return self.controls.sub(lambda m: m[0][0] + self.escape + m[0][1:], text)

    def unescaped(self, text: str) -> str:
        return re.sub(f"{self.escape}({self.escape}?)", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as pieces of text, each with whether it is under the loss."""
        if role in self.marks:
            before, after = self.marks[role]
        else:
            before, after = self.other[0] + self.escaped(role) + self.other[1], self.other[2]
        return [(before, False), (self.escaped(text), role in self.learnt), (after, False)]

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Roles and texts read back from formatted text."""
        at = 0
        while at < len(formatted):
            if formatted.startswith(self.other[0], at):
                end = formatted.index(self.other[1], at)
                role, after = self.unescaped(formatted[at + len(self.other[0]) : end]), self.other[2]
                at = end + len(self.other[1])
            else:
                fits = [r for r, (before, _) in self.marks.items() if formatted.startswith(before, at)]
                role = max(fits, key=lambda r: len(self.marks[r][0]))
                after = self.marks[role][1]
                at += len(self.marks[role][0])
            end = formatted.index(after, at)
            yield role, self.unescaped(formatted[at:end])
            at = end + len(after)


INSTRUCTIONS = Template(
    marks={"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST] ", " [/INST]"), "assistant": ("", "</s>")},
    other=("<<ROLE ", "|>", "<</ROLE>>"),
    follows={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    learnt=frozenset({"assistant"}),
)

_SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def format_turns(conversations: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per turn of ``conversations`` (conv_id, turn, role, text): conv_id, place, segments, in_order.

    ``place`` counts the turns from 0 in order of ``turn``; equal turns are ordered by
    role and text, nulls come first, and repeated rows are turns of their own.  A null
    role or text is empty, a null conv_id is one conversation.  ``in_order`` says
    whether the role may follow the one before; turns out of order are formatted all
    the same.  The rows of a conversation lie together, in order, in one partition;
    tasks pass over them one at a time, so a conversation may be of any length.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place, state = object(), 0, START
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != current:
                    current, place, state = conv, 0, START
                role = role or ""
                pieces = [{"text": t, "loss": loss} for t, loss in template.segments(role, text or "")]
                rows.append((conv, place, pieces, role in template.follows.get(state, ())))
                place, state = place + 1, role or "none"
            if rows:
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int64(), _SEGMENTS, pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["conv_id", "place", "segments", "in_order"],
                )

    ordered = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(
        formatted,
        "conv_id bigint, place bigint, segments array<struct<text: string, loss: boolean>>, in_order boolean",
    )


DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, well_ordered boolean"
)


def read_back(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Digests per conversation of what ``format_turns`` wrote, taken from the formatted text alone.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_*`` the
    texts under the loss, joined.  Takes the rows as ``format_turns`` returns them.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, count, done = object(), None, []

        def close() -> None:
            if count:
                count["turns_sha256"] = count["turns_sha256"].hexdigest()
                count["loss_sha256"] = count["loss_sha256"].hexdigest()
                done.append(count)

        def batch_of_done() -> pa.RecordBatch:
            kinds = {"turns_sha256": pa.string(), "loss_sha256": pa.string(), "well_ordered": pa.bool_()}
            names = [c.split()[0] for c in DIGESTS.split(", ")]
            out = pa.RecordBatch.from_pylist(done, pa.schema([(n, kinds.get(n, pa.int64())) for n in names]))
            done.clear()
            return out

        for batch in batches:
            columns = (batch.column(n).to_pylist() for n in ("conv_id", "segments", "in_order"))
            for conv, segments, in_order in zip(*columns, strict=True):
                if conv != current:
                    close()
                    current = conv
                    count = {"conv_id": conv, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0}
                    count |= {"loss_sha256": hashlib.sha256(), "formatted_chars": 0, "well_ordered": True}
                whole = "".join(s["text"] for s in segments)
                for role, text in template.turns(whole):
                    count["n_turns"] += 1
                    count["turns_sha256"].update(f"{role}\n{text}\n".encode())
                learnt = template.unescaped("".join(s["text"] for s in segments if s["loss"]))
                count["loss_chars"] += len(learnt)
                count["loss_sha256"].update(learnt.encode())
                count["formatted_chars"] += len(whole)
                count["well_ordered"] &= in_order
            if done:
                yield batch_of_done()
        close()
        if done:
            yield batch_of_done()

    return formatted.mapInArrow(digests, DIGESTS)
