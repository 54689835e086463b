"""Conversations as training text, from a declarative template.

A finite-state machine over roles checks the order of turns. Each turn becomes
three segments (head, text, tail), each with a flag that says whether the model
is trained on it. Strings that could pass for a template's marks inside a text
are escaped, and reading back undoes it.

Rows are dealt by conversation, sorted, and streamed through the machine, so a
conversation of any length needs the memory of one batch of turns. Turns with equal numbers
are ordered by role and text; repeated rows are repeated turns. A null text or
role is empty, and null conversation ids form one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around a turn, the roles that may follow each role ("" starts), and the roles to learn from."""

    head: str = "<|im_start|>"
    tail: str = "<|im_end|>\n"
    follows: dict[str, set[str]] = field(default_factory=lambda: {
        "": {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}})
    learned: frozenset[str] = frozenset({"assistant"})


CHATML = Template()


def escaped(text: str) -> str:
    """Put one more backslash into every ``<|``, so that none is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def role_line(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(line))


def segments(conversations: DataFrame, template: Template = CHATML) -> DataFrame:
    """(conv_id, segment, learned, in_order): three rows per turn, in order within each partition."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = object(), ""
        for batch in batches:
            out: list[tuple] = []
            for own, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if own != conversation:
                    conversation, state = own, ""
                expected, state = role in template.follows.get(state, ()), role
                out += [(own, template.head + role_line(role), False, expected), (own, escaped(text), role in template.learned, expected),
                        (own, template.tail, False, expected)]
            if out:
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int64(), pa.string(), pa.bool_(), pa.bool_()))],
                                      ["conv_id", "segment", "learned", "in_order"])
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(write, "conv_id long, segment string, learned boolean, in_order boolean"))


class Reader:
    """Takes a conversation's segments and parses the turns back out of the joined text."""

    def __init__(self, template: Template):
        self.template, self.open = template, ""
        self.turns, self.chars, self.learned_chars, self.in_order = 0, 0, 0, True
        self.all, self.learned = sha256(), sha256()

    def add(self, segment: str, learned: bool, in_order: bool) -> None:
        self.open += segment
        self.chars += len(segment)
        self.in_order &= in_order
        if learned:
            text = unescaped(segment)
            self.learned_chars += len(text)
            self.learned.update(text.encode())
        if segment == self.template.tail:
            turn = self.open.removeprefix(self.template.head).removesuffix(self.template.tail)
            role, _, text = turn.partition("\n")
            self.all.update(f"{role_of(role)}\n{unescaped(text)}\n".encode())
            self.turns += 1
            self.open = ""


def read_back(formatted: DataFrame, template: Template = CHATML) -> DataFrame:
    """Per conversation: its turns and learned text as parsed from the formatted text, as counts and digests."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list[tuple[int | None, Reader]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, (
                own, r.turns, r.all.hexdigest(), r.learned_chars, r.learned.hexdigest(), r.chars, r.in_order))) for own, r in done],
                pa.schema([*zip(names, (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()))]))

        conversation, reader = None, None
        for batch in batches:
            done = []
            for own, *segment in zip(*(batch[c].to_pylist() for c in ("conv_id", "segment", "learned", "in_order"))):
                if reader is None or own != conversation:
                    if reader is not None:
                        done.append((conversation, reader))
                    conversation, reader = own, Reader(template)
                reader.add(*segment)
            yield rows(done)
        if reader is not None:
            yield rows([(conversation, reader)])
    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
                                      " formatted_chars long, in_order boolean")
