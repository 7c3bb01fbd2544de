"""Chat formatting: a role state machine and a template that marks turns and what to learn from.

A template says, for each role, which roles may come before it and whether the
model is to learn its text.  Formatting a conversation gives text segments in
order, each with a loss flag; joined, they are the training text.  Control
strings inside a text are escaped, so every turn can be read back from the
segments exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = ""  # "before" value of a conversation's first turn


@dataclass(frozen=True)
class Role:
    """Roles that may come just before this one, and whether its text is learned."""

    after: tuple[str, ...]
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """Turns read ``open role middle text close``; every control string begins with ``mark``."""

    roles: dict[str, Role]
    mark: str = "<|"
    open: str = "<|turn|>"
    middle: str = "<|text|>"
    close: str = "<|end|>"

    def escaped(self, text: Column) -> Column:
        """Double the last character of each ``mark`` in a text."""
        return F.replace(text, F.lit(self.mark), F.lit(self.mark + self.mark[-1]))

    def unescape(self, text: str) -> str:
        return text.replace(self.mark + self.mark[-1], self.mark)


CHAT = Template({
    "system": Role(after=(START,)),
    "user": Role(after=(START, "system", "assistant")),
    "assistant": Role(after=("user",), learned=True),
})


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """(conv_id, segment, text, loss, accepted) for rows of (conv_id, turn, role, text).

    Turns go by ``turn``, then role and text, NULL first.  ``accepted`` turns
    false at the first turn that the state machine refuses and stays so; such
    turns are formatted all the same, so that the caller decides.  A NULL text
    or role counts as empty, a role unknown to the template is refused and not
    learned, and turns with a NULL conv_id form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    steps = [f"{before}>{name}" for name, rule in template.roles.items() for before in rule.after]
    learned = [name for name, rule in template.roles.items() if rule.learned]
    placed = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "*",
        F.row_number().over(order).alias("position"),
        F.concat(F.coalesce(F.lag("role").over(order), F.lit(START)), F.lit(">"), "role").isin(steps).alias("step"),
    )
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    marks = F.concat(F.lit(template.open), template.escaped(F.col("role")), F.lit(template.middle))
    return placed.select(
        "conv_id", "position", F.min("step").over(so_far).alias("accepted"),
        F.posexplode(F.array(
            F.struct(marks.alias("text"), F.lit(False).alias("loss")),
            F.struct(template.escaped(F.col("text")).alias("text"), F.col("role").isin(learned).alias("loss")),
            F.struct(F.lit(template.close).alias("text"), F.lit(False).alias("loss")),
        )).alias("piece", "part"),
    ).select("conv_id", ((F.col("position").cast("long") - 1) * 3 + F.col("piece")).alias("segment"), "part.text", "part.loss", "accepted")


def conversation_digests(segments: DataFrame, template: Template = CHAT) -> DataFrame:
    """Turns, learned text and length of each formatted conversation, read back from its segments.

    One row per conv_id: n_turns, turns_sha256 (of role, line feed, text, line
    feed per turn), loss_chars and loss_sha256 (of all learned text),
    formatted_chars, and accepted.  Segments stream by in order, so a
    conversation of any length needs the memory of one segment.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "accepted"]

    def digest(batches):
        done, key, state = [], None, None

        def finish():
            conv, turns, said, learned_chars, learned, chars, accepted = state
            done.append((conv, turns, said.hexdigest(), learned_chars, learned.hexdigest(), chars, accepted))

        role = None
        for batch in batches:
            for conv, text, loss, accepted in zip(batch["conv_id"], batch["text"], batch["loss"], batch["accepted"]):
                conv = None if conv is None else int(conv)
                if state is None or conv != key:
                    if state is not None:
                        finish()
                    key, state = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                state[5] += len(text)
                state[6] = state[6] and bool(accepted)
                if text.startswith(template.open):
                    role = template.unescape(text[len(template.open) : -len(template.middle)])
                elif text != template.close:
                    said = template.unescape(text)
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                    if loss:
                        state[3] += len(said)
                        state[4].update(said.encode())
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
            done.clear()
        if state is not None:
            finish()
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    # As text, since a NULL among them would turn integers into floats.
    return ordered.select(F.col("conv_id").cast("string"), "text", "loss", "accepted").mapInPandas(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, accepted boolean",
    )
