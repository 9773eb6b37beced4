"""Turn conversations into training text with a loss mask.

A declarative template gives each role its opening and closing mark, says whether the
model learns from the role's text, and which role may follow.  A finite-state machine
over the roles checks the order of turns.  The output is a list of segments, each with a
loss flag; their texts joined are the formatted conversation.

Inside texts the template's marks are escaped: a backslash goes in after the mark's
first character.  A text that already holds an escaped mark gets one more backslash, so
taking one away restores every text exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    opening: str
    closing: str
    learned: bool = False
    next_roles: tuple[str, ...] = ()


@dataclass(frozen=True)
class Template:
    roles: dict[str, Role]
    first_roles: tuple[str, ...]
    # Stand around the name of a role that the template does not list.
    name_opening: str
    name_closing: str
    other_closing: str

    @property
    def marks(self) -> list[str]:
        found = {m for r in self.roles.values() for m in (r.opening, r.closing) if m}
        return sorted(found | {self.name_opening, self.name_closing, self.other_closing})


INSTRUCT = Template(
    roles={
        "system": Role("[SYS]", "[/SYS]", next_roles=("user",)),
        "user": Role("[INST]", "[/INST]", next_roles=("assistant",)),
        "assistant": Role("", "</s>", learned=True, next_roles=("user",)),
    },
    first_roles=("system", "user"), name_opening="[ROLE]", name_closing="[/ROLE]", other_closing="</s>")


def escape(text: Column, template: Template) -> Column:
    inside = "|".join(rf"(?<={re.escape(m[0])})(?=\\*{re.escape(m[1:])})" for m in template.marks)
    return F.regexp_replace(text, inside, r"\\")


def unescape(text: Column, template: Template) -> Column:
    inside = "|".join(rf"(?<={re.escape(m[0])})\\(?=\\*{re.escape(m[1:])})" for m in template.marks)
    return F.regexp_replace(text, inside, "")


def _by_role(role: Column, value, other: Column, template: Template) -> Column:
    chosen = other
    for name, spec in template.roles.items():
        chosen = F.when(role == name, value(spec)).otherwise(chosen)
    return chosen


def format_chats(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``in_order``, ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows are taken by turn,
    rows of the same turn by role and text.  A null text or role counts as empty.  Every
    conversation is formatted; ``in_order`` is false where the machine found a role out
    of turn.  ``segments`` is an array of (``text``, ``loss``).  Other columns are not
    read, and an empty table gives no rows.
    """
    listed = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    allowed = {"": template.first_roles, **{name: r.next_roles for name, r in template.roles.items()}}

    def step(state: Column, turn: Column) -> Column:
        fits = F.lit(False)
        for before, roles in allowed.items():
            fits = fits | ((state == before) & turn["role"].isin(*roles))
        return F.when(fits, turn["role"]).otherwise(F.lit("out of order"))

    def segments(turn: Column) -> Column:
        role = turn["role"]
        named = F.concat(F.lit(template.name_opening), escape(role, template), F.lit(template.name_closing))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(_by_role(role, lambda r: F.lit(r.opening), named, template), F.lit(False)),
            part(escape(turn["text"], template),
                 _by_role(role, lambda r: F.lit(r.learned), F.lit(False), template)),
            part(_by_role(role, lambda r: F.lit(r.closing), F.lit(template.other_closing), template),
                 F.lit(False)))

    return (turns.groupBy("conv_id").agg(listed.alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    (F.aggregate("turns", F.lit(""), step) != "out of order").alias("in_order"),
                    F.flatten(F.transform("turns", segments)).alias("segments")))


def formatted_text(segments: str | Column = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str | Column = "segments", template: Template = INSTRUCT) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"], template)), "")


def read_turns(text: str | Column, template: Template = INSTRUCT) -> Column:
    """The turns in a formatted conversation: an array of (``role``, ``text``)."""
    quoted = lambda *marks: [re.escape(m) for m in marks]
    listed = sorted(template.roles.items(), key=lambda item: not item[1].opening)
    shapes = ["{}.*?{}.*?{}".format(*quoted(template.name_opening, template.name_closing, template.other_closing)),
              *("{}.*?{}".format(*quoted(r.opening, r.closing)) for _, r in listed)]
    found = F.regexp_extract_all(text, F.lit("(?s)" + "|".join(shapes)), F.lit(0))

    def turn(part: Column) -> Column:
        as_turn = lambda role, body: F.struct(role.alias("role"), unescape(body, template).alias("text"))
        between = lambda left, right: F.substring(
            part, F.lit(len(left) + 1), F.length(part) - len(left) - len(right))
        chosen = None
        for name, role in reversed(listed):
            this = as_turn(F.lit(name), between(role.opening, role.closing))
            chosen = this if chosen is None else F.when(part.startswith(role.opening), this).otherwise(chosen)
        rest = between(template.name_opening, template.other_closing)
        border = F.instr(rest, template.name_closing)
        other = as_turn(unescape(F.substring(rest, F.lit(1), border - 1), template),
                        F.substring(rest, border + len(template.name_closing), F.length(rest)))
        return F.when(part.startswith(template.name_opening), other).otherwise(chosen)

    return F.transform(found, turn)


def chat_digests(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Format conversations, read the output back, and report its size and digests."""
    chats = format_chats(turns, template).withColumn("formatted", formatted_text())
    lines = F.transform(read_turns("formatted", template),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chats.select("conv_id", F.size(lines).cast("long").alias("n_turns"),
                         F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                         learned_text("segments", template).alias("learned"),
                         F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
            .select("conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "in_order"))
