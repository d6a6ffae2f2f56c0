"""Chat formatting: conversations become text segments with per-segment loss flags.

A declarative template names the marker that opens each role's turn, the marker
that ends a turn and the roles whose text is learned. A finite-state machine over
the roles checks the turn order. Control strings that occur inside a text are
escaped, so the formatted text can be parsed back into exactly the same turns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

ERROR = "error"


@dataclass(frozen=True)
class ChatTemplate:
    """``labels`` maps a role to the name in its marker; other roles are written URL-encoded after ``@``."""

    opening: str = "### "
    after_label: str = ": "
    ending: str = "</turn>\n"
    labels: dict[str, str] = field(default_factory=lambda: {
        "system": "System", "user": "User", "assistant": "Assistant"})
    learned: tuple[str, ...] = ("assistant",)
    # State machine: from each state, the roles that may speak next. A role's name is the state it leads to.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    def controls(self) -> list[str]:
        names = [*self.labels.values(), "@"]
        return [self.opening + n for n in names] + [self.ending.strip()]


def escape(text: Column, template: ChatTemplate) -> Column:
    """Doubles every backslash, then puts one behind the first character of each control string."""
    inside = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in template.controls())
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), inside, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _literal_map(pairs: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair])


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, loss), ``valid_order`` and ``first_bad_turn``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns are
    taken by turn number; rows that share one follow each other by role, then text, and
    none is dropped. A null text or role counts as empty, and rows without ``conv_id``
    form one conversation. Conversations in a wrong order are formatted too:
    ``first_bad_turn`` counts turns from 0, and is the number of turns where only a
    closing reply is missing. A conversation's text is one value, so its turns meet in one task.
    """
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    steps = _literal_map({f"{a}>{b}": b for a, roles in template.follows.items() for b in roles})

    def advance(state: Column, turn: Column) -> Column:
        after = F.coalesce(F.try_element_at(steps, F.concat(state["at"], F.lit(">"), turn["role"])), F.lit(ERROR))
        return F.struct(after.alias("at"), (state["good"] + (after != ERROR).cast("int")).alias("good"))

    walked = F.aggregate("turns", F.struct(F.lit("start").alias("at"), F.lit(0).alias("good")), advance)
    labels = _literal_map(template.labels)

    def segments(turn: Column) -> Column:
        label = F.coalesce(F.try_element_at(labels, turn["role"]), F.concat(F.lit("@"), F.url_encode(turn["role"])))
        mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
        return F.array(mark(F.concat(F.lit(template.opening), label, F.lit(template.after_label))),
                       F.struct(escape(turn["text"], template).alias("text"),
                                turn["role"].isin(*template.learned).alias("loss")),
                       mark(F.lit(template.ending)))

    valid = F.col("walked.at").isin(*template.final)
    return (grouped.withColumn("walked", walked)
            .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                    valid.alias("valid_order"),
                    F.when(~valid, F.col("walked.good")).alias("first_bad_turn")))


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted text holds."""
    pattern = F.lit(f"(?s){re.escape(template.opening)}([^:]*){re.escape(template.after_label)}"
                    f"(.*?){re.escape(template.ending)}")
    roles = _literal_map({label: role for role, label in template.labels.items()})
    return F.zip_with(
        F.regexp_extract_all(formatted, pattern, F.lit(1)), F.regexp_extract_all(formatted, pattern, F.lit(2)),
        lambda label, text: F.struct(
            F.coalesce(F.try_element_at(roles, label), F.url_decode(F.substring(label, 2, 1 << 30))).alias("role"),
            unescape(text).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats the conversations, parses the result back and describes it: turns, learned text and lengths."""
    joined = lambda parts: F.array_join(parts, "")
    done = (format_conversations(turns)
            .withColumn("formatted", joined("segments.text"))
            .withColumn("parsed", parse_turns(F.col("formatted")))
            .withColumn("learned", joined(F.transform(F.filter("segments", lambda s: s["loss"]),
                                                      lambda s: unescape(s["text"])))))
    lines = F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id", F.size("parsed").cast("long").alias("n_turns"), F.sha2(joined(lines), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order", "first_bad_turn")
