"""Chat turns formatted as training text with a loss mask.

A template says how turns are marked, which roles may follow each other and
whose words are learned. Only Spark expressions are used, so formatting stays
inside the JVM. Control strings inside texts are escaped, and the formatted
text can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How conversations are written. All marks start with ``<|``."""

    turn: str = "<|turn|>"
    says: str = "<|says|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    #: From each state, the roles that may speak next. A role's name is the next state.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    #: States in which a conversation may end.
    final: tuple[str, ...] = ("assistant",)


DEFAULT = Template()


def escape(text: Column) -> Column:
    r"""Put one more ``\`` into ``<|``, ``<\|`` and so on, so no mark is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def segments(turns: Column, template: Template = DEFAULT) -> Column:
    """(text, loss) pieces of an array of (role, text), in order."""
    def write(turn: Column) -> Column:
        head = F.concat(F.lit(template.turn), escape(turn["role"]), F.lit(template.says))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn["text"]).alias("text"), turn["role"].isin(*template.learned).alias("loss")),
                       F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")))

    return F.flatten(F.transform(turns, write))


def first_bad_turn(turns: Column, template: Template = DEFAULT) -> Column:
    """The number of the first turn out of order, from 0.

    The number of turns if the conversation ends too early, null if all is well.
    """
    steps = [F.lit(f"{state}\n{role}") for state, roles in template.follows.items() for role in roles]
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))

    def step(done: Column, turn: Column) -> Column:
        allowed = F.array_contains(F.array(*steps), F.concat(done["state"], F.lit("\n"), turn["role"]))
        return F.struct(turn["role"].alias("state"), (done["at"] + 1).alias("at"),
                        F.coalesce(done["bad"], F.when(~allowed, done["at"])).alias("bad"))

    return F.aggregate(turns, start, step, lambda s: F.coalesce(
        s["bad"], F.when(~s["state"].isin(*template.final), s["at"])))


def format_conversations(turns: DataFrame, template: Template = DEFAULT) -> DataFrame:
    """conv_id, segments, formatted and first_bad_turn for each conversation.

    ``turns`` has conv_id, turn, role and text. Turns are put in order of
    ``turn``; equal numbers by role, then text. A null role or text counts as
    empty. Conversations out of order are formatted too and marked by
    ``first_bad_turn``. Turns without conv_id form one conversation.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
            .select("conv_id", segments(F.col("_turns"), template).alias("segments"),
                    first_bad_turn(F.col("_turns"), template).alias("first_bad_turn"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column, template: Template = DEFAULT) -> Column:
    """The (role, text) turns of a formatted conversation."""
    def read(part: Column) -> Column:
        body = F.substring_index(part, template.end, 1)
        role = F.substring_index(body, template.says, 1)
        return F.struct(unescape(role).alias("role"), unescape(
            F.substr(body, F.length(role) + F.lit(len(template.says) + 1))).alias("text"))

    parts = F.split(formatted, f"\\Q{template.turn}\\E")
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), read)
