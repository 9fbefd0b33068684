"""Formatting conversations for fine-tuning.

A conversation is checked by a finite-state machine over its roles and written as text
segments from a declarative template. Each segment says whether the training loss counts
it. Control strings inside a turn's text are escaped reversibly, so no text can open or
close a turn, and the turns can be read back from the formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# The machine's state is the role of the last turn; these roles may come next. The empty
# role is the state before the first turn.
NEXT_ROLES = {
    "": ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}

# The parts of a turn in order: a fixed string, or the turn's role or text; and the roles
# for which the loss counts the part.
TEMPLATE = (
    (TURN_START, ()),
    ("{role}", ()),
    ("\n", ()),
    ("{text}", ("assistant",)),
    (TURN_END, ()),
)


def escape(text: Column) -> Column:
    """``text`` without ``<|``: one backslash more between ``<`` and ``|`` wherever only
    backslashes stand there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_out(role: Column) -> Column:
    """A role on one line: line feeds and percent signs as %0A and %25."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_turns(conversations: DataFrame) -> DataFrame:
    """One row for each row of ``conversations`` (columns conv_id, turn, role and text):
    ``conv_id``, its ``place`` in the conversation from 1 on, ``in_order``, whether its role
    may follow the one before, and its ``segments``, an array of text and loss.

    Null texts and roles count as empty; an empty or unknown role is never in order, and its
    text is no part of the loss. Turns with equal numbers follow by role and text. Other
    columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    allowed = F.create_map(*(F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for pair in NEXT_ROLES.items() for x in pair))
    state = F.when(F.row_number().over(order) == 1, F.lit("")).otherwise(F.nullif(F.lag("role").over(order), F.lit("")))
    values = {"{role}": _role_out(F.col("role")), "{text}": escape(F.col("text"))}
    segments = [
        F.struct(values.get(part, F.lit(part)).alias("text"), F.col("role").isin(list(roles)).alias("loss") if roles else F.lit(False).alias("loss"))
        for part, roles in TEMPLATE]
    return (
        turns.withColumn("place", F.row_number().over(order)).withColumn("state", state)
        .select("conv_id", "place",
                F.coalesce(F.array_contains(F.try_element_at(allowed, "state"), F.col("role")), F.lit(False)).alias("in_order"),
                F.array(*segments).alias("segments")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``valid`` (every turn is in order) and all
    its ``segments`` in order. A conversation's text joined to one value must fit in a task;
    longer ones can be written turn by turn from :func:`format_turns`."""
    turns = F.array_sort(F.collect_list(F.struct("place", "segments")))
    return (
        format_turns(conversations).groupBy("conv_id").agg(F.every("in_order").alias("valid"), turns.alias("turns"))
        .select("conv_id", "valid", F.flatten("turns.segments").alias("segments")))


def formatted_text(segments: Column | str) -> Column:
    """The text of a conversation's segments."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of role and text."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)  # nothing follows the last end

    def turn(t: Column) -> Column:
        role = F.substring_index(F.substr(t, F.lit(len(TURN_START) + 1)), "\n", 1)
        return F.struct(_role_in(role).alias("role"), unescape(F.substr(t, F.length(role) + len(TURN_START) + 2)).alias("text"))

    return F.transform(turns, turn)


def loss_text(segments: Column | str) -> Column:
    """All text that the loss counts, as the conversation had it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: the number of its turns and a
    SHA-256 digest of their roles and texts, the length and digest of the text under the
    loss, and the length of the whole. Equal digests before and after show that nothing was lost."""
    written = format_conversations(conversations).select(
        "conv_id", "valid", formatted_text("segments").alias("formatted"), loss_text("segments").alias("loss"))
    read = written.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
