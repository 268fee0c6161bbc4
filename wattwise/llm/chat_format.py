r"""Chat training texts rebuilt from event logs.

A chat service logs what happens, not what is true in the end: answers arrive
in pieces, earlier turns are edited, answers are generated anew.  The log of a
conversation is sorted by sequence number and folded into its final turns,
which are then written in a template with a mark of what a model learns from.

Texts may hold strings that the template or another one uses as marks.  Such a
string gets a backslash after its first character, and one more if it has some
there already, so that taking one away restores the text::

    <|im_end|>  ->  <\|im_end|>        <\|im_end|>  ->  <\\|im_end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPENING, HEADED, CLOSING = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What may follow ``<`` or ``[`` and any backslashes in a control string: <|...|>, <s>, </s>, <<SYS>>, [INST], [/INST].
_REST = r"(?=\||/?s>|</?SYS>|/?INST\])"
#: Events that replace what their turn holds.
RESETS = ("edit", "regenerate")


def escaped(text: Column) -> Column:
    """A text without control strings, from which ``unescaped`` restores it."""
    return F.regexp_replace(text, rf"([<\[]\\*){_REST}", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\{_REST}", "$1")


def final_turns(events: DataFrame) -> DataFrame:
    """Fold event logs into the turns that hold in the end: ``conv_id``, ``turn``, ``role`` and ``text``.

    ``events`` has ``conv_id``, ``seq`` (order within the conversation), ``event``, ``turn`` (order
    of the turns), ``role`` and ``text``:

    * ``delta`` adds its text to the turn;
    * ``edit`` and ``regenerate`` replace what the turn holds by their text, and drop all later turns
      logged so far, which answered what is now gone.

    An event that was logged twice under one number counts once: of different ones, the greatest.
    A null text adds nothing, a null event is a delta, a turn's last role counts.  A null conversation,
    number or turn is a value of its own, before all others.
    """
    logged = F.struct(*(F.col(c) for c in ("event", "turn", "role", "text")))
    log = events.repartition("conv_id").groupBy("conv_id", "seq").agg(F.max(logged).alias("e")).select("conv_id", "seq", "e.*")
    later = Window.partitionBy("conv_id").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    # a null turn comes before all others, so whatever resets it drops everything
    reset = F.when(F.col("event").isin(*RESETS), F.struct(F.col("turn").isNotNull().alias("named"), "turn"))
    dropped = F.min(reset).over(later) <= F.struct(F.col("turn").isNotNull().alias("named"), "turn")
    live = log.withColumn("dropped", F.coalesce(dropped, F.lit(False))).where("not dropped")
    parts = F.sort_array(F.collect_list(F.struct("seq", "role", "text")))
    turns = live.groupBy("conv_id", "turn").agg(parts.alias("parts"))
    return turns.select("conv_id", "turn", F.element_at("parts", -1)["role"].alias("role"), F.array_join("parts.text", "").alias("text"))


def render_chats(turns: DataFrame) -> DataFrame:
    """Write each conversation in the template: one row with ``conv_id`` and ``segments``.

    ``segments`` are the pieces of the formatted text in order, each with
    ``learned``: true for the text of an assistant's turn, false for all else.
    Turns are taken in order; equal numbers go by role, then text.  Null roles and texts are empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(OPENING), escaped(turn["role"]), F.lit(HEADED))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("learned")),
            F.struct(escaped(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("learned")),
            F.struct(F.lit(CLOSING).alias("text"), F.lit(False).alias("learned")),
        )

    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The formatted text of a conversation."""
    return F.array_join(segments["text"], "")


def read_back(text: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    ends = F.split(text, rf"\Q{CLOSING}\E", -1)
    parts = lambda turn: F.split(F.substr(turn, F.lit(len(OPENING) + 1)), rf"\Q{HEADED}\E", 2)
    named = lambda p: F.struct(unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text"))
    return F.transform(F.transform(F.slice(ends, 1, F.size(ends) - 1), parts), named)


def learned_text(segments: Column) -> Column:
    """All text that a model learns from, restored and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescaped(s["text"])), "")
