"""Training texts from event logs of conversations.

A log holds what a chat service recorded while messages came into being: parts as they were
streamed, edits that replace what stood before, and regenerations that discard it. Each
message is folded from its own events, then each conversation is rendered with its turns marked.
Everything is made of built-in expressions and aggregates.

A turn reads `<|role|>`, a line break, the text, `<|/|>` and a line break. In a text, a backslash
stands before each backslash and inside each `<|` and `|>`, so no text can end a turn or open one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of events: text to append, a text that replaces the message so far, a fresh start.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"

END = "<|/|>\n"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|(?<=<)\||(?<=\|)>", r"\\$0")


def escape_role(role: Column) -> Column:
    """Roles stand inside a mark, so all of its characters are escaped."""
    return F.regexp_replace(role, r"[\\<|>/]", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold(events: DataFrame) -> DataFrame:
    """The final messages of logs with the columns conv_id, seq, message, kind, role and text.

    `seq` orders the events of a conversation and `message` names the message an event belongs
    to. A message stands where its first event does (`seq` in the result), has the role of that
    event, and holds the text of all events since its last edit or regeneration, these included.
    Null texts add nothing, null roles are empty, and an unknown kind counts as a delta. Events
    of equal `seq` are taken in order of their text. Messages are folded apart from each other,
    so a conversation's events needn't meet in one task here.
    """
    restart = F.when(F.col("kind").isin(EDIT, REGENERATE), F.col("seq"))
    gathered = events.groupBy("conv_id", "message").agg(
        F.min(F.struct("seq", "role")).alias("_first"),
        F.max(restart).alias("_since"),
        F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))).alias("_parts"),
    )
    valid = F.filter(F.array_sort("_parts"), lambda e: F.coalesce(e["seq"] >= F.col("_since"), F.lit(True)))
    return gathered.select(
        "conv_id",
        "message",
        F.col("_first.seq").alias("seq"),
        F.coalesce("_first.role", F.lit("")).alias("role"),
        F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation of folded messages: conv_id and `segments`, an array of (text, loss).

    The segments joined are the training text; a model learns from those with `loss`, the texts
    of the assistant. Messages of a null conv_id form one conversation.
    """
    turn = F.array(
        F.struct(F.concat(F.lit("<|"), escape_role(F.col("role")), F.lit("|>\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == LOSS_ROLE).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
    )
    turns = messages.select("conv_id", F.struct("seq", "message", turn.alias("turn")).alias("turn"))
    ordered = F.array_sort(F.collect_list("turn"))
    return turns.groupBy("conv_id").agg(F.flatten(F.transform(ordered, lambda t: t["turn"])).alias("segments"))


def format_conversations(events: DataFrame) -> DataFrame:
    """`fold`, then `render`, with the whole training text as `formatted`."""
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    return render(fold(events)).withColumn("formatted", text)


def read_turns(formatted: Column) -> Column:
    """The turns of a training text as an array of (role, text)."""
    parts = F.split(formatted, r"<\|/\|>\n")

    def turn(part: Column) -> Column:
        halves = F.split(part, r"\|>\n", 2)
        return F.struct(unescape(F.substring(halves[0], 3, 1 << 30)).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(F.filter(parts, lambda p: p != ""), turn)


def digest(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from its training text: the number of turns and a hash of their
    roles and texts, the length and hash of what a model learns from, and the length of it all."""
    turns = formatted.withColumn("_turns", read_turns(F.col("formatted")))
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    turns = turns.withColumn("_learnt", F.array_join(learnt, ""))
    written = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.length("_learnt").cast("long").alias("loss_chars"),
        F.sha2("_learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
