"""Final chat transcripts from an event log, rendered for training.

A chat application logs streamed pieces of messages, edits and regenerations.
The log is folded per message, so a conversation's events are combined where
they lie before the conversation is put together, and each final message is
rendered with turn markers. All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Kinds of event. An edit replaces a message's text, a regeneration clears it; deltas add to it.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without the start of any control string; :func:`unescape` gives it back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<|"), F.lit("<\\p"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\p"), F.lit("<|")), F.lit("\\s"), F.lit("\\"))


def final_messages(log: DataFrame) -> DataFrame:
    """Fold the events of each message into its final text.

    ``log`` has conv_id, message (orders a conversation's messages; any type
    that can be sorted), seq (orders a message's events), kind, role and text.
    Returns conv_id, message, role (of the message's first event that has one,
    else empty) and text. Null texts are empty; an event of another kind than
    those above, or null, counts as a delta. Events equal in seq are taken in
    order of kind, then text.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit(DELTA)).alias("kind"),
                     F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    restart = F.col("kind").isin(EDIT, REGENERATE)
    folded = log.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_list(event)).alias("events"), F.max(F.when(restart, event)).alias("last"),
        F.min(F.when(F.col("role").isNotNull(), F.struct("seq", F.col("role").cast("string").alias("role")))).alias("role"))
    valid = F.filter("events", lambda e: F.col("last").isNull() | (e >= F.col("last")))
    text = F.array_join(F.transform(valid, lambda e: F.when(e["kind"] == REGENERATE, F.lit("")).otherwise(e["text"])), "")
    return folded.select("conv_id", "message", F.coalesce(F.col("role")["role"], F.lit("")).alias("role"), text.alias("text"))


def format_chats(log: DataFrame) -> DataFrame:
    """Render each conversation of an event log.

    Returns conv_id and segments, an array of (text, loss) in order. Their
    texts joined are the training text; those with ``loss`` are what the model
    is trained on: the text of each assistant message, without its markers.
    Control strings inside messages and line breaks inside roles are escaped.
    """
    messages = final_messages(log).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("message", "role", "text"))).alias("messages"))
    role = lambda m: F.replace(escape(m["role"]), F.lit("\n"), F.lit("\\n"))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return messages.select("conv_id", F.flatten(F.transform("messages", lambda m: F.array(
        part(F.concat(F.lit(START), role(m), F.lit("\n")), F.lit(False)),
        part(escape(m["text"]), m["role"] == TRAINED_ROLE),
        part(F.lit(END + "\n"), F.lit(False))))).alias("segments"))


def training_text(segments: Column) -> Column:
    """The whole rendered text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The (role, text) of every turn, read from a rendered text."""
    turns = F.split(text, r"<\|im_start\|>")
    turns = F.slice(turns, 2, F.size(turns))
    return F.transform(turns, lambda t: F.struct(
        unescape(F.replace(F.substring_index(t, "\n", 1), F.lit("\\n"), F.lit("\n"))).alias("role"),
        unescape(F.substring_index(F.substr(t, F.locate("\n", t) + 1), END, 1)).alias("text")))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What each rendered conversation says, read back from it.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line
    break per turn), loss_chars and loss_sha256 (of all text under the loss
    mask, unescaped) and formatted_chars.
    """
    text = training_text(F.col("segments"))
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conv_id", text.alias("text"), trained.alias("trained")).select(
        "conv_id", "text", "trained", read_turns(F.col("text")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
