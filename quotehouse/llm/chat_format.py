"""Chat texts for training, rebuilt from event logs.

A chat service records what happens, not what stands in the end: a message starts, its text arrives
in pieces, answers are generated anew and messages are edited. Events are gathered by conversation
and message, sorted by sequence number and folded into final messages, which a template then joins
to one text with a loss mask. Control strings inside texts are escaped, so a text reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "### ", " </turn>\n"


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text) as they stand after all events.

    Events have conv_id, message (its place in the conversation), seq, kind, role and text. ``delta``
    adds text, ``edit`` replaces all of it, ``regenerate`` drops it; any other kind changes nothing.
    The role is that of the latest event with one. Null texts and roles count as empty, repeated
    deliveries of an event count once. A long conversation spreads over tasks by message.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    text = F.aggregate(
        "log",
        F.lit(""),
        lambda text, e: F.when(e.kind == "delta", F.concat(text, e.text)).when(e.kind == "edit", e.text).when(e.kind == "regenerate", "").otherwise(text),
    )
    role = F.aggregate("log", F.lit(""), lambda role, e: F.coalesce(e.role, role))
    return log.select("conv_id", "message", role.alias("role"), text.alias("text"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\#<:])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss): one text for each conversation, in the order of its messages.

    ``loss`` lists the spans (start from 0, length, in code points) of the texts of role ``learned``,
    escaped as they stand. A conversation becomes one row, as it becomes one training text.
    """
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(": "))
    body = escape(F.coalesce("text", F.lit("")))
    turn = F.struct("message", head.alias("head"), body.alias("body"), F.coalesce(F.col("role") == learned, F.lit(False)).alias("learned"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    sizes = F.transform("turns", lambda t: F.length(t.head) + F.length(t.body) + len(END))
    spans = F.aggregate(
        F.arrays_zip("turns", "sizes"),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda seen, x: F.struct(
            (seen["at"] + x["sizes"]).alias("at"),
            F.when(
                x["turns"]["learned"],
                F.concat(seen["spans"], F.array(F.struct((seen["at"] + F.length(x["turns"]["head"])).alias("start"), F.length(x["turns"]["body"]).alias("length")))),
            ).otherwise(seen["spans"]).alias("spans"),
        ),
        lambda seen: seen["spans"],
    )
    text = F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(END))), "")
    return turns.withColumn("sizes", sizes).select("conv_id", text.alias("formatted"), spans.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a rendered text."""
    parts = F.array_remove(F.split(formatted, END), "")
    pattern = r"(?s)^### ((?:[^\\:]|\\.)*): (.*)$"
    return F.transform(parts, lambda p: F.struct(unescape(F.regexp_extract(p, pattern, 1)).alias("role"), unescape(F.regexp_extract(p, pattern, 2)).alias("text")))


def masked_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return unescape(F.array_join(F.transform(loss, lambda s: F.substring(formatted, s.start + 1, s.length)), ""))


def chat_digests(events: DataFrame) -> DataFrame:
    """Per conversation the counts and SHA-256 digests of what its rendered text reads back as."""
    chats = render(final_messages(events)).withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", masked_text(F.col("formatted"), F.col("loss")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
