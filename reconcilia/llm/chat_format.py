"""Chat logs folded into final messages and rendered as training text.

A log has one row per event. ``message`` starts a message, ``delta`` appends a
streamed piece, ``edit`` and ``regenerate`` replace what the message said so far.
Events that name the same message belong together; an event without a message
name is a message of its own. Events are sorted by sequence number within their
conversation, and messages by their first event.

Rendered turns look like ``<|turn|>role<|text|>text<|end|>``. Control strings
inside texts, also those of other common templates, get a backslash after their
first character, and backslashes are doubled, so texts can be read back exactly.
The loss mask marks the texts of assistant turns: the output is a list of
segments, each under the mask or not, which joined give the formatted text.

Nulls and odd input: a null text or role is an empty one; events without a
sequence number come last; ties are ordered by role and text; repeated rows
without a message name are repeated messages; rows without a conversation form
one conversation with a null id. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL = [TURN, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]


def _quoted(text: str) -> str:
    return "".join("\\" + c if c in "|[]/<>" else c for c in text)


def escape(text: Column) -> Column:
    """Text in which no control string is left."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[])(?=" + "|".join(_quoted(c[1:]) for c in CONTROL) + ")", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id`` and ``messages`` (``role`` and ``text`` in order) from a log
    with ``conv_id``, ``seq``, ``kind``, ``message``, ``role`` and ``text``.

    The log is dealt by conversation once; all later steps use that order.
    """
    clean = {"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))}
    log = events.select("conv_id", "seq", "kind", "message", "role", "text").withColumns(clean).repartition("conv_id")
    order = [F.col("seq").asc_nulls_last(), "role", "text"]
    log = log.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
    log = log.withColumn("own", F.when(F.col("message").isNull(), F.col("place")))
    one = Window.partitionBy("conv_id", "message", "own")
    log = log.withColumn("version", F.sum((F.col("kind") != "delta").cast("int")).over(one.orderBy("place")))
    log = log.withColumns({"latest": F.max("version").over(one), "opened": F.min("place").over(one)}).where("version = latest")
    messages = log.groupBy("conv_id", "message", "own", "opened").agg(
        F.min_by("role", "place").alias("role"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda e: e["text"]), "").alias("text"))
    return messages.groupBy("conv_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("opened", "role", "text"))), lambda m: F.struct(m["role"], m["text"])).alias("messages"))


def render(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``segments`` (``text`` and ``loss``) and ``formatted``."""
    turn = lambda m: F.array(
        F.struct(F.concat(F.lit(TURN), escape(m["role"]), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(m["text"]).alias("text"), (m["role"] == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return (conversations.select("conv_id", F.flatten(F.transform("messages", turn)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_back(formatted: Column) -> Column:
    """The turns (``role`` and ``text``) of a formatted conversation."""
    ended = F.split(formatted, _quoted(END))
    turns = F.slice(ended, 1, F.size(ended) - 1)
    parts = F.transform(turns, lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), _quoted(TEXT), 2))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Formatted text and loss mask of logs whose rows are whole messages:
    ``conv_id``, ``turn``, ``role`` and ``text``."""
    rows = conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"),
                                F.lit(None).cast("long").alias("message"), "role", "text")
    return render(final_messages(rows))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests per conversation, taken from the formatted text and its
    mask: what a reader of the training data gets back."""
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), loss.alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
