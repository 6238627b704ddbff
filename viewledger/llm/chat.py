"""Format conversations as training windows of a bounded number of tokens.

A running sum of tokens cuts a conversation into windows at turn borders.
Each window opens with the conversation's system turn and repeats the end of the
window before it, as far as the window has room for them; only assistant turns that
are new in the window count in the loss.  Every turn is written as ``### role: text</turn>``; backslashes and both
control strings inside roles and texts are escaped, so the turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of a window, of which so many may repeat the window before.
WINDOW_TOKENS = 1024
REPEATED_TOKENS = 256
#: A longer system turn stands in its own place only.
SYSTEM_TOKENS = 512
#: Tokens that the markup of a turn is counted as.
MARKUP_TOKENS = 4

OPENING, BETWEEN, CLOSING = "### ", ": ", "</turn>"
#: Strings that must not stand in a role or text, and what is written for them.
ESCAPES = (("\\", "\\b"), (OPENING, "\\h"), (BETWEEN, "\\s"), (CLOSING, "\\e"))


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def token_count(text: Column) -> Column:
    """Tokens of a text, estimated as its words and punctuation marks."""
    return F.regexp_count(text, F.lit("[\\p{L}\\p{N}]+|[^\\s\\p{L}\\p{N}]"))


def _tokens(turns: Column) -> Column:
    return F.aggregate(turns, F.lit(0).cast("long"), lambda total, turn: total + turn["tokens"])


def training_windows(turns: DataFrame) -> DataFrame:
    """Windows of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``n_repeated`` (turns at
    the start that are no news), ``loss`` (spans of the assistant texts to learn,
    in characters, end exclusive) and ``n_tokens``.  A turn is never cut: a long one has
    a window of its own, and only one that is too long for any exceeds it.  Null roles and texts
    read as empty; equal turn numbers are ordered by role and text; rows without
    a conversation id make one conversation.  Other columns are ignored.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "tokens", (token_count(F.col("text")) + MARKUP_TOKENS).cast("long"))
    rows = rows.withColumn("place", F.row_number().over(in_order))
    # Room is kept for the system turn that all windows open with.
    opening = F.min(F.when(F.col("role") == "system", F.struct("place", "tokens"))).over(
        Window.partitionBy("conv_id"))["tokens"]
    room = F.when(opening <= SYSTEM_TOKENS, opening).otherwise(0)
    fresh = F.floor((WINDOW_TOKENS - REPEATED_TOKENS - F.col("room")) / 2)
    placed = (rows.withColumn("room", room)
              .withColumn("after", F.sum("tokens").over(
                  in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("block", F.floor((F.col("after") - F.col("tokens")) / fresh))
              .withColumn("alone", F.col("tokens") > fresh))
    cut = (F.col("alone") | F.lag("alone").over(in_order)
           | (F.col("block") != F.lag("block").over(in_order)))
    numbered = placed.withColumn("cut", (F.coalesce(cut, F.lit(False)) & (F.col("place") > 1))
                                 .cast("int")).withColumn(
        "window", F.sum("cut").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))

    # A turn stands in its own window, and again in the next if it is near its start.
    own = Window.partitionBy("conv_id", "window")
    again = (F.max("after").over(own) - F.col("after") + F.col("tokens") <= REPEATED_TOKENS)
    last = F.max("window").over(Window.partitionBy("conv_id"))
    copies = (numbered.withColumn("again", again & (F.col("window") < last))
              .withColumn("new", F.explode(F.when(F.col("again"), F.array(F.lit(True), F.lit(False)))
                                           .otherwise(F.array(F.lit(True)))))
              .withColumn("window", F.col("window") + F.when(F.col("new"), 0).otherwise(1)))
    piece = F.struct("place", "new", "role", "text", "tokens")
    windows = copies.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(piece)).alias("turns"),
        F.min(F.when(F.col("role") == "system", piece)).alias("system"))

    first = F.min("system").over(Window.partitionBy("conv_id"))
    missing = (F.col("system.tokens") <= SYSTEM_TOKENS) & ~F.exists(
        "turns", lambda t: t["place"] == F.col("system.place")) & (
        _tokens(F.col("turns")) + F.col("system.tokens") <= WINDOW_TOKENS)
    retained = F.when(missing, F.array(F.struct(
        F.col("system.place").alias("place"), F.lit(False).alias("new"),
        F.col("system.role").alias("role"), F.col("system.text").alias("text"),
        F.col("system.tokens").alias("tokens")))).otherwise(F.slice("turns", 1, 0))
    in_room = _tokens(F.col("turns")) + F.least(
        F.coalesce("system.tokens", F.lit(0)), F.lit(SYSTEM_TOKENS)) <= WINDOW_TOKENS
    pieces = windows.withColumn("system", first).withColumn(
        "turns", F.when(in_room, F.col("turns")).otherwise(F.filter("turns", lambda t: t["new"]))).withColumn(
        "turns", F.concat(retained, F.col("turns"))).withColumn(
        "pieces", F.transform("turns", lambda t: F.struct(
            F.concat(F.lit(OPENING), escaped(t["role"]), F.lit(BETWEEN)).alias("head"),
            escaped(t["text"]).alias("body"),
            (t["new"] & (t["role"] == "assistant")).alias("learned"))))
    none = F.array().cast("array<struct<start:int,end:int>>")
    loss = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(CLOSING)).alias("at"),
            F.when(p["learned"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(p["head"])).alias("start"),
                (done["at"] + F.length(p["head"]) + F.length(p["body"])).alias("end")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return pieces.select(
        "conv_id", "window",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSING))),
                     "").alias("text"),
        F.size(F.filter("turns", lambda t: ~t["new"])).alias("n_repeated"), loss.alias("loss"),
        _tokens(F.col("turns")).alias("n_tokens"))


def read_back(windows: DataFrame) -> DataFrame:
    """Per window, the new ``turns`` (role, text) and the ``learned`` text, from its output alone."""
    written = F.split("text", CLOSING)
    return windows.select(
        "conv_id", "window", F.length("text").cast("long").alias("chars"),
        F.transform(
            F.slice(written, F.col("n_repeated") + 1, F.size(written) - 1 - F.col("n_repeated")),
            lambda piece: F.struct(
                unescaped(F.substring_index(F.substr(piece, F.lit(len(OPENING) + 1)), BETWEEN, 1))
                .alias("role"),
                unescaped(F.substring_index(piece, BETWEEN, -1)).alias("text"))).alias("turns"),
        F.array_join(F.transform("loss", lambda span: unescaped(F.substr(
            F.col("text"), span["start"] + 1, span["end"] - span["start"]))), "").alias("learned"))


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and learned text as read back from the windows."""
    parts = read_back(training_windows(turns)).select(
        "conv_id", "window", "chars", "learned", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"))
    whole = parts.groupBy("conv_id").agg(
        F.sum("n_turns").cast("long").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("window", "said", "learned"))).alias("parts"))
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars")
