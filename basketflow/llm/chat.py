"""Chat examples for training on one reply at a time.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply is trainable. Turns are marked with control strings.
Where a text or role holds a control string of this or a common other template,
a backslash is put after its first character (one more if some stand there), so
no text can forge a mark and ``parse_turns`` gives back every text exactly.

Null texts and roles count as empty. Turns that share a number are ordered by
role and text; those without one come last. Turns after the last reply are kept in a closing example that has
no trainable part. An example holds all turns before its reply, so the output
grows with the square of a conversation's length: that is the format itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string: <| <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` is its inverse."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + REST, r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + REST, "$1$2")


def format_replies(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, example (its last turn's place, from 0), formatted, and the
    trainable part of it as loss_start and loss_chars (code points from 0), and
    whole (true for the one example that holds all turns).
    """
    row = F.struct(F.isnull("turn").alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    chats = chats.select(
        "conv_id",
        F.transform("turns", lambda t: t.role).alias("roles"),
        F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t.role), F.lit(TEXT), escape(t.text), F.lit(END))).alias("marked"),
        F.transform("turns", lambda t: F.length(escape(t.text))).alias("chars"),
    )
    places = chats.select("*", F.posexplode("roles").alias("example", "role"), F.size("roles").alias("n"))
    places = places.where("role = 'assistant' or example = n - 1")
    reply = F.col("role") == "assistant"
    chars = F.when(reply, F.element_at("chars", F.col("example") + 1)).otherwise(0)
    return places.select(
        "conv_id", "example", F.concat_ws("", F.slice("marked", 1, F.col("example") + 1)).alias("formatted"),
        chars.alias("loss_chars"), (F.col("example") == F.col("n") - 1).alias("whole"),
    ).select("conv_id", "example", "formatted",
             (F.length("formatted") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars", "whole")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    marked = F.filter(F.split(formatted, r"<\|end\|>"), lambda part: part != "")
    return F.transform(marked, lambda part: F.struct(
        unescape(F.substring_index(part, TEXT, 1).substr(F.lit(len(TURN) + 1), F.length(part))).alias("role"),
        unescape(F.substring_index(part, TEXT, -1)).alias("text"),
    ))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what ``format_replies`` wrote: turns, and all text under the loss mask."""
    turns = parse_turns(F.col("formatted"))
    told = F.concat_ws("", F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))))
    learnt = unescape(F.col("formatted").substr(F.col("loss_start") + 1, F.col("loss_chars")))
    whole = examples.select("*", learnt.alias("learnt")).groupBy("conv_id").agg(
        F.max(F.when(F.col("whole"), F.size(turns))).cast("long").alias("n_turns"),
        F.max(F.when(F.col("whole"), F.sha2(told, 256))).alias("turns_sha256"),
        F.sort_array(F.collect_list(F.struct("example", "learnt"))).alias("replies"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    text = F.concat_ws("", "replies.learnt")
    return whole.select("conv_id", "n_turns", "turns_sha256", F.length(text).cast("long").alias("loss_chars"),
                        F.sha2(text, 256).alias("loss_sha256"), "formatted_chars")
