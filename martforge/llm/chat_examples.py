"""Training examples from conversations: one for every assistant turn.

An example is a reply with all turns before it as context, and only the reply
is trained on.  Each has its whole text in a row of its own, so a conversation's
examples together grow with the square of its turns; a task holds one at a time.

    position         place of the example's last turn in its conversation, from 1
    formatted        all turns up to it as the template writes them
    context_chars    length of the turns before it
    loss_start, loss_chars    the stretch of ``formatted`` to train on
    whole            whether these are all turns of the conversation

Turns after the last reply are kept in one more row, in which nothing is trained
on: ``loss_start`` and ``loss_chars`` are null there.

The template is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and
a line feed.  A text can't end its turn or begin another one: wherever it has
``<|``, also with backslashes between the two, one backslash is added.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import stage

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
REPLIES = "assistant"
ESCAPED = r"<\\(\\*)\|"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    return re.sub(ESCAPED, r"<\1|", text)


def expand_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The conversation and the columns above, one row for each example.

    A null role or text is an empty one.  Turns are in the order of ``turn``,
    nulls last; rows that share a turn follow each other by role and text, and
    repeated rows all stay.  Rows without a conversation form one together.
    Other columns are not read.
    """
    rows = turns.select(
        F.col(f"`{conversation}`").alias("c"), F.col(f"`{turn}`").alias("n"),
        F.coalesce(f"`{role}`", F.lit("")).alias("r"), F.coalesce(f"`{text}`", F.lit("")).alias("t"))
    # a line feed ends the role, so one inside it is written as a control string
    head = F.concat(F.lit(START), F.replace(escaped(F.col("r")), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    body, reply = escaped(F.col("t")), F.col("r") == REPLIES
    rows = rows.select("c", "n", "r", "t", F.concat(head, body, F.lit(END)).alias("own"),
                       F.when(reply, F.length(head)).alias("head_chars"),
                       F.when(reply, F.length(body)).alias("loss_chars"))
    order = Window.partitionBy("c").orderBy(F.asc_nulls_last("n"), "r", "t")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    examples = (rows.select("c", F.row_number().over(order).alias("position"),
                            F.collect_list("own").over(so_far).alias("turns"),
                            F.lead("r").over(order).isNull().alias("whole"),
                            F.length("own").alias("own_chars"), "head_chars", "loss_chars")
                .where(F.col("loss_chars").isNotNull() | F.col("whole"))
                .withColumn("formatted", F.array_join("turns", ""))
                .withColumn("context_chars", F.length("formatted") - F.col("own_chars")))
    return examples.select(F.col("c").alias(conversation), "position", "formatted", "context_chars",
                           (F.col("context_chars") + F.col("head_chars")).alias("loss_start"),
                           "loss_chars", "whole")


def example_texts(expanded: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Every example as a pair: the conversation, ``position``, ``context`` and
    ``reply``, for trainers that take the two apart."""
    start = F.col("loss_start")
    return expanded.where(start.isNotNull()).select(
        conversation, "position", F.substring("formatted", F.lit(1), start).alias("context"),
        F.substring("formatted", start + 1, F.col("loss_chars")).alias("reply"))


def read_back(expanded: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Turns and trained text of every conversation as its examples give them:
    numbers of turns and characters, and checksums of ``role, line feed, text,
    line feed`` for all turns and of all text to train on.

    The turns are read from the row that holds them all, the trained text from
    each example's own stretch.
    """
    def plain(text: Column) -> Column:
        return F.regexp_replace(text, ESCAPED, "<$1|")

    formatted = F.col("formatted")
    unmarked = F.replace(formatted, F.lit(START), F.lit(""))
    # no escaped text has a control string, so all of them are the template's
    turns = plain(F.replace(F.replace(unmarked, F.lit(END), F.lit("\n")), F.lit(LINE), F.lit("\n")))
    reply = plain(F.substring(formatted, F.col("loss_start") + 1, F.col("loss_chars")))
    chars = F.length(formatted).cast("long")
    rows = expanded.select(
        conversation, F.when(F.col("loss_start").isNotNull(), F.struct("position", reply.alias("text"))).alias("reply"),
        F.when(F.col("whole"), F.struct(
            ((chars - F.length(unmarked)) / len(START)).cast("long").alias("n_turns"),
            F.sha2(turns, 256).alias("turns_sha256"), chars.alias("formatted_chars"))).alias("all"))
    trained = F.array_join(F.array_sort("replies")["text"], "")
    return (rows.groupBy(conversation).agg(F.max("all").alias("all"), F.collect_list("reply").alias("replies"))
            .select(conversation, "all.n_turns", "all.turns_sha256",
                    F.length(trained).cast("long").alias("loss_chars"),
                    F.sha2(trained, 256).alias("loss_sha256"), "all.formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Write the examples of all conversations and read them back."""
    # contexts that repeat lie further apart than the default compression looks
    return read_back(stage(expand_replies(turns), "chat-examples", compression="zstd"))
