"""Turn conversations into training examples, one for each reply of the assistant.

An example holds the conversation up to and with one reply; the loss covers that
reply alone. Turns are marked with control strings. Inside texts and roles a
backslash breaks up anything that looks like a control string, so that the
markup can be parsed back and the original texts restored exactly.

Where turns follow the last reply, or there is none, one more example holds the
whole conversation with nothing to learn, so that no turn is lost. Null texts
and roles count as empty; turns of equal number are ordered by role and text.
An empty table gives no examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

# What tokenizers of common chat models take for markup.
CONTROL = r"(<)(?=\||/?s>|</?SYS>>|/?SYS>|unk>|pad>)|(\[)(?=/?INST\]|/?[A-Z_]{2,20}\])"


def escape(text: Column) -> Column:
    """Break up control strings with a backslash; backslashes are doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text as it was before ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_replies(turns: DataFrame) -> DataFrame:
    """One row per example.

    ``example`` numbers a conversation's examples; ``loss_start`` and
    ``loss_length`` give the trainable part of ``text`` in characters;
    ``complete`` marks the example that holds the whole conversation.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("said"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    marked = said.select(
        "conv_id",
        F.row_number().over(order).alias("position"),
        (F.col("role") == "assistant").alias("reply"),
        F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n")), F.lit("\n")).alias("head"),
        escape(F.col("said")).alias("body"),
        "turn", "role", "said",
    ).withColumn("markup", F.concat("head", "body", F.lit(END)))
    placed = marked.withColumn("end", F.sum(F.length("markup")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    conversations = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "markup"))).alias("parts"),
        F.sort_array(F.collect_list(F.struct("position", "reply", "end", F.length("body").alias("length")))).alias("ends"),
    ).select("conv_id", F.array_join("parts.markup", "").alias("whole"), "ends")
    last = F.size("ends")
    examples = conversations.select("conv_id", "whole", last.alias("turns"), F.posexplode(
        F.filter("ends", lambda t: t["reply"] | (t["position"] == last))).alias("example", "target"))
    length = F.when(F.col("target.reply"), F.col("target.length")).otherwise(0)
    return examples.select(
        "conv_id", "example",
        F.col("whole").substr(F.lit(1), F.col("target.end").cast("int")).alias("text"),
        (F.col("target.end") - len(END) - length).alias("loss_start"),
        length.cast("long").alias("loss_length"),
        (F.col("target.position") == F.col("turns")).alias("complete"),
    )


def parse_turns(text: Column) -> Column:
    """The turns of an example as (role, text), restored from its markup."""
    parts = F.split(text, r"<\|im_end\|>\n")
    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, r"(?s)\A<\|im_start\|>((?:[^\\\n]|\\.)*+)\n", 1)
        body = F.substr(part, F.length(role) + len(START) + 2)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say once they are parsed back.

    Digests of all turns and of everything under the loss mask, with counts, let
    a caller verify that formatting lost, repeated and mixed up nothing.
    """
    learnt = unescape(F.substr("text", (F.col("loss_start") + 1).cast("int"), F.col("loss_length").cast("int")))
    gathered = examples.select(
        "conv_id", "example", F.length("text").alias("chars"), learnt.alias("learnt"),
        F.when(F.col("complete"), F.col("text")).alias("whole"),
    ).groupBy("conv_id").agg(
        F.first("whole", ignorenulls=True).alias("whole"),
        F.array_join(F.sort_array(F.collect_list(F.struct("example", "learnt")))["learnt"], "").alias("learnt"),
        F.sum("chars").alias("formatted_chars"),
    ).withColumn("turns", parse_turns(F.col("whole")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return gathered.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
