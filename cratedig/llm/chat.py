"""Chat transcripts as training examples, one per assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn reads "### role: text</turn>".  Texts and roles cannot hold the marks
# themselves: each is written as a backslash and a letter, a backslash as two.
OPEN, CLOSE = "### ", "</turn>"
ESCAPES = (("###", "\\h"), (CLOSE, "\\e"), (": ", "\\c"))
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark, code in ESCAPES:
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    def restore(part: Column) -> Column:
        for mark, code in ESCAPES:
            part = F.replace(part, F.lit(code), F.lit(mark))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), restore), "\\")


def format_chats(turns: DataFrame) -> DataFrame:
    """Expand each conversation into one example per assistant turn: all turns
    up to it as text, of which only that reply is trained on.

    ``turns`` needs conv_id, turn, role and text.  Returns conv_id, n_turns (in
    the example), text, loss_start and loss_length: the code points of ``text``
    under the loss mask.  Where turns follow the last reply, or there is none,
    one more example holds the whole conversation with an empty mask.

    Turns are ordered by turn, then role and text, nulls first.  Null roles and
    texts count as empty; repeated rows are turns of their own; rows without
    conv_id form one conversation.  The examples of a conversation are as
    long together as its turns times its length, which is what they are for.
    """
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "turn",
                    F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    parts = conversations.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                (t.role == TRAINED_ROLE).alias("trained"),
                F.concat(F.lit(OPEN), escape(t.role), F.lit(": ")).alias("head"),
                escape(t.text).alias("body"),
            ),
        ).alias("parts"),
    )
    last = F.size("parts")
    ends = F.filter(F.sequence(F.lit(1), last), lambda n: F.element_at("parts", n).trained | (n == last))
    examples = parts.select("conv_id", "parts", F.explode(ends).alias("n_turns"))
    shown = F.transform(F.slice("parts", 1, F.col("n_turns")), lambda p: F.concat(p["head"], p.body, F.lit(CLOSE)))
    reply = F.element_at("parts", F.col("n_turns"))
    return examples.select("conv_id", "n_turns", F.array_join(shown, "").alias("text"), reply.trained.alias("trained"), F.length(reply.body).alias("size")).select(
        "conv_id",
        "n_turns",
        "text",
        (F.length("text") - F.col("size") - len(CLOSE)).alias("loss_start"),
        F.when(F.col("trained"), F.col("size")).otherwise(0).alias("loss_length"),
    )


def read_chats(examples: DataFrame) -> DataFrame:
    """Recover conversations from formatted examples: conv_id, turns (role and
    text, in order), replies (the texts under the loss masks, in order) and
    formatted_chars (code points of all examples)."""
    masked = F.expr("substring(text, loss_start + 1, loss_length)")
    whole = examples.groupBy("conv_id").agg(
        F.max(F.struct("n_turns", "text")).alias("longest"),
        F.sort_array(F.collect_list(F.when(F.col("loss_length") > 0, F.struct("n_turns", masked.alias("reply"))))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    marked = F.split("longest.text", CLOSE)

    def turn(part: Column) -> Column:
        at = F.instr(part, ": ")
        return F.struct(
            unescape(F.substring(part, F.lit(len(OPEN) + 1), at - len(OPEN) - 1)).alias("role"),
            unescape(F.substring(part, at + 2, F.length(part))).alias("text"),
        )

    return whole.select(
        "conv_id",
        F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), turn).alias("turns"),
        F.transform("replies", lambda r: unescape(r.reply)).alias("replies"),
        "formatted_chars",
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what reads back from the examples."""
    chats = read_chats(format_chats(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    replies = F.array_join("replies", "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"),
        F.sha2(replies.cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
