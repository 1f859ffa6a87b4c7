"""Chat conversations as training examples: every reply with all that was said before it.

A conversation gives one example for each assistant turn. Its text runs from the first turn to
that reply, and only the reply is trainable. A turn is written as::

    <turn user>
    What is said, over any number of lines</turn>

Texts that hold such marks themselves are escaped by a backslash after the ``<``, and read back
unchanged. Texts without marks stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn ", "</turn>\n"
HEAD_END = ">\n"
#: The role whose turns are trained on.
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without turn marks: one backslash more behind the ``<`` of whatever looks like one."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``(role, text)``."""
    parts = F.split(formatted, CLOSE, -1)

    def turn(part: Column) -> Column:
        head = F.locate(HEAD_END, part)
        role = F.url_decode(F.substring(part, F.lit(len(OPEN) + 1), head - len(OPEN) - 1))
        return F.struct(role.alias("role"), unescape(F.substring(part, head + len(HEAD_END), F.length(part))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def reply_of(formatted: Column, loss_start: Column, loss_length: Column) -> Column:
    """The trainable text of an example, as it was said."""
    return unescape(F.substring(formatted, loss_start + 1, loss_length))


def training_examples(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(key, example, text, loss_start, loss_length)``: one row for each assistant turn.

    ``text`` holds all turns up to the reply. The reply's characters, ``loss_length`` of them after
    the first ``loss_start``, are the trainable ones. Turns after the last reply are kept by a
    row of their own, which has the whole conversation and a NULL ``loss_start``; so has a
    conversation without replies.

    Turns follow ``order``, then role and text; repeated rows are turns of their own. A NULL text or
    role counts as empty, and rows without a key form one conversation.
    """
    said = F.struct(F.col(order).alias("at"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(key).alias("conversation")).agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def marked(turn: Column) -> Column:
        head = F.concat(F.lit(OPEN), F.url_encode(turn["role"]), F.lit(HEAD_END))
        return F.struct(turn["role"].alias("role"), head.alias("head"), escape(turn["text"]).alias("body"))

    formatted = grouped.select("conversation", F.transform("turns", marked).alias("turns"))
    # The text is put together after the rows are made, so a task holds one example of a long conversation at a time.
    place = F.sequence(F.lit(1), F.size("turns"))
    wanted = F.filter(place, lambda k: (F.get("turns", k - 1)["role"] == TRAINED_ROLE) | (k == F.size("turns")))
    each = formatted.select("conversation", "turns", F.posexplode(wanted).alias("example", "last"))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("last") - 1), lambda turn: F.concat(turn["head"], turn["body"], F.lit(CLOSE))), "")
    parts = each.select("conversation", "example", before.alias("before"), F.get("turns", F.col("last") - 1).alias("turn"))
    trained = F.col("turn.role") == TRAINED_ROLE
    return parts.select(
        F.col("conversation").alias(key),
        "example",
        F.concat("before", "turn.head", "turn.body", F.lit(CLOSE)).alias("text"),
        F.when(trained, F.length("before") + F.length("turn.head")).alias("loss_start"),
        F.when(trained, F.length("turn.body")).otherwise(0).alias("loss_length"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the training examples of each conversation hold, read back from their texts.

    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``: the turns of the
    longest example, and the trainable texts of all examples, one after another.
    """
    reply = F.struct("example", F.coalesce(reply_of(F.col("text"), F.col("loss_start"), F.col("loss_length")), F.lit("")).alias("reply"))
    # Examples lie where their conversation was grouped, so this needs no further shuffle.
    whole = training_examples(turns).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.array_join(F.array_sort(F.collect_list(reply))["reply"], "").alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    read = whole.withColumn("turns", turns_of(F.col("text")))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("replies").cast("bigint").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
    )
