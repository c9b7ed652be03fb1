"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its text is under the loss mask.  Texts cannot forge the
template's marks: each look-alike gets one more backslash behind its opening
bracket, and reading takes one away, so any text comes back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, ROLE, BODY, END = "<s>", "[ROLE]", "[/ROLE]", "</s>"
NAMES = r"/?(?:s>|(?:ROLE|INST|SYS)\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*+{NAMES})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*+{NAMES})", "$1$2")


def format_chats(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One training example for each assistant turn of each conversation.

    Returns ``conv_col``, ``n_turns`` (turns in the example), ``formatted``,
    and ``loss_start`` (from 1) and ``loss_length``: the code points of
    ``formatted`` to train on, the reply as escaped.  Turns after the last reply
    follow in a last example without a target (``loss_length`` null), so no turn
    is lost.  Null roles and texts count as empty; rows with equal turn numbers
    are ordered by role and text, and repeated rows are repeated turns.
    """
    body = escape(F.col(text_col))
    rows = turns.select(
        F.col(conv_col).alias("conv"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.coalesce(role_col, F.lit("")).alias("role"),
            F.concat(F.lit(TURN + ROLE), escape(F.col(role_col)), F.lit(BODY), body, F.lit(END)).alias("formatted"),
            F.length(body).alias("length"),
        ).alias("row"),
    )
    chats = rows.groupBy("conv").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    last = F.size("rows")
    ends = F.filter(F.sequence(F.lit(1), last), lambda k: (F.element_at("rows", k)["role"] == "assistant") | (k == last))
    examples = chats.select("conv", "rows", F.explode(ends).alias("n_turns"))
    reply = F.element_at("rows", F.col("n_turns"))
    examples = examples.select(
        "conv",
        "n_turns",
        F.array_join(F.slice("rows", 1, F.col("n_turns"))["formatted"], "").alias("formatted"),
        F.when(reply["role"] == "assistant", reply["length"]).alias("loss_length"),
    )
    start = F.length("formatted") - len(END) - F.col("loss_length") + 1
    return examples.select(F.col("conv").alias(conv_col), "n_turns", "formatted", start.alias("loss_start"), "loss_length")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, END), lambda part: part != "")
    return F.transform(
        parts,
        lambda part: F.struct(
            unescape(F.substring_index(F.substring(part, len(TURN + ROLE) + 1, 2**31 - 1), BODY, 1)).alias("role"),
            unescape(F.substring_index(part, BODY, -1)).alias("text"),
        ),
    )


def chat_digests(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation, read back from its examples: turns, trained text and size of the formatted text."""
    target = F.expr("substring(formatted, loss_start, loss_length)")
    chats = examples.groupBy(conv_col).agg(
        F.max(F.struct("n_turns", "formatted"))["formatted"].alias("whole"),
        F.sort_array(F.collect_list(F.when(F.col("loss_length").isNotNull(), F.struct("n_turns", target.alias("text"))))).alias("targets"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
    )
    chats = chats.select(
        conv_col,
        read_turns(F.col("whole")).alias("turns"),
        F.array_join(F.transform("targets", lambda t: unescape(t["text"])), "").alias("trained"),
        "formatted_chars",
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        conv_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
