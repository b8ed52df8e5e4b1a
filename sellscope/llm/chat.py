"""Chat conversations as training examples: every assistant turn with all turns before it.

A conversation with three assistant turns becomes three examples. Each holds the turns so
far as context and ends with the reply to learn; only that reply lies under the loss mask
(``loss_start`` to ``loss_end``, in code points). Turns after the last reply are kept in a
closing example without a reply, so the output holds the whole conversation.

Turns are written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Control
strings of this and other common templates may occur in the texts themselves; they get a
backslash after their first character, and one more if they already have some, so that reading can
undo it exactly.

Defined results: a null text is empty and a null role is an empty role. Turns are ordered by
number (null first), then role and text; repeated rows are repeated turns. Rows without a
conversation id form one conversation. The text of the examples grows with the square of
a conversation's length, as every example repeats its context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.session import scratch_path

START, END = "<|im_start|>", "<|im_end|>\n"
# What can follow the first character of a control string: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_TAILS = r"(\|\w+\|>|/?s>|/?INST\]|</?SYS>>)"
_PLAIN, _ESCAPED = rf"([<\[])(\\*){_TAILS}", rf"([<\[])\\(\\*){_TAILS}"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """conv_id, example (from 1), text, loss_start and loss_end for every assistant turn."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    formatted = F.transform(
        "turns", lambda t: F.struct(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("reply"))
    )
    last = F.size("parts")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: F.element_at("parts", i)["reply"] | (i == last))
    one = F.element_at("parts", F.col("end"))
    before = F.array_join(F.transform(F.slice("parts", 1, F.col("end") - 1), lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return (
        whole.select("conv_id", formatted.alias("parts"))
        .select("conv_id", "parts", F.posexplode(ends).alias("example", "end"))
        .select("conv_id", (F.col("example") + 1).alias("example"), F.concat(before, one["head"]).alias("context"), one["body"].alias("body"), one["reply"].alias("reply"))
        .select(
            "conv_id", "example", F.concat("context", "body", F.lit(END)).alias("text"),
            F.length("context").alias("loss_start"), (F.length("context") + F.when(F.col("reply"), F.length("body")).otherwise(0)).alias("loss_end"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    written = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(
        written,
        lambda t: F.struct(
            F.url_decode(F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescape(F.regexp_replace(t, r"\A[^\n]*\n", "")).alias("text"),
        ),
    )


def digest_conversations(examples: DataFrame) -> DataFrame:
    """Reads examples back: sizes and digests of every conversation's turns and trained text."""
    trained = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    in_order = F.array_sort(F.collect_list(F.struct("example", trained.alias("text"))))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"), F.transform(in_order, lambda e: e["text"]).alias("replies"), F.sum(F.length("text")).alias("formatted_chars")
    )
    as_lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", read_turns(F.col("longest")).alias("turns"), F.array_join("replies", "").alias("replies"), "formatted_chars").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(as_lines, ""), 256).alias("turns_sha256"),
        F.length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def write_examples(conversations: DataFrame) -> DataFrame:
    """The examples, written to the shared checkpoint folder and read from there."""
    spark: SparkSession = conversations.sparkSession
    path = scratch_path(spark, "chat")
    chat_examples(conversations).write.parquet(path)
    return spark.read.parquet(path)
