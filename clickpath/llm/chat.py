"""Format conversations as training examples, one for every assistant turn.

An example is the rendered conversation up to and including one assistant
turn; only that reply is trainable (``loss_start`` to ``loss_end``, in code
points, without the markers around it).  Turns after the last reply make one
more example with nothing to train on, so the longest example of a
conversation always renders all of it.

Turns are rendered as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``.  Strings that chat templates use as control tokens are escaped
inside roles and texts by a backslash after their first character, one more
for those that have some already, which :func:`unescape` takes back exactly.

The last example of a conversation is one row with all its turns, so a
conversation must fit in a row; examples grow with the square of its length.

Defined results: a null text or role is empty; turns with the same number are
ordered by role and text, a null number comes last; rows without a
conversation id form one conversation; an empty table gives no examples;
other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

# What follows the first character of the control strings of common chat templates.
_TAILS = r"\||/?s>|/?INST\]|</?SYS>>"
_ESCAPE = rf"([<\[])(\\*)({_TAILS})"
_UNESCAPE = rf"([<\[])\\(\\*)({_TAILS})"


def escape(text: Column) -> Column:
    """Text without any control string; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _ESCAPE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, _UNESCAPE, r"$1$2$3")


def _header(role: Column) -> Column:
    """A role on one line: backslashes and line breaks are written as escapes."""
    line = F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit(START), line, F.lit("\n"))


def _role(line: Column) -> Column:
    parts = F.transform(
        F.split(line, r"\\\\", -1), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))
    )
    return unescape(F.array_join(parts, "\\"))


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id, example, text, loss_start, loss_end, complete``.

    ``complete`` marks the one example that renders the whole conversation.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    rendered = F.transform(
        "turns", lambda t: F.concat(_header(t["role"]), escape(t["text"]), F.lit(END))
    )
    # Examples end at every reply and at the last turn.
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")),
    )
    reply = F.element_at("turns", F.col("last"))
    is_reply = reply["role"] == "assistant"
    loss_end = F.length("text") - F.when(is_reply, F.lit(len(END))).otherwise(F.lit(0))
    return (
        whole.withColumn("rendered", rendered)
        .select("conv_id", "turns", "rendered", F.posexplode(ends).alias("example", "last"))
        .withColumn("text", F.array_join(F.slice("rendered", F.lit(1), F.col("last")), ""))
        .select(
            "conv_id",
            "example",
            "text",
            (loss_end - F.when(is_reply, F.length(escape(reply["text"]))).otherwise(F.lit(0)))
            .cast("long")
            .alias("loss_start"),
            loss_end.cast("long").alias("loss_end"),
            (F.col("last") == F.size("turns")).alias("complete"),
        )
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say: turns, trainable text and size.

    Digests are taken from the formatted texts alone, so they show whether
    formatting kept every turn and trains on every reply once.
    """
    turns = F.transform(
        F.slice(F.split("whole", r"<\|im_end\|>\n", -1), F.lit(1), F.col("n_turns").cast("int")),
        lambda t: F.concat(
            _role(F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1)),
            F.lit("\n"),
            unescape(F.substr(t, F.instr(t, "\n") + 1)),
            F.lit("\n"),
        ),
    )
    trained = F.substr(
        F.col("text"), (F.col("loss_start") + 1).cast("int"),
        (F.col("loss_end") - F.col("loss_start")).cast("int"),
    )
    return (
        examples.withColumn("trained", unescape(trained))
        .groupBy("conv_id")
        .agg(
            F.max(F.when(F.col("complete"), F.col("text"))).alias("whole"),
            F.array_join(
                F.transform(
                    F.sort_array(F.collect_list(F.struct("example", "trained"))),
                    lambda e: e["trained"],
                ),
                "",
            ).alias("trained"),
            F.sum(F.length("text").cast("long")).alias("formatted_chars"),
        )
        .withColumn("n_turns", F.size(F.split("whole", r"<\|im_end\|>\n", -1)).cast("long") - 1)
        .select(
            "conv_id",
            "n_turns",
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
