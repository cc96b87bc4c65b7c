"""Chat formatting: conversations as one training text each, and back.

A formatted conversation is a list of blocks, one per run of turns with the
same role::

    <turn user>
    first text<next>second text</turn>

Inside texts and roles, ``&`` and ``<`` (and ``>`` in roles) are written as
``&amp;``, ``&lt;`` and ``&gt;``, so a text can hold any control string and
is recovered exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, HEAD_END, NEXT, CLOSE = "<turn ", ">\n", "<next>", "</turn>\n"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    return _replace(_replace(text, "&", "&amp;"), "<", "&lt;")


def unescape(text: Column) -> Column:
    return _replace(_replace(_replace(text, "&gt;", ">"), "&lt;", "<"), "&amp;", "&")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: (conv_id, formatted, segments).

    ``turns`` has the columns conv_id, turn, role and text. ``segments`` cuts
    ``formatted`` into consecutive parts and tells for each whether the loss
    covers it: exactly the texts of ``learn_from``, without any marker.

    Turns are ordered by ``turn``, those without one first; ties are ordered
    by role, then text, and repeated rows stay. A null role or text is empty.
    A conversation becomes one value, so it has to fit into a task's memory.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def parts(turn: Column, i: Column) -> Column:
        """The marker before a turn's text, then the text."""
        role = _replace(escape(turn["role"]), ">", "&gt;")
        header = F.concat(F.lit(OPEN), role, F.lit(HEAD_END))
        before = F.col("turns")[i - 1]["role"]
        marker = (F.when(i == 0, header)
                  .when(before == turn["role"], F.lit(NEXT))
                  .otherwise(F.concat(F.lit(CLOSE), header)))
        return F.array(F.struct(marker.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learn_from).alias("loss")))

    end = F.array(F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")))
    return (sorted_turns
            .select("conv_id", F.concat(F.flatten(F.transform("turns", parts)), end).alias("segments"))
            .select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array<struct<role, text>>."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda b: b != "")

    def turns(block: Column) -> Column:
        head = F.substring_index(block, HEAD_END, 1)
        role = unescape(F.substr(head, F.lit(len(OPEN) + 1)))
        texts = F.split(F.substr(block, F.length(head) + len(HEAD_END) + 1), NEXT)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars): the first digest covers role, newline, text, newline of
    every turn, the second the texts under the loss.
    """
    learned = F.filter("segments", lambda s: s["loss"])
    read = (format_conversations(turns)
            .select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                    read_turns(F.col("formatted")).alias("turns"),
                    unescape(F.array_join(learned["text"], "")).alias("learned")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
