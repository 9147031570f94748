"""Formatting of conversations as training text that can be read back without loss.

A turn is written as ``<s>[INST]role[/INST]text</s>``. Each turn is first written plainly and
parsed again; where the parser doesn't give back the same role and text (because they contain
control strings), the turn is written with those strings escaped: a backslash goes behind
their first character, ``</s>`` becomes ``<\\/s>``. The parser takes one backslash away, so a
text that had some already also comes back as it was. The escaped form is parsed again too, and
a turn that still differs is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import text_of

ASSISTANT = "assistant"
OPEN, MIDDLE, CLOSE = "<s>[INST]", "[/INST]", "</s>"
#: A control string with any number of backslashes behind its first character.
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"
TURN = r"(?s)^<s>\[INST\](.*?)\[/INST\](.*?)(?:</s>)?\z"


def escape(text: Column) -> Column:
    """Make control strings inside a text harmless."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(MIDDLE), text, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of structs of role and text."""
    written = F.split(formatted, CLOSE, -1)
    return F.transform(F.slice(written, 1, F.size(written) - 1), lambda turn: F.struct(
        unescape(F.regexp_extract(turn, TURN, 1)).alias("role"),
        unescape(F.regexp_extract(turn, TURN, 2)).alias("text")))


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``loss_spans`` are the start and end (in characters of ``formatted``) of each assistant
    text, in order. Turns are sorted by number, null first; equal numbers by role and text.
    Repeated rows are repeated turns. Null role and text count as empty, and rows without a
    conversation id form one conversation.
    """
    rows = turns.select(F.col(f"`{conv_id}`").alias("conv_id"), F.col(f"`{turn}`").alias("turn"),
                        text_of(role).alias("role"), text_of(text).alias("text"))

    def comes_back(role: Column, text: Column) -> Column:
        return parse(_written(role, text)) == F.array(F.struct("role", "text"))

    plain, escaped = (F.col("role"), F.col("text")), (escape(F.col("role")), escape(F.col("text")))
    safe = rows.withColumn("safe", F.when(comes_back(*plain), F.struct(plain[0].alias("role"), plain[1].alias("text")))
                           .when(comes_back(*escaped), F.struct(escaped[0].alias("role"), escaped[1].alias("text")))
                           .otherwise(F.raise_error(F.lit("a turn can't be read back from its formatted text"))))
    written = safe.select("*", F.col("safe.text").alias("safe_text"),
                          _written(F.col("safe.role"), F.col("safe.text")).alias("written"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    end = F.sum(F.length("written")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(CLOSE)
    placed = written.select("conv_id", F.struct(
        F.row_number().over(order).alias("number"), "written", (F.col("role") == ASSISTANT).alias("learned"),
        (end - F.length("safe_text")).alias("start"), end.alias("end")).alias("turn"))
    return placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.array_join(F.col("turns.written"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.learned), lambda t: F.struct(t.start, t.end)).alias("loss_spans"))


def learned_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """What the loss covers, as the assistant said it, without anything in between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(F.col(formatted), (s.start + 1).cast("int"), (s.end - s.start).cast("int")))), "")
