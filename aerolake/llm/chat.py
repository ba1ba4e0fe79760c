r"""Conversations as one training text each, from which the turns can be read back exactly.

A turn reads ``### role: text</turn>`` and a line feed. Inside a text, escapes
stand for the characters that could be taken for these marks: ``\h`` for ``#``,
``\l`` for ``<``, ``\c`` for ``:`` and ``\b`` for a backslash. Texts are written
as they are wherever the parser then gives the same turn back. If it doesn't,
first the marks are escaped, and if that isn't enough, every such character.
Only Spark expressions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NAMED, END = "### ", ": ", "</turn>\n"
#: Characters and their escapes. The backslash is escaped first and read back last.
ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"), (":", "\\c"))


def _replaced(text: Column, pairs) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), pairs, text)


def unescaped(text: Column) -> Column:
    """The text that an escaped one stands for."""
    return _replaced(text, [(mark, char) for char, mark in reversed(ESCAPES)])


def parsed(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, in order."""
    pieces = F.filter(F.split(formatted, START), lambda piece: piece != "")
    return F.transform(
        pieces,
        lambda piece: F.struct(
            unescaped(F.substring_index(piece, NAMED, 1)).alias("role"),
            unescaped(
                F.substring_index(F.substring(piece, F.instr(piece, NAMED) + len(NAMED), F.length(piece)), END, 1)
            ).alias("text"),
        ),
    )


def format_conversations(rows: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) for every conv_id of (conv_id, turn, role, text).

    ``loss_spans`` lists the (start, length) of each text by ``loss_role``,
    escapes included, in code points from 1. Turns are ordered by turn, then
    role and text; repeated rows are repeated turns. Null roles and texts count
    as empty, rows without a conv_id form one conversation, and other columns
    are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), _replaced(role, ESCAPES), F.lit(NAMED))
    marks = F.replace(F.replace(text, F.lit(START), F.lit("\\h## ")), F.lit("</turn>"), F.lit("\\l/turn>"))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))

    def same(body: Column) -> Column:
        return parsed(F.concat(head, body, F.lit(END))) == source

    body = F.when(same(text), text).when(same(marks), marks).otherwise(_replaced(text, ESCAPES))
    turns = rows.select(
        "conv_id",
        F.struct(
            "turn",
            role.alias("role"),
            text.alias("text"),
            F.length(head).alias("head"),
            F.length(body).alias("length"),
            F.concat(head, body, F.lit(END)).alias("piece"),
        ).alias("turn"),
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int,loss:boolean>>").alias("spans")),
        lambda done, turn: F.struct(
            (done["at"] + turn["head"] + turn["length"] + len(END)).alias("at"),
            F.array_append(
                done["spans"],
                F.struct(
                    (done["at"] + turn["head"]).alias("start"),
                    turn["length"].alias("length"),
                    (turn["role"] == loss_role).alias("loss"),
                ),
            ).alias("spans"),
        ),
    )["spans"]
    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda turn: turn["piece"]), "").alias("formatted"),
        F.transform(
            F.filter(spans, lambda span: span["loss"]), lambda span: F.struct(span["start"], span["length"])
        ).alias("loss_spans"),
    )


def digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each formatted conversation's turns and loss texts, read back from the formatted text.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn;
    ``loss_sha256`` and ``loss_chars`` the texts under the loss spans, joined.
    """
    read = formatted.withColumns({
        "turns": parsed(F.col("formatted")),
        "loss": F.array_join(
            F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"], s["length"]))), ""
        ),
    })
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
