"""Chat formatting that provably survives parsing.

A conversation becomes one string by the grammar

    conversation := turn*
    turn         := "<s>" role "\\n" text "</s>"

The text of a turn is first rendered as it is and parsed back.  If the parser
does not return the very same text (because it holds control strings, or looks
like an escaped one), its control strings are escaped by one backslash after
the "<" and the result is parsed again.  Since the escape only ever adds a
backslash where the parser removes one, the second try always succeeds.  After
the turns are put together, the whole conversation is parsed once more and
compared with its source.

Everything runs as DataFrame expressions.  A conversation is one output row by
nature, so the memory of a task is bounded by the longest conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
CONTROL = r"</?s>"


def escape(text: Column) -> Column:
    """One more backslash in every control string and every escaped control string."""
    return F.regexp_replace(text, r"<(\\*+)(/?s>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``: one backslash less."""
    return F.regexp_replace(text, r"<\\(\\*+)(/?s>)", r"<$1$2")


def render_turn(header: Column, body: Column) -> Column:
    return F.concat(F.lit(OPEN), header, F.lit("\n"), body, F.lit(CLOSE))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted string; null if it does not follow the grammar.

    Control strings cut the string into pieces that are outside and inside of
    turns by turns, so every second piece must be empty.
    """
    pieces = F.split(formatted, CONTROL)
    outside = F.filter(pieces, lambda piece, i: i % 2 == 0)
    inside = F.filter(pieces, lambda piece, i: i % 2 == 1)
    turns = F.transform(
        inside,
        lambda piece: F.struct(
            F.url_decode(F.substring_index(piece, "\n", 1)).alias("role"),
            unescape(F.substr(piece, F.instr(piece, "\n") + 1)).alias("text"),
        ),
    )
    sound = ~F.exists(outside, lambda piece: piece != "") & F.forall(inside, lambda piece: F.instr(piece, "\n") > 0)
    return F.when(sound, turns)


def _comes_back(body: Column, text: Column) -> Column:
    """Whether a turn with this body is parsed as exactly this text."""
    parsed = parse_turns(render_turn(F.lit("user"), body))
    return F.coalesce((F.size(parsed) == 1) & (F.get(parsed, 0)["text"] == text), F.lit(False))


def conflict_free(text: Column) -> Column:
    """The text as it is if it survives parsing, else escaped; an error if neither does."""
    escaped = escape(text)
    return (
        F.when(_comes_back(text, text), text)
        .when(_comes_back(escaped, text), escaped)
        .otherwise(F.raise_error(F.lit("a turn does not survive parsing")))
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, text); other columns are ignored.

    Returns conv_id, ``formatted`` (the string to train on), ``segments`` (its
    pieces in order, each with a ``loss`` flag that is true for the texts of
    assistant turns only; joined they give ``formatted``) and ``identical``
    (whether parsing gave back the source turns).

    Turns are ordered by ``turn``, ties and repeated rows by role and text, null
    turns first.  A null role or text counts as empty.  Rows with a null conv_id
    form one conversation.  An empty table gives no rows.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    text = F.coalesce(F.col("text"), F.lit(""))
    turns = conversations.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.url_encode(role).alias("header"),
            conflict_free(text).alias("body"),
            F.xxhash64(role, text).alias("source"),
        ).alias("turn"),
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(F.concat(F.lit(OPEN), t["header"], F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                F.struct(t["body"].alias("text"), (t["header"] == "assistant").alias("loss")),
                F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    formatted = grouped.select(
        "conv_id",
        segments.alias("segments"),
        F.transform("turns", lambda t: t["source"]).alias("source"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    recovered = F.transform(parse_turns(F.col("formatted")), lambda t: F.xxhash64(t["role"], t["text"]))
    return formatted.select(
        "conv_id", "formatted", "segments", F.coalesce(recovered == F.col("source"), F.lit(False)).alias("identical")
    )


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Checksums of formatted conversations, all read back from the formatted output.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline per
    turn), loss_chars and loss_sha256 (of the unescaped text under the loss
    mask), formatted_chars and identical.
    """
    formatted = format_conversations(conversations).withColumns(
        {
            "turns": parse_turns(F.col("formatted")),
            "loss": F.array_join(
                F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
            ),
        }
    )
    lines = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "identical",
    )
