"""A chat template that prevents control token injection, with a loss mask for training.

A conversation is ``<s>`` followed by ``[ROLE]role[/ROLE]text</s>`` for each turn. Control tokens
inside a role or text are escaped by inserting a backslash after their first character; tokens
that already have backslashes there get one more. Nothing else changes, so escaping is reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN = "<s>"
ROLE_BEGIN = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "</s>"
# Matches a control token after its first character. Common tokenizers also reserve [INST].
_CONTROL_TOKEN_PATTERN = r"\\*+(?:/?s>|/?ROLE\]|/?INST\])"


def escape_control_tokens(text: Column | str) -> Column:
    """Escape all control tokens in the text. Null is treated as an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), rf"([<\[])(?={_CONTROL_TOKEN_PATTERN})", r"$1\\"
    )


def unescape_control_tokens(text: Column | str) -> Column:
    """Reverse ``escape_control_tokens``."""
    return F.regexp_replace(text, rf"([<\[])\\(?={_CONTROL_TOKEN_PATTERN})", "$1")


def format_paths(paths: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Apply the chat template to the output of ``select_best_paths``.

    Returns one row per ``conv_id`` and ``branch``, with ``formatted`` and ``loss_mask``. The mask
    lists the ``start`` and exclusive ``end`` of each ``target_role`` text, as 0-based code point
    offsets. A null role or text is treated as empty. Each path becomes a single string, so it must
    fit in one row.
    """
    path_keys = ["conv_id", "branch"]
    turns = paths.select(
        *path_keys,
        "path_score",
        "turn",
        F.concat(
            F.lit(ROLE_BEGIN), escape_control_tokens("role"), F.lit(ROLE_END)
        ).alias("header"),
        escape_control_tokens("text").alias("body"),
        F.col("role").eqNullSafe(target_role).alias("is_learned"),
    )
    formatted_turn = F.concat("header", "body", F.lit(TURN_END))
    cumulative_window = (
        Window.partitionBy(*path_keys)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn_end_offset = len(BEGIN) + F.sum(F.length(formatted_turn)).over(
        cumulative_window
    )
    turns = turns.withColumn("end", turn_end_offset - len(TURN_END))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    ordered_turns = F.sort_array(
        F.collect_list(F.struct("turn", formatted_turn.alias("piece")))
    )["piece"]
    return turns.groupBy(*path_keys, "path_score").agg(
        F.concat(F.lit(BEGIN), F.array_join(ordered_turns, "")).alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("is_learned"), span))).alias(
            "loss_mask"
        ),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, ROLE_END, 1), ROLE_BEGIN, -1)
        text = F.substring_index(turn, ROLE_END, -1)
        return F.struct(
            unescape_control_tokens(role).alias("role"),
            unescape_control_tokens(text).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_masked_texts(formatted: Column | str, loss_mask: Column | str) -> Column:
    """Return the unescaped text of each span in the loss mask.

    Spans are sliced from fixed-width UTF-32, which avoids scanning from the start for each offset.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        # Decode one extra leading character so an initial U+FEFF isn't read as a byte order mark.
        start = span["start"].cast("int") - 1
        end = span["end"].cast("int")
        text = F.decode(F.substring(utf32, 4 * start + 1, 4 * (end - start)), "UTF-32")
        return unescape_control_tokens(F.substr(text, F.lit(2)))

    encoded = F.array(F.encode(formatted, "UTF-32"))
    return F.transform(
        encoded,
        lambda utf32: F.transform(loss_mask, lambda span: extract_span(utf32, span)),
    )[0]
