r"""Chat formatting with round-trip validation, using only built-in DataFrame functions.

A formatted conversation has this grammar, where neither field contains ``<|`` and the role contains no line feed::

    conversation = { "<|im_start|>" role "\n" text "<|im_end|>\n" }

In both fields ``&lt;|`` encodes ``<|``, ``&#10;`` encodes a line feed and ``&amp;`` encodes ``&``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanemark.llm.tasks import sanitize_text

START, END = "<|im_start|>", "<|im_end|>\n"

_AMPERSAND, _CONTROL, _LINE_FEED = ("&", "&amp;"), ("<|", "&lt;|"), ("\n", "&#10;")
# (role escapes, text escapes), ordered from no escaping to full escaping, which always round-trips.
_ESCAPE_LEVELS = (
    ((), ()),
    ((_CONTROL, _LINE_FEED), (_CONTROL,)),
    ((_AMPERSAND, _CONTROL, _LINE_FEED), (_AMPERSAND, _CONTROL)),
)
# Each field ends at its first delimiter; atomic groups prevent backtracking.
_TURN_PATTERN = r"(?s)<\|im_start\|>(?>(.*?)(?=\n|<\|))\n(?>(.*?)<\|)im_end\|>\n"


def _replace_all(value: Column, replacements) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, value
    )


def unescape(field: Column) -> Column:
    return _replace_all(
        field, [pair[::-1] for pair in (_LINE_FEED, _CONTROL, _AMPERSAND)]
    )


def parse_turns(formatted: Column) -> Column:
    """Parse the well-formed turns of a formatted text into an array of unescaped ``role`` and ``text`` structs."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles, texts, lambda role, text: _turn_struct(unescape(role), unescape(text))
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated without a separator."""
    fields = F.transform(
        loss_spans,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return F.array_join(F.transform(fields, unescape), "")


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def render_turn(role: Column, text: Column) -> Column:
    """Format one turn using the lowest escape level that round-trips through the parser."""
    rendered = F.raise_error("a fully escaped turn did not parse back")
    for role_escapes, text_escapes in reversed(_ESCAPE_LEVELS):
        fields = (
            _replace_all(role, role_escapes),
            F.lit("\n"),
            _replace_all(text, text_escapes),
        )
        candidate = F.concat(F.lit(START), *fields, F.lit(END))
        rendered = F.when(
            parse_turns(candidate) == F.array(_turn_struct(role, text)), candidate
        ).otherwise(rendered)
    return rendered


def format_chats(
    turns: DataFrame,
    *,
    trained_role: str = "assistant",
    turns_per_part: int | None = 256,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` into ``conv_id, part, formatted, loss_spans, is_whole``.

    ``loss_spans`` cover the texts of ``trained_role``, as end-exclusive code point offsets into ``formatted``. To keep
    a single task from collecting an unbounded conversation, each range of ``turns_per_part`` turn numbers becomes its
    own row. Concatenating the parts in order gives the full conversation; ``is_whole`` marks rows known to be the only
    part. Pass ``None`` for one row per conversation.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort last. Rows with the same turn number, including duplicates, are all kept, ordered by role and then text. Texts
    are never truncated, and extra columns are ignored.
    """
    turn_order = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    turns = turns.select(
        "conv_id",
        turn_order.alias("place"),
        sanitize_text("role"),
        sanitize_text("text"),
    )
    part = (
        F.expr(f"place div {turns_per_part:d}")
        if turns_per_part
        else F.lit(0).cast("long")
    )
    turns = turns.withColumn("part", part)
    # A literal 0 would be optimized out of the join keys, preventing the join from reusing the (conv_id, part) shuffle.
    multipart_keys = (
        turns.filter(F.col("part") != 0)
        .select("conv_id", (F.col("part") * 0).alias("part"))
        .distinct()
    )
    turns = turns.repartition("conv_id", "part").withColumn(
        "rendered", render_turn(F.col("role"), F.col("text"))
    )

    turn_window = Window.partitionBy("conv_id", "part").orderBy("place", "role", "text")
    length = F.length("rendered")
    turns = turns.withColumn(
        "end", F.sum(length).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
    )
    text_start = F.col("end") - length + F.instr("rendered", "\n")
    text_end = F.col("end") - len(END)
    loss_span = F.when(
        F.col("role") == trained_role,
        F.struct(text_start.alias("start"), text_end.alias("end")),
    )
    parts = turns.groupBy("conv_id", "part").agg(
        concat_ordered(F.col("rendered"), F.col("end")).alias("formatted"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )
    parts = parts.join(
        multipart_keys.withColumn("is_whole", F.lit(False)), ["conv_id", "part"], "left"
    )
    return parts.withColumn(
        "is_whole", F.isnull("is_whole") & F.isnotnull("conv_id") & (F.col("part") == 0)
    )


def concat_ordered(text: Column, sort_key: Column) -> Column:
    """Return an aggregate expression that concatenates a group's texts in ``sort_key`` order."""
    return F.array_join(
        F.sort_array(
            F.collect_list(F.struct(sort_key.alias("order"), text.alias("text")))
        )["text"],
        "",
    )
