"""Chat formatting: turns of typed content parts become one templated text with a loss mask.

Everything runs as DataFrame functions. A turn's content is an array of parts
(text, image, audio, document). Each part is visited in order: text is escaped,
and any other part leaves a numbered placeholder, an attachment reference and the
number of tokens it will take once expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

# A part of a turn. Size means: image width and height in pixels; audio length in
# seconds (width); document length in pages (width).
PART_TYPE = "struct<kind:string,text:string,uri:string,width:double,height:double>"

IMAGE_PATCH = 28  # pixels along a side of the square that becomes one token
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 800


def escape(text: Column) -> Column:
    r"""Break every ``<|`` in a text with a backslash, so that no control string survives.

    ``<|``, ``<\|``, ``<\\|`` ... each get one backslash more, which ``unescape`` takes away.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on the first line of its turn, so it must not hold a line end or a control string."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_part(text: Column) -> Column:
    """A turn's content when it is a plain text."""
    none = F.lit(None)
    return F.array(
        F.struct(F.lit("text").alias("kind"), text.alias("text"), none.cast("string").alias("uri"),
                 none.cast("double").alias("width"), none.cast("double").alias("height"))
    )


def _expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment stands for; an unknown size counts as the smallest one."""
    width, height = F.coalesce(part["width"], F.lit(1.0)), F.coalesce(part["height"], F.lit(1.0))
    return (
        F.when(part["kind"] == "image", F.ceil(width / IMAGE_PATCH) * F.ceil(height / IMAGE_PATCH))
        .when(part["kind"] == "audio", F.ceil(width * AUDIO_TOKENS_PER_SECOND))
        .when(part["kind"] == "document", F.ceil(width) * DOCUMENT_TOKENS_PER_PAGE)
        .otherwise(F.lit(0))
        .cast("long")
    )


def _visit(parts: Column) -> Column:
    """The turn's text: escaped text parts and placeholders like ``<|image:2|>`` (second part), in order."""
    return F.array_join(
        F.transform(
            parts,
            lambda part, i: F.when(
                F.coalesce(part["kind"], F.lit("text")) == "text", F.coalesce(escape(part["text"]), F.lit(""))
            ).otherwise(F.concat(F.lit("<|"), _escape_role(part["kind"]), F.lit(":"), (i + 1).cast("string"), F.lit("|>"))),
        ),
        "",
    )


def _attachments(parts: Column) -> Column:
    numbered = F.transform(
        parts,
        lambda part, i: F.struct(
            (i + 1).cast("int").alias("part"), part["kind"].alias("kind"), part["uri"].alias("uri"),
            _expanded_tokens(part).alias("tokens"),
        ),
    )
    return F.filter(numbered, lambda x: F.coalesce(x["kind"], F.lit("text")) != "text")


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 content_col: str = "content", loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_col``, ``formatted`` and ``turns``.

    ``content_col`` holds an array of ``PART_TYPE``. ``formatted`` is the whole
    templated text. ``turns`` describes it in order: ``chars`` (length of the turn's
    block), ``loss_start`` and ``loss_chars`` (the part of the block that is trained
    on: the content of ``loss_role`` turns; lengths in code points), ``attachments``
    and ``attachment_tokens``.

    Turns are ordered by ``turn_col``, nulls first, ties by role and then text, so
    repeated rows stay and the result is the same every time. A null role or
    content counts as empty; rows with a null conversation id form one
    conversation. An empty table gives no rows. Other columns are ignored.
    """
    content = F.coalesce(F.col(content_col), F.array().cast(f"array<{PART_TYPE}>"))
    row = turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        _visit(content).alias("text"),
        _attachments(content).alias("attachments"),
    )
    head = F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n"))
    block = row.select(
        "conv", "turn", "role", "text",
        F.concat(head, F.col("text"), F.lit(TURN_END + "\n")).alias("block"),
        F.struct(
            (F.length(head) + F.length("text") + len(TURN_END) + 1).cast("long").alias("chars"),
            F.length(head).cast("long").alias("loss_start"),
            F.when(F.col("role") == loss_role, F.length("text")).otherwise(0).cast("long").alias("loss_chars"),
            "attachments",
            F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
        ).alias("mask"),
    )
    ordered = block.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "block", "mask"))).alias("rows")
    )
    return ordered.select(
        F.col("conv").alias(conv_col),
        F.array_join(F.col("rows.block"), "").alias("formatted"),
        F.col("rows.mask").alias("turns"),
    )


def read_chats(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Take formatted conversations apart again: ``conv_col``, ``formatted`` and ``turns`` with role, text and loss.

    The text is unescaped; ``loss`` is what the mask covers of the turn, unescaped too.
    """
    blocks = F.filter(F.split(F.col("formatted"), r"<\|im_end\|>\n"), lambda b: b != "")
    return formatted.select(
        conv_col,
        "formatted",
        F.zip_with(
            blocks,
            F.col("turns"),
            lambda block, mask: F.struct(
                _unescape_role(F.substring_index(F.substr(block, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
                unescape(F.substr(block, F.instr(block, F.lit("\n")) + 1)).alias("text"),
                unescape(F.substr(block, (mask["loss_start"] + 1).cast("int"), mask["loss_chars"].cast("int"))).alias("loss"),
            ),
        ).alias("turns"),
    )
