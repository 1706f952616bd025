"""Formats conversations with attachments as training text, in built-in functions only.

A turn is written as ``<|im_start|>role``, a line break, its content, ``<|im_end|>`` and a line
break. Its content is a list of typed parts, one per line: text stands as it is, and an image,
audio clip or document becomes a placeholder such as ``<|image|>`` that the trainer later expands.

Every control string starts with ``<|``. In a text, a backslash is put between these two
characters, and one more wherever backslashes already stand between them. So no text can forge a
turn or a placeholder, and every text can be restored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.distributed.ordered import with_row_number

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Percent codes for what would end a role's line or start a control string in it.
_ROLE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"))


def escape(text: Column) -> Column:
    """Make a text free of control strings."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", r"<$1")


def text_parts(text: Column) -> Column:
    """The parts of a turn that holds only this text."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Turns a ``PART`` into its ``written`` form and, for an attachment, the ``tokens`` it expands to.

    The fields say what the model's encoders make of an attachment. One whose size is missing
    counts as one patch, second or page. Override a ``visit_`` method for other conventions.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Choose by the part's type; a null or unknown type is text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _build_rendered_part(
            part, escape(F.coalesce(part["text"], F.lit(""))), F.lit(None)
        )

    def visit_image(self, part: Column) -> Column:
        across, down = (
            F.ceil(_sanitize_size(part[side]) / self.patch_pixels)
            for side in ("width", "height")
        )
        return _build_rendered_part(part, F.lit("<|image|>"), across * down)

    def visit_audio(self, part: Column) -> Column:
        return _build_rendered_part(
            part,
            F.lit("<|audio|>"),
            F.ceil(_sanitize_size(part["seconds"]) * self.tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        return _build_rendered_part(
            part,
            F.lit("<|document|>"),
            _sanitize_size(part["pages"]) * self.tokens_per_page,
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``; one row per whole conversation.

    ``text`` is the formatted text. ``loss_mask`` lists the code point ranges of the trained role's
    text parts. ``attachments`` lists each placeholder's position, type, uri and tokens in order,
    and ``attachment_tokens`` is their sum. For conversations too long for one row, give
    ``turns_per_segment``: there is then a row per ``segment`` of that many turns, numbered from 0,
    and no task gathers more than one.

    Every row is a turn, repeated ones too, and a text of any length is kept whole. Equal turn numbers
    are ordered by role and content, and null ones come last. A null role, text or list of parts is
    empty, and a null ``conv_id`` is a conversation like any other. Other columns are ignored, and an
    empty table gives an empty result.
    """
    visited = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(
            F.transform("parts", lambda part: visitor.visit(part)), F.array()
        ).alias("pieces"),
    )
    key, order = ["conv_id"], visited.columns[1:]
    if turns_per_segment:
        counted = with_row_number(visited, key, order, "position")
        visited = counted.selectExpr(
            "*", f"(position - 1) DIV {turns_per_segment} AS segment"
        )
        key = [*key, "segment"]
    header = F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n"))
    written = F.concat(header, F.array_join("pieces.written", "\n"), F.lit(TURN_END))
    in_order = Window.partitionBy(*key).orderBy(*order)
    reached = F.sum(F.length(written)).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = visited.withColumn("offset", reached - F.length(written))

    def locate(piece: Column, number: Column) -> Column:
        first = F.col("offset") + F.length(header)
        start = F.aggregate(
            F.slice("pieces", 1, number),
            first,
            lambda at, other: at + F.length(other["written"]) + 1,
        )
        end = start + F.length(piece["written"])
        return (
            piece.withField("start", start).withField("end", end).dropFields("written")
        )

    turn = F.struct(
        "offset",
        written.alias("text"),
        "role",
        F.transform("pieces", locate).alias("pieces"),
    )
    segments = placed.groupBy(*key).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    trained = F.flatten(
        F.filter("turns", lambda turn: turn["role"] == trained_role)["pieces"]
    )
    texts = F.filter(trained, lambda piece: piece["tokens"].isNull())
    attached = F.filter(
        F.flatten("turns.pieces"), lambda piece: piece["tokens"].isNotNull()
    )
    return segments.select(
        *key,
        F.array_join("turns.text", "").alias("text"),
        F.transform(
            texts, lambda piece: piece.dropFields("type", "uri", "tokens")
        ).alias("loss_mask"),
        attached.alias("attachments"),
        F.aggregate(
            attached["tokens"], F.lit(0).cast("bigint"), lambda total, n: total + n
        ).alias("attachment_tokens"),
    )


def parse_turns(text: Column | str) -> Column:
    """Read formatted text back as an array of ``role`` and ``text``; placeholders stay in the text."""

    def parse(written: Column) -> Column:
        lines = F.split(
            F.substring(written, len(TURN_START) + 1, F.length(written)), "\n", 2
        )
        return F.struct(
            _unescape_role(lines[0]).alias("role"), unescape(lines[1]).alias("text")
        )

    written_turns = F.split(text, TURN_END.replace("|", r"\|"))
    return F.transform(F.filter(written_turns, lambda written: written != ""), parse)


def extract_masked_text(text: Column | str, loss_mask: Column | str) -> Column:
    """All that a loss mask covers of a formatted text, restored and with nothing in between."""
    spans = F.transform(
        loss_mask,
        lambda span: F.substr(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return F.array_join(F.transform(spans, unescape), "")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back, as counts and digests to compare with their source.

    Per ``conv_id``: ``n_turns``; ``turns_sha256`` of each turn's role and text, each followed by a
    line break; ``loss_chars`` and ``loss_sha256`` of the masked text; ``formatted_chars``; and
    ``attachment_tokens``. SHA-256 cannot be taken in parts, so here a conversation must fit one row.
    """
    whole = formatted.withColumn("masked", extract_masked_text("text", "loss_mask"))
    if "segment" in formatted.columns:
        in_order = F.sort_array(F.collect_list(F.struct("segment", "text", "masked")))
        whole = whole.groupBy("conv_id").agg(
            *(
                F.array_join(in_order[name], "").alias(name)
                for name in ("text", "masked")
            ),
            F.sum("attachment_tokens").alias("attachment_tokens"),
        )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return whole.withColumn("turns", parse_turns("text")).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
        "attachment_tokens",
    )


def _build_rendered_part(part: Column, written: Column, tokens: Column) -> Column:
    fields = {
        "written": written,
        "type": part["type"],
        "uri": part["uri"],
        "tokens": tokens.cast("bigint"),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _sanitize_size(size: Column) -> Column:
    return F.when((size > 0) & (size < 2**31), size.cast("double")).otherwise(1.0)


def _escape_role(role: Column) -> Column:
    for plain, coded in _ROLE_ESCAPES:
        role = F.replace(role, F.lit(plain), F.lit(coded))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, coded in reversed(_ROLE_ESCAPES):
        role = F.replace(role, F.lit(coded), F.lit(plain))
    return role
