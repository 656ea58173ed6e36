"""Format conversations as training text with a loss mask, and parse them back into turns.

Uses only DataFrame expressions. The input turns come from :mod:`tallyfold.llm.chat_layouts`.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.columns import sanitize_utf8


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, role, ``separator``, text and ``closing``.

    Within a role or text, the ``escape`` character and the three markers are each replaced by the
    escape character and a digit. This is reversible and prevents text from injecting a turn. The
    default escape character is rare, so code and formulas are left unchanged.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        controls = self._controls
        forbidden_first_chars = "".join(control[1:] for control in controls) + "0123"
        if (
            len(self.escape) != 1
            or any(
                not control or control[0] in forbidden_first_chars
                for control in controls
            )
            or sum(a.startswith(b) for a in controls for b in controls) > len(controls)
        ):
            raise ValueError(
                "no marker may start like another one's part, nor hold the escape"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.escape, self.opening, self.separator, self.closing

    def escaped(self, text: Column) -> Column:
        """Escape all markers and escape characters in the text."""
        for index, control in enumerate(self._controls):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{index}"))
        return text

    def unescaped(self, text: Column) -> Column:
        """Unescape the text; the inverse of :meth:`escaped`."""
        for index, control in reversed(list(enumerate(self._controls))):
            text = F.replace(text, F.lit(f"{self.escape}{index}"), F.lit(control))
        return text

    def turns(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                F.substring_index(turn, self.separator, side) for side in (1, -1)
            )
            return F.struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        turn_pattern = f"(?s){re.escape(self.opening)}(.*?){re.escape(self.closing)}"
        return F.transform(
            F.regexp_extract_all(formatted, F.lit(turn_pattern)), parse_turn
        )

    def masked_text(self, formatted: Column | str, loss_spans: Column | str) -> Column:
        """Return the text covered by ``loss_spans``, concatenated and unescaped."""

        def concat_spans(data: Column) -> Column:
            def extract_span(span: Column) -> Column:
                span_bytes = F.substring(
                    data, span["start"] + 1, span["end"] - span["start"]
                )
                return span_bytes.cast("string")

            return F.array_join(F.transform(loss_spans, extract_span), "")

        # Wrap the bytes in an array so that the text is encoded once instead of once per span.
        return self.unescaped(
            F.transform(F.array(F.encode(formatted, "UTF-8")), concat_spans)[0]
        )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key_col: str = "conv_id",
    trained_role: str = "assistant",
) -> DataFrame:
    """Return one row per turn with ``key_col``, ``formatted``, ``offset`` and ``loss_span``.

    Offsets are in UTF-8 bytes from the start of the conversation. The span (``end`` exclusive)
    covers the text of a ``trained_role`` turn and is null for other roles. Turns are ordered by
    ``turn`` (nulls last), then role and text; duplicate rows are kept. A null role or text is
    treated as empty, and rows with a null key form one conversation. A conversation does not need
    to fit in memory.
    """
    role, text = (template.escaped(F.col(name)) for name in ("role", "text"))
    header = F.concat(F.lit(template.opening), role, F.lit(template.separator))
    df = turns.select(
        key_col, "turn", *(sanitize_utf8(name).alias(name) for name in ("role", "text"))
    )
    df = df.withColumn("formatted", F.concat(header, text, F.lit(template.closing)))

    window = Window.partitionBy(key_col).orderBy(
        F.asc_nulls_last("turn"), "role", "formatted"
    )
    turn_bytes = F.octet_length("formatted")
    cumulative_bytes = F.sum(turn_bytes).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = df.withColumn("offset", cumulative_bytes - turn_bytes)
    span = F.struct(
        (F.col("offset") + F.octet_length(header)).alias("start"),
        (F.col("offset") + turn_bytes - len(template.closing.encode())).alias("end"),
    )
    loss_span = F.when(F.col("role") == trained_role, span)
    return df.select(key_col, "formatted", "offset", loss_span.alias("loss_span"))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key_col: str = "conv_id",
    trained_role: str = "assistant",
) -> DataFrame:
    """Return one row per conversation with ``key_col``, ``formatted`` and ``loss_spans``.

    Concatenates the output of :func:`format_turns`, with a single shuffle for both steps. Each
    collected group is one conversation, which becomes one output value. Other columns are
    ignored, and empty input produces an empty result.
    """
    ordered_turns = F.sort_array(F.collect_list(F.struct("offset", "formatted")))[
        "formatted"
    ]
    return (
        format_turns(turns, template, key_col, trained_role)
        .groupBy(key_col)
        .agg(
            F.array_join(ordered_turns, "").alias("formatted"),
            F.sort_array(F.collect_list("loss_span")).alias("loss_spans"),
        )
    )
