"""Column expressions for formatting, escaping and parsing conversations with a chat template."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.binding import let


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats each turn as ``role_start``, the role, ``text_start``, the text and ``turn_end``.

    Within roles and texts, these delimiters and the ``reserved`` strings are escaped by inserting a
    backslash after their first character: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes
    ``<\\/s>``. Escaping prevents turn injection, is reversible, and leaves other text unchanged.
    """

    role_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix = sum(other.startswith(control) for other in self.controls) > 1
            if (
                len(control) < 2
                or "\\" in control
                or is_prefix
                or first_chars & set(control[1:])
            ):
                raise ValueError(
                    f"control string {control!r} could not be told from its context"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear in escaped text."""
        return (self.role_start, self.text_start, self.turn_end, *self.reserved)

    def _openers(self) -> str:
        """Build a regex matching the first character of a control string at any escape depth."""
        patterns = (
            rf"{_quote_regex(s[0])}(?=\\*+{_quote_regex(s[1:])})" for s in self.controls
        )
        return f"({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return F.regexp_replace(text, self._openers(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, self._openers() + r"\\", "$1")

    def header(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        return F.concat(
            F.lit(self.role_start), self.escape(role), F.lit(self.text_start)
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into turns with unescaped ``role`` and ``text`` fields."""

        def parse(turn: Column) -> Column:
            header = F.substring_index(turn, self.text_start, 1)
            return F.struct(
                self.unescape(F.substring_index(header, self.role_start, -1)).alias(
                    "role"
                ),
                self.unescape(F.substring_index(turn, self.text_start, -1)).alias(
                    "text"
                ),
            )

        return F.transform(
            F.array_remove(F.split(formatted, _quote_regex(self.turn_end)), ""), parse
        )

    def read_loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text for each byte span in the loss mask."""

        def extract_spans(encoded: Column) -> Column:
            return F.transform(
                loss_spans,
                lambda span: self.unescape(
                    F.substring(encoded, span["start"] + 1, span["length"]).cast(
                        "string"
                    )
                ),
            )

        return let(formatted.cast("binary"), extract_spans)
