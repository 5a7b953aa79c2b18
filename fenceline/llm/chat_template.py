"""Chat template: turn delimiters, and reversible escaping that keeps them out of message text."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fenceline.llm.columns import bind


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``separator``, text, ``closing``. Loss applies to ``trained_roles`` text.

    Control tokens are the delimiters plus the ``reserved`` strings, which tokenizers also treat as special. Within a
    role or text, they are escaped by inserting a backslash after the first character. Tokens that already have
    backslashes there get one more, which makes escaping reversible. All other text is unchanged.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: Sequence[str] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        if any(
            len(token) < 2 or "\\" in token or first_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and a first one that none has inside."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_characters(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_characters() + r"\\", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.opening), self.escape(role), F.lit(self.separator))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs."""

        def parse_turn(fields: Column) -> Column:
            role = F.substr(fields[0], F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescape(role).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        turns = F.filter(
            F.split(formatted, re.escape(self.closing)), lambda text: text != ""
        )
        return F.transform(
            turns,
            lambda text: bind(F.split(text, re.escape(self.separator)), parse_turn),
        )

    def _first_characters(self) -> str:
        """Return a regex that captures the first character of a control token, whether escaped or not."""
        token_patterns = (
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.controls
        )
        first_chars = re.escape("".join(sorted({token[0] for token in self.controls})))
        return f"(?=[{first_chars}])({'|'.join(token_patterns)})"
