"""Lossless serialization of chat turns with arbitrary content."""

import re
from dataclasses import dataclass

_ESCAPED = re.compile(r"\\(.?)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``role_start``, the role, ``role_end``, the text and ``turn_end``.

    In roles and texts, these markers and the ``reserved`` strings are escaped with a backslash after their first
    character, and backslashes are doubled. This prevents content from injecting turn boundaries.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and no other's first one inside."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear in escaped text."""
        return self.role_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: str) -> str:
        """The text without any control string."""
        text = text.replace("\\", "\\\\")
        for control in self.controls:
            text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return _ESCAPED.sub(r"\1", text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as its header, body and footer."""
        return (
            self.role_start + self.escape(role) + self.role_end,
            self.escape(text),
            self.turn_end,
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        *turns, trailing = formatted.split(self.turn_end)
        parts = [
            turn.removeprefix(self.role_start).split(self.role_end) for turn in turns
        ]
        if trailing or any(len(part) != 2 for part in parts):
            raise ValueError("The text was not written with this template.")
        return [(self.unescape(role), self.unescape(text)) for role, text in parts]
