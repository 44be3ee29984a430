"""A chat template whose grammar guarantees a lossless render/parse round trip.

    conversation = { opening role separator text closing line-feed }

Within a role or text, a character preceded by the escape character is treated as a literal.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import permutations
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


class RenderedTurn(NamedTuple):
    """A rendered turn in three parts, where ``body`` is the escaped message text."""

    head: str
    body: str
    tail: str


class ChatSyntaxError(ValueError):
    """Raised when formatted text does not follow the template's grammar."""


@dataclass(frozen=True)
class ChatTemplate:
    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    escape: str = "\\"

    def __post_init__(self) -> None:
        controls = (self.opening, self.separator, self.closing, self.escape)
        if len(self.escape) != 1 or any(
            control in other for control, other in permutations(controls, 2)
        ):
            raise ValueError(
                "the escape must be one character, and no control string may contain another"
            )

    def render(self, turn: Turn) -> RenderedTurn:
        """Render a turn, escaping one more control string per attempt until it parses back unchanged.

        Content without conflicts is left unescaped. The parser returns to its initial state after each turn,
        so turns that round-trip individually also round-trip when concatenated.
        """
        controls = (self.escape, self.opening, self.closing, self.separator)
        for to_escape in (controls[:count] for count in range(len(controls) + 1)):
            role = self._escaped(turn.role, to_escape, self.separator)
            body = self._escaped(
                turn.text,
                [token for token in to_escape if token != self.separator],
                self.closing,
            )
            rendered = RenderedTurn(
                self.opening + role + self.separator, body, self.closing + "\n"
            )
            if self._recovers("".join(rendered), turn):
                return rendered
        raise ChatSyntaxError(f"{self} cannot express a turn of the role {turn.role!r}")

    def parse(self, formatted: str) -> list[Turn]:
        """Parse turns from left to right, without backtracking."""
        turns, position = [], 0
        while position < len(formatted):
            position = _consume_marker(self.opening, formatted, position)
            role, position = self._content(formatted, position, self._role_scanner)
            position = _consume_marker(self.separator, formatted, position)
            text, position = self._content(formatted, position, self._text_scanner)
            position = _consume_marker(self.closing + "\n", formatted, position)
            turns.append(Turn(role, text))
        return turns

    def unescape(self, content: str) -> str:
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", content)

    def _recovers(self, formatted: str, turn: Turn) -> bool:
        try:
            return self.parse(formatted) == [turn]
        except ChatSyntaxError:
            return False

    def _escaped(
        self, content: str, controls: list[str] | tuple[str, ...], next_marker: str
    ) -> str:
        """Escape every control string that starts in ``content``, even if it extends into ``next_marker``."""
        if not controls:
            return content
        matches = re.finditer(
            f"(?={'|'.join(map(re.escape, controls))})", content + next_marker
        )
        offsets = [match.start() for match in matches if match.start() < len(content)]
        return self.escape.join(
            content[start:end] for start, end in zip([0, *offsets], [*offsets, None])
        )

    def _content(
        self, formatted: str, start: int, scanner: re.Pattern
    ) -> tuple[str, int]:
        """Return the decoded content up to the next unescaped marker, and the offset where it ends."""
        end = next(
            (
                match.start()
                for match in scanner.finditer(formatted, start)
                if match["marker"]
            ),
            len(formatted),
        )
        return self.unescape(formatted[start:end]), end

    @cached_property
    def _role_scanner(self) -> re.Pattern:
        return self._scanner(self.opening, self.separator, self.closing)

    @cached_property
    def _text_scanner(self) -> re.Pattern:
        return self._scanner(self.opening, self.closing)

    def _scanner(self, *markers: str) -> re.Pattern:
        return re.compile(
            f"(?s){re.escape(self.escape)}.|(?P<marker>{'|'.join(map(re.escape, markers))})"
        )


def _consume_marker(marker: str, formatted: str, position: int) -> int:
    if not formatted.startswith(marker, position):
        raise ChatSyntaxError(f"expected {marker!r} at {position}")
    return position + len(marker)
