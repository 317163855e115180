"""Chat template grammar, with a parser that verifies each rendering is unambiguous.

    sample  = begin, {turn}
    turn    = opener, content, closer              for a role with dedicated markers
            | named, content, says, content, done  for any other role, rendered by name
    content = any text without a control string, where "&#60;" encodes "<", and so on

Each turn is first rendered unescaped, then parsed and compared with the original. If the round
trip fails, progressively stricter escaping is applied until it succeeds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

DEFAULT_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASST]", "</s>"),
}


class MalformedChatError(ValueError):
    """Raised when text does not conform to the template's grammar."""


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the code point offsets of its escaped text in the rendered sample."""

    turn: Turn
    start: int
    end: int


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _build_alternation_pattern(strings: set[str]) -> str:
    return "|".join(map(re.escape, sorted(strings, key=lambda s: (-len(s), s))))


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar's control strings. ``markers`` maps each role to its opener and closer."""

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=DEFAULT_MARKERS.copy)
    named: str = "[ROLE]"
    says: str = "[SAYS]"
    done: str = "[/ROLE]"

    def __post_init__(self) -> None:
        if "" in self._controls or len({self.named, *self._roles}) <= len(self.markers):
            raise ValueError(
                "no control string may be empty, and each role needs its own opener"
            )

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {opener: role for role, (opener, _) in self.markers.items()}

    @cached_property
    def _controls(self) -> set[str]:
        return {self.begin, self.named, self.says, self.done}.union(
            *self.markers.values()
        )

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(_build_alternation_pattern(self._controls))

    @cached_property
    def _escapable(self) -> set[str]:
        return {"&"}.union(*self._controls)

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile(
            _build_alternation_pattern(set(map(_to_char_reference, self._escapable)))
        )

    @cached_property
    def _escape_levels(self) -> list[re.Pattern]:
        """Patterns to escape: nothing, each conflict's first character, or all escapable ones."""
        conflict = f"(?=(?:{self._control.pattern}|{self._escaped.pattern}))(?s:.)"
        return [
            re.compile(pattern)
            for pattern in (
                r"\A(?!)",
                conflict,
                _build_alternation_pattern(self._escapable),
            )
        ]

    def unescape(self, content: str) -> str:
        return self._escaped.sub(lambda match: chr(int(match[0][2:-1])), content)

    def render_turn(self, turn: Turn) -> tuple[str, bool]:
        """Return the least escaped rendering that round-trips, and whether escaping was needed."""
        for level, pattern in enumerate(self._escape_levels):
            role, text = (
                pattern.sub(lambda match: _to_char_reference(match[0]), part)
                for part in turn
            )
            fallback_markers = self.named + role + self.says, self.done
            opener, closer = self.markers.get(turn.role, fallback_markers)
            rendered = opener + text + closer
            if self._parses_to(rendered, turn):
                return rendered, level > 0
        raise MalformedChatError(
            "the template's control strings collide with its escapes"
        )

    def _parses_to(self, rendered: str, turn: Turn) -> bool:
        try:
            return [parsed.turn for parsed in self.parse(self.begin + rendered)] == [
                turn
            ]
        except MalformedChatError:
            return False

    def parse(self, sample: str) -> Iterator[ParsedTurn]:
        """Yield the turns of a rendered sample, parsing left to right without backtracking."""
        control_matches = self._control.finditer(sample)
        position = 0

        def read_until(expected: str) -> str:
            nonlocal position
            match = next(control_matches, None)
            if match is None or match[0] != expected:
                raise MalformedChatError(
                    f"expected {expected} as the next marker after {position}"
                )
            content, position = sample[position : match.start()], match.end()
            return self.unescape(content)

        if read_until(self.begin):
            raise MalformedChatError(f"expected {self.begin} at the start")
        while position < len(sample):
            opener = next(control_matches, None)
            is_adjacent = opener is not None and opener.start() == position
            if not is_adjacent or opener[0] not in (self.named, *self._roles):
                raise MalformedChatError(f"expected a turn at {position}")
            position = opener.end()
            if opener[0] == self.named:
                role, closer = read_until(self.says), self.done
            else:
                role = self._roles[opener[0]]
                closer = self.markers[role][1]
            start = position
            text = read_until(closer)
            yield ParsedTurn(Turn(role, text), start, position - len(closer))
