"""Chat templates and template-agnostic extraction of turn spans from the rendered text."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

_CONTENT_SENTINEL = "probe"


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class Span(NamedTuple):
    """Code point offsets of a turn in the rendered text, with and without its markers."""

    role: str
    start: int
    content_start: int
    content_end: int
    end: int


Template = Callable[[Sequence[Turn]], str]


@dataclass(frozen=True)
class Rendering:
    """A formatted conversation. Its spans are contiguous and cover the whole text."""

    text: str
    spans: list[Span]
    rewrites_history: bool

    def without_first(self, num_turns: int) -> "Rendering":
        """Drop the first ``num_turns`` turns and shift the remaining spans to match."""
        offset = self.spans[num_turns].start
        spans = [
            Span(role, *(pos - offset for pos in positions))
            for role, *positions in self.spans[num_turns:]
        ]
        return Rendering(self.text[offset:], spans, self.rewrites_history)


def render(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Render a conversation and compute each turn's span by diffing successive prefixes.

    Content offsets are found by rendering again with the turn's text replaced by a sentinel.

    A template rewrites history if an output does not start with the previous one, e.g. when it
    drops the reasoning of earlier answers or appends a closing marker. Offsets into earlier outputs
    are then invalid, so the sentinel is substituted into the full conversation instead.
    """
    outputs = ["", *(template(turns[: i + 1]) for i in range(len(turns)))]
    rewrites_history = not all(
        curr.startswith(prev) for prev, curr in pairwise(outputs)
    )
    text, sentinel = outputs[-1], _CONTENT_SENTINEL
    while sentinel in text:
        sentinel = sentinel[0] + 2 * sentinel[1:-1] + sentinel[-1]

    spans, start = [], 0
    for i, turn in enumerate(turns):
        num_rendered = len(turns) if rewrites_history else i + 1
        output = outputs[num_rendered]
        sentinel_turns = [
            *turns[:i],
            Turn(turn.role, sentinel),
            *turns[i + 1 : num_rendered],
        ]
        prefix, found, suffix = template(sentinel_turns).partition(sentinel)
        content_start = content_end = start
        if found:
            content_start = max(start, _common_prefix_length(output, prefix))
            suffix_length = _common_prefix_length(
                output[content_start:][::-1], suffix[::-1]
            )
            content_end = len(output) - suffix_length
        end = len(output) if num_rendered == i + 1 else content_end
        spans.append(Span(turn.role, start, content_start, content_end, end))
        start = end
    return Rendering(text, spans, rewrites_history)


def _common_prefix_length(text: str, prefix: str) -> int:
    return len(prefix if text.startswith(prefix) else commonprefix([text, prefix]))


class InstructTemplate:
    """The ``<s>[INST]question[/INST][ANSWER]answer</s>`` format, extended to arbitrary roles.

    Control tokens inside a text or role are escaped with a backslash after their first character,
    including tokens that are already escaped. All other text is unchanged.
    """

    BEGIN = "<s>"
    MARKERS = {
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    }
    OTHER_ROLE = ("[ROLE]{}[TEXT]", "[/TEXT]")

    _NAME = r"/?(?:s>|(?:SYSTEM|INST|ANSWER|ROLE|TEXT)\])"
    _CONTROL = re.compile(rf"([<\[]{_NAME})")
    _TO_ESCAPE = re.compile(rf"([<\[])(?=\\*{_NAME})")
    _ESCAPED = re.compile(rf"([<\[])\\(?=\\*{_NAME})")

    def __call__(self, turns: Sequence[Turn]) -> str:
        parts = [self.BEGIN]
        for role, text in turns:
            opening, closing = self.MARKERS.get(role, self.OTHER_ROLE)
            parts += [opening.format(self.escape(role)), self.escape(text), closing]
        return "".join(parts)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a rendered conversation, or a segment of one, into turns."""
        role_by_marker = {opening: role for role, (opening, _) in self.MARKERS.items()}
        parts, turns = self._CONTROL.split(formatted), []
        for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2]):
            if marker in role_by_marker or marker == "[TEXT]":
                turns.append(
                    Turn(
                        role_by_marker.get(marker, self.unescape(before)),
                        self.unescape(after),
                    )
                )
        return turns

    def escape(self, text: str) -> str:
        """Escape all control tokens in ``text``."""
        return (
            self._TO_ESCAPE.sub(r"\1\\", text) if "<" in text or "[" in text else text
        )

    def unescape(self, text: str) -> str:
        """Reverse `escape`."""
        return self._ESCAPED.sub(r"\1", text) if "\\" in text else text
