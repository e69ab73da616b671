"""Chat templates and template-agnostic detection of turn spans."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from os.path import commonprefix
from typing import NamedTuple

_PRIVATE_USE_START = 0xF0000
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str


class TurnSpan(NamedTuple):
    """Zero-based code point offsets of a turn and its text in the rendered output."""

    start: int
    end: int
    text_start: int
    text_end: int


class RenderedChat(NamedTuple):
    formatted: str
    spans: list[TurnSpan]
    rewrites_history: bool


@dataclass(frozen=True)
class ChatTemplate:
    """A render function and its control tokens, escaped in roles and text to prevent injection.

    Each token in ``controls`` must have at least two characters and contain no backslash.
    """

    render: Callable[[Sequence[Turn]], str]
    controls: tuple[str, ...] = ()

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                f"Some of the control strings {self.controls} can't be escaped"
            )

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control token."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def locate_turns(self, turns: Sequence[Turn]) -> RenderedChat:
        """Find each turn's span by rendering successive prefixes and comparing the outputs.

        If an output doesn't start with the previous one, the template rewrites history, for example
        by dropping earlier reasoning. Spans are then located in the final output instead, and each
        turn ends where its text ends. Text that the template omits gets an empty span.
        """
        turns = [Turn(self.escape(role), self.escape(text)) for role, text in turns]
        previous, spans = "", []
        for index in range(len(turns)):
            prefix = turns[: index + 1]
            current = self.render(prefix)
            if not current.startswith(previous):
                return self._locate_in_final(turns)
            text_span = self._locate_text(prefix, index, current, len(previous))
            spans.append(TurnSpan(len(previous), len(current), *text_span))
            previous = current
        return RenderedChat(previous, spans, rewrites_history=False)

    def _locate_in_final(self, turns: list[Turn]) -> RenderedChat:
        output, spans, start = self.render(turns), [], 0
        for index in range(len(turns)):
            text_start, text_end = self._locate_text(turns, index, output, start)
            spans.append(
                TurnSpan(min(start, text_start), text_end, text_start, text_end)
            )
            start = text_end
        spans[-1] = spans[-1]._replace(end=len(output))
        return RenderedChat(output, spans, rewrites_history=True)

    def _locate_text(
        self, turns: list[Turn], index: int, output: str, fallback_offset: int
    ) -> tuple[int, int]:
        """Find a turn's text span by rendering a marker in its place and diffing the outputs."""
        marker = next(c for c in map(chr, count(_PRIVATE_USE_START)) if c not in output)
        marked_turns = [
            *turns[:index],
            Turn(turns[index].role, marker),
            *turns[index + 1 :],
        ]
        head, found, tail = self.render(marked_turns).partition(marker)
        if not found:
            return fallback_offset, fallback_offset
        start = _common_prefix_length(output, head)
        return start, len(output) - _common_prefix_length(
            output[start:][::-1], tail[::-1]
        )

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        ]
        return re.compile("|".join([r"\\", *patterns]))


def _common_prefix_length(text: str, expected: str) -> int:
    return len(
        expected if text.startswith(expected) else commonprefix([text, expected])
    )


def _render_instructions(turns: Sequence[Turn]) -> str:
    def render_turn(role: str, text: str) -> str:
        if role == "user":
            return f"[INST] {text} [/INST]"
        return f"[ROLE]{role}[/ROLE]{text}</s>"

    return "".join(["<s>", *(render_turn(*turn) for turn in turns)])


def _render_chatml(turns: Sequence[Turn]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


INSTRUCTION_TEMPLATE = ChatTemplate(
    _render_instructions, ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
)
CHATML_TEMPLATE = ChatTemplate(_render_chatml, ("<|im_start|>", "<|im_end|>"))

_INSTRUCTION_TURN_PATTERN = re.compile(
    r"\[INST] (.*?) \[/INST]|\[ROLE](.*?)\[/ROLE](.*?)</s>", re.DOTALL
)


def parse_instructions(formatted: str) -> list[Turn]:
    """Parse the output of :data:`INSTRUCTION_TEMPLATE` back into its original turns."""
    matches = (
        match.groups() for match in _INSTRUCTION_TURN_PATTERN.finditer(formatted)
    )
    turns = [
        (role, text) if user_text is None else ("user", user_text)
        for user_text, role, text in matches
    ]
    return [
        Turn(ChatTemplate.unescape(role), ChatTemplate.unescape(text))
        for role, text in turns
    ]
