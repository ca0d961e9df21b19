"""Non-recursive scanner that finds the offsets of members in a JSON string without deserializing their values."""

from __future__ import annotations

import json
import re

# JSON grammar from RFC 8259.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_SCALAR = rf"{_STRING}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|true|false|null"
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def _nested_value_pattern(inner: str) -> str:
    array_pattern = rf"\[{_WHITESPACE}(?:(?:{inner}){_WHITESPACE}(?:,{_WHITESPACE}(?!\])|(?=\])))*+\]"
    object_pattern = rf"\{{{_WHITESPACE}(?:{_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{inner}){_WHITESPACE}(?:,{_WHITESPACE}(?!\}})|(?=\}})))*+\}}"
    return f"{_SCALAR}|{array_pattern}|{object_pattern}"


# Most values are shallow enough to skip with a single match. Deeper ones are scanned one bracket at a time.
_SHALLOW_VALUE = re.compile(
    _nested_value_pattern(
        _nested_value_pattern(_nested_value_pattern(_nested_value_pattern(_SCALAR)))
    )
)
_OPENING_BRACKET = re.compile(rf"([\[{{]){_WHITESPACE}")
_MEMBER_NAME = re.compile(rf"({_STRING}){_WHITESPACE}:{_WHITESPACE}")
_AFTER_VALUE = re.compile(rf"{_WHITESPACE}(?:,{_WHITESPACE}|([\]}}]))")
_NONEMPTY_OBJECT_START = re.compile(rf'{_WHITESPACE}\{{{_WHITESPACE}(?=")')
_END_OF_INPUT = re.compile(rf"{_WHITESPACE}\Z")


def find_member_spans(text: str, *path: str) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` offsets of each value at ``path`` in order, or ``[]`` if ``text`` isn't a valid object.

    Member names may be escaped or duplicated. Time and memory are linear in the input size at any nesting depth.
    """
    try:
        spans, end = _find_named_members(path[0], text, 0)
        _expect(_END_OF_INPUT, text, end)
    except ValueError:
        return []
    for name in path[1:]:
        object_starts = (
            start for start, _ in spans if _NONEMPTY_OBJECT_START.match(text, start)
        )
        spans = [
            span
            for start in object_starts
            for span in _find_named_members(name, text, start)[0]
        ]
    return spans


def _find_named_members(
    member_name: str, text: str, start: int
) -> tuple[list[tuple[int, int]], int]:
    """Return the value spans for ``member_name`` in the object at ``start``, and the object's end offset."""
    spans = []
    pos = _expect(_NONEMPTY_OBJECT_START, text, start).end()
    while True:
        name_match = _expect(_MEMBER_NAME, text, pos)
        end = _find_value_end(text, name_match.end())
        if json.loads(name_match[1]) == member_name:
            spans.append((name_match.end(), end))
        pos, is_closed = _consume_delimiter(text, end, "}")
        if is_closed:
            return spans, pos


def _find_value_end(text: str, pos: int) -> int:
    bracket_stack: list[str] = []
    while True:
        if shallow_match := _SHALLOW_VALUE.match(text, pos):
            pos, is_closed = shallow_match.end(), True
            while is_closed:
                if not bracket_stack:
                    return pos
                pos, is_closed = _consume_delimiter(text, pos, bracket_stack[-1])
                if is_closed:
                    bracket_stack.pop()
        else:
            opening_match = _expect(_OPENING_BRACKET, text, pos)
            bracket_stack.append(_CLOSING_BRACKETS[opening_match[1]])
            pos = opening_match.end()
        if bracket_stack[-1] == "}":
            pos = _expect(_MEMBER_NAME, text, pos).end()


def _consume_delimiter(text: str, pos: int, closing_bracket: str) -> tuple[int, bool]:
    """Consume a comma or ``closing_bracket``; return the next offset and whether it was the bracket."""
    match = _expect(_AFTER_VALUE, text, pos)
    if match[1] not in (None, closing_bracket):
        raise ValueError(f"expected {closing_bracket} at position {pos}")
    return match.end(), match[1] is not None


def _expect(pattern: re.Pattern, text: str, pos: int) -> re.Match:
    if match := pattern.match(text, pos):
        return match
    raise ValueError(f"unexpected text at position {pos}")
