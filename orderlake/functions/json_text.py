"""Python fallbacks for the rare inputs that hit two limitations of Spark's JSON functions.

Spark rejects valid JSON with a very long number, key or string, or with very deep nesting. It also
cannot replace a single value while leaving the rest of the text unchanged.
"""

import json
import re
from collections.abc import Collection

# Maximum number length, the smallest of the JVM parser's limits. Shorter input cannot exceed any.
JVM_MAX_SAFE_BYTES = 1_000

_MAX_PARSE_DEPTH = 100
_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{},]', re.DOTALL)


class RawNumber(str):
    """A JSON number stored as its source text."""


def parse_object(text: str) -> dict | None:
    """Strictly parse ``text`` as a JSON object of any size. Return None if it is not one.

    Numbers are parsed as `RawNumber`. Very deep nesting is fully validated but truncated in the
    result.
    """
    try:
        try:
            value = _loads(text)
        except RecursionError:
            value = _loads(_truncate_deep_nesting(text))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def replace_strings(
    text: str, paths: Collection[tuple[str, ...]], replacement: str
) -> str:
    """Replace the string values at the given key paths in valid JSON, including duplicate keys."""
    key_stack: list[str | None] = []
    bracket_stack: list[str] = []
    max_depth = max(map(len, paths))

    def replace_token(token: re.Match) -> str:
        if token[0] in "[{":
            bracket_stack.append(token[0])
            key_stack.append(None)
        elif token[0] in "]}":
            del bracket_stack[-1], key_stack[-1]
        elif token[0] == ",":
            key_stack[-1] = None
        elif bracket_stack[-1] == "{" and key_stack[-1] is None:
            key_stack[-1] = json.loads(token[0])
        elif len(key_stack) <= max_depth and tuple(key_stack) in paths:
            return json.dumps(replacement)
        return token[0]

    return _TOKEN_PATTERN.sub(replace_token, text)


def _loads(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON.")

    return json.loads(
        text, parse_int=RawNumber, parse_float=RawNumber, parse_constant=reject_constant
    )


def _truncate_deep_nesting(text: str) -> str:
    """Validate containers at every 100th nesting level separately and replace them with ``[]``."""
    chunk_stack, depth, cursor = [[]], 0, 0
    for token in _TOKEN_PATTERN.finditer(text):
        if token[0] in "[{":
            depth += 1
            if depth % _MAX_PARSE_DEPTH == 0:
                chunk_stack[-1].append(text[cursor : token.start()])
                chunk_stack.append([])
                cursor = token.start()
        elif token[0] in "]}":
            if depth > 0 and depth % _MAX_PARSE_DEPTH == 0:
                _loads("".join(chunk_stack.pop()) + text[cursor : token.end()])
                chunk_stack[-1].append("[]")
                cursor = token.end()
            depth -= 1
    if depth:
        raise ValueError("The brackets do not match.")
    return "".join(chunk_stack[0]) + text[cursor:]
