"""Fallback parsing for JSON that Spark's parser rejects.

Spark treats deep nesting, very long strings, very large values and duplicate keys the same way as
syntax errors. This module validates such text without those limits and, if it is well-formed,
builds a replacement that Spark can parse and that decodes to the same record.

The module is pickled by value for the workers, so it imports nothing else from this package.
"""

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain

# Well above the maximum nesting depth and string length that any feed schema accepts.
_MAX_OUTLINE_DEPTH = 100
_MAX_OUTLINE_STRING_LENGTH = 10_000
# JSON up to this size cannot exceed the 128 MB variant limit, regardless of its structure.
_MAX_SAFE_CHARACTERS = 16 << 20

_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_TOKEN_PATTERN = re.compile(
    rf'[ \t\r\n]*+([\[\]{{}},:]|"{_STRING_BODY_PATTERN}"|[-+.\w]++(?!\Z))'
)
_PARTIAL_TOKEN_PATTERN = re.compile(
    rf'[ \t\r\n]*+(?:("){_STRING_BODY_PATTERN}(\\(?:u\w{{0,3}})?)?|([-+.\w]*+))'
)


class Number(str):
    """A JSON number stored as its original text."""


def _require(condition: bool) -> None:
    if not condition:
        raise ValueError("malformed JSON")


def _decode(text: str):
    def reject_constant(constant: str) -> None:
        _require(False)

    return json.loads(
        text, parse_int=Number, parse_float=Number, parse_constant=reject_constant
    )


def loads(text: str):
    """Parse a single JSON value of any nesting depth. Raise ValueError if it is malformed."""
    try:
        return _decode(text)
    except RecursionError:
        tokens = tokenize([text])
        value = read_value(next(tokens), tokens, keep_items=True)
        _require(next(tokens, None) is None)
        return value


def build_fallback_json(data: bytes | None) -> tuple[str, bool] | None:
    """Return replacement JSON and whether it is only a top-level outline, or None if malformed."""
    try:
        value = loads((data or b"").decode())
    except ValueError:
        return None
    text = json.dumps(_truncate_value(value, _MAX_OUTLINE_DEPTH))
    if len(text) <= _MAX_SAFE_CHARACTERS:
        return text, False
    return json.dumps(_truncate_value(value, int(isinstance(value, dict)))), True


def _truncate_value(value, depth: int):
    if isinstance(value, dict):
        return (
            {
                _truncate_value(k, 0): _truncate_value(v, depth - 1)
                for k, v in value.items()
            }
            if depth
            else {}
        )
    if isinstance(value, list):
        return [_truncate_value(item, depth - 1) for item in value] if depth else []
    return value[:_MAX_OUTLINE_STRING_LENGTH] if isinstance(value, str) else value


def tokenize(chunks: Iterable[str]) -> Iterator[str]:
    """Yield JSON tokens. A string that spans chunks is validated, but its prefix is dropped."""
    pending = ""
    for chunk in chain(chunks, " "):
        text, pos = pending + chunk, 0
        while token_match := _TOKEN_PATTERN.match(text, pos):
            yield token_match[1]
            pos = token_match.end()
        partial_match = _PARTIAL_TOKEN_PATTERN.fullmatch(text, pos)
        _require(partial_match is not None)
        pending = "".join(partial_match.groups(""))
    _require(not pending)


def read_value(token: str, tokens: Iterator[str], keep_items: bool):
    """Parse the JSON value that starts with `token`.

    If `keep_items` is false, an array or object is validated but returned empty.
    """
    root, key = [], None
    stack = [root]
    while True:
        value = {} if token == "{" else [] if token == "[" else _decode(token)
        if isinstance(stack[-1], dict) and keep_items:
            stack[-1][key] = value
        elif stack[-1] is root or keep_items:
            stack[-1].append(value)
        if just_opened := token in ("{", "["):
            stack.append(value)

        while stack[-1] is not root:
            token = next(tokens, "")
            if token != ("}" if isinstance(stack[-1], dict) else "]"):
                break
            stack.pop()
            just_opened = False
        else:
            return root[0]

        if not just_opened:
            _require(token == ",")
            token = next(tokens, "")
        if isinstance(stack[-1], dict):
            _require(token.startswith('"') and next(tokens, "") == ":")
            key, token = _decode(token), next(tokens, "")
