"""Parse a JSON document while preserving its numeric literals.

Spark's JSON functions normalize numbers (``1.10`` becomes ``1.1``) and accept trailing text after a
document. Neither is acceptable in the raw layer, so this step runs in Python, inside Spark tasks.
"""

import json
import re
from json.encoder import encode_basestring

# Matches one escape sequence: a surrogate pair, a lone surrogate (captured), or any other escape.
_ESCAPE = re.compile(
    r"\\(?:u(?i:d[89ab]..)\\u(?i:d[c-f]..)|(u(?i:d[89a-f][0-9a-f]{2}))|.)"
)
_SPACE = re.compile(r"[ \t\r\n]*")


class RawNumber(str):
    """A JSON number stored as its original text."""

    __slots__ = ()


# Wrap punctuation in RawNumber so that it is serialized verbatim.
_COMMA, _COLON, _END_OBJECT, _END_ARRAY = map(RawNumber, ",:}]")


class _AnyDepthDecoder(json.JSONDecoder):
    """JSON decoder that falls back to an explicit stack when nesting exceeds Python's recursion limit."""

    def raw_decode(self, s: str, idx: int = 0) -> tuple[object, int]:
        try:
            return super().raw_decode(s, idx)
        except RecursionError:
            return self._decode_by_stack(s, idx)

    def _decode_by_stack(self, text: str, pos: int) -> tuple[object, int]:
        root = []
        stack, key = [root], None
        while True:
            pos = _SPACE.match(text, pos).end()
            is_container_start = text.startswith(("{", "["), pos)
            value, pos = (
                ({} if text[pos] == "{" else [], pos + 1)
                if is_container_start
                else super().raw_decode(text, pos)
            )
            if type(stack[-1]) is dict:
                stack[-1][key] = value
            else:
                stack[-1].append(value)
            stack += [value] if is_container_start else []
            while len(stack) > 1:
                pos = _SPACE.match(text, pos).end()
                if not text.startswith("}" if type(stack[-1]) is dict else "]", pos):
                    break
                stack.pop()
                pos, is_container_start = pos + 1, False
            else:
                return root[0], pos
            pos = pos if is_container_start else _expect_char(",", text, pos)
            if type(stack[-1]) is dict:
                key, pos = super().raw_decode(text, _expect_char('"', text, pos) - 1)
                pos = _expect_char(":", text, pos)


def make_decoder() -> json.JSONDecoder:
    """Create a strict decoder for any depth that parses numbers as `RawNumber` and rejects ``NaN`` and ``Infinity``."""
    return _AnyDepthDecoder(
        parse_int=RawNumber, parse_float=RawNumber, parse_constant=_reject_constant
    )


def parse_records(document: str, decoder: json.JSONDecoder) -> list[dict] | None:
    """Parse a JSON object or array of objects into records. Return ``None`` for any other input."""
    try:
        value = decoder.decode(replace_lone_surrogates(document))
    except ValueError:
        return None
    if type(value) is dict:
        return [value]
    return (
        value
        if type(value) is list and all(type(element) is dict for element in value)
        else None
    )


def replace_lone_surrogates(document: str) -> str:
    """Replace escaped lone surrogates, which UTF-8 cannot encode, with U+FFFD."""
    if "\\u" not in document:
        return document
    return _ESCAPE.sub(lambda match: "\\ufffd" if match[1] else match[0], document)


def member_texts(members: dict) -> dict[str, str | None]:
    """Convert an object's values for the raw layer: strings unquoted, nulls preserved, the rest as compact JSON."""
    return {
        key: value if value is None or isinstance(value, str) else compact(value)
        for key, value in members.items()
    }


def compact(value: object) -> str:
    """Serialize a value of any depth as compact JSON, sorting keys and omitting null members."""
    parts, stack = [], [value]
    while stack:
        value = stack.pop()
        value_type = type(value)
        if value_type is RawNumber:
            parts.append(value)
        elif value_type is str:
            parts.append(encode_basestring(value))
        elif value_type is dict or value_type is list:
            parts.append("{" if value_type is dict else "[")
            stack.append(_END_OBJECT if value_type is dict else _END_ARRAY)
            if value_type is dict:
                for key in sorted(value, reverse=True):
                    stack += (
                        () if value[key] is None else (value[key], _COLON, key, _COMMA)
                    )
            else:
                for element in reversed(value):
                    stack += (element, _COMMA)
            if stack[-1] is _COMMA:
                stack.pop()
        else:
            parts.append("null" if value is None else "true" if value else "false")
    return "".join(parts)


def _expect_char(char: str, text: str, pos: int) -> int:
    pos = _SPACE.match(text, pos).end()
    if not text.startswith(char, pos):
        raise ValueError(f"{char} is missing at {pos}")
    return pos + 1


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
