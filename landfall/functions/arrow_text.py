"""Format Arrow arrays as strings matching `landfall.functions.plain_text`, for Parquet files read inside a task.

Arrow compute kernels format whole columns. Only the rare values that they format differently fall back to Python.
"""

import base64
import math
from collections.abc import Callable
from json.encoder import encode_basestring

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import types


def to_plain_text_array(values: pa.Array) -> pa.Array:
    """Convert each value to plain text, preserving nulls."""
    values = _stored(values)
    data_type = values.type
    if types.is_nested(data_type):
        return _to_json_array(values)
    if types.is_timestamp(data_type):
        return pc.ascii_rtrim(pc.ascii_rtrim(_format_utc_timestamps(values), "0"), ".")
    if types.is_floating(data_type):
        strings = pc.replace_substring_regex(
            values.cast(pa.string()), r"^-?\d+$", r"\0.0"
        )
        return _reformat_matches(
            strings,
            r"[a-z]|^-?\d{8}|^-?0\.000",
            values,
            _make_float_formatter(data_type),
        )
    if types.is_decimal(data_type):
        return _reformat_matches(
            values.cast(pa.string()), "E", values, lambda value: format(value, "f")
        )
    if (
        _is_binary_type(data_type)
        or types.is_string(data_type)
        or types.is_large_string(data_type)
    ):
        return _decode_utf8(values.cast(pa.binary()))
    return values.cast(pa.string())


def _to_json_array(values: pa.Array) -> pa.Array:
    """Serialize each value as JSON, omitting null struct fields but keeping null elements and map values."""
    values = _stored(values)
    data_type = values.type
    if types.is_struct(data_type):
        prefixes = [f",{encode_basestring(field.name)}:" for field in data_type]
        members = [
            _concat(prefix, _to_json_array(member)).fill_null("")
            for prefix, member in zip(prefixes, values.flatten())
        ]
        return pc.if_else(
            values.is_valid(),
            _concat("{", pc.ascii_ltrim(_concat(*members), ","), "}"),
            None,
        )
    if types.is_map(data_type):
        entries = _concat(
            _quote_json_strings(to_plain_text_array(values.keys)),
            ":",
            _to_json_array(values.items).fill_null("null"),
        )
        return _join_and_wrap("{", values, entries, "}")
    if types.is_nested(data_type):
        lists = values.cast(pa.list_(data_type.value_field))
        return _join_and_wrap(
            "[", lists, _to_json_array(lists.values).fill_null("null"), "]"
        )
    if types.is_timestamp(data_type):
        iso_millis = pc.replace_substring(
            pc.utf8_slice_codeunits(_format_utc_timestamps(values), 0, -3), " ", "T"
        )
        return _concat('"', iso_millis, 'Z"' if data_type.tz else '"')
    if _is_binary_type(data_type):
        encoded = [
            value if value is None else base64.b64encode(value)
            for value in values.to_pylist()
        ]
        return _quote_json_strings(pa.array(encoded, pa.string()))
    strings = to_plain_text_array(values)
    if types.is_floating(data_type):
        return pc.replace_substring_regex(strings, "NaN|-?Infinity", r'"\0"')
    return (
        strings
        if types.is_integer(data_type)
        or types.is_decimal(data_type)
        or types.is_boolean(data_type)
        else _quote_json_strings(strings)
    )


def _stored(values: pa.Array) -> pa.Array:
    if isinstance(values, pa.ExtensionArray):
        return values.storage
    return values.dictionary_decode() if types.is_dictionary(values.type) else values


def _is_binary_type(data_type: pa.DataType) -> bool:
    return (
        types.is_binary(data_type)
        or types.is_large_binary(data_type)
        or types.is_fixed_size_binary(data_type)
    )


def _concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _join_and_wrap(
    prefix: str, lists: pa.Array, elements: pa.Array, suffix: str
) -> pa.Array:
    joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, elements), ",")
    return pc.if_else(lists.is_valid(), _concat(prefix, joined, suffix), None)


def _quote_json_strings(strings: pa.Array) -> pa.Array:
    return _concat(
        '"',
        _reformat_matches(
            strings,
            r'["\\\x00-\x1f]',
            strings,
            lambda text: encode_basestring(text)[1:-1],
        ),
        '"',
    )


def _reformat_matches(
    strings: pa.Array, pattern: str, values: pa.Array, formatter: Callable[..., str]
) -> pa.Array:
    """Replace each string that matches ``pattern`` with ``formatter`` applied to the corresponding value."""
    mask = pc.match_substring_regex(strings, pattern)
    if not mask.true_count:
        return strings
    return pc.replace_with_mask(
        strings,
        mask,
        pa.array(map(formatter, values.filter(mask).to_pylist()), pa.string()),
    )


def _decode_utf8(data: pa.Array) -> pa.Array:
    try:
        return data.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [
                value if value is None else value.decode(errors="replace")
                for value in data.to_pylist()
            ]
        )


def _format_utc_timestamps(timestamps: pa.Array) -> pa.Array:
    """Format timestamps in UTC with microsecond precision, matching Spark's."""
    return timestamps.cast(pa.timestamp("us"), safe=False).cast(pa.string())


def _make_float_formatter(data_type: pa.DataType) -> Callable[[float], str]:
    numpy_type = data_type.to_pandas_dtype()

    def format_scientific(value: float) -> str:
        if not math.isfinite(value):
            return (
                "NaN" if math.isnan(value) else "Infinity" if value > 0 else "-Infinity"
            )
        return (
            np.format_float_scientific(numpy_type(value), trim="0", exp_digits=1)
            .replace("+", "")
            .upper()
        )

    return format_scientific
