"""Tests comparing column expressions with Python's standard library on random and hand-picked inputs."""

import csv
import io
import random
import struct
from datetime import UTC, date, datetime
from decimal import Decimal
from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, transform

from landfall.functions.arrow_text import to_plain_text_array
from landfall.functions.csv_text import (
    count_fields,
    csv_dialect,
    join_fields,
    split_fields,
    split_records,
)
from landfall.functions.files import (
    format_by_extension,
    format_by_magic,
    glob_regex,
    storage_scheme,
)
from landfall.functions.json_text import make_decoder, parse_records, member_texts
from landfall.functions.plain_text import plain_text_columns
from landfall.functions.text import decode, fully_matches
from tests.support.model import double_text, decode_text
from tests.support.site import create_df


def evaluate(spark, expression, values: list, dtype: str = "string") -> list:
    df = create_df(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def generate_random_records(num_fields: int) -> list[list[str]]:
    rng = random.Random(num_fields)
    return [
        [
            "".join(rng.choices('ab ,|\t"\\\r\né', k=rng.randrange(5)))
            for _ in range(num_fields)
        ]
        for _ in range(300)
    ]


def test_globs_match_like_fnmatch(spark):
    names = [
        "a.csv",
        "A.CSV",
        "ab.csv",
        "a+b",
        "[a]",
        "a\n",
        "-",
        "]",
        "^",
        "é.csv",
        "",
    ]
    patterns = [
        "*",
        "*.csv",
        "?.csv",
        "[a-c]*",
        "[!a]*",
        "a+b",
        "[[]a]",
        "[]]",
        "[^]",
        "[a-]",
        "[c-a]",
        "[a",
        "a?",
    ]
    matches = evaluate(
        spark,
        array(*(fully_matches("value", glob_regex(pattern)) for pattern in patterns)),
        names,
    )
    assert matches == [
        [fnmatchcase(name, pattern) for pattern in patterns] for name in names
    ]


def test_format_detection_uses_only_last_extension(spark):
    expected = {
        "a.TSV": "csv",
        "a.csv.ndjson": "json",
        "a.pq": "parquet",
        ".csv": None,
        "a.csv.gz": None,
    }
    assert evaluate(spark, format_by_extension("value"), list(expected)) == list(
        expected.values()
    )


def test_format_detection_uses_only_first_four_bytes(spark):
    expected = {
        b"PAR1x": "parquet",
        b'{"k":': "json",
        b"\r\n\t[": "json",
        b"    {": "csv",
        b"\xa0{": "csv",
        b"": "csv",
    }
    assert evaluate(spark, format_by_magic("value"), list(expected), "binary") == list(
        expected.values()
    )


def test_unknown_uri_schemes_default_to_file(spark):
    expected = {
        "abfss://c@a/x": "abfss",
        "s3a://b/x": "s3a",
        "gs://b/x": "gs",
        "hdfs://n/x": "file",
        "/gs:": "file",
    }
    assert evaluate(spark, storage_scheme("value"), list(expected)) == list(
        expected.values()
    )


@pytest.mark.parametrize("encoding", ["utf-8", "iso-8859-1", "cp1252", "utf-16"])
def test_decoding_arbitrary_bytes_matches_reference_model(spark, encoding):
    contents = [
        b"",
        "Süd £".encode(encoding),
        b"a\xffb",
        b"\x81",
        b"cut \xe2\x82",
        b"\xe2\x82a",
        b"\xc0\x80",
    ]
    expected = [decode_text(content, encoding) for content in contents]
    assert (
        evaluate(spark, decode(col("value"), encoding), contents, "binary") == expected
    )


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
def test_parses_python_csv_writer_output(spark, delimiter):
    records, buffer = generate_random_records(3), io.StringIO()
    records = [["id", *record] for record in records]
    csv.writer(buffer, delimiter=delimiter).writerows(records)
    dialect = csv_dialect(delimiter, multiline=True)

    def parse_record(record):
        return F.struct(count_fields(record, dialect), split_fields(record, dialect))

    (parsed,) = evaluate(
        spark,
        transform(split_records(col("value"), dialect), parse_record),
        [buffer.getvalue()],
    )
    assert parsed == [(4, record) for record in records]


@pytest.mark.parametrize("width", [1, 3])
def test_joined_fields_round_trip_through_python_csv_reader(spark, width):
    records = generate_random_records(width)
    lines = evaluate(spark, join_fields(col("value")), records, "array<string>")
    assert list(csv.reader(io.StringIO("\n".join(lines) + "\n", newline=""))) == records


def test_long_quoted_value_does_not_overflow_stack(spark):
    value = 'a"\n' * 200_000
    dialect = csv_dialect(",", multiline=True)
    fields = split_fields(split_records(col("value"), dialect)[0], dialect)
    assert evaluate(spark, fields, ['1,"' + value.replace('"', '""') + '"']) == [
        ["1", value]
    ]


def test_json_values_preserve_literal_representation():
    document = r'{"a": 1.10, "b": -0E+1, "c": {"z": [null, 1e5], "n": null, "é": "\u00e9\n"}, "d": "\ud800", "e": true}'
    (members,) = parse_records(document, make_decoder())
    nested = r'{"z":[null,1e5],"é":"é\n"}'
    assert member_texts(members) == {
        "a": "1.10",
        "b": "-0E+1",
        "c": nested,
        "d": "\ufffd",
        "e": "true",
    }


@pytest.mark.parametrize(
    "document", ["7", "null", "[{}, 1]", "{} {}", '{"a": NaN}', '{"a": 01}', "{'a': 1}"]
)
def test_invalid_or_non_object_json_is_malformed(document):
    assert parse_records(document, make_decoder()) is None


@pytest.mark.parametrize(
    "core",
    [
        '{"b" : [ ], "a":{ }, "n": null}',
        '[1.10 , "x"]',
        "[1,]",
        "[,1]",
        '{"a"}',
        '{"a":1,}',
        "{1:2}",
        "[1 2]",
        "[}",
    ],
)
def test_json_parsing_is_independent_of_nesting_depth(core):
    def parse_at_depth(depth: int) -> str | None:
        objects = parse_records(
            '{"k":' + '[{"k":' * depth + core + "}]" * depth + "}", make_decoder()
        )
        return objects and member_texts(objects[0])["k"].removeprefix(
            '[{"k":' * depth
        ).removesuffix("}]" * depth)

    assert parse_at_depth(2_500) == parse_at_depth(50_000) == parse_at_depth(0)


def test_doubles_use_shortest_representation_in_arrow_and_spark(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        1.0,
        1e7,
        9999999.5,
        1e-3,
        9.9e-4,
        2e23,
        1e23,
        float("inf"),
        float("-inf"),
        float("nan"),
    ]
    values += [
        round(rng.uniform(-1, 1), rng.randrange(1, 9)) * 10 ** rng.randrange(-6, 12)
        for _ in range(2000)
    ]
    expected = list(map(double_text, values))
    assert to_plain_text_array(pa.array(values)).to_pylist() == expected
    df = spark.createDataFrame(pa.table({"value": values}))
    assert [row[0] for row in df.select(plain_text_columns(df)).collect()] == expected


def test_random_doubles_round_trip_through_strings(spark):
    rng = random.Random(2)
    values = [
        value
        for _ in range(5000)
        if (value := struct.unpack("d", rng.randbytes(8))[0]) == value
    ]
    df = spark.createDataFrame(pa.table({"value": values}))
    assert [
        float(row[0]) for row in df.select(plain_text_columns(df)).collect()
    ] == values


def test_arrow_and_spark_stringify_parquet_values_identically(spark, tmp_path):
    scalars = {
        "whole": pa.array([-1, None], pa.int16()),
        "single": pa.array([0.1, 1e10], pa.float32()),
        "double": pa.array([float("nan"), 5e-4]),
        "decimal": pa.array([Decimal("1.5"), Decimal(0)], pa.decimal128(12, 2)),
        "flag": pa.array([True, None]),
        "text": pa.array(['"é\\\n\t', ""]),
        "bytes": pa.array([b"a\xff", None]),
        "day": pa.array([date(2025, 1, 2), None]),
        "clock": pa.array(
            [datetime(2025, 3, 9, 2, 30, 0, 120000), datetime(2025, 1, 10)]
        ),
        "instant": pa.array([datetime(2025, 3, 9, 7, 30, tzinfo=UTC), None]),
    }
    struct_array = pa.StructArray.from_arrays(list(scalars.values()), list(scalars))
    nested = {
        "struct": struct_array,
        "list": pa.ListArray.from_arrays([0, 0, 2], struct_array),
        "map": pa.array(
            [[(2, None), (1, "a")], None], pa.map_(pa.int32(), pa.string())
        ),
    }
    table = pa.table(scalars | nested)
    pq.write_table(table, tmp_path / "typed.parquet")
    df = spark.read.parquet(str(tmp_path))
    spark_result = df.select(plain_text_columns(df)).toArrow().to_pydict()
    assert {
        name: to_plain_text_array(table[name].chunk(0)).to_pylist()
        for name in table.column_names
    } == spark_result
