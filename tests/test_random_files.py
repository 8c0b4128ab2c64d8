"""Parse hundreds of random files under many job configs in one batch and compare with the reference model.

All files are synthetic, and most are deliberately malformed.
"""

import itertools
import random
from dataclasses import asdict, replace
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, sort_array, struct, transform

from landfall.config import Job
from landfall.runtime import checkpoint
from landfall.schemas import LANDING_SCHEMA
from landfall.sources import Landing
from landfall.sources.blocks import (
    explode_malformed_records,
    get_value_at,
    explode_valid_records,
)
from tests.support.compare import assert_rows
from tests.support.model import File, read_file
from tests.support.site import create_df

JOB = Job("job", "things", "gs://in.invalid/", "bronze_things", "unused")
LINE_ENDS = [b"\n", b"\r\n", b"\n\n", b"\n \t\r\n"]
INVALID_UTF8 = [
    b"\xff",
    b"\xc3",
    b"\xe2\x82",
    b"\xed\xa0\x80",
    b"\xf0\x9f\x98",
    b"\xe0\x80",
    b"\xf4\x90",
]
TEXT_FRAGMENTS = [
    b"a",
    b"7",
    b" ",
    b"\\",
    b"\0",
    b"#",
    b"'",
    b"\r.",
    "é😀\u2028\x85\ufeff".encode(),
    *INVALID_UTF8,
]
JSON_KEYS = [b'"a"', b'"b.c"', rb'"\u00e9"', '"😀"'.encode(), rb'"\uff21"', rb'"q\""']
JSON_SCALARS = [
    b"null",
    b"true",
    b"-0",
    b"1.10",
    b"1E+5",
    b"1" * 30,
    b'""',
    rb'"\/\t\\\ud83d\ude00"',
    b'"\xff"',
]


def random_csv(dice: random.Random, job: Job) -> bytes:
    delimiter = job.csv_delimiter.encode()
    num_columns = dice.randint(1, 3)
    quoted_only_fragments = [
        b'""',
        delimiter,
        *(LINE_ENDS if job.csv_multiline else []),
    ]

    def random_field() -> bytes:
        if dice.random() < 0.3:
            return (
                b'"'
                + b"".join(
                    dice.choices(
                        TEXT_FRAGMENTS[:4] + quoted_only_fragments, k=dice.randrange(4)
                    )
                )
                + b'"'
            )
        return b"".join(dice.choices(TEXT_FRAGMENTS, k=dice.randrange(3)))

    records = [
        [random_field() for _ in range(dice.choice([num_columns, num_columns, 1, 4]))]
        for _ in range(dice.randrange(6))
    ]
    return build_file_content(
        dice, map(delimiter.join, [[b"a", b'"b c"', b" d"][:num_columns], *records])
    )


def random_json(dice: random.Random, job: Job) -> bytes:
    def random_value(depth: int, kinds: str = "{[ss") -> bytes:
        kind = dice.choice(kinds if depth else "s")
        count = dice.randrange(4)
        if kind == "{":
            return (
                b"{"
                + b" ,".join(
                    key + b": " + random_value(depth - 1)
                    for key in dice.sample(JSON_KEYS, count)
                )
                + b"}"
            )
        if kind == "[":
            return (
                b"["
                + b",\t".join(random_value(depth - 1, "{{{[s") for _ in range(count))
                + b"]"
            )
        return dice.choice(JSON_SCALARS)

    documents = [
        random_value(3, "{{{[s") for _ in range(1 if job.json_multiline else 6)
    ]
    return build_file_content(
        dice,
        (
            dice.choice([text] * 6 + [text[:-1], text + b",", b"x" + text])
            for text in documents
        ),
    )


def build_file_content(dice: random.Random, records) -> bytes:
    prefix = dice.choice([b"", b"\xef\xbb\xbf", b"\r\n"])
    return (
        prefix + dice.choice(LINE_ENDS).join(records) + dice.choice([b"", *LINE_ENDS])
    )


def test_parsed_random_files_match_reference_model(spark):
    rng, booleans = random.Random(11), (True, False)
    jobs = [
        replace(
            JOB,
            source_format="csv",
            csv_delimiter=delimiter,
            csv_encoding=encoding,
            **flags,
        )
        for delimiter, encoding in (
            (",", "utf-8"),
            ("\t", "utf-8"),
            ("|", "iso-8859-1"),
            ("<>", "utf-8"),
        )
        for flags in (
            dict(csv_header=header, csv_multiline=multiline)
            for header, multiline in itertools.product(booleans, booleans)
        )
    ]
    jobs += [
        replace(JOB, source_format="json", json_multiline=multiline)
        for multiline in booleans
    ]
    jobs = [
        replace(job, job_id=str(n), source_uri=f"{JOB.source_uri}{n}/")
        for n, job in enumerate(jobs)
    ]
    files = []
    expected_valid = []
    expected_malformed = []
    for job in jobs:
        generate_content = random_csv if job.source_format == "csv" else random_json
        for file_index, content in enumerate(
            sorted({generate_content(rng, job) for _ in range(100)})
        ):
            file = File(f"{job.source_uri}{file_index}", datetime(2025, 1, 1), content)
            well_formed, malformed = read_file(file, asdict(job))
            files.append((file.uri, file.modified_at, content))
            expected_malformed += [(job.job_id, file.name, text) for text in malformed]
            for record_seq, record in enumerate(well_formed):
                values = sorted(pair for pair in record.items() if pair[1] is not None)
                expected_valid.append((job.job_id, file.name, record_seq, values))

    landing = Landing(create_df(spark, files, LANDING_SCHEMA), jobs)
    pairs = transform(
        "columns", lambda name, index: struct(name, get_value_at(index).alias("value"))
    )
    values = sort_array(F.filter(pairs, lambda pair: isnotnull(pair["value"])))
    with landing.parsed(checkpoint(landing.inventory())) as blocks_df:
        assert_rows(
            explode_valid_records(blocks_df).select(
                "job_id", "file_name", "record_seq", values
            ),
            expected_valid,
        )
        assert_rows(
            explode_malformed_records(blocks_df).select(
                "job_id", "file_name", "corrupt_record"
            ),
            expected_malformed,
        )
