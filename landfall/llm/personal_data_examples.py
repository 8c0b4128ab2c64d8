"""Synthetic annotated snippets for bootstrapping a personal data model before real annotations are available.

In a format, ``#`` is a digit, ``N`` a digit from 2 to 9, ``H`` a hexadecimal digit, ``O`` a number up to
255, ``W`` a word, and a final ``L`` the Luhn check digit. No snippet describes a real person.
"""

import json
import random
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


@dataclass(frozen=True)
class _Topic:
    """Value ``formats`` and their context templates (``frames``). A ``kind`` of None marks negative examples."""

    kind: str | None
    formats: tuple[str, ...]
    frames: tuple[str, ...] = ("{}",)


_SYLLABLES = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]

_EMAIL_TEMPLATES = (
    "{}",
    "{},",
    "e-mail: {}",
    "write to {}",
    "contact {}.",
    "courriel : {}",
    "correo {}",
)
_PHONE_TEMPLATES = (
    "call {}",
    "call me on {}.",
    "Phone: {}",
    "Tel. {}",
    "mobile {}",
    "fax {}",
    "Telefon {}",
)
_CARD_TEMPLATES = (
    "card {}",
    "credit card number: {}",
    "Visa {}",
    "paid by card {}.",
    "carte {}",
    "tarjeta {}",
)
_NETWORK_TEMPLATES = (
    "{}",
    "{}.",
    "IP {}",
    "client address {}",
    "login from {}",
    "host {}",
)
_REFERENCE_TEMPLATES = (
    "order {}",
    "Invoice no. {}",
    "tracking id {}",
    "serial {}",
    "ref: {}",
    "ticket #{}",
    "id={}",
)
_AMOUNT_TEMPLATES = ("{}", "{}", "total {}", "{} USD", "${}", "{} people", "{} bytes")
_CHECKSUM_TEMPLATES = ("{}", 'key = "{}"', "commit {}", "/files/{}/")
_VALUE_ONLY_TEMPLATES = ("{}",) * 5

_TOPICS = (
    _Topic(
        "email",
        (
            "W@W.com",
            "W.W##@W.W.org",
            "Wé@W.de",
            "W @ W.net",
            "W[@]W[.]com",
            "W@W dot com",
        ),
        _EMAIL_TEMPLATES,
    ),
    _Topic(
        "email",
        ("W [at] W [dot] com", "W.W(at)W.org", "W (at) W (dot) net", "W[AT]W[DOT]fr"),
        _EMAIL_TEMPLATES,
    ),
    _Topic("email", ("W at W dot com", "W.W at W dot W dot org"), _EMAIL_TEMPLATES[2:]),
    _Topic(
        None,
        (
            "W@#.#.#",
            "W@W",
            "W @ W",
            "## @ #.##",
            "W@#x.png",
            "W at the dot com",
            "W at W.W dot W",
        ),
    ),
    _Topic(
        "ip",
        ("O.O.O.O", "O[.]O[.]O[.]O", "O.O.O[.]O", "O(.)O(.)O(.)O"),
        _NETWORK_TEMPLATES,
    ),
    _Topic(
        "ip",
        (
            "2001:db8:HHHH:HHH:HHHH:HH:HHHH:HHHH",
            "2001:db8::HHHH:HHH",
            "fe80::HHHH:HHH:H",
        ),
        _NETWORK_TEMPLATES,
    ),
    _Topic(
        None,
        (
            "1#:3#:4#",
            "#:2#:5#",
            "HH:HH:HH:HH:HH:HH",
            "#:#:#",
            "O.9##.O.O",
            "4##.O.O.7##",
            "#.#.##.#.#.#",
        ),
    ),
    _Topic(
        "card",
        ("4##############L", "4###########L", "37## ###### ####L"),
        _CARD_TEMPLATES + _VALUE_ONLY_TEMPLATES,
    ),
    _Topic(
        "card",
        ("4###.####.####.###L", "5### - #### - #### - ###L", "6011/####/####/###L"),
        _CARD_TEMPLATES + _VALUE_ONLY_TEMPLATES,
    ),
    _Topic(
        "card",
        ("4###############", "5### #### #### ####", "4###-####-####-####"),
        _CARD_TEMPLATES,
    ),
    _Topic(
        None,
        ("#" * 13, "#" * 16, "#" * 18, "####-####-####", "#### #### #### ####"),
        _REFERENCE_TEMPLATES + _VALUE_ONLY_TEMPLATES,
    ),
    _Topic(
        "phone",
        ("(N##) N##-####", "N##-N##-####", "N##.N##.####", "+1 (###) ###-####"),
        _PHONE_TEMPLATES + _VALUE_ONLY_TEMPLATES,
    ),
    _Topic(
        "phone",
        ("+NN ## ### ####", "+NN ###/######", "0N ## ## ## ##", "(0N#) #### ####"),
        _PHONE_TEMPLATES + _VALUE_ONLY_TEMPLATES,
    ),
    _Topic(
        "phone",
        ("N##-####", "N#########", "0N#/#######", "0N### ######", "+NN ######"),
        _PHONE_TEMPLATES,
    ),
    _Topic(
        None,
        ("N##-N##-####", "N#########", "N##-####", "##-######", "978-#-###-#####-#"),
        _REFERENCE_TEMPLATES,
    ),
    _Topic(
        None,
        ("20##-0#-1#", "1#.0#.19##", "0#/2#/20##", "20##-1#-2# 1#:3#"),
        ("{}", "on {}", "date: {}", "{}."),
    ),
    _Topic(
        None,
        (
            "19##-20##",
            "(19##-20##)",
            "19## 19## 20## 20##",
            "##.######",
            "# ## # ### ## #",
        ),
    ),
    _Topic(
        None,
        ("N ### ###", "N##.###.###", "N######", "N#######.##", "N#########"),
        _AMOUNT_TEMPLATES,
    ),
    _Topic(
        None,
        ("H" * 32, "HHHHa#######bHHHH", "#########cHHHHHHH", "HHe##############aHH"),
        _CHECKSUM_TEMPLATES,
    ),
)


def generate_synthetic_annotations(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` snippets with the ``text`` and ``spans`` columns expected by `fit_personal_data_model`."""
    rng = random.Random(seed)
    snippets = json.dumps(
        [_generate_snippet(_TOPICS[i % len(_TOPICS)], rng) for i in range(count)]
    )
    schema = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(snippets), schema))
    )


def _generate_snippet(topic: _Topic, rng: random.Random) -> dict:
    prefix, suffix = rng.choice(topic.frames).split("{}")
    left_context = _fill_template("W " * rng.randrange(6), rng) + prefix
    value = _fill_template(rng.choice(topic.formats), rng)
    spans = (
        [
            {
                "kind": topic.kind,
                "start": len(left_context),
                "end": len(left_context) + len(value),
            }
        ]
        if topic.kind
        else []
    )
    return {
        "text": left_context
        + value
        + suffix
        + _fill_template(" W" * rng.randrange(4), rng),
        "spans": spans,
    }


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice("0123456789"),
        "N": lambda: rng.choice("23456789"),
        "H": lambda: rng.choice("0123456789abcdef"),
        "O": lambda: str(rng.randrange(256)),
        "W": lambda: "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))),
    }
    value = re.sub("[#NHW]|O(?!T)", lambda match: generators[match[0]](), template)
    return value[:-1] + _luhn_check_digit(value) if value.endswith("L") else value


def _luhn_check_digit(number: str) -> str:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", number))]
    return str(
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )
