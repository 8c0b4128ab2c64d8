"""Regex rules and candidate patterns for PII detection, and the features used to classify candidates.

Patterns are Java regular expressions. They match only from the start of a character run and use
possessive quantifiers, so long runs of letters or digits take linear time and cannot overflow the stack.
Conditions and features are SQL expressions over ``found``, a struct holding a match's ``kind`` and
``value``, its extracted ``digits``, and a short context ``before`` and ``after`` it.
"""

from dataclasses import dataclass

ENTITY_TYPES = ("email", "ip", "card", "phone")

_OBFUSCATED_AT = r"(?i: ?[\[(]at[\])] ?| at )"

# Cheap prefilters on the full ``text``. A pattern runs only on texts that pass its prefilter, so the
# prefilter must accept every text that the pattern can match.
PREFILTER_FLAGS = {
    "has_at": "contains(text, '@')",
    "has_digit": "text rlike '[0-9]'",
    "has_colon": "contains(text, ':')",
    "has_spelled_at": f"text rlike r'{_OBFUSCATED_AT}'",
}


@dataclass(frozen=True)
class Pattern:
    """Detects spans of one ``kind``: the leftmost non-overlapping matches of ``regex`` that satisfy ``condition``."""

    kind: str
    needs: str
    regex: str
    condition: str = "true"


# Luhn checksum. '0246813579' maps each digit d to the digit sum of 2 * d.
_PASSES_LUHN = """if(length(found.digits) between 1 and 19, aggregate(sequence(1, length(found.digits)), 0,
    (total, place) -> total + int(translate(substring(found.digits, -place, 1),
        '0123456789', if(place % 2 = 0, '0246813579', '0123456789')))) % 10 = 0, false)"""
_IS_CARD_NUMBER = f"length(found.digits) between 14 and 19 and {_PASSES_LUHN}"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HAS_FOUR_OCTETS = f"found.value rlike '^{_OCTET}([^0-9]+{_OCTET}){{3}}$'"

# High-precision rules. Their matches are always reported.
RULES = (
    Pattern(
        "email",
        "has_at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Pattern(
        "ip",
        "has_digit",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _HAS_FOUR_OCTETS,
    ),
    Pattern("card", "has_digit", r"[0-9](?:[ -]?[0-9])++", _IS_CARD_NUMBER),
    Pattern(
        "phone",
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(found.digits) between 10 and 15",
    ),
)

_MAILBOX = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+"
_DOMAIN_LABEL = r"[\p{L}0-9-]{1,63}+"
_DOT = r"(?:\.| ?[\[(](?i:dot|\.)[\])] ?| (?i:dot) )"

# High-recall patterns. Their matches overlap and include many false positives, so the model selects among them.
CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        "has_at",
        rf"{_MAILBOX}(?:@| @ |\[@\]){_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL}){{0,5}}+",
    ),
    Pattern(
        "email",
        "has_spelled_at",
        rf"{_MAILBOX}{_OBFUSCATED_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL}){{1,5}}+",
    ),
    Pattern(
        "ip",
        "has_digit",
        r"[0-9](?<![0-9]{2})[0-9]{0,2}+(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}+){3}",
    ),
    Pattern(
        "ip",
        "has_colon",
        r"[0-9A-Fa-f](?<![\w:].)[0-9A-Fa-f]{0,3}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+",
    ),
    Pattern("card", "has_digit", r"[0-9](?<![0-9]{2})[0-9]{12,18}+(?![0-9])"),
    Pattern(
        "card",
        "has_digit",
        r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ ./_-]{1,3}[0-9]{4,6}+){2,3}+(?![0-9])",
    ),
    Pattern(
        "phone",
        "has_digit",
        r"[+(0-9](?<![0-9]{2})(?:[ ()./-]{0,2}+[0-9]){6,15}(?![0-9])",
    ),
    Pattern(
        "phone",
        "has_digit",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
)


def _preceded_by(keywords: str) -> str:
    return rf"found.before rlike r'(?iU)\b({keywords})\b'"


FEATURES = {
    **{
        f"is_{entity_type}": f"found.kind = {index}"
        for index, entity_type in enumerate(ENTITY_TYPES)
    },
    "length": "length(found.value)",
    "digits": "length(found.digits)",
    "first_digit": "ascii(found.digits)",
    "digit_groups": "regexp_count(found.value, '[0-9]+')",
    "first_group": "length(regexp_extract(found.value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(found.value, '[0-9]*$', 0))",
    "letters": r"regexp_count(found.value, r'\p{L}')",
    "dots": r"regexp_count(found.value, r'\.')",
    "dashes": "regexp_count(found.value, '-')",
    "spaces": "regexp_count(found.value, ' ')",
    "colons": "regexp_count(found.value, ':')",
    "has_double_colon": "contains(found.value, '::')",
    "has_brackets": r"found.value rlike r'[\[(].*[\])]'",
    "has_at_sign": "contains(found.value, '@')",
    "has_plus": "startswith(found.value, '+')",
    "passes_luhn": _PASSES_LUHN,
    "has_four_octets": _HAS_FOUR_OCTETS,
    "has_year": r"found.value rlike r'\b(19|20)[0-9]{2}\b'",
    "has_domain_ending": r"found.value rlike r'(?i)(\.|dot)[\])]? ?(com|org|net|edu|gov|info|[a-z]{2})$'",
    "continues_left": r"found.before rlike r'([\w/=#$-]|[0-9][.,:])\z'",
    "continues_right": r"found.after rlike r'^([\w/]|[.,:-][0-9])'",
    "follows_mail_word": _preceded_by(
        "e-?mail|mail|write|contact|reach|courriel|correo"
    ),
    "follows_phone_word": _preceded_by(
        "call|phone|tel|mobile|cell|fax|dial|telefon|téléphone|teléfono"
    ),
    "follows_card_word": _preceded_by(
        "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta"
    ),
    "follows_network_word": _preceded_by("ip|ipv6|host|server|client|address|login"),
    "follows_reference_word": _preceded_by(
        "order|invoice|isbn|serial|tracking|version|build|ref|id|sku|ticket|total|date"
    ),
    "precedes_unit": r"found.after rlike r'(?i)^ ?(%|(usd|eur|km|kg|ms|bytes|people|views)\b)'",
}
