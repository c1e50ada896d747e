"""The kinds of personal data: what they look like, and what speaks for or against a possible one.

Patterns are Java's. They are possessive and start only at the beginning of a run, so that they take linear
time and no stack however long a run of letters or digits is.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)

from tallyfall.llm.regex_spans import bind

Test = Callable[[Column], Column]

# Gazetteers: common top-level domains, card issuer prefixes, country calling codes, well-known
# API key prefixes, and known non-personal values of each kind.
_TOP_LEVEL_DOMAINS = "at au be br ca ch cn co com de edu es eu fr gov in info io it jp mx net nl org pl ru se uk us"
_CARD_ISSUER_PREFIXES = (
    "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 6011 62 64 65"
)
_CALLING_CODES = "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 64 65 81 82 86 90 91"
_API_KEY_PREFIXES = (
    "AIza AKIA ASIA ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
)
_ROLE_MAILBOXES = "abuse donotreply info no-reply noreply postmaster webmaster"
_RESERVED_IP_PREFIXES = "0. 10. 127. 169.254. 192.168. 255. fe80:"

# Context words indicating that the following number or code is not PII.
NON_PII_CUES = "build checksum commit digest doi hash invoice isbn md5 order release serial sha sha1 sha256 version"

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT_PATTERN = r"(?:@| ?[\[(]at[\])] ?)"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?)"


def regex_alternation(literals: str) -> str:
    """Build a regex that matches any of the space-separated literals."""
    return "(?:" + "|".join(rf"\Q{entry}\E" for entry in literals.split()) + ")"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0)
    return (
        aggregate(
            transform(reversed_digits, apply_luhn_weight),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _make_card_validator(min_digits: int) -> Test:
    def is_valid(digits: Column) -> Column:
        return when(
            length(digits).between(min_digits, 19), _passes_luhn(digits)
        ).otherwise(False)

    return lambda value: bind(_extract_digits(value), is_valid)


def _has_valid_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _make_regex_validator(pattern: str) -> Test:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` that passes ``valid`` is personal data, whatever else speaks against it."""

    kind: str
    hint: str
    pattern: str
    valid: Test


@dataclass(frozen=True)
class Candidate:
    """Matches of ``pattern`` may be personal data; the other fields are what the labelers go by.

    ``hint`` is a short pattern that any text with a match has. ``usual`` is how the kind is normally
    written, ``listed`` and ``impersonal`` look a value up in gazetteers, and ``cues`` are words that announce one.
    """

    kind: str
    hint: str
    pattern: str
    valid: Test
    usual: str
    listed: str | None
    impersonal: str
    cues: str


RULES = (
    Rule(
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    Rule(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _make_regex_validator(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    Rule("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _make_card_validator(16)),
    Rule("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _has_valid_phone_length),
)

CANDIDATES = (
    Candidate(
        "email",
        hint=r"@|[\[(]at",
        pattern=rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]++{_AT_PATTERN}[\p{{L}}0-9-]++(?:{_DOT_PATTERN}[\p{{L}}0-9-]++)++",
        valid=_make_regex_validator(
            r"^[^.].*[^\p{L}0-9-](?!(?:gif|jpe?g|png|svg)$)\p{L}{2,24}$"
        ),
        usual=r"^[\p{L}0-9._+-]{1,64}@",
        listed=rf"(?i)\W{regex_alternation(_TOP_LEVEL_DOMAINS)}$",
        impersonal=rf"(?i)^{regex_alternation(_ROLE_MAILBOXES)}{_AT_PATTERN}",
        cues="contact correo courriel e-mail email kontakt mail mailto write",
    ),
    Candidate(
        "ip",
        hint=r"[.:]\p{XDigit}",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}+|(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        valid=_make_regex_validator(
            rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$|^(?:\w+:){{7}}\w+$|^(?!.*::.*::).*::"
        ),
        usual=r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$|^[23]\p{XDigit}{3}:",
        listed=None,
        impersonal=rf"(?i)^{regex_alternation(_RESERVED_IP_PREFIXES)}",
        cues="address adresse client host ip ipv4 ipv6 login server",
    ),
    Candidate(
        "card",
        hint="[0-9]{4}",
        pattern=r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])",
        valid=_make_card_validator(13),
        usual=r"^(?:[0-9]\D?){15,16}$",
        listed=rf"^{regex_alternation(_CARD_ISSUER_PREFIXES)}",
        impersonal=r"^([0-9])(?:\D?\1)++$",
        cues="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    ),
    Candidate(
        "phone",
        hint="[0-9][ .-][0-9]",
        pattern=r"(?<![\w+])(?<![0-9][.-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{4}(?![.-]?[0-9])",
        valid=_has_valid_phone_length,
        usual=r"^[+(0]|^[0-9]{3}([.-])[0-9]{3}\1",
        listed=rf"^\+{regex_alternation(_CALLING_CODES)}",
        impersonal=r"^\D?([0-9])(?:\D*+\1)++$",
        cues="anrufen appelez call cell fax llame mobile phone tel telefon teléfono téléphone",
    ),
    Candidate(
        "ssn",
        hint="-[0-9]",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        valid=_make_regex_validator(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
        usual="^[0-8]",
        listed=None,
        impersonal=r"^123-45-6789$|^([0-9])(?:-?\1)++$",
        cues="security social ssn taxpayer",
    ),
    Candidate(
        "secret",
        hint="[0-9][A-Za-z]|[A-Za-z_-][0-9]",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        valid=lambda value: regexp_count(value, lit("[0-9][A-Za-z]|[A-Za-z][0-9]"))
        >= 2,
        usual=r"^(?:\p{XDigit}{32,}+|[A-Z0-9]{20}|[\w-]{0,12}[_-][A-Za-z0-9]{20,}+)$",
        listed=rf"^{regex_alternation(_API_KEY_PREFIXES)}",
        impersonal=r"(?i)^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$|placeholder|xxxx",
        cues="api_key apikey auth bearer credential key passwd password secret token",
    ),
)

# The order in which spans are reported.
KINDS = tuple(candidate.kind for candidate in CANDIDATES)
