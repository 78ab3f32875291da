"""Regex detectors for candidate PII spans, and the weak labelers that vote on them.

A labeler takes a candidate's ``kind``, its ``value`` and the text just ``before`` it, and votes 1 (PII), -1
(not PII) or 0 (abstain). Quantifiers are possessive and matches start only at the beginning of a character run,
so a very long word or number is matched in linear time without overflowing the stack.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemill.llm.columns import let

PII_KINDS = ("email", "ip", "card", "phone", "id_number", "secret", "name", "address")

# Gazetteers: common given names, street types, top-level domains, and prefixes of card numbers,
# international phone numbers, routable IPv6 addresses and access keys.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Chen Claire Daniel David Elena Elizabeth Emily
    Emma Fatima Francisco Hans Helen Isabel Ivan James Jane Javier Jean Jennifer Jessica John Jorge Jose Joseph Juan
    Julia Karen Klaus Laura Linda Luis Lukas Manuel Maria Marie Martin Mary Matthew Michael Michel Mohammed Nathalie
    Nicolas Olga Patricia Paul Pedro Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Wei
    William Wolfgang Yuki
""".split()
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way".split()
TOP_LEVEL_DOMAINS = "au br ca ch cn com de edu es eu fr gov in info io it jp net nl org ru uk us".split()
CARD_PREFIXES = "22 23 24 25 26 27 34 35 37 4 51 52 53 54 55 6011 62 65".split()
COUNTRY_CODES = "1 7 31 33 34 39 41 44 49 52 55 61 81 86 91".split()
IPV6_PREFIXES = "2001 24 26 28 2a0 fe80".split()
KEY_PREFIXES = "AIza AKIA ASIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()

# Context keywords that typically precede each kind of PII, and negative keywords that precede non-PII lookalikes.
TITLES = "Mr Mrs Ms Miss Dr Prof Dear Herr Frau Madame Monsieur Sr Sra".split()
CONTEXT_KEYWORDS = {
    "email": "e-?mail mail contact write reach".split(),
    "ip": "ip ipv4 ipv6 address host client server login".split(),
    "card": "card visa mastercard amex credit debit".split(),
    "phone": "call phone tel telephone mobile cell fax dial".split(),
    "id_number": "ssn social taxpayer passport".split(),
    "secret": "token password passwd pwd secret key apikey bearer".split(),
    "name": [*TITLES, "name", "named", "signed", "sincerely", "regards"],
    "address": "address lives? living resides ship deliver".split(),
}
NEGATIVE_KEYWORDS = "build checksum commit digest hash invoice isbn md5 order release serial sha1 sha256 sku version".split()

_TOKEN_START = r"(?<![\w.+-])"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
# A Base64 key, a long alphanumeric token, and a short one on the right-hand side of an assignment.
_SECRET_PATTERNS = (
    r"(?<![\w/+.:-])(?=[A-Za-z\d][A-Za-z\d/+]{31})(?=[A-Za-z/+]*+\d)(?=[a-z\d/+]*+[A-Z])[A-Za-z\d/+]++(?![\w-])",
    r"(?<![\w-])(?=[\w-]{16})(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]++",
    r"""(?<!\w)(?<=[:=][ "']|[:=] ["']|=)(?=[A-Za-z]*+\d)(?=\d*+[A-Za-z])[\w!#$%&*@]{6,15}+(?![\w!#$%&*@-])""",
)


class SpanDetector(NamedTuple):
    """A regex ``pattern`` for candidate spans, with a cheap ``hint`` regex to prefilter the texts to search.

    Matches of a strict detector that pass validation are accepted regardless of the labelers' votes.
    """

    kind: str
    pattern: str
    hint: str
    is_strict: bool = False


DETECTORS = (
    SpanDetector(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        True,
    ),
    SpanDetector("ip", r"(?<!\d)\d++\.\d++\.\d++\.\d++", r"\.\d", True),
    SpanDetector("card", r"\d(?:[ -]?\d)++", r"\d", True),
    SpanDetector("phone", r"\+\d[ ().\d-]+\d", r"\+", True),
    SpanDetector(
        "email",
        _TOKEN_START
        + r"[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        r"[\[(]at",
    ),
    SpanDetector(
        "ip", r"(?<![\w:])(?:\p{XDigit}{1,4}+::?){2,7}+\p{XDigit}{1,4}+(?![\w:])", ":"
    ),
    SpanDetector(
        "card",
        _TOKEN_START
        + r"(?:\d{13,19}+|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
        r"\d{4}",
    ),
    SpanDetector(
        "phone",
        _TOKEN_START + r"(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{4}(?![\w-])",
        r"\d{4}",
    ),
    SpanDetector("id_number", _TOKEN_START + r"\d{3}-\d{2}-\d{4}(?![\w-])", r"-\d"),
    SpanDetector("secret", "|".join(_SECRET_PATTERNS), r"\d"),
    SpanDetector(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{'|'.join(TITLES)}) ){_CAPITALISED_WORD} {_CAPITALISED_WORD}",
        " ",
    ),
    SpanDetector(
        "address", _TOKEN_START + rf"\d{{1,5}}+(?: {_CAPITALISED_WORD}){{2,4}}+", r"\d "
    ),
)


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _by_kind(kind: Column, cases: Mapping[str, Column]) -> Column:
    return F.coalesce(*(F.when(kind == name, case) for name, case in cases.items()))


def _encode_vote(vote: Column) -> Column:
    """Encode true, false and null as 1, -1 and 0."""
    return F.coalesce(2 * vote.cast("int") - 1, F.lit(0))


def _true_or_abstain(condition: Column) -> Column:
    return F.when(condition, True)


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def is_valid_match(kind: Column, value: Column) -> Column:
    """Validate a strict match: IP octets up to 255, 16 to 19 card digits passing Luhn, or 8 to 15 phone digits."""
    digits = F.regexp_replace(value, r"\D", "")
    checks = {
        "email": F.lit(True),
        "ip": F.forall(
            F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
        ),
        "card": let(
            digits,
            lambda number: F.when(
                F.length(number).between(16, 19), _passes_luhn(number)
            ).otherwise(False),
        ),
        "phone": F.length(digits).between(8, 15),
    }
    return F.coalesce(_by_kind(kind, checks), F.lit(False))


def labeler_votes(
    kind: Column, value: Column, before: Column, is_strict: Column, is_valid: Column
) -> dict[str, Column]:
    """Return each labeler's vote on a candidate, keyed by labeler name. Gazetteers abstain on unlisted values."""
    format_checks = {
        "email": F.lit(True),
        "ip": value.rlike(r"::|^(?:\w+:){7}"),
        "card": _true_or_abstain(value.rlike(r"[ -]|^\d{15,16}$")),
        "phone": _true_or_abstain(value.rlike(r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]")),
        "id_number": ~value.rlike(r"^(?:000|666|9)|-00-|0000$"),
        "secret": F.when(value.rlike(r"[a-z]{3}[_-][a-z]{3}.*[_-]"), False).when(
            value.rlike(r"[^_-]{16}"), True
        ),
        "name": F.when(value.rlike(r"^(\S++) \1$"), False),
    }
    gazetteer_matches = {
        "email": _true_or_abstain(
            value.rlike(rf"(?i)\W{_regex_alternation(TOP_LEVEL_DOMAINS)}$")
        ),
        "ip": _true_or_abstain(
            value.rlike(rf"(?i)^{_regex_alternation(IPV6_PREFIXES)}\w*+:")
        ),
        "card": _true_or_abstain(
            value.rlike(rf"^{_regex_alternation(CARD_PREFIXES)}(?:[ -]?\d){{11,18}}$")
        ),
        "phone": _true_or_abstain(
            value.rlike(rf"^\+{_regex_alternation(COUNTRY_CODES)}")
        ),
        "secret": _true_or_abstain(value.rlike(f"^{_regex_alternation(KEY_PREFIXES)}")),
        "name": _true_or_abstain(F.substring_index(value, " ", 1).isin(GIVEN_NAMES)),
        "address": _true_or_abstain(
            value.rlike(rf" {_regex_alternation(STREET_TYPES)}\b")
        ),
    }
    context_matches = {
        name: before.rlike(_preceding_keyword_pattern(words))
        for name, words in CONTEXT_KEYWORDS.items()
    }
    luhn_check = F.when(
        kind == "card", _passes_luhn(F.regexp_replace(value, r"\D", ""))
    )
    return {
        "form": _encode_vote(F.when(~is_strict, _by_kind(kind, format_checks))),
        "check": _encode_vote(F.when(is_strict, is_valid).otherwise(luhn_check)),
        "gazetteer": _encode_vote(_by_kind(kind, gazetteer_matches)),
        "cue": _encode_vote(_true_or_abstain(_by_kind(kind, context_matches))),
        "counter_cue": -before.rlike(
            _preceding_keyword_pattern(NEGATIVE_KEYWORDS)
        ).cast("int"),
    }


def _preceding_keyword_pattern(words: list[str]) -> str:
    """Build a regex that matches when any of ``words`` is among the last three words of a text."""
    return rf"(?i)(?<![a-z]){_regex_alternation(words)}(?:\W++\w++){{0,2}}\W*+\z"
