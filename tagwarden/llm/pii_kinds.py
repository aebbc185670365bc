"""Detection patterns, normalisation rules and surrogate generators for each kind of PII."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwarden.llm import pii_names
from tagwarden.llm.frames import let


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabets by character class. The first matching class applies; unmatched characters are unchanged.
_DIGITS = {r"\p{N}": string.digits}
_HEX = {**_DIGITS, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}
_ASCII = {**_DIGITS, "[a-z]": string.ascii_lowercase, "[A-Z]": string.ascii_uppercase}
_ANY_SCRIPT = {
    **_ASCII,
    r"\p{IsGreek}": _char_range("α", "ρ"),
    r"\p{IsCyrillic}": _char_range("а", "я"),
    r"\p{IsHebrew}": _char_range("\N{HEBREW LETTER ALEF}", "\N{HEBREW LETTER TAV}"),
    r"\p{IsArabic}": _char_range("\N{ARABIC LETTER ALEF}", "\N{ARABIC LETTER GHAIN}"),
    r"\p{IsHan}": _char_range("一", "丿"),
    r"\p{L}": string.ascii_lowercase,
}

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_KEY_PREFIX = "AKIA|ASIA|gh[opsru]_|sk-|xox[abprs]-"
_SECRET_LABEL = (
    "(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)[\"']? ?[=:] ?[\"']?"
)
_NO_DIGIT = "(?![0-9])"
_END = r"(?![\p{LC}\p{N}])"
# Cased and uncased letters cannot mix at either end of an address, which delimits it in text without spaces.
_MAILBOX = (
    r"(?:[\p{LC}\p{N}][\p{LC}\p{N}._%+-]{0,63}+|\p{Lo}[\p{Lo}\p{Lm}\p{M}._%+-]{0,20}+)"
)
_DOMAIN = r"(?:[\p{L}\p{N}-]{1,63}+\.){1,8}(?:\p{LC}{2,63}|\p{L}{2,63})"
_SAME_WIDTH_ATTEMPTS = 8


class PiiKind(NamedTuple):
    """Rules for one kind of PII. A mention's body is replaced; its prefix (`lead`) and suffix (`tail`) are preserved.

    `identity` normalises a body to the canonical form shared by all mentions of an entity. `propose` generates
    a candidate surrogate in canonical form from an identity, a keyed digest and an attempt number. `restyle`
    formats that surrogate to match the original body.
    """

    pattern: str | None
    identity: Callable[[Column], Column]
    propose: Callable[[Column, Column, Column], Column]
    restyle: Callable[[Column, Column], Column]
    lead: str | None = None
    tail: str | None = None


def _split_chars(text: Column) -> Column:
    return F.split(text, "")


def _substitute_chars(
    text: Column, digest: Column, alphabets: Mapping[str, str]
) -> Column:
    def substitute_char(char: Column, index: Column) -> Column:
        char_hash = F.xxhash64(digest, index)
        cases = (
            F.when(
                char.rlike(pattern),
                F.substr(
                    F.lit(alphabet),
                    F.pmod(char_hash, F.lit(len(alphabet))) + 1,
                    F.lit(1),
                ),
            )
            for pattern, alphabet in alphabets.items()
        )
        return F.coalesce(*cases, char)

    return F.array_join(F.transform(_split_chars(text), substitute_char), "")


def _strip_separators(body: Column) -> Column:
    return F.regexp_replace(body, "[^0-9A-Za-z]", "")


def _restore_separators(identity: Column, body: Column) -> Column:
    separators = F.split(body, "[0-9A-Za-z]")
    return F.array_join(
        F.zip_with(
            separators,
            _split_chars(identity),
            lambda sep, char: F.concat_ws("", sep, char),
        ),
        "",
    )


def _restore_case(identity: Column, body: Column) -> Column:
    def match_case(new_char: Column, old_char: Column) -> Column:
        return F.when(old_char != F.lower(old_char), F.upper(new_char)).otherwise(
            new_char
        )

    return F.array_join(
        F.zip_with(_split_chars(identity), _split_chars(body), match_case), ""
    )


def _generate_email(address: Column, digest: Column, _: Column) -> Column:
    """Generate an email address with the original top-level domain."""
    tld = F.substring_index(address, ".", -1)
    return F.concat(
        _substitute_chars(
            F.left(address, F.length(address) - F.length(tld)), digest, _ANY_SCRIPT
        ),
        tld,
    )


def _generate_secret(secret: Column, digest: Column, _: Column) -> Column:
    is_hex = secret.rlike(r"\A[0-9A-Fa-f]+\z")
    return F.when(is_hex, _substitute_chars(secret, digest, _HEX)).otherwise(
        _substitute_chars(secret, digest, _ASCII)
    )


def _number(digits: Column, digest: Column, _: Column) -> Column:
    """Generate a number of the same length starting with a digit from 2 to 8, which no numbering plan reserves."""
    first_digit = F.pmod(F.xxhash64(digest), F.lit(7)) + 2
    return F.concat(
        first_digit.cast("string"),
        _substitute_chars(F.substr(digits, F.lit(2)), digest, _DIGITS),
    )


def _generate_card_number(number: Column, digest: Column, _: Column) -> Column:
    """Generate a card number with the original two-digit network prefix and a valid Luhn check digit."""

    def append_check_digit(digits: Column) -> Column:
        def luhn_value(digit: Column, index: Column) -> Column:
            return (
                F.when(index % 2 == 0, F.translate(digit, string.digits, "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        total = F.aggregate(
            F.transform(_split_chars(F.reverse(digits)), luhn_value),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))

    middle_digits = _substitute_chars(
        F.substr(number, F.lit(3), F.length(number) - 3), digest, _DIGITS
    )
    return let(F.concat(F.left(number, F.lit(2)), middle_digits), append_check_digit)


def _generate_iban(number: Column, digest: Column, _: Column) -> Column:
    """Generate an IBAN with the original country code and valid check digits."""
    country_code = F.left(number, F.lit(2))

    def build_iban(account: Column) -> Column:
        def update_mod97(acc: Column, char: Column) -> Column:
            return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

        remainder = F.aggregate(
            _split_chars(F.concat(account, country_code, F.lit("00"))),
            F.lit(0),
            update_mod97,
        )
        return F.concat(
            country_code, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return let(
        _substitute_chars(F.substr(number, F.lit(5)), digest, _ASCII), build_iban
    )


def _generate_ipv4(address: Column, digest: Column, attempt: Column) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count until the same-width attempts are exhausted."""

    def generate_octet(octet: Column, index: Column) -> Column:
        width = F.when(attempt < _SAME_WIDTH_ATTEMPTS, F.length(octet)).otherwise(0)
        min_value = F.lit([0, 1, 10, 100])[width]
        num_values = F.lit([256, 9, 90, 155])[width]
        return (min_value + F.pmod(F.xxhash64(digest, index), num_values)).cast(
            "string"
        )

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _match_capitalisation(name: Column, body: Column) -> Column:
    return F.when(body == F.upper(body), F.upper(name)).otherwise(F.initcap(name))


def _name(role: str) -> PiiKind:
    tail = pii_names.GENDER_ENDING if role == "family" else None
    return PiiKind(
        None,
        F.lower,
        partial(pii_names.made_up_name, role),
        _match_capitalisation,
        tail=tail,
    )


# If two patterns match at the same position, the first takes precedence. Names have no fixed pattern; see `pii_names`.
KINDS = {
    "email": PiiKind(f"{_MAILBOX}@{_DOMAIN}", F.lower, _generate_email, _restore_case),
    "secret": PiiKind(
        rf"(?:{_KEY_PREFIX})[0-9A-Za-z][0-9A-Za-z-]{{15,}}+"
        rf"|{_SECRET_LABEL}(?=[A-Za-z_+/=-]{{0,255}}+[0-9])[0-9A-Za-z_+/=-]{{8,}}+",
        lambda body: body,
        _generate_secret,
        lambda identity, _: identity,
        lead=f"(?:{_SECRET_LABEL})?(?:{_KEY_PREFIX})?",
    ),
    "iban": PiiKind(
        rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[0-9A-Z]{{4}}){{3,7}}(?: ?[0-9]{{1,3}})?{_END}",
        _strip_separators,
        _generate_iban,
        _restore_separators,
    ),
    "card": PiiKind(
        rf"(?:[0-9]{{4}}(?:[0-9]{{12}}|(?: [0-9]{{4}}){{3}}|(?:-[0-9]{{4}}){{3}})"
        rf"|3[47][0-9]{{2}}[ -]?[0-9]{{6}}[ -]?[0-9]{{5}}){_NO_DIGIT}",
        _strip_separators,
        _generate_card_number,
        _restore_separators,
    ),
    "ssn": PiiKind(
        rf"[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_NO_DIGIT}",
        _strip_separators,
        _number,
        _restore_separators,
    ),
    "ipv4": PiiKind(
        rf"(?<![0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])",
        lambda body: body,
        _generate_ipv4,
        lambda identity, _: identity,
    ),
    "ipv6": PiiKind(
        rf"{_HEXTET}:(?:(?:{_HEXTET}:){{6}}{_HEXTET}|(?:{_HEXTET}:){{1,5}}(?::{_HEXTET}){{1,5}}){_END}",
        F.lower,
        lambda address, digest, _: _substitute_chars(address, digest, _HEX),
        _restore_case,
    ),
    "phone": PiiKind(
        r"(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        rf"|\+[0-9]{{1,3}}(?:[ .-]?\([0-9]{{1,4}}\))?(?:[ .-]?[0-9]){{6,12}}){_NO_DIGIT}",
        _strip_separators,
        _number,
        _restore_separators,
        lead=r"\+[17]|\+[0-9]{2}|1(?=[ .(-])",
    ),
    **{f"{role}_name": _name(role) for role in pii_names.ROLES},
}
