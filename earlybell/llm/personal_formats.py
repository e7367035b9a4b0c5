"""PII format definitions: how each kind of value is detected, validated and mapped to another valid value."""

from __future__ import annotations

import ipaddress
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache
from string import digits as DIGITS

from earlybell.llm.feistel import Permutation

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Number of trailing digits that identify a phone number, with or without a country code.
_PHONE_DIGITS = 9

# Permuting a string takes quadratic time in its length, so longer strings are permuted in blocks.
_BLOCK_CHARACTERS = 512


@dataclass(frozen=True)
class PiiFormat:
    """``pattern`` captures candidates in its ``value`` group; ``step`` permutes a superset of the valid values."""

    pattern: re.Pattern[str]
    is_valid: Callable[[str], object]
    step: Callable[[str, Permutation], str]

    def pseudonym(self, value: str, permutation: Permutation) -> str:
        """Apply ``step`` until the result is valid (cycle walking), which gives a permutation of the valid values."""
        while not self.is_valid(value := self.step(value, permutation)):
            pass
        return value


def _standalone_pattern(value: str) -> re.Pattern[str]:
    """Compile a regex that matches ``value`` only when it is not part of a word or a longer number."""
    return re.compile(
        rf"(?<!\w)(?<!\d[.\-/])(?P<value>{value})(?!\w|[.\-/]\d)", re.ASCII
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    replacements = iter(digits)
    return re.sub("[0-9]", lambda _: next(replacements), value)


def _permute_digits(
    value: str, permutation: Permutation, domain: str, first: int = 0
) -> str:
    digits = _extract_digits(value)
    permuted = permutation.of_string(
        digits[first:], [DIGITS] * len(digits[first:]), domain
    )
    return _replace_digits(value, digits[:first] + permuted)


@cache
def _character_alphabet(character: str) -> str:
    """Return the same-case letters, or the digits, in the character's block of 128 code points."""
    if not character.isalnum():
        return character
    block = ord(character) // 128 * 128
    category = unicodedata.category(character)
    return "".join(
        other
        for other in map(chr, range(block, block + 128))
        if unicodedata.category(other) == category
    )


def _permute_characters(value: str, permutation: Permutation, domain: str) -> str:
    return permutation.of_string(
        value, [_character_alphabet(character) for character in value], domain
    )


def _permute_keeping_hex(value: str, permutation: Permutation) -> str:
    """Permute a string in blocks, preserving character classes so that hex stays hex.

    Each block is chained to the previous block's pseudonym, which hides repeated blocks.
    """
    classes = (
        DIGITS,
        "abcdef",
        "ABCDEF",
        "ghijklmnopqrstuvwxyz",
        "GHIJKLMNOPQRSTUVWXYZ",
    )
    permuted, domain = [], "hex"
    for start in range(0, len(value), _BLOCK_CHARACTERS):
        block = value[start : start + _BLOCK_CHARACTERS]
        alphabets = [
            next((charset for charset in classes if character in charset), character)
            for character in block
        ]
        permuted.append(permutation.of_string(block, alphabets, domain))
        domain = f"hex after {block if permutation.backwards else permuted[-1]}"
    return "".join(permuted)


def _permute_email(value: str, permutation: Permutation) -> str:
    """Permute an email address, mapping each domain consistently and preserving the top-level domain."""
    mailbox, domain = value.split("@")
    name, tld = domain.rsplit(".", 1)
    new_name = _permute_characters(name, permutation, "mail domain")
    plain_name = new_name if permutation.backwards else name
    return f"{_permute_characters(mailbox, permutation, f'mailbox at {plain_name}.{tld}'.lower())}@{new_name}.{tld}"


def _luhn_remainder(value: str) -> int:
    weighted = (
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(reversed(_extract_digits(value)))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10


def _permute_card(value: str, permutation: Permutation) -> str:
    """Permute a card number, preserving the industry identifier (first digit) and Luhn remainder, valid or not."""
    body = _permute_digits(
        value[:-1], permutation, f"card {value[0]} {_luhn_remainder(value)}", first=1
    )
    return f"{body}{(_luhn_remainder(value) - _luhn_remainder(body + '0')) % 10}"


def _iban_check_digits(value: str) -> str:
    rearranged = (value[4:] + value[:2]).replace(" ", "")
    return f"{98 - int(''.join(str(int(character, 36)) for character in rearranged)) * 100 % 97:02d}"


def _permute_iban(value: str, permutation: Permutation) -> str:
    account = _permute_characters(value[4:], permutation, f"iban {value[:2]}")
    return value[:2] + _iban_check_digits(value[:4] + account) + account


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15 and not value.startswith("00")


def _permute_phone(value: str, permutation: Permutation) -> str:
    return _permute_digits(
        value,
        permutation,
        "phone",
        first=max(len(_extract_digits(value)) - _PHONE_DIGITS, 1),
    )


def _is_ip_address(value: str) -> bool:
    try:
        return not ipaddress.ip_address(value).is_unspecified
    except ValueError:
        return False


def _permute_ipv4(value: str, permutation: Permutation) -> str:
    """Permute an IPv4 address as a string of one character per octet, preserving each octet's digit count."""
    octets = value.split(".")
    alphabets = [
        "".join(chr(other) for other in range(256) if len(str(other)) == len(octet))
        for octet in octets
    ]
    permuted = permutation.of_string(
        "".join(chr(int(octet)) for octet in octets), alphabets, "ipv4"
    )
    return ".".join(str(ord(octet)) for octet in permuted)


_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\d\d?)"
_YEAR = r"(?P<year>\d{4})"
_MONTH_NAME = f"(?P<month>{'|'.join(MONTHS)})"

# Formats are tried in order; the first one that gives a valid date is used.
_DATE_LAYOUTS = (
    f"{_YEAR}[-/.]{_MONTH}[-/.]{_DAY}",
    f"{_MONTH}/{_DAY}/{_YEAR}",
    f"{_DAY}[-/.]{_MONTH}[-/.]{_YEAR}",
    f"{_MONTH_NAME} {_DAY},? {_YEAR}",
    f"{_DAY} {_MONTH_NAME},? {_YEAR}",
)


def _parse_date(value: str) -> tuple[date, re.Match[str]] | None:
    for match in filter(
        None, (re.fullmatch(pattern, value) for pattern in _DATE_LAYOUTS)
    ):
        month = (
            MONTHS.index(match["month"]) + 1
            if match["month"].isalpha()
            else int(match["month"])
        )
        try:
            day = date(int(match["year"]), month, int(match["day"]))
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            return day, match
    return None


def _format_date(day: date, match: re.Match[str]) -> str:
    has_month_name = match["month"].isalpha()
    width = 1 if has_month_name or 1 in (len(match["day"]), len(match["month"])) else 2
    month = MONTHS[day.month - 1] if has_month_name else f"{day.month:0{width}}"
    parts = {"year": str(day.year), "month": month, "day": f"{day.day:0{width}}"}
    formatted = match.string
    for name in sorted(parts, key=match.start, reverse=True):
        formatted = (
            formatted[: match.start(name)] + parts[name] + formatted[match.end(name) :]
        )
    return formatted


def _permute_date(value: str, permutation: Permutation) -> str:
    """Permute the calendar date, not its digits, so the pseudonym is the same in any format where it is unambiguous."""
    (day, match), num_days = _parse_date(value), (LAST_DAY - FIRST_DAY).days + 1
    while True:
        day = FIRST_DAY + timedelta(
            permutation.of_number((day - FIRST_DAY).days, num_days, "date")
        )
        formatted = _format_date(day, match)
        if _parse_date(formatted)[1].re == match.re:
            return formatted


_EMAIL = re.compile(
    r"(?P<value>(?<![\w.+-])[\w.+-]{1,512}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})"
)
_SECRET_LABEL = (
    r"""(?i:token|secret|passw(?:or)?d|api[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?"""
)
# A dot or tilde is part of a secret if another segment follows, unless that segment is the next secret's label.
_SECRET_SEPARATOR = rf"(?:=*+\.|~)++(?![\w+/-]*?{_SECRET_LABEL})"
_SECRET = re.compile(
    rf"(?:{_SECRET_LABEL}|Bearer |\bAKIA|\bgh[pos]_)(?P<value>[\w+/-](?:(?:{_SECRET_SEPARATOR})?[\w+/-]){{15,}}+)",
    re.ASCII,
)
_PHONES = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"\+\d{8,15}",
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:(?:[ .-]\d{2,4}){2,4}|[ .-]\d{5,9})",
    r"0[1-9](?:\d{8,9}|(?:[ .]\d\d){4}|\d{1,3}[ -]\d{3,4}[ -]?\d{3,4})",
)
_ANY_DATE = re.sub(r"\?P<\w+>", "?:", "|".join(_DATE_LAYOUTS))
_DATE = re.compile(rf"(?<!\w)(?<!\d\.)(?P<value>{_ANY_DATE})(?![^\WT]|\.\d)", re.ASCII)

# Earlier formats take precedence when matches overlap. Every match is on a line containing a digit or "@".
FORMATS = {
    "email": PiiFormat(_EMAIL, bool, _permute_email),
    "secret": PiiFormat(_SECRET, _extract_digits, _permute_keeping_hex),
    "iban": PiiFormat(
        _standalone_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d[A-Z\d]{0,2})?)"
        ),
        lambda value: value[2:4] == _iban_check_digits(value),
        _permute_iban,
    ),
    "card": PiiFormat(
        _standalone_pattern(
            r"(?<!\+)\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        lambda value: _luhn_remainder(value) == 0,
        _permute_card,
    ),
    "mistyped_card": PiiFormat(
        _standalone_pattern(r"\d{16}|\d{4}(?:-\d{4}){3}"),
        _luhn_remainder,
        _permute_card,
    ),
    "ipv4": PiiFormat(
        _standalone_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _is_ip_address, _permute_ipv4
    ),
    "ipv6": PiiFormat(
        _standalone_pattern(r"(?<!:)[\da-fA-F]{1,4}(?:::?[\da-fA-F]{1,4}){2,7}"),
        lambda value: _extract_digits(value) and _is_ip_address(value),
        _permute_keeping_hex,
    ),
    "social_security": PiiFormat(
        _standalone_pattern(r"\d{3}-\d\d-\d{4}"),
        lambda value: not re.search("^(?:000|666|9)|-00-|-0000", value),
        lambda value, permutation: _permute_digits(
            value, permutation, "social security"
        ),
    ),
    "date": PiiFormat(_DATE, _parse_date, _permute_date),
    "phone": PiiFormat(
        _standalone_pattern("|".join(_PHONES)), _is_phone, _permute_phone
    ),
}

# "mistyped_card" is opt-in: 16 digits that fail the checksum are more often an order number than a card.
STANDARD_KINDS = tuple(kind for kind in FORMATS if kind != "mistyped_card")
