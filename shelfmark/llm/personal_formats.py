"""Detection, validation and format-preserving pseudonymisation for each type of PII."""

import datetime
import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from shelfmark.llm.feistel import KeyedPermutation

FIRST_DAY = datetime.date(1900, 1, 1)
LAST_DAY = datetime.date(2099, 12, 31)
MONTHS = "January February March April May June July August September October November December".split()
SHORT_MONTHS = [month[:3] for month in MONTHS]
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
SSN_PARTS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10000))
ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}

# Number of trailing digits to permute. These are the same with or without a country code or trunk prefix.
PHONE_DIGITS = 9

# Longer values, such as signed tokens, are permuted in blocks of this many symbols.
BLOCK_SYMBOLS = 512


class PiiFormat(NamedTuple):
    """A PII format: ``pattern`` captures a ``value`` group; ``rewrite`` returns its pseudonym, or None if invalid."""

    kind: str
    pattern: re.Pattern[str]
    rewrite: Callable[[re.Match[str], KeyedPermutation], str | None]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _apply_layout(symbols: Iterable[str], template: str, pattern: str = "[0-9]") -> str:
    """Replace each match of ``pattern`` in ``template`` with the next symbol, preserving separators."""
    symbols = iter(symbols)
    return re.sub(pattern, lambda _: next(symbols), template)


def _get_alphabet(symbol: str, is_hex: bool) -> str:
    """Return a symbol's replacement alphabet: digits for a digit, letters of the same case and script for a letter."""
    letters = (
        ("abcdef", "ABCDEF")
        if is_hex
        else (string.ascii_lowercase, string.ascii_uppercase)
    )
    if not symbol.isascii() and symbol.isalnum():
        block = map(chr, range(ord(symbol) & ~0x7F, (ord(symbol) | 0x7F) + 1))
        return "".join(
            char
            for char in block
            if unicodedata.category(char) == unicodedata.category(symbol)
        )
    return next(
        (alphabet for alphabet in (string.digits, *letters) if symbol in alphabet),
        symbol,
    )


def _permute_characters(
    value: str, permute: KeyedPermutation, tweak: str, is_hex: bool = False
) -> str:
    permuted = []
    for start in range(0, len(value), BLOCK_SYMBOLS):
        block = value[start : start + BLOCK_SYMBOLS]
        permuted += permute.symbols(
            block,
            [_get_alphabet(symbol, is_hex) for symbol in block],
            f"{tweak} {start}",
        )
    return "".join(permuted)


def _pseudonymise_secret(match: re.Match[str], permute: KeyedPermutation) -> str:
    def is_hex(value: str) -> bool:
        return set(value) <= set(string.hexdigits + "-")

    value = match["value"]
    while True:
        value = _permute_characters(value, permute, "secret", is_hex(match["value"]))
        if is_hex(value) == is_hex(match["value"]):
            return value


def _pseudonymise_email(match: re.Match[str], permute: KeyedPermutation) -> str:
    """Permute the local part and domain separately, so addresses that share a domain still do afterwards."""
    return f"{_permute_characters(match['box'], permute, 'mailbox')}@{_permute_characters(match['host'], permute, 'host')}{match['top']}"


def _pseudonymise_iban(match: re.Match[str], permute: KeyedPermutation) -> str | None:
    iban = match["value"].replace(" ", "")
    if iban_remainder(iban) != 1:
        return None
    country = iban[:2]
    account = _permute_characters(iban[4:], permute, "iban")
    return _apply_layout(
        f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}",
        match["value"],
        r"\w",
    )


def _pseudonymise_long_number(match: re.Match[str], permute: KeyedPermutation) -> str:
    """Permute a number, preserving its first digit and Luhn remainder so its validity as a card number is unchanged."""
    digits = _extract_digits(match["value"])
    payload = digits[0] + _permute_characters(digits[1:-1], permute, "number")
    return _apply_layout(
        f"{payload}{(luhn_remainder(digits) - luhn_remainder(payload + '0')) % 10}",
        match["value"],
    )


def _pseudonymise_card(match: re.Match[str], permute: KeyedPermutation) -> str | None:
    return (
        None
        if luhn_remainder(_extract_digits(match["value"]))
        else _pseudonymise_long_number(match, permute)
    )


def _pseudonymise_ssn(match: re.Match[str], permute: KeyedPermutation) -> str | None:
    digits = _extract_digits(match["value"])
    parts = [int(digits[:3]), int(digits[3:5]), int(digits[5:])]
    if not all(part in valid_values for part, valid_values in zip(parts, SSN_PARTS)):
        return None
    return _apply_layout(
        "{:03}{:02}{:04}".format(*permute.symbols(parts, SSN_PARTS, "ssn")),
        match["value"],
    )


def _pseudonymise_phone(match: re.Match[str], permute: KeyedPermutation) -> str | None:
    digits = _extract_digits(match["value"])
    if not PHONE_DIGITS < len(digits) <= 15:
        return None
    return _apply_layout(
        digits[:-PHONE_DIGITS]
        + _permute_characters(digits[-PHONE_DIGITS:], permute, "phone"),
        match["value"],
    )


def _pseudonymise_ipv4(match: re.Match[str], permute: KeyedPermutation) -> str | None:
    raw_octets = match["value"].split(".")
    octets = [int(octet) for octet in raw_octets]
    if max(octets) > 255:
        return None
    permuted_octets = permute.symbols(
        octets, [OCTETS_BY_WIDTH[len(str(octet))] for octet in octets], "ipv4"
    )
    return ".".join(
        str(permuted).zfill(len(octet))
        for permuted, octet in zip(permuted_octets, raw_octets)
    )


def _pseudonymise_hex_address(match: re.Match[str], permute: KeyedPermutation) -> str:
    return _permute_characters(match["value"], permute, "address", is_hex=True)


def _pseudonymise_ipv6(match: re.Match[str], permute: KeyedPermutation) -> str | None:
    try:
        ipaddress.IPv6Address(match["value"])
    except ValueError:
        return None
    return _pseudonymise_hex_address(match, permute)


def _pseudonymise_date(
    match: re.Match[str], permute: KeyedPermutation, lowest_day: int = 1
) -> str | None:
    """Permute a date consistently across formats, but cycle-walk until the day of month is at least ``lowest_day``."""
    month_names = next(
        (names for names in (MONTHS, SHORT_MONTHS) if match["month"] in names), None
    )
    month = (
        month_names.index(match["month"]) + 1 if month_names else int(match["month"])
    )
    try:
        parsed_date = datetime.date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    day_offset = (parsed_date - FIRST_DAY).days
    permuted = None
    while permuted is None or permuted.day < lowest_day:
        day_offset = permute.number(day_offset, (LAST_DAY - FIRST_DAY).days + 1, "date")
        permuted = FIRST_DAY + datetime.timedelta(day_offset)
    parts = {
        "year": f"{permuted.year}",
        "month": f"{permuted.month:02}",
        "day": f"{permuted.day:02}",
    }
    if month_names:
        suffix = ORDINAL_SUFFIXES.get(permuted.day, "th") if match["ordinal"] else ""
        parts |= {
            "month": month_names[permuted.month - 1],
            "day": f"{permuted.day}{suffix}",
        }
    return _apply_layout(
        (parts[name] for name in sorted(parts, key=match.start)), match["value"], r"\w+"
    )


def _compile_with_boundaries(pattern: str, separators: str = "") -> re.Pattern[str]:
    """Compile ``pattern`` so it cannot match inside a longer word or a longer number delimited by ``separators``."""
    lookbehind, lookahead = (
        (rf"(?<!\d[{separators}])", rf"(?![{separators}]\d)")
        if separators
        else ("", "")
    )
    return re.compile(
        rf"(?<!\w){lookbehind}(?P<value>{pattern})(?!\w){lookahead}", re.ASCII
    )


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(MONTHS + SHORT_MONTHS)})"
_WORDED_DAY = f"{_DAY}(?P<ordinal>st|nd|rd|th)?"
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_SSN_CONTEXT = "(?i:ssn|social security(?: number)?)"
_LONG_NUMBER = (
    r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
)
_SECRET_NAME = "token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key"
_SECRET_PREFIX = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|sk-|hf_|Bearer "
_PHONE_CONTEXT = r"\b(?i:call|fax|mobile|tel|(?:tele)?phone)[.:]{0,2} "
_EMAIL = r"(?P<box>\w[\w.%+-]{0,127})@(?P<host>(?:[\w-]{1,63}\.){1,8})(?P<top>[^\W\d_]{2,24})"

# Ordered by precedence: a match may not overlap a match from an earlier format.
PII_FORMATS = (
    PiiFormat(
        "secret",
        re.compile(r"://[^\s:/@]{0,128}:(?P<value>[^\s/?#@]+)@"),
        _pseudonymise_secret,
    ),
    PiiFormat("email", re.compile(rf"(?<!\w)(?P<value>{_EMAIL})"), _pseudonymise_email),
    PiiFormat(
        "secret",
        re.compile(
            rf"(?a)\b(?:{_SECRET_PREFIX})(?P<value>[\w-]{{16,}}(?:\.[\w-]{{16,}})*)"
        ),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "secret",
        re.compile(
            rf"""(?i:{_SECRET_NAME})["']? ?[=:] ?["'](?P<value>[^\s"']{{6,}})["']"""
        ),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "secret",
        re.compile(rf"(?a)(?i:{_SECRET_NAME}) ?= ?(?P<value>[\w+/-]{{12,}})"),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "secret",
        re.compile(
            rf"(?a)(?i:{_SECRET_NAME}): ?(?=[\w+/-]*\d)(?P<value>[\w+/-]{{8,}})"
        ),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "secret",
        re.compile(r"""(?<=["'])(?P<value>[0-9a-fA-F]{32,128})(?=["'])"""),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "secret",
        re.compile(r"(?a)(?<![\w-])eyJ[\w-]+\.eyJ(?P<value>[\w-]{8,}\.[\w-]{8,})"),
        _pseudonymise_secret,
    ),
    # Try country-specific lengths first, so a trailing currency or bank code is not matched as part of the IBAN.
    PiiFormat("iban", _compile_with_boundaries(_IBAN), _pseudonymise_iban),
    PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
        ),
        _pseudonymise_iban,
    ),
    PiiFormat(
        "ipv4",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}", "."),
        _pseudonymise_ipv4,
    ),
    PiiFormat(
        "mac",
        _compile_with_boundaries(r"[\da-fA-F]{2}(?::[\da-fA-F]{2}){5}", ":"),
        _pseudonymise_hex_address,
    ),
    PiiFormat(
        "ipv6",
        _compile_with_boundaries(r"[\da-fA-F]{4}(?:::?[\da-fA-F]{1,4}){2,7}"),
        _pseudonymise_ipv6,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_YEAR}[-/]{_MONTH}[-/]{_DAY}", "-"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date",
        re.compile(rf"(?a)\b(?P<value>{_YEAR}-{_MONTH}-{_DAY})T\d\d"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}", "."),
        _pseudonymise_date,
    ),
    *(
        PiiFormat(
            "date",
            _compile_with_boundaries(sep.join([_MONTH, _DAY, _YEAR]), sep),
            _pseudonymise_date,
        )
        for sep in "/-"
    ),
    # Fall back to day-first if month-first parsing fails, and keep the pseudonym unambiguously day-first too.
    *(
        PiiFormat(
            "date",
            _compile_with_boundaries(sep.join([_DAY, _MONTH, _YEAR]), sep),
            partial(_pseudonymise_date, lowest_day=13),
        )
        for sep in "/-"
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_MONTH_NAME} {_WORDED_DAY},? {_YEAR}"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_WORDED_DAY} {_MONTH_NAME} {_YEAR}"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}", "-"), _pseudonymise_ssn
    ),
    PiiFormat(
        "ssn",
        re.compile(
            rf"(?a)\b{_SSN_CONTEXT}[:# ]{{1,3}}(?P<value>\d{{3}} ?\d\d ?\d{{4}})\b"
        ),
        _pseudonymise_ssn,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}", "-"
        ),
        _pseudonymise_phone,
    ),
    PiiFormat("phone", _compile_with_boundaries(r"\+\d{10,15}"), _pseudonymise_phone),
    PiiFormat("card", _compile_with_boundaries(_LONG_NUMBER, "."), _pseudonymise_card),
    PiiFormat(
        "number",
        _compile_with_boundaries(r"\d{13,19}|\d{4}(?:-\d{4}){3}", "."),
        _pseudonymise_long_number,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]\d{1,8}){1,5}", "."
        ),
        _pseudonymise_phone,
    ),
    # Space-separated groups could be any three numbers, so require parentheses or a context keyword.
    PiiFormat(
        "phone",
        _compile_with_boundaries(r"\(\d{3}\) ?\d{3} \d{4}"),
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone",
        re.compile(rf"(?a){_PHONE_CONTEXT}(?P<value>\d{{3}} \d{{3}} \d{{4}})\b"),
        _pseudonymise_phone,
    ),
)

# A private key spans multiple lines: the header, optional fields and a blank line, then the base64-encoded body.
PRIVATE_KEY_HEADER = re.compile("-----BEGIN [A-Z ]*PRIVATE KEY")
PRIVATE_KEY_FIELD = re.compile(r"\s*(?:$|[\w-]+: )")
PRIVATE_KEY_LINE_FORMAT = PiiFormat(
    "secret", re.compile(r"^\s*(?P<value>[A-Za-z0-9+/]+)=*\s*$"), _pseudonymise_secret
)

_SECRET_PREFILTER_PATTERNS = (
    rf"""(?i:{_SECRET_NAME})["']? ?[=:]""",
    rf"(?:{_SECRET_PREFIX})[\w-]{{16}}",
    r"""["'][0-9a-fA-F]{32}""",
    r"://\S+@",
    r"\.eyJ",
    PRIVATE_KEY_HEADER.pattern,
)

# Every value of a PII type matches its prefilter. These patterns need no backtracking and cheaply rule out most lines.
PREFILTER_PATTERNS = {
    "email": r"\S@\S",
    "secret": "|".join(_SECRET_PREFILTER_PATTERNS),
    "iban": r"[A-Z]{2}\d\d",
    "ipv4": r"\d\.\d+\.\d+\.\d",
    "mac": r":\w\w:\w\w:",
    "ipv6": r"\w::?\w+:",
    "date": rf"\d[-./]\d+[-./]\d|(?:{'|'.join(MONTHS + SHORT_MONTHS)}) \d",
    "ssn": rf"-\d\d-\d|{_SSN_CONTEXT}[:# ]+\d",
    "phone": r"\+\d|\d{3}[ .-]\d{4}",
    "card": r"\d{4}[ -]?\d{4}",
    "number": r"\d{4}-?\d{4}",
}
