"""PII candidate span generation and feature extraction for the span classifier.

Every pattern runs in linear time, even on a million consecutive digits or letters.
"""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "ssn",
    "iban",
    "birth_date",
    "secret",
    "name",
    "address",
)

# Context keywords: CUES indicate a value of each PII kind, and NEGATIVE_CUES indicate a non-PII value.
CUES = {
    "email": "email mail contact write correo courriel",
    "ip": "ip host server client address peer",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel telephone mobile cell fax call whatsapp telefon téléphone teléfono",
    "ssn": "ssn social security taxpayer",
    "iban": "iban bank konto compte cuenta",
    "birth_date": "born birth birthday dob geboren né née nacido nacida",
    "secret": "password passwd pwd secret token key apikey bearer passwort contraseña",
    "name": "name mr mrs ms dr prof dear patient customer signed regards herr frau monsieur madame señor señora",
    "address": "address lives resides home deliver adresse anschrift wohnt habite domicilio dirección",
}
NEGATIVE_CUES = """order invoice tracking ticket serial sku isbn ref version release build commit sha checksum section
    page total price population timestamp published updated product brand company project file""".split()
# Access key prefixes used by common services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)


class Span(NamedTuple):
    """A text span with zero-based code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


_CERTAIN_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_DIGITS = re.compile(r"[0-9]+")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ ()./-]{0,3}[0-9]){3,}+")
_MAX_DIGIT_GROUPS = 6
_AT = r"(?: ?@ ?| ?[\[(](?i:at)[\])] ?| (?i:at) )"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?| (?i:dot) )"
_LOOSE_EMAIL = re.compile(
    rf"(?<![\w.%+-])(?=([\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}}))"
)
_EMAIL_MARKERS = ("@", "[at]", "(at)", "[AT]", "(AT)", "dot]", "dot)", " dot ", " DOT ")
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)")
_IBAN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
_ASSIGNED_VALUE = re.compile(
    r"""[=:][ \t]?["']?([^\s"'=:,;&<>()\[\]{}/]{5,}[^\s"'=:,;&<>()\[\]{}/.])"""
)
_LONG_TOKEN = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+=?=?")

_PROPER_NOUN = (
    r"(?:O'|Mc)?[A-ZÀ-ÖØ-Þ][a-zß-öø-ž]{1,30}(?:-[A-ZÀ-ÖØ-Þ][a-zß-öø-ž]{1,30})?"
)
_NAME_PART = re.compile(rf"(?:[A-Z]\. )?{_PROPER_NOUN}\b")
# Capitalised words that are not at the start of a sentence.
_NAME_PARTS = re.compile(
    r"[ =\"](?=[A-ZÀ-Þ])(?:(?<![.!?] )|(?<=\b(?:Mr|Ms|Dr)\. )|(?<=Mrs\. )|(?<=Prof\. ))"
    rf"{_NAME_PART.pattern}(?: {_NAME_PART.pattern})*+"
)
_MAX_NAME_PARTS = 3
_STREET_NAME = (
    rf"(?:(?:de|del|des|du|la) ){{0,2}}{_PROPER_NOUN}(?: {_PROPER_NOUN}){{0,2}}"
)
_HOUSE_NUMBER = r"[0-9]{1,5}[A-Za-z]?"
_STREET_ADDRESS = re.compile(
    rf"(?=[0-9A-ZÀ-Þ])\b(?:{_HOUSE_NUMBER} {_STREET_NAME} (?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|Court|Way)"
    rf"|{_HOUSE_NUMBER},? (?:rue|avenue|boulevard|chemin|impasse) {_STREET_NAME}"
    rf"|{_PROPER_NOUN}(?:straße|strasse|str\.|weg|gasse|platz|allee| Straße| Allee) {_HOUSE_NUMBER}"
    rf"|(?:Calle|Avenida|Plaza|Paseo) {_STREET_NAME},? {_HOUSE_NUMBER})\b"
)

_CONTEXT_CHARS, _CONTEXT_WORDS = 40, 5
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_CUES = {kind: set(words.split()) for kind, words in CUES.items()}
# For each kind: its own cues, the negative cues, and the cues of other kinds.
_CUE_CATEGORIES = {
    kind: (cues, set(NEGATIVE_CUES), set().union(*_CUES.values()) - cues)
    for kind, cues in _CUES.items()
}


def find_certain_spans(text: str) -> list[Span]:
    """Return spans that are PII by format alone, as leftmost non-overlapping matches within each kind.

    Covers email addresses, IPv4 addresses, 16 to 19 digits that pass the Luhn check, and international
    phone numbers of 8 to 15 digits.
    """
    kinds = ["email"] * ("@" in text) + ["ip", "card", "phone"] * _has_digit(text)
    matches = (
        (kind, match)
        for kind in kinds
        for match in _CERTAIN_PATTERNS[kind].finditer(text)
    )
    return [
        Span(kind, *match.span())
        for kind, match in matches
        if _is_certain(kind, match[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. Spans may overlap, and the same range may be yielded for several kinds."""
    if any(marker in text for marker in _EMAIL_MARKERS):
        yield from (
            Span("email", *match.span(1)) for match in _LOOSE_EMAIL.finditer(text)
        )
    if _has_digit(text):
        for run in _DIGIT_GROUPS.finditer(text):
            yield from _find_digit_spans(
                text, [group.span() for group in _DIGITS.finditer(text, *run.span())]
            )
        yield from (Span("iban", *match.span()) for match in _IBAN.finditer(text))
        yield from (
            Span("address", *match.span()) for match in _STREET_ADDRESS.finditer(text)
        )
    if ":" in text or "=" in text:
        yield from (Span("ip", *match.span()) for match in _IPV6.finditer(text))
        yield from (
            Span("secret", *match.span(1)) for match in _ASSIGNED_VALUE.finditer(text)
        )
    for token in _LONG_TOKEN.finditer(text):
        if _has_digit(token[0]) or token[0].startswith(KEY_PREFIXES):
            yield Span("secret", *token.span())
    for run in _NAME_PARTS.finditer(text):
        yield from _find_name_spans(
            text, [part.span() for part in _NAME_PART.finditer(text, *run.span())]
        )


def features(text: str, span: Span) -> list[int]:
    """Return a feature vector of small integers describing the span's format and context."""
    kind, start, end = span
    value = text[start:end]
    before = text[max(start - 2, 0) : start]
    after = text[end : end + 2]
    groups = _DIGITS.findall(value) or [""]
    sizes = [len(group) for group in groups]
    context = _words_before(text, start)
    words = [word.lower() for word in context]
    return [
        *(kind == known_kind for known_kind in KINDS),
        is_well_formed(kind, value),
        *(
            len(value),
            len(set(value)),
            sum(sizes),
            sum(map(str.isupper, value)),
            sum(map(str.islower, value)),
        ),
        *(
            len(sizes),
            sizes[0],
            sizes[-1],
            min(sizes),
            max(sizes),
            int(groups[0][:1] or 0),
        ),
        *(
            sum(map(value.count, chars))
            for chars in (" ", "-", ".", "/", "_", "([", ")]", "@", "+", "!#$%*?")
        ),
        *(
            _character_class(character)
            for character in (before[-2:-1], before[-1:], after[:1], after[1:])
        ),
        *(
            next((i for i, word in enumerate(words) if word in cues), _CONTEXT_WORDS)
            for cues in _CUE_CATEGORIES[kind]
        ),
        any(word[0].isupper() for word in context[:1]),
    ]


def is_well_formed(kind: str, value: str) -> bool:
    """Return whether the value passes the checksum or format validation for its kind."""
    groups = _DIGITS.findall(value)
    match kind:
        case "email":
            return re.search(r"\W[^\W\d_]{2,6}$", value) is not None
        case "ip" if ":" in value:
            try:
                return bool(ipaddress.IPv6Address(value))
            except ValueError:
                return False
        case "ip":
            return all(
                len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
                for octet in groups
            )
        case "card":
            return luhn_remainder("".join(groups)) == 0
        case "phone":
            return value.count("(") == value.count(")") <= 1
        case "ssn":
            return (
                re.fullmatch(
                    r"(?!000|666|9)\d{3}([ -]?)(?!00)\d\d\1(?!0000)\d{4}", value
                )
                is not None
            )
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "birth_date":
            month, day, year = sorted(map(int, groups))
            return (
                1 <= month <= 12 and day <= 31 and (year < 100 or 1900 <= year < 2100)
            )
    return value.startswith(KEY_PREFIXES)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 if the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _has_digit(text: str) -> bool:
    return any(digit in text for digit in "0123456789")


def _is_certain(kind: str, value: str) -> bool:
    n_digits = sum(map(str.isdigit, value))
    if kind == "phone":
        return 8 <= n_digits <= 15
    return (
        kind == "email"
        or (kind == "ip" or 16 <= n_digits <= 19)
        and is_well_formed(kind, value)
    )


def _find_digit_spans(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield each window of consecutive digit groups once per kind that fits its digit count and grouping."""
    for i, (start, _) in enumerate(groups):
        n_digits = 0
        for n_groups, (group_start, end) in enumerate(
            groups[i : i + _MAX_DIGIT_GROUPS], 1
        ):
            n_digits += end - group_start
            if (
                n_groups == 4
                and n_digits <= 12
                and text.count(".", start, end) == end - start - n_digits == 3
            ):
                yield Span("ip", start, end)
            if 13 <= n_digits <= 19:
                yield Span("card", start, end)
            if 7 <= n_digits <= 15:
                yield Span("phone", start - text.endswith(("+", "("), 0, start), end)
            if n_digits == 9 and n_groups in (1, 3):
                yield Span("ssn", start, end)
            if 6 <= n_digits <= 8 and n_groups == 3:
                yield Span("birth_date", start, end)


def _find_name_spans(text: str, parts: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield each window of consecutive capitalised words that has a name cue in its preceding context."""
    for i, (start, first_end) in enumerate(parts):
        has_name_cue = any(
            word.lower() in _CUES["name"] for word in _words_before(text, start)
        )
        if has_name_cue and text[start:first_end].lower() not in _CUES["name"]:
            yield from (
                Span("name", start, end) for _, end in parts[i : i + _MAX_NAME_PARTS]
            )


def _words_before(text: str, start: int) -> list[str]:
    """Return the context words preceding `start`, nearest first."""
    return _CONTEXT_WORD.findall(text, max(start - _CONTEXT_CHARS, 0), start)[::-1][
        :_CONTEXT_WORDS
    ]


def _character_class(character: str) -> int:
    """Encode a character as an ordinal: 0 for whitespace or a text boundary, 1-5 for punctuation, 6-8 for alphanumerics."""
    if not character.strip():
        return 0
    if character.isalnum():
        return 8 if character.isdigit() else 6 + character.isupper()
    return next(
        (
            class_id
            for class_id, chars in enumerate(("\"'", "=:", ".", "-_/+@("), 2)
            if character in chars
        ),
        1,
    )
