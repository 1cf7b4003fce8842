"""Synthetic labelled sentences for training a PII detector without annotated data. All values are random.

Each sentence contains PII values and hard negatives (non-PII look-alikes), with or without a preceding cue word.
"""

import random
import string
from collections.abc import Iterator

from blotter.llm.pii.candidates import (
    NEGATIVE_CUES,
    CUES,
    KEY_PREFIXES,
    KINDS,
    Span,
    iban_remainder,
    luhn_remainder,
)

# In the templates below, each placeholder character is replaced by a random choice from its values.
_PLACEHOLDER_VALUES = {
    "#": string.digits,
    "N": "23456789",
    "H": "0123456789abcdef",
    "U": string.ascii_uppercase + "234567",
    "X": string.ascii_letters + string.digits,
    "B": [str(byte) for byte in range(256)],
    "D": [f"{day:02d}" for day in range(1, 29)],
    "M": [f"{month:02d}" for month in range(1, 13)],
    "Y": [str(year) for year in range(1930, 2030)],
    "S": "!#$%*?",
    "W": "alder birch cedar elm fern hazel ivy juniper larch maple oak rowan sycamore willow zoë".split(),
    "T": "com org net edu de fr es".split(),
    "P": "Al Bo Ada Ivo Noor Omar Élise Marta Okafor Tanaka O'Neil McAdam Lindqvist Montgomery Anne-Marie".split(),
    "I": string.ascii_uppercase,
    "K": "Street St Road Rd Avenue Lane Drive Boulevard".split(),
    "V": "Calle Avenida Plaza".split(),
}

# Formats that are PII without needing a cue word.
_UNAMBIGUOUS_FORMATS = {
    "email": "W@W.T|W.W##@W.W.T|W [at] W [dot] T|W(at)W.T|W.W (at) W (dot) T|W at W dot T|W @ W.T",
    "ip": "B.B.B.B|N#.B.B.B|2HHH:HHH:HHHH:HHHH:HHH:HHHH:HHHH:HHHH|2HHH:HHH::HHHH:HH|fe80::HHHH:HHH:HHHH",
    "card": "4###############|5###############|4### #### #### ####|5###-####-####-####|37## ###### #####|37"
    + "#" * 13,
    "phone": "+1 (###) N##-####|+N# ## #### ####|+N##########|+N# # ## ## ## ##|(N##) N##-####|N##-N##-####"
    "|N##.N##.####|0N ## ## ## ##",
    "ssn": "1##-N#-####|2##-N#-####|4##-N#-####|5##-N#-####",
    "iban": "00" + "#" * 18 + "|00## #### #### #### #### ##|00UUUU" + "#" * 14,
    "secret": "|".join(["U" * 16, "X" * 24, "X" * 36, "X" * 48]),
    "address": "N## P K|1# P K|N P P K|1### P K|N#I P K|N# rue de la P|N, avenue P P"
    "|Pstraße N#|Pweg 1|V P N#|V de P, 1#",
}
# Formats that are PII only when preceded by a cue word.
_AMBIGUOUS_FORMATS = {
    "ip": "#.#.#.#",
    "card": "################|4###############|#### #### #### ####|5###-####-####-####|"
    + "#" * 15,
    "phone": "N#########|N##-####|0## #######|N## ### ###",
    "ssn": "1########|4########",
    "birth_date": "Y-M-D|D.M.Y|M/D/Y",
    "secret": "|".join(
        ["H" * 18, "H" * 32, "H" * 40, "H" * 64, "#" + "X" * 11, "W##S", "XXXX#SXXX"]
    ),
    "name": "P|P P|P P|P P P|P I. P",
}
# Formats that are never PII.
_HARD_NEGATIVE_FORMATS = (
    "#.##.####.###|N##.9##.B.B|1.3.#.#.#.#.##|978-#-##-######-#|978##########|1#########|1############|Y-Y|Y Y Y"
    "|N ### ###|N.###.###|#.######|##.#### -##.####|## ## ## ## ## ## ##|### ## #### # ###|Y-M-D D:D:D|D:D:D|9"
    + "#" * 21
    + "|HHHHHHHH-HHHH-4HHH-aHHH-HHHHHHHHHHHH|W-W-W-W-Y|/W/W/Y/M/W-W|W_W_W_W_v#|W at W.T|W at W.W|W: W|W=W_W|W=N#####"
    + "|name of the P|customer W W P P|patient W in P|signed W W W P P|product name: P P|company name is P"
)
_CUE_SEPARATORS = (" ", " ", ": ", "=", ' = "', " is ", " number ")
_ENDINGS = (" ", " ", " ", ". ", ", ", ".\n", "! ", "; ", " | ", "** ")


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts with their PII spans. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            kind, cue, value = _sample_mention(rng)
            cue = cue.capitalize() if rng.random() < 0.3 else cue
            text += _fill_template(rng, "W " * rng.choice([0, 2, 5, 6])) + (
                cue and cue + rng.choice(_CUE_SEPARATORS)
            )
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + '"' * text.endswith('"') + rng.choice(_ENDINGS)
        yield text, spans


def _sample_mention(rng: random.Random) -> tuple[str | None, str, str]:
    """Sample a (kind, cue, value) tuple. The kind is None for a negative example, and the cue may be empty."""
    kind = rng.choice(KINDS)
    cue = rng.choice(CUES[kind].split())
    negative_cue = rng.choice(NEGATIVE_CUES)
    if rng.random() < 0.25:
        return (
            None,
            rng.choice(["", negative_cue]),
            _fill_template(rng, _HARD_NEGATIVE_FORMATS),
        )
    if kind in _AMBIGUOUS_FORMATS and (
        kind not in _UNAMBIGUOUS_FORMATS or rng.random() < 0.55
    ):
        value = _fill_template(rng, _AMBIGUOUS_FORMATS[kind])
        value = value.upper() if kind == "secret" and rng.random() < 0.15 else value
        return (
            (kind, cue, value)
            if rng.random() < 0.5
            else (None, rng.choice(["", negative_cue]), value)
        )
    value = _fill_template(rng, _UNAMBIGUOUS_FORMATS[kind])
    if kind in ("card", "address") and rng.random() < 0.15:
        return None, negative_cue, value
    return kind, rng.choice(["", cue]), _add_prefix_and_checksum(rng, kind, value)


def _add_prefix_and_checksum(rng: random.Random, kind: str, value: str) -> str:
    """Add prefixes and check digits."""
    if kind == "card":
        return value[:-1] + str(
            -luhn_remainder("".join(filter(str.isdigit, value[:-1])) + "0") % 10
        )
    if kind == "iban":
        iban = rng.choice(["DE", "ES", "FR", "GB", "NL"]) + value.replace(" ", "")
        iban = f"{iban[:2]}{98 - iban_remainder(iban):02d}{iban[4:]}"
        return (" " if " " in value else "").join(
            iban[i : i + 4] for i in range(0, len(iban), 4)
        )
    return rng.choice(KEY_PREFIXES) + value if kind == "secret" else value


def _fill_template(rng: random.Random, templates: str) -> str:
    return "".join(
        rng.choice(_PLACEHOLDER_VALUES.get(char, char))
        for char in rng.choice(templates.split("|"))
    )
