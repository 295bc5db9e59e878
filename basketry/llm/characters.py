"""A lookup table from Unicode code point to character class, for use in tasks."""

import sys
import unicodedata
from functools import cache

import numpy as np

KINDS = SPACE, SMALL_LETTER, CAPITAL, ACCENT, DIGIT, FULL_STOP, PUNCTUATION, SYMBOL = (
    range(8)
)

_KIND_BY_CATEGORY = {
    "Z": SPACE,
    "L": SMALL_LETTER,
    "M": ACCENT,
    "N": DIGIT,
    "P": PUNCTUATION,
    "S": SYMBOL,
    "C": SYMBOL,
}
_KIND_OVERRIDES = {SPACE: "\t\n\v\f\r", FULL_STOP: ".?…。？।؟", SYMBOL: "#%&*@\\_{}"}


@cache
def character_kinds() -> np.ndarray:
    """Return the character class of every code point. Letters of caseless scripts count as lowercase."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    kinds = np.fromiter(
        (
            CAPITAL if name in ("Lu", "Lt") else _KIND_BY_CATEGORY[name[0]]
            for name in categories
        ),
        np.uint8,
    )
    for kind, characters in _KIND_OVERRIDES.items():
        kinds[list(map(ord, characters))] = kind
    return kinds
