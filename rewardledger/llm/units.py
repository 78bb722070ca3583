"""Byte-level BPE over cached text units.

Byte-level BPE encodes every match of its split pattern by itself. No match goes from a non-blank to a
blank, or from a letter to a punctuation mark other than the apostrophe. A text is therefore cut at such
places with a cheap pattern, each distinct unit is encoded once, and a text's ids are the joined ids of
its units. Natural text repeats its words, so most units come from the cache; the cache is emptied when
it reaches a fixed number of entries, which bounds memory and never changes a result.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: The Unicode White_Space characters, which the split patterns of byte-level BPE call ``\\s``.
BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_MARKS = r"!-&(-/:-@\[-`{-~"    # ASCII punctuation without the apostrophe
_UNIT = re.compile(rf" ?[{_LETTERS}]++(?![^{BLANKS}{_MARKS}])| ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+")

#: About 200 MB in each Python worker. Rare words make up most of a vocabulary and come back late, so a
#: smaller cache encodes them again and again.
MAX_ENTRIES = 1_000_000
MAX_CACHED_LENGTH = 64


class UnitCache:
    """Encodes texts to little-endian ids (``width`` bytes each) through a per-process cache."""

    def __init__(self, encode_units: Callable[[list[str]], list[bytes]]):
        self._encode_units = encode_units
        self._seen: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        units = _UNIT.findall(text)
        parts = list(map(self._seen.get, units))
        if None in parts:
            if len(self._seen) > MAX_ENTRIES:
                self._seen = {}
            new = list({unit for unit, part in zip(units, parts) if part is None})
            found = dict(zip(new, self._encode_units(new)))
            parts = [found[unit] if part is None else part for unit, part in zip(units, parts)]
            self._seen.update((unit, ids) for unit, ids in found.items() if len(unit) <= MAX_CACHED_LENGTH)
        return b"".join(parts)
