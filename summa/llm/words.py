"""The words of whole texts, in pieces of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Bytes of a text that are split into words at a time.
PIECE = 1 << 20

_GAP = re.compile(rb"[\x20\x09-\x0D]")


def word_pieces(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, as lists; null has none.

    Words are separated by space, tab, line feed, vertical tab, form feed and
    carriage return, the characters at which ``bytes.split`` cuts.
    """
    data, at = text or b"", 0
    while at < len(data):
        gap = _GAP.search(data, at + PIECE)
        end = gap.start() if gap else len(data)
        yield data[at:end].split()
        at = end
