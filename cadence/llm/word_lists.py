"""Words of one text at a time, as lists of bounded length.

For word rules stated on ASCII characters; every byte of another character is at
least 0x80, so such a rule means the same on UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE_BYTES = 1 << 20


def word_table(in_word: np.ndarray) -> bytes:
    """Translation table that lower-cases A-Z and turns bytes outside words into spaces."""
    return bytes((b + 32 if 0x41 <= b <= 0x5A else b) if in_word[b] else 0x20 for b in range(256))


def word_lists(text: bytes | None, table: bytes, overlap: int = 0, piece: int = PIECE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The text's words in consecutive lists, each from about ``piece`` bytes of text.

    A list begins with up to ``overlap`` words of the one before, so that runs of
    words across the cut are seen; their number comes with the list.
    """
    data = (text or b"").translate(table)
    start, before = 0, []
    while start < len(data):
        end = data.find(b" ", start + piece)
        end = len(data) if end < 0 else end
        found = before + data[start:end].split()
        if len(found) > len(before):
            yield len(before), found
        before = found[len(found) - min(overlap, len(found)) :]
        start = end
