"""Splitting long texts into words a block at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLOCK = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_lists(data: bytes, block: int | None = None) -> Iterator[list[bytes]]:
    """The words of a text, which ASCII white space separates, in lists
    that each cover about ``block`` bytes."""
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + (block or BLOCK))
        end = cut.end() if cut else len(data)
        yield data[start:end].split()
        start = end
