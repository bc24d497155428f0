"""Hashed character n-grams of whole texts, in pieces so that a very long text needs little memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

PIECE = 1 << 18
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)


NO_LETTERS = re.compile(r"[\W\d_]+")


def gram_buckets(text: str | None, n: int, bits: int, letters: bool = False) -> Iterator[np.ndarray]:
    """Bucket numbers below ``2**bits`` of all ``n``-grams (``n`` up to 6) of the lower-cased text
    with its white space runs as single spaces and one space at either end.  With ``letters``,
    runs of anything but letters count as white space.  With 64 bits they are signed."""
    if not isinstance(text, str):
        return
    plain = f" {' '.join((NO_LETTERS.sub(' ', text) if letters else text).lower().split())} "
    for at in range(0, len(plain) - n + 1, PIECE):
        codes = np.frombuffer(plain[at:at + PIECE + n - 1].encode("utf-32-le"), dtype="<u4").astype(np.uint64)
        m = len(codes) - n + 1
        mixed = codes[:m] * FACTORS[0]
        for j in range(1, n):
            mixed += codes[j:j + m] * FACTORS[j]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        yield (mixed >> np.uint64(64 - bits)).astype(np.int64)
