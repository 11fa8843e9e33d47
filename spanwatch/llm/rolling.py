"""A rolling hash over bytes, from which content itself decides where pieces end."""

from __future__ import annotations

import numpy as np

#: Bytes that each hash covers; a power of two.
WINDOW = 16
MULTIPLIER = 0x9E3779B1


def rolling_hashes(data: bytes) -> np.ndarray:
    """For each position, a 32-bit hash of the up to WINDOW bytes that end there."""
    hashed = np.frombuffer(data, np.uint8).astype(np.uint32)
    width, factor = 1, MULTIPLIER
    while width < WINDOW:  # two neighbouring windows make one of twice the width
        longer = hashed.copy()
        longer[width:] += hashed[:-width] * np.uint32(factor)
        hashed, width, factor = longer, width * 2, factor * factor % 2**32
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x2C1B3C6D)
    hashed ^= hashed >> np.uint32(13)
    return hashed
