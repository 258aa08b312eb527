"""Byte-level statistics of a text that cost one pass in numpy."""

from __future__ import annotations

import numpy as np

_UPPER, _LOWER = slice(ord("A"), ord("Z") + 1), slice(ord("a"), ord("z") + 1)
_DIGITS = slice(ord("0"), ord("9") + 1)
_SENTENCE = list(b".,;:?'\"-()")
_SYMBOLS = list(b"#*$%&|<>@^~_=+{}[]\\/")


def byte_shares(data: bytes) -> dict[str, float]:
    """Shares of kinds of characters among all bytes; capitals among ASCII letters. 0 for an empty text."""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, upper = max(1, len(data)), counts[_UPPER].sum()
    return {
        "capitals": upper / max(1, upper + counts[_LOWER].sum()), "digits": counts[_DIGITS].sum() / n,
        "punctuation": counts[_SENTENCE].sum() / n, "exclamations": counts[ord("!")] / n,
        "symbols": counts[_SYMBOLS].sum() / n, "bars": counts[ord("|")] / n, "foreign": counts[128:].sum() / n,
    }
