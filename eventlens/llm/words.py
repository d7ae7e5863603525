"""Hashes of a text's words and of runs of words, as numpy arrays."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

WORD = r"[^\x20\x09-\x0D]+"
_WORDS = re.compile(WORD)


def split_words(text: str | None) -> list[str]:
    return _WORDS.findall(text or "")


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of runs of words from the hashes of their two parts, in order."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, by doubling shorter runs; the last two parts may overlap."""
    have = 1
    while have < length and len(hashes):
        step = min(have, length - have)
        hashes = joined(hashes[:-step], hashes[step:])
        have += step
    return hashes
