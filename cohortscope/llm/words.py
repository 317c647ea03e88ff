"""Words of a text and stable hashes of them, for the operations on runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

from cohortscope.llm.common import Memo


def words_of(text: str | None) -> list[bytes]:
    """The runs of characters between ASCII white space, as UTF-8; none for a null text."""
    return (text or "").encode().split()


class WordHashes:
    """64-bit hashes of words and of runs of words, the same in every task and session."""

    def __init__(self, lower: bool = False):
        self._hashes, self._lower = Memo(xxhash.xxh3_64_intdigest), lower

    def of(self, text: str | None) -> np.ndarray:
        """One hash for each word; ``lower`` ignores the case of A-Z."""
        data = (text or "").encode()
        words = (data.lower() if self._lower else data).split()
        return np.fromiter(map(self._hashes.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words."""
    runs = len(words) - length + 1
    if runs <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(runs, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + runs]
    return scrambled(total)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
