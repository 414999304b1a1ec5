"""Log-frequency Bloom filter (Talbot and Osborne, 2007) over arrays of 64-bit keys.

A count c is quantised to level 1 + floor(log c) and stored by inserting its key once for each level
up to that one. A lookup probes successive levels until the first miss. Levels are therefore never
underestimated, and the probability of overestimating by d decays exponentially in d. All bits of an
insertion fall in a single 64-bit word, so each probe needs only one memory access.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

from feedlake.llm.batches import mix64

_BITS_PER_INSERTION = 5
_LEVEL_STEP = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Quantiser:
    """Quantises counts to levels on a logarithmic scale."""

    base: float = 2.0

    def __post_init__(self) -> None:
        if self.base < 1.2:
            raise ValueError("With a base below 1.2, levels would not fit in a byte")

    def _floors(self) -> np.ndarray:
        """Return the minimum count of each level from 1 up, skipping levels containing no integer."""
        return np.unique(np.ceil(self.base ** np.arange(63 / np.log2(self.base) + 2)))

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._floors(), counts, side="right").astype(np.uint8)

    def expected(self, levels: np.ndarray) -> np.ndarray:
        """Estimate counts as the geometric mean of each level's bounds. Level 0 maps to 0."""
        lower_bounds = self._floors()
        return np.concatenate(
            [[0.0], np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1))]
        )[levels]


def _slots(
    keys: np.ndarray, level: int, sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bitmask at ``level``, for a filter of ``sizes`` words."""
    hashes = mix64(keys + np.uint64(level * _LEVEL_STEP % 2**64))
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_INSERTION):
        masks |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return ((hashes >> np.uint64(33)).view(np.int64) * sizes) >> 31, masks


def build(keys: np.ndarray, levels: np.ndarray, bits_per_entry: float) -> np.ndarray:
    """Build a filter sized for the input, inserting each key at every level up to its own."""
    words = np.zeros(
        1 + int(levels.sum(dtype=np.int64) * bits_per_entry / 64), np.uint64
    )
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_slots(keys, level, len(words)))
    return words


def probe(words: np.ndarray, keys: np.ndarray, highest: int) -> np.ndarray:
    """Look up the level of each key, capped at the known upper bound ``highest``."""
    return probe_all([words], keys, np.array([0, len(keys)]), highest)


def probe_all(
    filters: Sequence[np.ndarray], keys: np.ndarray, offsets: np.ndarray, highest: int
) -> np.ndarray:
    """:func:`probe` multiple filters in one pass. Keys for filter n start at ``offsets[n]``."""
    sizes = np.array([len(words) for words in filters])
    levels = np.zeros(len(keys), np.uint8)
    active = np.arange(len(keys))
    for level in count(1):
        if level > highest or not len(active):
            return levels
        splits = np.searchsorted(active, offsets)
        word_indices, masks = _slots(
            keys[active], level, np.repeat(sizes, np.diff(splits))
        )
        probed_words = [
            filters[n][word_indices[splits[n] : splits[n + 1]]]
            for n in np.flatnonzero(np.diff(splits))
        ]
        active = active[np.concatenate(probed_words) & masks == masks]
        levels[active] = level
