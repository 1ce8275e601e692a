"""Phrases of a text cut at rolling-hash triggers, for finding long repeated strings.

A rolling hash runs over the text.  Of the hashes inside any string of
``length`` bytes the smallest, leftmost one is its trigger, so equal strings
have their trigger at the same place, wherever they stand.  All strings that
share a trigger are one phrase: the stretch of text that they cover together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from churnscope.llm.text_hashes import mix

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE_BITS = np.uint64(23)
_PLACE = np.uint64((1 << 23) - 1)
#: Text handled at once; places in it must fit ``_PLACE_BITS``.
SEGMENT_BYTES = 250_000
_BYTE = mix(np.arange(101, 357, dtype=np.uint64))


class RollingHash:
    """Hashes of all substrings of some bytes from prefix sums modulo 2^64."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(self.powers) <= len(data):
            size = len(data) + SEGMENT_BYTES
            RollingHash.powers, RollingHash.inverses = (
                np.cumprod(np.append(np.uint64(1), np.full(size, b, np.uint64))) for b in (_BASE, _INVERSE))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self.powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from start to stop."""
        return mix((self.sums[stop] - self.sums[start]) * self.inverses[start])

    def rolling(self, width: int) -> np.ndarray:
        """Hashes of all substrings of one width."""
        count = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:count]) * self.inverses[:count])


@dataclass
class Phrases:
    """Runs of strings: the first and how many, and hashes of the text they share and of all their text."""

    first: np.ndarray
    count: np.ndarray
    core: np.ndarray
    content: np.ndarray


def triggers(hashes: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Place of the smallest, leftmost of the ``span`` rolling hashes from each start on."""
    lowest = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    done = 1
    while done * 2 <= span:
        lowest = np.minimum(lowest[:-done], lowest[done:])
        done *= 2
    rest = span - done
    lowest = np.minimum(lowest[:len(lowest) - rest], lowest[rest:])
    return (lowest[starts] & _PLACE).astype(np.int64)


def cut_phrases(data: np.ndarray, starts: np.ndarray, length: int, width: int, most: int = 0) -> Phrases:
    """Phrases of the strings of ``length`` bytes at the sorted places ``starts``.

    ``width`` is that of the rolling hash, and the core of a phrase is the text
    at its trigger.  With ``most`` set, phrases are cut again so that each covers
    at most that many strings, at fixed distances from the trigger; the core is
    then the text that any string at those distances holds.
    """
    rolled = RollingHash(data)
    trigger = triggers(rolled.rolling(width), starts, length - width + 1)
    part = (trigger - starts) // most if most else np.zeros(len(starts), np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(trigger) != 0) | (np.diff(part) != 0) | (np.diff(starts) != 1))[:len(starts)])
    first, count, trigger, part = starts[new], np.diff(np.append(new, len(starts))), trigger[new], part[new]
    left = trigger - part * most
    core = mix(rolled.of(left, left + (length - most + 1 if most else width)) + part.astype(np.uint64))
    place = (trigger - first).astype(np.uint64) << np.uint64(32) | count.astype(np.uint64)
    return Phrases(first, count, core, mix(rolled.of(first, first + count - 1 + length) ^ mix(place)))
