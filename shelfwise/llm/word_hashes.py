"""64-bit hashes of all words and word windows of many texts at once, with numpy.

A word's hash is a polynomial over its bytes, taken from running sums: with an
odd base B, the sum of ``value[i] * B**i`` over a word, times ``B**-start``,
does not depend on where the word stands.  All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)
#: Bytes hashed at a time, few enough for the processor's cache; a longer single word makes a longer block.
_BLOCK = 1 << 18
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _power(name: str, base: int, length: int) -> np.ndarray:
    held = _powers.get(name)
    if held is None or len(held) < length:
        steps = np.full(max(length, _BLOCK + 1), base, dtype=np.uint64)
        steps[0] = 1
        held = _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return held[:length]


@dataclass(frozen=True)
class WordRule:
    """Which bytes make words, and whether A-Z count as a-z.  A newline must separate words."""

    word_bytes: bytes
    fold_case: bool = True

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        member = np.zeros(256, dtype=bool)
        member[list(self.word_bytes)] = True
        values = _BYTE_VALUES.copy()
        if self.fold_case:
            values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
        return member, values


#: Words between spaces, tabs and line ends.
SPACED = WordRule(bytes(b for b in range(256) if b not in b" \t\n\x0b\x0c\r"))
#: The same words with their case kept.
SPACED_EXACT = WordRule(SPACED.word_bytes, fold_case=False)
#: Runs of ASCII letters and digits and of all other characters outside ASCII.
ALPHANUMERIC = WordRule(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))


def hash_words(texts: list[bytes], rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one entry more than texts)."""
    member, values = rule.tables()
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    begins = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])]).astype(np.int64)
    hashes, places, start = [], [], 0
    while start < len(data):
        end, width = min(start + _BLOCK, len(data)), _BLOCK
        while end < len(data):
            gaps = np.flatnonzero(~member[data[start:end]])
            if len(gaps):
                end = start + int(gaps[-1]) + 1
                break
            width *= 2
            end = min(start + width, len(data))
        block = data[start:end]
        edges = np.flatnonzero(np.diff(member[block].astype(np.int8), prepend=0, append=0))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(values[block] * _power("base", _BASE, len(block)), out=sums[1:])
        found = (sums[last] - sums[first]) * _power("inverse", _INVERSE, len(block))[first]
        hashes.append(mix(found + (last - first).astype(np.uint64)))
        places.append(first + start)
        start = end
    places_all = np.concatenate(places) if places else np.zeros(0, dtype=np.int64)
    return (np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)), np.searchsorted(places_all, begins)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words (empty when there are fewer words)."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:count].copy()
    for offset in range(1, size):
        total = total * _WINDOW_BASE + words[offset:offset + count]
    return mix(total)
