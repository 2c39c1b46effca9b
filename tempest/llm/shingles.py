"""Word shingles and MinHash signatures of whole texts, vectorised over a batch of documents.

Words are runs of characters other than ASCII white space, with A-Z lower-cased
(other letters keep their case). A document's set holds the 64-bit hashes of its
distinct runs of ``width`` consecutive words; a text with fewer words has one
member, its whole word sequence; a null text or one without words has none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_LONGEST_FAST_WORD = 4096
_POWER = np.cumprod(np.full(_LONGEST_FAST_WORD, 0x9E3779B97F4A7C15, dtype=np.uint64), dtype=np.uint64)
_PLACE = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES_AT_ONCE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _digest(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little")


def _word_hashes(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and 64-bit hash of every word of ``block``."""
    data = np.frombuffer(block, dtype=np.uint8)
    letters = np.flatnonzero(~_SPACE[data])
    if not len(letters):
        return letters, np.empty(0, dtype=np.uint64)
    first = np.flatnonzero(np.diff(letters, prepend=-2) > 1)
    starts = letters[first]
    lengths = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    hashes = mix(np.add.reduceat(_BYTE[data[letters]] * _POWER[place % _LONGEST_FAST_WORD], first))
    for i in np.flatnonzero(lengths > _LONGEST_FAST_WORD):
        hashes[i] = _digest(block[starts[i]:starts[i] + lengths[i]])
    return starts, hashes


def _grouped(encoded: list[bytes]) -> Iterator[tuple[int, int]]:
    """Consecutive documents of about a megabyte together; a longer one stands alone."""
    begin = size = 0
    for i, text in enumerate(encoded):
        if size and size + len(text) > _BYTES_AT_ONCE:
            yield begin, i
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(encoded):
        yield begin, len(encoded)


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    encoded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    sets: list[np.ndarray] = []
    for begin, end in _grouped(encoded):
        part = encoded[begin:end]
        starts, words = _word_hashes(b" ".join(part))
        edges = np.cumsum([0] + [len(t) + 1 for t in part])
        bounds = np.searchsorted(starts, edges)
        runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for j in range(width):
            runs += words[j:j + len(runs)] * _PLACE[j]
        runs = mix(runs)
        for k in range(len(part)):
            lo, hi = bounds[k], bounds[k + 1]
            if hi - lo >= width:
                sets.append(np.unique(runs[lo:hi - width + 1]))
            elif hi > lo:
                sets.append(np.array([_digest(b" ".join(part[k].split()))], dtype=np.uint64))
            else:
                sets.append(np.empty(0, dtype=np.uint64))
    return sets


def signatures(sets: list[np.ndarray], functions: int, seed: int = 1) -> np.ndarray:
    """``functions`` MinHash values (uint32) per set; two sets agree at each with a
    chance equal to their Jaccard similarity. Empty sets get all ones."""
    random = np.random.Generator(np.random.PCG64(seed))
    factor = random.integers(0, 2**63, functions, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shift = random.integers(0, 2**64, functions, dtype=np.uint64)
    out = np.full((len(sets), functions), 0xFFFFFFFF, dtype=np.uint32)
    full = [i for i, s in enumerate(sets) if len(s)]
    for at in range(0, len(full), 256):
        rows = full[at:at + 256]
        values = np.concatenate([sets[i] for i in rows])
        begins = np.cumsum([0] + [len(sets[i]) for i in rows[:-1]])
        for k in range(functions):
            hashed = ((values * factor[k] + shift[k]) >> np.uint64(32)).astype(np.uint32)
            out[rows, k] = np.minimum.reduceat(hashed, begins)
    return out
