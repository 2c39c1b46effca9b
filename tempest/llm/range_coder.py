"""A range coder for token ids that mixes what three contexts expect.

The last two ids, and the last id alone, each recall which id followed them before. Both guesses get a share of the
coding range by how often they held lately; the rest goes to the ids by their frequency. Every block starts from the
same frequencies, learns its own contexts and carries a checksum, so it can be read without the other blocks. All
blocks of a call step forward together as array operations.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 2048
SHARES, FREQUENCIES = 6, 18
DIGIT = 30
SLOTS = 512
HEADER = struct.Struct("<4sIII")
MARK = b"TID2"
_U = np.uint64
_LOW_DIGIT = _U((1 << DIGIT) - 1)
# Share of the range, out of 64, for a guess that held 0 to 7 times lately.
TRUST_TWO = np.array([1, 8, 16, 26, 36, 44, 50, 54])
TRUST_ONE = np.array([1, 1, 2, 3, 4, 5, 6, 8])
# How often a guess held lately, after it failed (even places) or held (odd places) once more.
NEXT_TWO = np.array([0, 1, 0, 2, 1, 3, 1, 4, 2, 5, 2, 6, 3, 7, 3, 7])
NEXT_ONE = np.array([0, 1, 0, 2, 1, 3, 2, 4, 3, 5, 4, 6, 5, 7, 6, 7])


class Frequencies:
    """Parts of the range for ids, from their counts; an id that never occurs gets none."""

    def __init__(self, counts: np.ndarray):
        total = max(1, int(counts.sum()))
        present = counts > 0
        self.size = np.where(present, 1 + counts.astype(np.int64) * ((1 << FREQUENCIES) - int(present.sum())) // total, 0)
        if present.any():
            self.size[counts.argmax()] += (1 << FREQUENCIES) - self.size.sum()
        self.start = np.cumsum(self.size) - self.size

    def id_at(self) -> np.ndarray:
        """The id that owns each point of the range."""
        return np.repeat(np.arange(len(self.size), dtype=np.int32), self.size)


class Contexts:
    """What followed the last id and the last two ids of each block, and how often that held."""

    def __init__(self, blocks: int):
        self.base = np.arange(blocks) * SLOTS
        self.after_one = np.zeros(blocks * SLOTS, dtype=np.int32)
        self.after_two = np.zeros(blocks * SLOTS, dtype=np.int32)
        self.held_one = np.zeros(blocks, dtype=np.int64)
        self.held_two = np.zeros(blocks, dtype=np.int64)
        self.last = np.zeros(blocks, dtype=np.int64)
        self.mixed = np.zeros(blocks, dtype=np.int64)

    def look(self) -> None:
        """Set both guesses and where their shares of the range end, out of 64."""
        one = self.last * 0x9E3779B1
        self.slot_one = (one >> 15 & SLOTS - 1) + self.base
        self.slot_two = (one + self.mixed >> 15 & SLOTS - 1) + self.base
        self.mixed = one >> 7
        self.one, self.two = self.after_one.take(self.slot_one), self.after_two.take(self.slot_two)
        self.end_two = TRUST_TWO.take(self.held_two, mode="clip")
        self.end_one = self.end_two + TRUST_ONE.take(self.held_one, mode="clip")

    def learn(self, ids: np.ndarray, two: np.ndarray, one: np.ndarray) -> None:
        """Take in the ids that came; ``two`` and ``one`` say whose guess held."""
        self.held_two = NEXT_TWO.take(self.held_two * 2 + two, mode="clip")
        self.held_one = NEXT_ONE.take(self.held_one * 2 + one, mode="clip")
        short = ids.astype(np.int32)
        self.after_one[self.slot_one] = short
        self.after_two[self.slot_two] = short
        self.last = ids


def _pack(digits: np.ndarray) -> np.ndarray:
    """Rows of 30-bit digits, a multiple of 16 in each, as rows of 32-bit words without gaps."""
    d = digits.reshape(len(digits), -1, 16)
    words = [d[:, :, k] << 2 + 2 * k | d[:, :, k + 1] >> 28 - 2 * k for k in range(15)]
    return (np.stack(words, axis=2) & 0xFFFFFFFF).astype(">u4").reshape(len(digits), -1)


def _unpack(words: np.ndarray) -> np.ndarray:
    """The digits that ``_pack`` packed."""
    w = words.astype(np.int64).reshape(len(words), -1, 15)
    digits = [w[:, :, 0] >> 2, *[w[:, :, k - 1] << 30 - 2 * k | w[:, :, k] >> 2 + 2 * k for k in range(1, 15)], w[:, :, 14]]
    return (np.stack(digits, axis=2) & int(_LOW_DIGIT)).reshape(len(words), -1)


def encode_blocks(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """``ids`` as blocks of 2,048, the last one shorter. ``counts`` says how often each id occurs, by id;
    at most 2**18 ids may occur."""
    if not len(ids):
        return []
    steps = min(BLOCK_IDS, len(ids))
    blocks = -(-len(ids) // steps)
    table = np.full(blocks * steps, ids[-1], dtype=np.int64)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(blocks, steps).T)
    known, seen = Frequencies(counts), Contexts(blocks)
    low, width = np.zeros(blocks, dtype=_U), np.full(blocks, (1 << 2 * DIGIT) - 1, dtype=_U)
    digits = np.zeros((steps + 20, blocks), dtype=np.int64)
    used, row = np.ones(blocks, dtype=np.int64), np.arange(blocks)
    for now in table:
        seen.look()
        two = seen.two == now
        one = seen.one == now
        rest = (1 << SHARES) - seen.end_one
        start = (seen.end_one << FREQUENCIES) + known.start.take(now, mode="clip") * rest
        size = known.size.take(now, mode="clip") * rest
        guessed = np.flatnonzero(two | one)
        if len(guessed):
            by_two, end_two = two[guessed], seen.end_two[guessed]
            start[guessed] = np.where(by_two, 0, end_two) << FREQUENCIES
            size[guessed] = np.where(by_two, end_two, seen.end_one[guessed] - end_two) << FREQUENCIES
        part = width >> _U(SHARES + FREQUENCIES)
        low += part * start.view(_U)
        width = part * size.view(_U)
        full = np.flatnonzero(width <= _LOW_DIGIT)
        if len(full):
            above = low[full]
            digits[used[full], full] = above >> _U(DIGIT)
            used[full] += 1
            low[full] = (above & _LOW_DIGIT) << _U(DIGIT)
            width[full] <<= _U(DIGIT)
        seen.learn(now, two, one)
    digits[used, row] = low >> _U(DIGIT)
    digits[used + 1, row] = low & _LOW_DIGIT
    used += 2
    digits = np.ascontiguousarray(digits[:-(-used.max() // 16) * 16].T)
    while (digits >> DIGIT).any():
        carried = digits >> DIGIT
        digits &= int(_LOW_DIGIT)
        digits[:, :-1] += carried[:, 1:]
    out, words = [], _pack(digits)
    for i, n in enumerate((-(-used * DIGIT // 32)).tolist()):
        coded = words[i, :n].tobytes()
        out.append(HEADER.pack(MARK, steps, min(steps, len(ids) - i * steps), zlib.crc32(coded)) + coded)
    return out


def decode_blocks(coded: list[bytes], counts: np.ndarray) -> np.ndarray:
    """The ids of any blocks that one call of ``encode_blocks`` wrote with ``counts``; a damaged block is an error."""
    if not coded:
        return np.empty(0, dtype=np.uint32)
    heads = [HEADER.unpack_from(c) for c in coded]
    if any(h[0] != MARK or h[3] != zlib.crc32(c[HEADER.size:]) for h, c in zip(heads, coded)):
        raise ValueError("damaged block of token ids")
    steps, blocks = heads[0][1], len(coded)
    longest = max(len(c) - HEADER.size for c in coded) // 4
    words = np.zeros((blocks, (longest // 15 + 1) * 15), dtype=">u4")
    for i, c in enumerate(coded):
        own = np.frombuffer(c, dtype=">u4", offset=HEADER.size)
        words[i, :len(own)] = own
    digits = np.concatenate([np.ascontiguousarray(_unpack(words).T), np.zeros((2, blocks), dtype=np.int64)]).view(_U)
    known, seen = Frequencies(counts), Contexts(blocks)
    id_at = known.id_at()
    value = (digits[1] << _U(DIGIT)) | digits[2]
    width = np.full(blocks, (1 << 2 * DIGIT) - 1, dtype=_U)
    used = np.full(blocks, 3, dtype=np.int64)
    table = np.empty((steps, blocks), dtype=np.uint32)
    for t in range(steps):
        seen.look()
        part = width >> _U(SHARES + FREQUENCIES)
        at = np.minimum((value // part).view(np.int64), (1 << SHARES + FREQUENCIES) - 1)
        rest = (1 << SHARES) - seen.end_one
        # Both numbers are far below 2**53, so their quotient as a float has the right whole part, and is found sooner.
        now = id_at.take(((at - (seen.end_one << FREQUENCIES)) / rest).astype(np.int64), mode="clip").astype(np.int64)
        start = (seen.end_one << FREQUENCIES) + known.start.take(now, mode="clip") * rest
        size = known.size.take(now, mode="clip") * rest
        share = at >> FREQUENCIES
        guessed = np.flatnonzero(share < seen.end_one)
        if len(guessed):
            end_two = seen.end_two[guessed]
            by_two = share[guessed] < end_two
            now[guessed] = np.where(by_two, seen.two[guessed], seen.one[guessed])
            start[guessed] = np.where(by_two, 0, end_two) << FREQUENCIES
            size[guessed] = np.where(by_two, end_two, seen.end_one[guessed] - end_two) << FREQUENCIES
        value -= part * start.view(_U)
        width = part * size.view(_U)
        full = np.flatnonzero(width <= _LOW_DIGIT)
        if len(full):
            value[full] = (value[full] << _U(DIGIT)) | digits[np.minimum(used[full], len(digits) - 1), full]
            used[full] += 1
            width[full] <<= _U(DIGIT)
        table[t] = now
        seen.learn(now, seen.two == now, seen.one == now)
    return np.concatenate([table[:h[2], i] for i, h in enumerate(heads)])
