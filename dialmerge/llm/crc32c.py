"""CRC-32C of many byte strings at once, with numpy.

A checksum is linear over GF(2): the two halves of a string can be summed
apart and joined once the first is shifted by the second's length.  So all
strings are cut into small blocks, the blocks summed side by side, and
neighbours joined until one is left of each string.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_POLYNOMIAL = 0x82F63B78  # Castagnoli, bits reversed
_BLOCK = 64


@cache
def _table() -> np.ndarray:
    """Checksums of every 16-bit word."""
    crc = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(_POLYNOMIAL), crc >> 1)
    return crc


@cache
def _shift(level: int) -> np.ndarray:
    """Tables (low and high 16 bits) that shift a checksum over _BLOCK * 2**level zero bytes."""
    if level:
        half = _shift(level - 1)
        return np.stack([half[0][t & 0xFFFF] ^ half[1][t >> 16] for t in half])
    word = np.arange(1 << 16, dtype=np.uint32)
    out = np.stack([word, word << 16])
    for _ in range(_BLOCK // 2):
        out = _table()[out & 0xFFFF] ^ (out >> 16)
    return out


def _short(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (_POLYNOMIAL if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def crc32c(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of consecutive strings of the given lengths that make up the byte array data."""
    lengths = np.asarray(lengths, np.int64)
    ends = np.cumsum(lengths)
    blocks = np.maximum(1, -(-lengths // _BLOCK))
    last = np.cumsum(blocks) * _BLOCK
    # each string is padded with zeros in front, which leave a checksum that starts at zero as it is
    padded = np.zeros(int(blocks.sum()) * _BLOCK, np.uint8)
    padded[np.arange(len(data)) + np.repeat(last - ends, lengths)] = data
    first = (last - lengths)[lengths >= 4]
    for k in range(4):  # the same as starting at all ones
        padded[first + k] ^= 0xFF
    words = padded.view("<u2").reshape(-1, _BLOCK // 2)
    crc = np.zeros(len(words), np.uint32)
    for k in range(_BLOCK // 2):
        crc = _table()[(crc ^ words[:, k]) & 0xFFFF] ^ (crc >> 16)
    level = 0
    while blocks.size and blocks.max() > 1:
        odd = blocks % 2
        even = np.zeros(len(crc) + int(odd.sum()), np.uint32)
        even[np.arange(len(crc)) + np.repeat(np.cumsum(odd), blocks)] = crc
        low, high = _shift(level)
        crc = low[even[::2] & 0xFFFF] ^ high[even[::2] >> 16] ^ even[1::2]
        blocks, level = (blocks + odd) // 2, level + 1
    crc = crc ^ np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(lengths < 4):
        crc[i] = _short(data[ends[i] - lengths[i]:ends[i]].tobytes())
    return crc


def masked(crc: np.ndarray) -> np.ndarray:
    """A checksum rotated and offset, so that data holding checksums can be summed again safely."""
    crc = np.asarray(crc, np.uint32)
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)
