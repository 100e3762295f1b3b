"""Canonical Huffman codes of limited length, written and read with numpy."""

from __future__ import annotations

import numpy as np

LONGEST = 16
#: Ids between two checkpoints, which are read side by side.
STRIDE = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The best code lengths up to ``longest`` bits, by package-merge; 0 for ids that never occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} different ids need codes of more than {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    single = counts[used].astype(float)
    packages, leaves = np.zeros(0), []
    for _ in range(longest):
        merged = np.concatenate([single, packages])
        order = np.argsort(merged, kind="stable")
        leaves.append(np.cumsum(order < len(single)))  # ids among the cheapest items
        merged = merged[order]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(used) - 2
    for upto in reversed(leaves):
        if not take:
            break
        ids = int(upto[take - 1])
        lengths[used[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes counted up in order of length, then id."""
    codes, order = np.zeros(len(lengths), np.uint64), np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.uint64(1) << (np.uint64(LONGEST) - lengths[order].astype(np.uint64))
    codes[order] = (np.cumsum(steps) - steps) >> (np.uint64(LONGEST) - lengths[order].astype(np.uint64))
    return codes


def write(ids: np.ndarray, ends: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The ids' codes in a row; each text begins on a new byte.

    Returns the bytes, where each text ends in them, and the bit at which every
    STRIDE-th id of each text begins, counted from the text's first bit.
    """
    bits = lengths[ids].astype(np.int64)
    counts = np.diff(ends, prepend=0)
    upto = np.concatenate([[0], np.cumsum(bits)])
    used = upto[ends] - upto[ends - counts]
    byte_ends = np.cumsum((used + 7) // 8)
    shift = (byte_ends - (used + 7) // 8) * 8 - upto[ends - counts]
    at = upto[:-1] + np.repeat(shift, counts)
    words = np.zeros((int(byte_ends[-1]) if len(ends) else 0) // 4 + 2, np.uint64)
    word, room = at >> 5, 32 - (at & 31) - bits
    code, over = codes[ids], np.flatnonzero(room < 0)
    high = code << np.maximum(room, 0).astype(np.uint64)
    high[over] = code[over] >> (-room[over]).astype(np.uint64)
    if len(ids):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.add.reduceat(high, first)
        words[word[over] + 1] += (code[over] << (32 + room[over]).astype(np.uint64)) & np.uint64(0xFFFFFFFF)
    place = np.arange(len(ids)) - np.repeat(ends - counts, counts)
    marks = np.flatnonzero(place % STRIDE == 0)
    checkpoints = upto[marks] - np.repeat(upto[ends - counts], (counts + STRIDE - 1) // STRIDE)
    return words.astype(">u4").tobytes()[:int(byte_ends[-1]) if len(ends) else 0], byte_ends, checkpoints


def decoding_table(lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every LONGEST bits that may come next: the id they begin with, and the length of its code."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(codes[used] << (np.uint64(LONGEST) - lengths[used].astype(np.uint64)), kind="stable")]
    spans = 1 << (LONGEST - lengths[order].astype(np.int64))
    rest = (1 << LONGEST) - int(spans.sum())
    return (np.concatenate([np.repeat(order, spans), np.zeros(rest, np.int64)]).astype(np.uint32),
            np.concatenate([np.repeat(lengths[order], spans), np.ones(rest, np.uint8)]).astype(np.int64))


def read(data: bytes, byte_ends: np.ndarray, counts: np.ndarray, checkpoints: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of all texts in a row. Everything between two checkpoints is read independently."""
    symbols, bits = table
    raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)]).astype(np.uint32)
    window = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
    lanes = (counts + STRIDE - 1) // STRIDE
    begins = np.concatenate([[0], byte_ends[:-1]]) * 8
    at = checkpoints + np.repeat(begins, lanes)
    number = np.arange(len(at)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    size = np.minimum(STRIDE, np.repeat(counts, lanes) - number * STRIDE)
    target = np.repeat(np.cumsum(counts) - counts, lanes) + number * STRIDE
    order = np.argsort(-size, kind="stable")
    at, target, size = at[order], target[order], size[order]
    out = np.zeros(int(counts.sum()), np.uint32)
    live = len(at) - np.searchsorted(size[::-1], np.arange(STRIDE), "right")  # lanes that still have an id to read
    for step, n in enumerate(live.tolist()):
        if not n:
            break
        here = at[:n]
        next_ = (window[here >> 3] >> (8 - (here & 7)).astype(np.uint32)) & np.uint32(0xFFFF)
        out[target[:n] + step] = symbols[next_]
        at[:n] += bits[next_]
    return out
