"""Counts and shares that describe a text's form, for whole batches at once.

Words are runs of characters other than the six ASCII white-space characters.
Repeated lines and word windows are found by 64-bit hashes of their bytes.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from tablelab.llm.batches import text_slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "same_neighbour_share",
    "upper_share", "digit_share", "exclaim_share", "stop_share", "other_script_share", "words_per_line",
)
WINDOW = 5

SPACE, SYMBOL, UPPER, DIGIT, EXCLAIM, STOP, HIGH, INNER = (1 << i for i in range(8))


def _classes() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for bit, members in ((SPACE, b" \t\n\v\f\r"), (SYMBOL, b"#*$%&|<>"), (UPPER, bytes(range(65, 91))),
                         (DIGIT, b"0123456789"), (EXCLAIM, b"!"), (STOP, b".?")):
        table[list(members)] |= bit
    table[128:192] |= INNER
    table[192:] |= HIGH
    return table


CLASSES = _classes()
BASE = 0x9E3779B97F4A7C15 | 1


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse modulo 2^64, to the powers 0 to ``size``."""
    both = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size + 1, factor, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums of them keep different inputs apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashes(sums: np.ndarray, inverse: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end), equal wherever a range stands."""
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def _sums(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many true flags each text has; ``ends`` gives where the texts end."""
    upto = np.searchsorted(np.flatnonzero(flags), ends)
    return np.diff(upto, prepend=0)


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    if not len(values):
        return np.zeros(0, bool)
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    maybe = np.zeros(1 << 16, bool)
    maybe[(twice & np.uint64(0xFFFF)).astype(np.int64)] = True
    found = maybe[(values & np.uint64(0xFFFF)).astype(np.int64)]
    found[found] = np.isin(values[found], twice)
    return found


def _slice_stats(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size, texts = len(data), len(ends)
    begins = np.concatenate([[0], ends[:-1]])
    kinds = CLASSES[data]
    # A text's end closes a word as white space does.
    gap = np.ones(size + 1, bool)
    gap[:-1] = (kinds & SPACE) > 0
    inside = ~gap[:-1]
    opens = inside & np.concatenate([[True], gap[:-2]]) if size else inside
    opens[begins[begins < size]] = inside[begins[begins < size]]
    closes = inside & gap[1:]
    last = ends[ends > begins] - 1
    closes[last] = inside[last]
    starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    upto = np.searchsorted(starts, ends)
    n_words = np.diff(upto, prepend=0)
    owner = np.repeat(np.arange(texts), n_words)

    powers, inverse = _powers(1 << max(16, size.bit_length()))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:size], out=sums[1:])
    words = _hashes(sums, inverse, starts, stops)

    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    n_same = np.bincount(owner[same], minlength=texts)

    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= WINDOW:
        count = len(words) - WINDOW + 1
        windows = mix(owner[:count].astype(np.uint64))
        for k in range(WINDOW):
            windows = windows * np.uint64(BASE) + words[k:k + count]
        windows = mix(windows)
        within = np.flatnonzero(owner[:count] == owner[WINDOW - 1:])
        found = within[_repeated(windows[within])]
        np.add.at(covered, found, 1)
        np.add.at(covered, found + WINDOW, -1)
    n_repeat = np.bincount(owner[np.cumsum(covered)[:-1] > 0], minlength=texts)

    newlines = np.flatnonzero(data == 10)
    line_starts = np.union1d(begins, newlines + 1)
    line_starts = line_starts[line_starts < size]
    line_owner = np.searchsorted(ends, line_starts, "right")
    line_ends = np.minimum(np.append(newlines, size)[np.searchsorted(newlines, line_starts)], ends[line_owner])
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_owner = line_starts[filled], line_ends[filled], line_owner[filled]
    # Multiplied on one side only, so that a line and a text's number cannot change places.
    lines = mix(_hashes(sums, inverse, line_starts, line_ends) * np.uint64(BASE) + mix(line_owner.astype(np.uint64)))
    _, firsts = np.unique(lines, return_index=True)
    later = np.ones(len(lines), bool)
    later[firsts] = False
    n_lines, n_dup = (np.bincount(x, minlength=texts) for x in (line_owner, line_owner[later]))

    lengths = np.diff(ends, prepend=0)
    chars = lengths - _sums((kinds & INNER) > 0, ends) - _sums(kinds & SPACE, ends)
    symbols, upper, digit, exclaim, stop, high = (_sums(kinds & bit, ends) for bit in (SYMBOL, UPPER, DIGIT, EXCLAIM, STOP, HIGH))
    w, c = np.maximum(n_words, 1), np.maximum(chars, 1)
    features = np.stack([
        np.log1p(n_words), chars / w, symbols / c, n_dup / np.maximum(n_lines, 1), n_repeat / w, n_same / w,
        upper / c, digit / c, exclaim / w, stop / w, high / c, n_words / np.maximum(n_lines, 1),
    ], axis=1)
    return np.stack([n_words, chars, symbols, n_dup, n_repeat], axis=1), features


def text_stats(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """COUNTS as integers and FEATURES as numbers, one row per text."""
    parts = [_slice_stats(data, ends) for data, ends in text_slices(texts)]
    if not parts:
        return np.zeros((0, len(COUNTS)), np.int64), np.zeros((0, len(FEATURES)))
    return np.concatenate([p[0] for p in parts]).astype(np.int64), np.concatenate([p[1] for p in parts])
