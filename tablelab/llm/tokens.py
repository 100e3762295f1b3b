"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library.

Encoding a text piece by piece is exact when the vocabulary drops white space
and marks word ends: no token then crosses a space. ``TextEncoder`` uses this
to encode every different word once and to build the ids of all texts by array
look-up. Other vocabularies encode whole texts.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered by one Python worker, about 200 bytes each. The memory is emptied when full.
REMEMBERED_WORDS = 600_000
#: Letters up to this code point are one character each in any Unicode normal form the vocabulary uses.
LATIN_END = 0x250
#: Characters that are split and looked up at a time.
SLICE_CHARS = 4_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        model = json.loads(self.tokenizer.to_str())["model"]
        suffix = model.get("end_of_word_suffix")
        self.by_word = bool(suffix)
        self.size = self.tokenizer.get_vocab_size()
        self.ends = np.zeros(self.size, bool)
        if suffix:
            for token, number in self.tokenizer.get_vocab().items():
                self.ends[number] = token.endswith(suffix)
        self.words: dict[str, bytes] = {}
        self.whole: dict[str, bool] = {}
        self.marks = {mark: self._ids(mark) for mark in ".,"} if suffix else {}

    def _ids(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _batch(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter((i for x in found for i in x.ids), "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one more at the end)."""
        texts = pc.fill_null(texts, "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        ids, counts, first = [], [], 0
        while first < len(texts):
            before = sizes[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(sizes, before + SLICE_CHARS, "right")))
            part = texts.slice(first, end - first)
            # A special token's name is matched before letters are folded, so such texts take the plain way.
            named = self.by_word and pc.any(pc.match_substring(part, "<|")).as_py()
            got, number = self._whole(part) if named or not self.by_word else self._words(part)
            ids.append(got)
            counts.append(number)
            first = end
        starts = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1, np.int64)
        return (np.concatenate(ids) if ids else np.zeros(0, np.uint32)), starts.astype(np.int64)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [self._ids(t) for t in texts.to_pylist()]
        return np.frombuffer(b"".join(found), "<u4"), np.array([len(x) // 4 for x in found], np.int64)

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = pc.split_pattern(pc.ascii_lower(pc.replace_substring(texts, "\n", " ")), " ")
        places = lists.offsets.to_numpy()
        words = lists.values.slice(places[0], places[-1] - places[0]).dictionary_encode()
        codes = words.indices.to_numpy()
        found = self._look_up(words.dictionary.to_numpy(zero_copy_only=False))
        lengths = np.fromiter(map(len, found), np.int32, len(found)) // 4
        flat, begins = np.frombuffer(b"".join(found), "<u4"), np.cumsum(lengths, dtype=np.int32) - lengths
        each = lengths[codes]
        ends = np.concatenate([np.zeros(1, np.int32), np.cumsum(each, dtype=np.int32)])
        take = np.repeat(begins[codes] - ends[:-1], each)
        take += np.arange(len(take), dtype=np.int32)
        return flat[take], np.diff(ends[places - places[0]])

    def _is_whole(self, letter: str) -> bool:
        """Whether a letter is still one to the vocabulary. Some become a letter and a mark, which joins the stop behind it."""
        if letter not in self.whole:
            normal = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
            self.whole[letter] = normal.isalpha()
        return self.whole[letter]

    def _look_up(self, words: np.ndarray) -> list[bytes]:
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        known, marks = self.words, self.marks
        # A word and the stop or comma behind it are separate tokens.
        marked = {i: marks[w[-1]] for i, w in enumerate(words) if w[-1:] in marks and w[:-1].isalpha() and self._is_whole(w[-2])}
        for i in marked:
            words[i] = words[i][:-1]
        found = list(map(known.get, words))
        if None in found:
            self._learn({w for w, ids in zip(words, found) if ids is None})
            found = list(map(known.get, words))
        for i, mark in marked.items():
            found[i] += mark
        return found

    def _learn(self, words: set[str]) -> None:
        plain = [w for w in words if w.isalpha() and ord(max(w)) < LATIN_END]
        lines = [" ".join(plain[i:i + 50]) for i in range(0, len(plain), 50)]
        ids = self._batch(lines)
        last = np.flatnonzero(self.ends[ids]) + 1
        if len(last) == len(plain):
            raw, begin = ids.tobytes(), 0
            for word, end in zip(plain, (last * 4).tolist()):
                self.words[word] = raw[begin:end]
                begin = end
        for word in words - self.words.keys():
            self.words[word] = self._ids(word)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file; it stays for the worker's next tasks."""
    return TextEncoder(path)
