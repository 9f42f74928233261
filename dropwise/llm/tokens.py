"""Token ids of whole text columns with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os

import numpy as np
import pandas as pd
import pyarrow as pa

from dropwise.llm.words import LOWER, blocks, find_words, hash_spans

CACHED_WORDS = 700_000
_PROBES = ("Ab CD's 12\tab\n\x0b x.Y\x0c\r  Ünder!!  the-sea, 'll;re 've? ", " a  b:C ", "the\nThe the...THE,")


class TextEncoder:
    """Encodes texts as the library's ``encode(text, add_special_tokens=False)`` does.

    Where a tokenizer ignores case and white space and parts letters from marks,
    a word has the same ids wherever it stands. Every distinct word is then
    encoded once and its ids are reused; they are kept in arrays, sorted by the
    words' hashes, which take a few bytes a word. Probe texts tell such
    tokenizers apart; others encode each text as a whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._forget()
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._marks = [token.content.encode().translate(LOWER) for token in added]
        self.by_word = all(self._ids([text])[0] == self._by_word(text.encode()) for text in _PROBES)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _by_word(self, text: bytes) -> list[int]:
        return self._encode_words(text.translate(LOWER), np.array([0, len(text)]))[0].tolist()

    def _forget(self) -> None:
        self._words = np.zeros(0, np.uint64)
        self._at, self._size = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where a word's ids stand in the pool
        self._pool = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, many to a call, and keep their ids."""
        ids, sizes = [self._pool], []
        for k in range(0, len(words), 2000):
            some = self._tokenizer.encode(words[k : k + 2000], is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(some.ids, dtype=np.uint32))
            sizes.append(np.bincount(np.array(some.word_ids, dtype=np.int64), minlength=len(words[k : k + 2000])))
        size = np.concatenate(sizes)
        at, order = len(self._pool) + np.cumsum(size) - size, np.argsort(hashes)
        place = np.searchsorted(self._words, hashes[order])
        self._words = np.insert(self._words, place, hashes[order])
        self._at, self._size = np.insert(self._at, place, at[order]), np.insert(self._size, place, size[order])
        self._pool = np.concatenate(ids)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, each text's followed by ``end_id``, and their number for each text.

        A null counts as empty.
        """
        ids, counts = [], []
        for _, data, offsets in blocks(texts):
            plain = data.translate(LOWER)
            # An added token such as an end mark counts only in its own letter case, which words do not keep.
            if self.by_word and not any(mark in plain for mark in self._marks):
                part, n = self._encode_words(plain, offsets)
            else:
                each = self._ids([data[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])])
                n = np.fromiter(map(len, each), np.int64, len(each))
                part = np.array([i for one in each for i in one], dtype=np.uint32)
            ids.append(np.insert(part, np.cumsum(n), end_id))
            counts.append(n + 1)
        return (np.concatenate(ids), np.concatenate(counts)) if ids else (np.zeros(0, np.uint32), np.zeros(0, np.int64))

    def _encode_words(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, before = find_words(data, offsets, marks_apart=True)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        code, distinct = pd.factorize(hash_spans(data, starts, ends))
        first = np.empty(len(distinct), dtype=np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        if len(self._words) > CACHED_WORDS:
            self._forget()
        place = np.searchsorted(self._words, distinct)
        known = place < len(self._words)
        known[known] = self._words[place[known]] == distinct[known]
        new = np.flatnonzero(~known)
        if len(new):
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        word = np.searchsorted(self._words, distinct)[code]
        size, at = self._size[word], self._at[word]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self._pool[np.arange(total[-1]) + np.repeat(at - total[:-1], size)]
        return ids, np.diff(total[before])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept for the next tasks of the same Python worker."""
    return TextEncoder(path)
