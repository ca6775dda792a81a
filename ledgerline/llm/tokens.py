"""Token ids of whole texts with a word-level BPE vocabulary.

The vocabulary never joins text across white space, so each distinct word is
tokenised once per worker. All words of a batch are hashed together and looked
up in one go; a 64-bit hash stands for its word. The vocabulary file is read
where the job is defined and travels to the executors with it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm.words import U64, ragged, span_hashes, utf8, words

WORD_VOCABULARY = "word_bpe_49k.json"
KEPT_WORDS = 600_000
#: Places of the word table, as a power of two; at most a third are taken.
PLACES = 21
HELD_WORDS = (1 << PLACES) // 3
#: Words tokenised at a time; longer lists take the tokeniser more time for each.
LEARNED = 1000
#: Bytes of text tokenised at a time, which bounds a worker's memory.
PART = 1 << 20
_open: dict[str, "WordTokens"] = {}


def vocabulary(folder: str | None = None, name: str = WORD_VOCABULARY) -> str:
    """The text of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TokenStore:
    """Token ids of distinct keys, looked up many at a time; forgets all when it holds ``KEPT_WORDS``."""

    def __init__(self) -> None:
        self.index: dict[Hashable, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.bounds = np.zeros(1 << 18, np.int64)

    def add(self, keys: list[Hashable], ids: np.ndarray, lengths: np.ndarray) -> None:
        """Keep the ids of new keys, given one after the other."""
        n = len(self.index)
        used = int(self.bounds[n])
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(len(self.ids) + len(ids), np.uint32)))
        if n + len(keys) + 1 > len(self.bounds):
            self.bounds = np.concatenate((self.bounds, np.zeros(len(self.bounds) + len(keys), np.int64)))
        self.ids[used : used + len(ids)] = ids
        self.bounds[n + 1 : n + 1 + len(keys)] = used + np.cumsum(lengths)
        self.index.update(zip(keys, range(n, n + len(keys))))

    def look_up(self, texts: list[list[Hashable]], learn: Callable[[list], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as lists of keys, and their bounds by text; ``learn`` gives those of new keys."""
        if len(self.index) > KEPT_WORDS:
            self.__init__()
        flat = list(chain.from_iterable(texts))
        at = np.fromiter(map(self.index.get, flat, repeat(-1)), np.int64, len(flat))
        if len(missing := np.flatnonzero(at < 0)):
            new = list(dict.fromkeys(flat[i] for i in missing))
            self.add(new, *learn(new))
            at[missing] = [self.index[flat[i]] for i in missing]
        lengths = self.bounds[at + 1] - self.bounds[at]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[ragged(self.bounds[at], lengths)], ends[np.concatenate(([0], np.cumsum([len(x) for x in texts], dtype=np.int64)))]


class WordTable:
    """Token ids of distinct words, found by the words' hashes; forgets all when it holds ``HELD_WORDS``."""

    def __init__(self) -> None:
        self.places = np.full(1 << PLACES, -1, np.int32)
        self.hashes = np.zeros(1 << 18, U64)
        self.bounds = np.zeros(1 + (1 << 18), np.int64)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.size = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1."""
        place = (hashes >> U64(64 - PLACES)).astype(np.int64)
        found = self.places[place]
        others = np.flatnonzero((self.hashes[found] != hashes) & (found >= 0))
        while len(others):
            place[others] = (place[others] + 1) % len(self.places)
            found[others] = self.places[place[others]]
            others = others[(self.hashes[found[others]] != hashes[others]) & (found[others] >= 0)]
        return found

    def add(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Keep the ids of distinct new words, given one after the other."""
        size, used = self.size + len(hashes), int(self.bounds[self.size])
        if size > len(self.hashes):
            self.hashes = np.concatenate((self.hashes, np.zeros(size, U64)))
            self.bounds = np.concatenate((self.bounds, np.zeros(size, np.int64)))
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(used + len(ids), np.uint32)))
        self.hashes[self.size : size] = hashes
        self.bounds[self.size + 1 : size + 1] = used + np.cumsum(lengths)
        self.ids[used : used + len(ids)] = ids
        place, number = (hashes >> U64(64 - PLACES)).astype(np.int64), np.arange(self.size, size, dtype=np.int32)
        while len(number):
            free = np.flatnonzero(self.places[place] < 0)
            self.places[place[free]] = number[free]  # of several for one place, the last stays
            left = self.places[place] != number
            place, number = (place[left] + 1) % len(self.places), number[left]
        self.size = size


class WordTokens:
    """A tokeniser that runs once per distinct word."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.table = WordTable()

    def learn(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, one after the other, and how many each has."""
        ids, lengths = [], []
        for at in range(0, len(new), LEARNED):
            some = new[at : at + LEARNED]
            encoded = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoded.ids, np.uint32))
            lengths.append(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(some)))
        return np.concatenate(ids), np.concatenate(lengths)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the bounds of each text's ids."""
        data, bounds = utf8(column)
        found = words(data, bounds)
        hashes = found.hashes
        # Special tokens are told from other words by their case, so it counts in texts that may have some.
        special = pc.match_substring(pc.fill_null(column, ""), "<|").to_numpy(zero_copy_only=False)
        if special.any():
            cased = np.repeat(special, np.diff(found.bounds))
            hashes[cased] = span_hashes(data, found.starts[cased], found.ends[cased])
        if self.table.size > HELD_WORDS:
            self.table = WordTable()
        at = self.table.find(hashes)
        missing = np.flatnonzero(at < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            spans = zip(found.starts[missing[first]].tolist(), found.ends[missing[first]].tolist())
            self.table.add(new, *self.learn([data[a:b].tobytes().decode("utf-8", "replace") for a, b in spans]))
            at[missing] = self.table.find(hashes[missing])
        starts = self.table.bounds[at]
        lengths = self.table.bounds[at + 1] - starts
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return self.table.ids[ragged(starts, lengths)], ends[found.bounds]


def word_tokens(definition: str) -> WordTokens:
    """This worker's tokeniser for a vocabulary, opened once."""
    if definition not in _open:
        _open.clear()
        _open[definition] = WordTokens(definition)
    return _open[definition]
