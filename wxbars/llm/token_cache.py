"""Token ids of texts from those of their words, each of which is encoded once."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pyarrow as pa


class WordCache:
    """Encodes texts for a tokenizer that never joins two words.

    Subclasses split texts into words and encode a list of them.
    """

    words_at_once = 2_000
    cached_words = 1_000_000

    def __init__(self) -> None:
        self.clear()

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and how many each has."""
        raise NotImplementedError

    def clear(self) -> None:
        self.codes: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def learn(self, words: Collection[bytes]) -> None:
        new = [w for w in words if w not in self.codes]
        if not new:
            return
        ids, counts = zip(*(self.encode_words(new[start:start + self.words_at_once])
                            for start in range(0, len(new), self.words_at_once)))
        self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))])

    def encode_flat(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and how many each word has.

        Arrow numbers the distinct words, so only those become Python objects.
        """
        if len(self.codes) > self.cached_words:
            self.clear()
        numbered = words.cast(pa.large_binary()).dictionary_encode()
        distinct = numbered.dictionary.to_pylist()
        self.learn(distinct)
        known = np.fromiter(map(self.codes.__getitem__, distinct), np.int64, len(distinct))
        codes = known[numbered.indices.to_numpy()]
        starts, lengths = self.ends[codes], self.ends[codes + 1] - self.ends[codes]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(starts - before, lengths) + np.arange(lengths.sum())], lengths
