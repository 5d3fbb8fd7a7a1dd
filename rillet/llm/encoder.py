"""Token ids of whole texts, encoding each distinct word once.

Meant for tokenizers that never join characters across white space: the ids of
a text are then the ids of its words in a row, and a corpus has far fewer
distinct words than words.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from rillet.llm.words import NOT_SPACE, Texts, split_words

MOST_WORDS = 2_000_000


class WordEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    Holds the ids of up to ``MOST_WORDS`` words (about 100 MB) and starts anew
    beyond that.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        body = texts.data.tobytes()
        words = [body[s:e].decode() for s, e in zip(starts.tolist(), ends.tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.array([len(i) for i in found], np.int64)
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.uint32)])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first, self.size = np.insert(self.first, at, first), np.insert(self.size, at, size)

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text followed by ``end_id``, and where each begins."""
        words = split_words(texts, NOT_SPACE, lower=False)
        hashes, place, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > MOST_WORDS:
            self.clear()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            self.learn(texts, words.starts[place[new]], words.ends[place[new]], hashes[new])
            at = np.searchsorted(self.known, hashes)
        word = at[inverse]
        size = self.size[word]
        before = np.concatenate([[0], np.cumsum(size)])
        text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(words.bounds))
        out = np.full(before[-1] + len(texts.offsets) - 1, end_id, np.uint32)
        step = np.arange(before[-1]) - np.repeat(before[:-1], size)
        out[np.repeat(before[:-1] + text, size) + step] = self.ids[np.repeat(self.first[word], size) + step]
        return out, before[words.bounds] + np.arange(len(texts.offsets))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    return WordEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
