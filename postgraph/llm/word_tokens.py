"""Token ids of texts through a cache of white-space-separated words.

Tokenizers that never join two words give a text the ids of its words in a row,
and most words of a corpus were seen before.  Words made of Latin letters with
punctuation after them are the common new ones; for tokenizers that cut between
letters and punctuation they go straight to the merge rules.
"""

from __future__ import annotations

import array
import re
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(rf"([{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")  # ASCII marks, but no apostrophe


class WordTokens(dict):
    """Word -> its ids as little-endian unsigned 32-bit integers, filled on demand."""

    def __init__(self, tokenizer_file: str, max_words: int = 1_000_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.max_words = max_words
        probe = "a b\nc"
        if self._encode(probe) != b"".join(map(self._encode, probe.split())):
            raise ValueError("this tokenizer's ids depend on the white space between words")
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = (chr(i) for i in range(256) if re.match(f"[{_LETTERS}]", chr(i)))
        self.alphabet = {ord(c): to_bytes.pre_tokenize_str(c.lower())[0][0] for c in letters}
        self.direct = all(self._letters(a) + self._encode(b) == self._encode(a + b)
                          for a, b in (("Hello", ""), ("Élèves", "."), ("straße", "!)"), ("ÿX", ",")))

    def _encode(self, text: str) -> bytes:
        return array.array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(word.translate(self.alphabet))
        return array.array("I", [token.id for token in tokens]).tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word) if self.direct else None
        if plain is None:
            ids = self._encode(word)
        elif plain[2]:
            ids = self[plain[1]] + self[plain[2]]
        else:
            ids = self._letters(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > self.max_words:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """One cache for each worker process and tokenizer."""
    return WordTokens(tokenizer_file)
