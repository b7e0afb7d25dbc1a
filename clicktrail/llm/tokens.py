"""Token ids of whole texts by a public tokenizer, encoding each distinct word once."""

from __future__ import annotations

import re
from functools import cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# Words kept with their ids by one Python worker, in characters.
REMEMBERED = 4_000_000
# str.split() takes the first four for white space; the last begins special tokens.
_WHOLE = ("\x1c", "\x1d", "\x1e", "\x1f", "<|")
# Tokens never reach from a letter to a mark such as a full stop, nor do they know case.
_MARK = re.compile(rb"(?<=[a-z])(?=[!-&(-/:-@])")


def _words(text: str) -> list[str]:
    """Parts of a text that are encoded alone, with A-Z in lower case to have fewer of them."""
    return _MARK.sub(b" ", text.encode("utf-8", "surrogatepass").lower()).decode("utf-8", "surrogatepass").split()


class WordTokenizer:
    """A tokenizer that drops white space and treats the words between it one by one.

    ``definition`` is the text of its JSON file.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _learn(self, words: list[str]) -> None:
        for i in range(0, len(words), 2000):
            part = words[i : i + 2000]
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4")
            begins = np.array([a for a, _ in encoded.offsets], dtype=np.int64)
            cuts = np.searchsorted(begins, np.cumsum([0, *(len(w) + 1 for w in part)]))
            for word, a, b in zip(part, cuts[:-1], cuts[1:], strict=True):
                self.known[word] = ids[a:b].tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, without special tokens, as unsigned 32-bit numbers."""
        split = [[] if any(c in t for c in _WHOLE) else _words(t) for t in texts]
        new = set(chain.from_iterable(split)).difference(self.known)
        self._learn(list(new))
        known = self.known.__getitem__
        found = [
            np.frombuffer(b"".join(map(known, words)), dtype="<u4")
            if words or not text
            else np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
            for words, text in zip(split, texts, strict=True)
        ]
        self.size += sum(map(len, new))
        if self.size > REMEMBERED:  # frequent words came early; forget the latest
            for word in new:
                self.size -= len(word)
                del self.known[word]
        return found


word_tokenizer = cache(WordTokenizer)
