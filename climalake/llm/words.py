"""Encode texts by their distinct words.

A corpus repeats its words far more often than its texts, so each task encodes a
word once and joins stored results.  That is right for tokenizers which ignore
case and white space and never join a letter to punctuation: a text then has the
tokens of its words and punctuation, one after the other.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable

WORD_LIMIT = 300_000
WORDS_AT_ONCE = 20_000

#: Where punctuation follows a letter up to the end of the word; apostrophes begin endings instead.
_TAIL = re.compile(rb"(?=[!-&(-/:-@[-`{-~])(?<=[a-z])(?=[!-&(-/:-@[-`{-~]+(?:[\t-\r ]|$))")


def split_words(text: str) -> list[bytes]:
    """The words of a text in lower case, closing punctuation apart.

    Texts that may hold a special token such as ``<|endoftext|>`` are only split
    at white space, since case decides whether a string is special.
    """
    data = text.encode()
    return data.split() if b"<|" in data else _TAIL.sub(b" ", data.lower()).split()


class WordTokens:
    """Token ids of words as 32-bit numbers in the machine's byte order, remembered.

    ``encode`` takes a list of words and gives the ids of each, a list or such bytes.  When the memory holds
    over ``limit`` words, only those of the next texts stay, which costs time
    but changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = WORD_LIMIT):
        self._encode, self._limit, self._known = encode, limit, {}

    def of_texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        split = [split_words(text) for text in texts]
        seen = set().union(*split)
        if len(self._known) > self._limit:
            self._known = {word: self._known[word] for word in seen if word in self._known}
        new = list(seen.difference(self._known))
        for at in range(0, len(new), WORDS_AT_ONCE):
            part = new[at:at + WORDS_AT_ONCE]
            self._known.update(zip(part, (
                ids if isinstance(ids, bytes) else array("I", ids).tobytes()
                for ids in self._encode([word.decode() for word in part]))))
        find = self._known.__getitem__
        return [b"".join(map(find, words)) for words in split]
