"""Word-by-word tokenization with a cache, equal to tokenizing the whole text.

The word-end vocabulary drops white space and never joins letters across it, so a text's ids are
its words' ids in a row. Words repeat, so most of them are a dictionary lookup.
"""

from __future__ import annotations

from array import array

from tokenizers import Tokenizer

#: Words kept before the cache starts afresh, about 150 MB.
CACHED_WORDS = 600_000


def _byte_letters() -> str:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 and up, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


def _plain(word: str) -> bool:
    """One run of composed lower-case Latin letters: nothing to normalize or to split."""
    return word.isalpha() and max(word) < "\u0180" and word == word.lower()


class WordTokens(dict):
    """Maps a word to its ids as 32-bit integers in bytes, working them out when first asked."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if not word:
            ids = b""
        elif word.isalpha() and word[-1] < "ƀ" and max(word) < "ƀ" and word == word.lower():
            # One run of composed lower-case letters: nothing to normalize or to split.
            shown = "".join(map(self.letters.__getitem__, word.encode()))
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()
        elif word[-1] in ".," and _plain(word[:-1]):
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        lowered = text.encode().lower().decode()
        if not any(s in lowered for s in self.special):  # those count only as they are written
            text = lowered
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
