"""Token ids of whole texts by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import string
import unicodedata
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Distinct words whose ids a worker keeps before it starts anew, and the longest that it keeps.
KEPT_WORDS, LONGEST_KEPT = 1_000_000, 64
#: Marks that never merge with the letters before them.
ENDS = string.punctuation


class ByteLetters(dict):
    """Code point -> the characters that stand for its UTF-8 bytes in a byte-level vocabulary."""

    letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, point: int) -> str:
        self[point] = self.letters.pre_tokenize_str(chr(point))[0][0]
        return self[point]


class WordIds(dict):
    """Word -> its ids as bytes, found when first looked up."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.encode, self.merge, self.letters = tokenizer.encode, tokenizer.model.tokenize, ByteLetters()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(ENDS)
        lower = core.lower()  # İ gains a mark there, which would join what stands behind it
        if core.isalpha() and (core.isascii() or lower.isalpha() and "Σ" not in core and unicodedata.is_normalized("NFC", core)):
            if lower != word:
                ids = self[lower] if core == word else self[lower] + self[word[len(core):]]
            else:
                ids = array("I", [t.id for t in self.merge(word if word.isascii() else word.translate(self.letters))]).tobytes()
        else:
            ids = array("I", self.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space and never merges across it.

    Such a tokenizer gives a text the ids of its words, one after the other. So each distinct
    word goes through the library once, and texts are put together from the words' ids.
    A word of letters goes straight to the library's merge model in lower case, and marks
    that end a word are looked up on their own; any other word takes the library's full
    path. The constructor checks that the file's tokenizer works this way.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known = WordIds(self.tokenizer)
        probe = f"Ab a1,b <x>. ab's\n Word, AND?! strengths; École. Das&&& 'a' {' '.join('ab' + mark for mark in ENDS)}"
        if self.ids(probe).tolist() != self.tokenizer.encode(probe, add_special_tokens=False).ids:
            raise ValueError(f"{path}: this tokenizer does not encode lower-cased words on their own")

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers; none for a null text."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        words = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.uint32)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept by a worker process with the words it knows from one task to the next."""
    return WordTokenizer(path)
