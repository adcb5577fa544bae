"""Tokenizer files inside Spark tasks, with the ids of repeated words remembered.

Natural text repeats its words, and a subword tokenizer never joins a word to
the white space that follows it.  A text can therefore be cut before every
blank that follows a word, and equal words need encoding only once per worker.
The ids are those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

# Frequent words turn up early, so the first ones are kept and later ones encoded each time.
REMEMBERED_WORDS = 300_000
REMEMBERED_LENGTH = 40
# A word of Latin letters, perhaps on a new line, and marks that are never joined to a
# letter before them (an apostrophe can be).
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
_MARKS = string.punctuation.replace("'", "")
_PLAIN_WORD = re.compile(rf"(\n?)([{_LETTERS}]+)([{re.escape(_MARKS)}]*)")


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """The file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


class _NotApart(Exception):
    """White space beside white space: the text can't be cut there."""


class WordwiseTokenizer(dict):
    """Encodes texts with a byte-level ``tokenizers`` file; special tokens in a text are ordinary text.

    As a dict it holds, by word, the ids that the word has after a blank or, if
    it starts with a line feed, as it stands.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._lowers = self._tokenizer.normalizer is not None and self._tokenizer.normalizer.normalize_str("A") == "a"
        self._blank = self._tokenizer.pre_tokenizer.pre_tokenize_str(" x")[0][0][:-1]
        # How the vocabulary writes the Latin letters, whose UTF-8 bytes stand for themselves or are renamed.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._latin = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(256)) if c.isalpha()}

        self._line = self._ids_of_text("\n")
        self._marks = {m: self._ids_of_text(m) for c in _MARKS for m in (c, c * 2, c * 3)}

    def _ids_of_text(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _ids_of_letters(self, letters: str, before: str) -> bytes:
        if self._lowers:
            letters = letters.lower()
        return array("I", [t.id for t in self._model.tokenize(before + letters.translate(self._latin))]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise _NotApart
        if plain := _PLAIN_WORD.fullmatch(word):
            line, letters, marks = plain.groups()
            ids = self._ids_of_letters(letters, "" if line else self._blank)
            if line:
                ids = self._line + ids
            if marks:
                ids += self._marks.get(marks) or self._ids_of_text(marks)
        else:
            ids = self._ids_of_text(word if word[0] == "\n" else f" {word}")
        if len(self) < REMEMBERED_WORDS and len(word) <= REMEMBERED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        first, *words = text.replace("\n", " \n").split(" ")
        if not first or first[-1].isspace():
            return self._ids_of_text(text)
        try:
            return self._ids_of_text(first) + b"".join(map(self.__getitem__, words))
        except _NotApart:
            return self._ids_of_text(text)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordwiseTokenizer:
    """One tokenizer per worker process and file."""
    return WordwiseTokenizer(path)
