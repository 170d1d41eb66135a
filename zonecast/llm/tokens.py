"""Token ids of whole texts, encoded word by word with a bounded memory of earlier words.

Both kinds of tokenizer split a text into words before they merge characters, and a
word's ids don't depend on its neighbours. So a text may be cut where one word ends and
white space begins, and each piece needs the tokenizer only when it is new. Most new pieces
are plain words, which need no search for word ends: they go straight to the merging model.
"""

from __future__ import annotations

import os
import re
from functools import cache
from struct import pack

REMEMBERED = 500_000
RECENT = 100_000
BETWEEN_WORDS = re.compile(r"(?<=\S)(?=\s)")
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-^`{-~]*)")
# A comma or full stop between a letter and a blank or line end: a word of its own, marked by a null character.
MARKS = {f" \0{mark}": re.compile(rf"\{mark}(?<=[A-Za-zÀ-ÖØ-öø-ÿ]\{mark})(?=[ \n])") for mark in ",."}
LETTERS = [c for c in map(chr, range(256)) if PLAIN_WORD.fullmatch(c)]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Pieces(dict):
    """Ids of text pieces as little-endian 32-bit integers; a new piece is encoded once, or again after a while if many came before it."""

    def __init__(self, tokenizer, before: str = ""):
        self.tokenizer, self.model, self.before = tokenizer, tokenizer.model, before
        # How the model sees each letter, and the blank before a word.
        self.letters = str.maketrans({c: self._seen(c) for c in LETTERS})
        self.blank = self._seen(before + "a").removesuffix("a")
        self.marks: dict[str, bytes] = {}
        self.recent: dict[str, bytes] = {}

    def _seen(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text))

    def _encoded(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _after_word(self, marks: str) -> bytes:
        if marks not in self.marks:
            self.marks[marks] = self._encoded(marks)
        return self.marks[marks]

    def _new(self, piece: str) -> bytes:
        if self.before and piece[:1] == "\0":
            return self._after_word(piece[1:])
        plain = PLAIN_WORD.fullmatch(piece)
        if not plain:
            text = piece if piece[:1] == "\n" else self.before + piece
            if self.before and (not piece or piece[-1].isspace() or text[1:2].isspace()):
                raise _Irregular
            return self._encoded(text)
        word, marks = plain.groups()
        if marks:  # punctuation is a word of its own
            return self[word] + self._after_word(marks)
        ids = [token.id for token in self.model.tokenize(self.blank + word.translate(self.letters))]
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        ids = self.recent.get(piece)
        if ids is None:
            ids = self._new(piece)
            if len(self) < REMEMBERED:
                self[piece] = ids
            else:
                # A rare word often comes again soon, in the same text.
                if len(self.recent) >= RECENT:
                    self.recent.clear()
                self.recent[piece] = ids
        return ids


class _Irregular(Exception):
    """A text holds white space other than single blanks and line ends between words."""


class Encoder:
    """Encodes texts as the tokenizer in ``path`` does with ``add_special_tokens=False``.

    ``keeps_spaces`` says whether white space is part of the tokens. A null text is empty.
    """

    def __init__(self, path: str, keeps_spaces: bool):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.keeps_spaces = keeps_spaces
        self.inner, self.whole = _Pieces(tokenizer, " " if keeps_spaces else ""), _Pieces(tokenizer)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.keeps_spaces:
            return b"".join(map(self.inner.__getitem__, text.replace("\n", " ").split(" ")))
        parted = text
        for mark, places in MARKS.items():
            parted = places.sub(mark, parted)
        first, *rest = parted.replace("\n", " \n").split(" ")
        try:
            if first and not first[-1].isspace() and "\0" not in text:
                return self.whole[first] + b"".join(map(self.inner.__getitem__, rest))
        except _Irregular:
            pass
        return b"".join(map(self.whole.__getitem__, BETWEEN_WORDS.split(text)))


@cache
def encoder(path: str, keeps_spaces: bool) -> Encoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path, keeps_spaces)
