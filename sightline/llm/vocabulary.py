"""Exact word-by-word encoding with a BPE vocabulary that lower-cases and drops white space.

The vocabulary's own library normalizes and splits a whole text at once, which
is slow.  No token crosses white space, so a text can be encoded word by word
and each distinct word only once.  A word of Latin letters and signs is lower-
cased and split into pieces here, and the library's BPE model merges each
piece; any other word goes to the library whole.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from types import ModuleType

import regex
from tokenizers import Tokenizer

FILE_NAME = "word_bpe_49k.json"
# Contractions, runs of letters, single digits, and runs of anything else but white space.
_ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_LATIN_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# Printable bytes stand for themselves in the vocabulary, the others for U+0100 onwards.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHER = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_CHARS = {**{b: chr(b) for b in _PRINTABLE}, **{b: chr(256 + i) for i, b in enumerate(_OTHER)}}
_LAST_LATIN = "\u024f"
REMEMBERED = 900_000   # words a worker keeps encoded; the memory is cleared when full


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE_NAME)


def load_vocabulary(content: str) -> Tokenizer:
    """The library's tokenizer from the content of its file, without truncation and padding."""
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _packed(ids: list[int]) -> bytes:
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class WordEncoder(dict):
    """Maps a word (UTF-8 bytes) to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.pieces = _PieceEncoder(tokenizer.model)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.merge(word)
        return ids

    def merge(self, word: bytes) -> bytes:
        """The ids of one word, merged anew."""
        text = word.decode("utf-8", "replace")
        if b"<|" in word or max(text) > _LAST_LATIN:
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        text = text.lower()
        # Most words are letters alone or letters with one sign at the end.
        if text.isalpha():
            return self.pieces[text]
        if text[:-1].isalpha() and text[-1] in ",.;:!?":
            return self.pieces[text[:-1]] + self.pieces[text[-1]]
        find = _ASCII_PIECES if text.isascii() else _LATIN_PIECES
        return b"".join(map(self.pieces.__getitem__, find.findall(text)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for NULL."""
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8", "replace").split()))


class _PieceEncoder(dict):
    """Maps a piece of a word to the ids that the BPE model merges it into."""

    def __init__(self, model):
        super().__init__()
        self.model = model

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        letters = piece
        if not (piece.isascii() and piece.isalnum()):
            letters = "".join(map(_BYTE_CHARS.__getitem__, piece.encode("utf-8")))
        ids = self[piece] = _packed([t.id for t in self.model.tokenize(letters)])
        return ids


def worker_encoder(content: str) -> WordEncoder:
    """This Python worker's encoder for a vocabulary, with the words it has learned so far.

    Spark runs many tasks in one worker but rebuilds the library's functions for
    each, so the encoder is kept in an entry of ``sys.modules``, which outlives them.
    """
    kept = sys.modules.setdefault("_sightline_worker", ModuleType("_sightline_worker")).__dict__
    key = f"encoder-{hash(content)}"
    if key not in kept:
        kept[key] = WordEncoder(load_vocabulary(content))
    return kept[key]


def read_vocabulary(path: str) -> str:
    """The content of a vocabulary file on the driver's disk, to be sent along with tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
