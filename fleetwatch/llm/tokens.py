"""Token ids of whole texts, looked up word by word.

Made for tokenizers that lower-case, drop white space and keep letters apart
from all else, so that a text's ids are those of its words in a row.  Each
worker process keeps the ids of words that it has met, which saves most of the
encoding: words repeat far more often than not.
"""

from __future__ import annotations

import os
from unicodedata import normalize

import numpy as np
from tokenizers import Tokenizer

_PUNCTUATION = b".,;:!?)\"]%$&*#-"
_ENCODERS: dict[str, WordEncoder] = {}


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write bytes as: printable ones as they are, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class _Pieces(dict):
    """Packed ids of letters-only words and of what else words are made of."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self.tokenizer, self.model, self.dtype = tokenizer, tokenizer.model, dtype
        self.letters = _byte_letters()
        self.direct = all(self._model_ids(w) == self._whole_ids(w) for w in ("Über", "the", "straßen", "ÑANDÚ", "tionally"))

    def _whole_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int] | None:
        """Ids of a word of letters from the merges alone; None if it may not be a single piece."""
        if not word.isascii():
            word = normalize("NFC", word)
            if "Σ" in word:  # its lower case depends on its place
                return None
            word = word.lower()
            if not word.isalpha():
                return None
            word = word.encode().decode("latin-1").translate(self.letters)
        elif not word.isalpha():
            return None
        return [token.id for token in self.model.tokenize(word.lower() if word.isascii() else word)]

    def __missing__(self, piece: bytes) -> bytes:
        text = piece.decode()
        ids = self._model_ids(text) if self.direct else None
        self[piece] = packed = np.array(self._whole_ids(text) if ids is None else ids, dtype=self.dtype).tobytes()
        return packed


class _Words(dict):
    """Packed ids by word; a word's trailing punctuation is looked up on its own.

    A letter or digit always ends its piece, so the cut changes no id.  Some
    letters end in a combining mark once they are normalised and in lower case;
    the mark joins the punctuation, so such words stay whole.
    """

    def __init__(self, pieces: _Pieces):
        self.pieces = pieces

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        cut = stem and len(stem) < len(word) and b"<|" not in word and (
            stem[-1:].isalnum() or stem[-1] >= 128 and normalize("NFC", stem.decode()[-1]).lower()[-1].isalpha())
        self[word] = ids = self.pieces[stem] + self.pieces[word[len(stem):]] if cut else self.pieces[word]
        return ids


class WordEncoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    #: Words and pieces kept; a full store is emptied and fills again.
    WORDS, PIECES = 300_000, 450_000

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.pieces = _Pieces(self.tokenizer, self.dtype)
        self.words = _Words(self.pieces)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids (``dtype``) of UTF-8 texts."""
        for store, limit in ((self.pieces, self.PIECES), (self.words, self.WORDS)):
            if len(store) > limit:
                store.clear()
        ids = self.words.__getitem__
        # Special tokens are written in lower case, so a text that may hold one keeps its case.
        return [b"".join(map(ids, (t if b"<|" in t else t.lower()).split())) for t in texts]


def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
