"""Token ids of whole texts, with each distinct word encoded once per Python worker."""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Sized

import numpy as np
from pyspark import SparkFiles

_ENCODERS: dict[tuple[type, str], "WordEncoder"] = {}


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ship(spark, path: str) -> str:
    """Send the vocabulary file to every executor; returns the name that tasks open it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


class WordEncoder(dict):
    """Ids of a word (bytes) as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and never join text across it, the
    ids of a text are those of its words in order, so the cache turns encoding
    into one lookup per word.  Words of over ``LONGEST`` bytes are not kept.
    After ``MOST`` words a new generation starts, which takes over from the
    last one what is still in use; that bounds the memory.
    """

    LONGEST, MOST = 48, 400_000

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.older: dict[bytes, bytes] = {}
        # How the model's alphabet spells Latin letters.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.latin = {c: spell(chr(c))[0][0] for c in range(0xAA, 0x250) if chr(c).isalpha()}

    def __missing__(self, word: bytes) -> bytes:
        out = self.older.get(word)
        if out is None:
            letters = word.rstrip(b".,;:!?%$#&*")
            # A letter may end in a mark once it is lower-cased, which then belongs to what follows.
            if letters != word and unicodedata.normalize("NFC", letters.decode())[-1:].lower()[-1:].isalpha():
                out = self[letters] + self[word[len(letters):]]
            else:
                out = self._kept(self._tokens(word))
        if len(word) <= self.LONGEST:
            if len(self) >= self.MOST:
                self.older = dict(self)
                self.clear()
            self[word] = out
        return out

    @staticmethod
    def _kept(tokens: Sized) -> bytes:
        """What the cache holds of a word's tokens."""
        return array("I", [t.id for t in tokens] if isinstance(tokens, list) else tokens.ids).tobytes()

    def _tokens(self, word: bytes) -> Sized:
        # The tokenizer takes a run of letters as one piece, so Latin words can go
        # straight to its model, several times faster than through its pipeline.
        if word.isalpha():
            return self.model.tokenize(word.lower().decode())
        text = word.decode()
        if text.isalpha():
            low = "".join(map(str.lower, unicodedata.normalize("NFC", text)))
            if low.isalpha() and max(low) < "\u0250":
                return self.model.tokenize(low.translate(self.latin))
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _words(self, raw: bytes) -> list[bytes]:
        # Case matters to special tokens, and to letters with marks (0xCC and 0xCD), which are composed before they are lower-cased.
        if not (b"<|" in raw or b"\xcc" in raw or b"\xcd" in raw):
            raw = raw.lower()
        return raw.split()

    def encode(self, text: str | None, end: int | None = None) -> np.ndarray:
        """All ids of ``text`` (null: none), then ``end`` if given."""
        ids = b"".join(map(self.__getitem__, self._words((text or "").encode())))
        if end is not None:
            ids += end.to_bytes(4, "little")
        return np.frombuffer(ids, "<u4")


class WordCounter(WordEncoder):
    """Numbers of ids instead of the ids, which takes half the time for a new word, and less memory."""

    _kept = staticmethod(len)

    def count(self, raw: bytes) -> int:
        """How many ids the UTF-8 text ``raw`` has."""
        return sum(map(self.__getitem__, self._words(raw)))


def encoder(name: str, kind: type[WordEncoder] = WordEncoder) -> WordEncoder:
    """This worker's encoder for a shipped vocabulary file."""
    if (kind, name) not in _ENCODERS:
        forget()
        _ENCODERS[kind, name] = kind(SparkFiles.get(name))
    return _ENCODERS[kind, name]


def forget() -> None:
    """Free this worker's encoders.  Workers outlive their tasks, so the words they know would take memory from other steps."""
    _ENCODERS.clear()
