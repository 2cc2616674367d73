"""Token ids of whole texts, fast for corpora in which words recur.

A tokenizer's rules never join characters across the blank before a word, so
the ids of a text are those of its blank-separated parts in order.  Each worker
keeps the ids of parts it has met.  A new part that is a plain word, perhaps
with punctuation behind it, goes straight to the tokenizer's model, without the
normalisation and splitting that cannot change it; any other goes through the
whole tokenizer.  Texts with other white space than blanks and line ends, and
texts that hold a special token's name, go there whole.
"""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer

#: Parts kept per worker before its memory is cleared.
PARTS_KEPT = 600_000

_PART = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")

#: A word of Latin letters that lower-case to one letter each, with one blank before it or none, and punctuation behind it or none.
_PLAIN = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-įı-ſ]+)([!#$%&()*,./:;?|-]*)")

#: Texts that show whether the direct way gives a tokenizer's own ids.
_PROBES = ("word", " Word", " Österreich,", "naïve!!", " A", "STRAßE", " éêç###", "queen-")


def _byte_letters() -> str:
    """The character that byte-level tokenizers write for each byte: itself if printable, else from 256 up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


_LETTERS = _byte_letters()


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; as a dict, the ids of the parts met so far."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Whether words are lower-cased and keep the blank before them; None: no direct way.
        self.way = None
        self.way = next((way for way in ((True, False), (False, True), (False, False), (True, True))
                         if all(self._direct(p, way) == self._whole(p) for p in _PROBES)), None)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _model(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(_LETTERS)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def _direct(self, part: str, way: tuple[bool, bool]) -> bytes | None:
        plain = _PLAIN.fullmatch(part)
        if not plain:
            return None  # also for punctuation alone, which is looked up whole
        blank, word, rest = plain.groups()
        lower, keeps_blank = way
        word = self._model((blank if keeps_blank else "") + (word.lower() if lower else word))
        return word + self[rest] if rest else word

    def __missing__(self, part: str) -> bytes:
        ids = self._direct(part, self.way) if self.way else None
        if ids is None:
            ids = self._whole(part)
        self[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for a null or empty text."""
        if not text:
            return b""
        if _OTHER_SPACE.search(text) or any(s in text for s in self.special):
            return self._whole(text)
        if len(self) > PARTS_KEPT:
            self.clear()
        drops_blanks = self.way == (True, False)
        return b"".join(map(self.__getitem__, text.split() if drops_blanks else _PART.findall(text)))


_ENCODERS: dict[int, TextEncoder] = {}


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, read where the job starts; tasks need no file of their own."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def task_encoder(definition: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer, shared by the tasks it runs one after another."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(definition)
    return _ENCODERS[key]
