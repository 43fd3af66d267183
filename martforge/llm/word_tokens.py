"""Token ids of whole texts, word by word.

The tokenizer library spends most of its time on normalising and on offsets
that packing never reads.  A vocabulary whose pre-tokenizer drops white space
gives every blank-separated chunk the same ids wherever it stands, so each
worker encodes a chunk once and looks it up afterwards.
"""

from __future__ import annotations

import json
import re
from array import array

from tokenizers import Tokenizer

#: Chunks of Latin letters and then ASCII punctuation.  Their lower case has no
#: special cases, they are composed already, and letters and punctuation are
#: separate pre-tokens, so the BPE model can be asked for the two parts alone.
#: An apostrophe may start a contraction; chunks that hold one take the long way.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-^`{-~]*)")

#: Chunks kept per worker before the memory is given back.
KEPT = 600_000


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokens:
    """Encodes texts to packed little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_json: str):
        self.full = Tokenizer.from_str(tokenizer_json)
        self.model = self.full.model
        spec = json.loads(tokenizer_json)
        steps = json.dumps([spec["normalizer"], spec["pre_tokenizer"]])
        self.by_word = bool(spec["model"].get("end_of_word_suffix")) and "Lowercase" in steps and '"Removed"' in steps
        self.letters = _byte_letters()
        self.chunks: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._library(text)
        chunks = text.replace("\n", " ").split(" ")
        known = self.chunks
        try:
            return b"".join([known[c] for c in chunks])
        except KeyError:
            if len(known) > KEPT:
                known.clear()
            if len(self.parts) > KEPT:
                self.parts = {"": b""}
            for c in chunks:
                if c not in known:
                    known[c] = self._chunk(c)
            return b"".join([known[c] for c in chunks])

    def _chunk(self, chunk: str) -> bytes:
        plain = PLAIN.fullmatch(chunk)
        return self._part(plain[1].lower()) + self._part(plain[2]) if plain else self._library(chunk)

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            spelled = part.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[part] = _packed([t.id for t in self.model.tokenize(spelled)])
        return ids

    def _library(self, text: str) -> bytes:
        return _packed(self.full.encode(text, add_special_tokens=False).ids)


def _packed(ids: list[int]) -> bytes:
    words = array("I", ids)
    if _BIG_ENDIAN:
        words.byteswap()
    return words.tobytes()


_BIG_ENDIAN = array("I", [1]).tobytes()[0] == 0
