"""Token ids of texts, computed word by word.

The vocabulary used here encodes every run of letters, every digit and every run of symbols on its
own. Natural text repeats its words, so a worker looks most of them up in a bounded cache and
encodes only those that it has not met. Texts with characters outside the Latin scripts, or with the
names of special tokens, go through the tokenizer whole; the ids are the same either way.
"""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

#: Space-separated pieces and words that a worker remembers, together, and the longest that it remembers.
CACHED = 500_000
CACHED_LENGTH = 64

_LATIN = [chr(c) for c in [*range(0x21, 0x7F), *range(0xA1, 0x250)]]
_LETTERS = re.escape("".join(c for c in _LATIN if unicodedata.category(c)[0] == "L"))
_NUMBERS = re.escape("".join(c for c in _LATIN if unicodedata.category(c)[0] == "N"))
#: The vocabulary's rule for words, for texts of Latin characters.
_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^ \\t\\n\\r\\xa0{_LETTERS}{_NUMBERS}]+")
_PLAIN = re.compile("[\\t\\n\\r\\x20-\\x7e\\xa0-\\u024f]*")


def default_tokenizer() -> str:
    """The path of the word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of one vocabulary file; a worker loads it once."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit token ids, without special tokens around them."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self._whole = Tokenizer.from_file(path)
        self._by_word = Tokenizer(self._whole.model)
        self._by_word.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._known: dict[str, bytes] = {}  # pieces and words alike: a word by itself is a piece with the same ids

    def forget(self) -> None:
        """Empty the cache, for a worker that may have other work next."""
        self._known.clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of four per id."""
        if len(self._known) > CACHED:
            self._known.clear()
        return [self._encode(text) for text in texts]

    def _encode(self, text: str) -> bytes:
        if "<|" in text or not _PLAIN.fullmatch(text):
            return _as_bytes(self._whole.encode(text, add_special_tokens=False).ids)
        pieces = text.replace("\n", " ").split(" ")
        found = list(map(self._known.get, pieces))
        if None in found:
            fresh = self._encode_pieces({piece for piece, ids in zip(pieces, found) if ids is None})
            found = [fresh[piece] if ids is None else ids for piece, ids in zip(pieces, found)]
        return b"".join(found)

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        words = {piece: _WORDS.findall(unicodedata.normalize("NFC", piece).lower()) for piece in pieces}
        known = self._known
        new = list({word for found in words.values() for word in found if word not in known})
        ids = {}
        if new:
            encoded = self._by_word.encode(" ".join(new), add_special_tokens=False)
            for at, of_word in groupby(zip(encoded.word_ids, encoded.ids), key=itemgetter(0)):
                ids[new[at]] = _as_bytes([i for _, i in of_word])
            known.update((word, i) for word, i in ids.items() if len(word) <= CACHED_LENGTH)
        fresh = {piece: b"".join([known[w] if w in known else ids[w] for w in found]) for piece, found in words.items()}
        known.update((piece, i) for piece, i in fresh.items() if len(piece) <= CACHED_LENGTH)
        return fresh


def _as_bytes(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])
