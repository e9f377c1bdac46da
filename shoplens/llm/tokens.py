"""Token ids of texts under a public byte-level BPE vocabulary.

A byte-level BPE first splits a text into pieces (a word with the blank
before it, a number, punctuation, white space) and then encodes each piece on
its own.  Pieces repeat a lot, so their ids are kept and reused.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array

import tiktoken

#: The vocabulary's own rule for splitting a text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBERS = "0-9²³¹¼-¾"
#: The same rule for texts that hold only these characters and plain punctuation.
_LATIN = re.compile(rf"""'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^\s{_LETTERS}{_NUMBERS}]+"""
                    r"|\s+(?!\S)|\s+")
_OTHER = re.compile("[^\t\n\r\\x20-\\x7e¡-ɏ‐-‧‰-⁞]")
#: Pieces whose ids are kept in one worker; the store starts anew beyond it.
KEPT_PIECES = 250_000


def _symbol_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary
    file: printable Latin-1 characters stand for themselves, all other bytes
    for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Kept(dict):
    """Packed ids by piece; a missing piece is encoded and kept."""

    def __init__(self, encoding: tiktoken.Encoding):
        self._encode = encoding.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = array("I", self._encode(piece)).tobytes()
        return ids


class PieceTokenizer:
    """Encode texts as packed little-endian unsigned 32-bit ids.

    ``path`` names a vocabulary file: ``.json`` as the ``tokenizers`` library
    writes it, or ``.tiktoken`` ranks.  Strings of special tokens in a text
    are ordinary text, or with ``special`` the vocabulary's ids for them.
    """

    def __init__(self, path: str, special: bool = False):
        self._special: dict[str, bytes] = {}
        if path.endswith(".json"):
            with open(path, encoding="utf-8") as file:
                model = json.load(file)
            added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
            if special:
                self._special = {text: array("I", [number]).tobytes() for text, number in added.items()}
            symbols = _symbol_bytes()
            ranks = {bytes(symbols[c] for c in token): number for token, number in model["model"]["vocab"].items()
                     if token not in added}
        else:
            with open(path, "rb") as file:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                                           special_tokens={})
        self._kept = _Kept(self._encoding)
        self._marks = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")")

    def encode(self, text: str) -> bytes:
        if self._special and self._marks.search(text):
            return b"".join(self._special.get(part) or self._encode(part) for part in self._marks.split(text))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        if _OTHER.search(text):
            return array("I", self._encoding.encode_ordinary(text)).tobytes()
        if len(self._kept) > KEPT_PIECES:
            self._kept.clear()
        return b"".join(map(self._kept.__getitem__, _LATIN.findall(text)))

    def encode_once(self, text: str) -> list[int]:
        """The ids of a text that is not likely to come again."""
        return self._encoding.encode_ordinary(text)

    def token_bytes(self, token: int) -> bytes:
        """The bytes that a token stands for."""
        return self._encoding.decode_single_token_bytes(token)
