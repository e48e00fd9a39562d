"""Byte-level BPE through the tokenizers library, one call per distinct piece of text."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

from ordertide.llm.common import ASCII_SPACE

# Characters whose class never changed between versions of Unicode: Latin
# letters and what is common in texts that use them.
_SETTLED = [chr(c) for c in (*range(0x250), *range(0x2010, 0x2028), *range(0x2030, 0x205F), 0x20AC)]


def _in_class(kind: str) -> str:
    return re.escape("".join(c for c in _SETTLED if unicodedata.category(c)[0] == kind))


_SPACE = r"\t-\r\x20\x85\xa0"
_LETTER, _NUMBER = _in_class("L"), _in_class("N")

# The byte-level split of a text into pieces, written out for settled characters.
_PIECES = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_UNSETTLED = re.compile(f"[^{re.escape(''.join(_SETTLED))}]")


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in the model: visible ones for themselves."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


class Remembered(dict):
    """What ``compute`` gives for each text, kept for short texts.

    ``limit`` bounds the memory in bytes; when it is reached the memory starts
    anew. Results never depend on it.
    """

    def __init__(self, compute: Callable[[str], bytes], limit: int, longest: int = 100):
        self._compute, self._limit, self._longest = compute, limit, longest
        self.held = 0

    def __missing__(self, text: str) -> bytes:
        value = self._compute(text)
        if len(text) <= self._longest:
            # Two objects and a place in the table, besides what they hold.
            self.held += 220 + 4 * len(text) + len(value)
            if self.held > self._limit:
                self.clear()
                self.held = 0
            self[text] = value
        return value


class PieceEncoder:
    """Encodes whole texts as the ``tokenizers`` file does, remembering pieces.

    The library splits a text into pieces before it merges bytes, so each
    distinct piece has to be merged only once. Strings of added tokens in a
    text become those tokens, or ordinary text with ``plain``.
    """

    def __init__(self, definition: str, plain: bool = False, memory: int = 160 << 20):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        pre = spec.get("pre_tokenizer") or {}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if (
            pre.get("type") != "ByteLevel"
            or pre.get("add_prefix_space")
            or not pre.get("use_regex", True)
            or spec.get("normalizer")
            or any(set(t["content"]) & set(ASCII_SPACE) for t in spec["added_tokens"])
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
        ):
            raise ValueError("pieces need a byte-level tokenizer without normalizer")
        tokenizer = Tokenizer.from_str(definition)
        self._split, self._model = tokenizer.pre_tokenizer, tokenizer.model
        self._model._resize_cache(0)
        self._characters = _byte_characters()
        self.type = "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.width = array(self.type).itemsize
        self._added = {} if plain else added
        longest_first = sorted(self._added, key=len, reverse=True)
        self._cut = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None
        # How far ahead of a piece the split may depend on the text.
        self.ahead = 3 + max(map(len, self._added), default=0)
        self.memory = Remembered(self._merge, memory)

    def _merge(self, piece: str) -> bytes:
        if piece in self._added:
            return array(self.type, [self._added[piece]]).tobytes()
        tokens = self._model.tokenize(piece.encode().decode("latin-1").translate(self._characters))
        return array(self.type, [t.id for t in tokens]).tobytes()

    def _plain_pieces(self, text: str) -> list[str]:
        if _UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self._split.pre_tokenize_str(text)]
        return _PIECES.findall(text)

    def pieces(self, text: str) -> list[str]:
        """``text`` cut into the pieces that are merged on their own."""
        if self._cut is None or not self._cut.search(text):
            return self._plain_pieces(text)
        found = []
        for i, part in enumerate(self._cut.split(text)):
            found += [part] if i % 2 else self._plain_pieces(part)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, packed as ``type``."""
        return b"".join(map(self.memory.__getitem__, self.pieces(text)))

    def located(self, text: str, at: int) -> Iterator[tuple[int, bytes]]:
        """Where each piece of ``text`` starts, counted from ``at``, and its ids."""
        for piece in self.pieces(text):
            yield at, self.memory[piece]
            at += len(piece)


@lru_cache(maxsize=2)
def piece_encoder(definition: str, plain: bool = False) -> PieceEncoder:
    """One encoder for each tokenizer in a Python worker, kept between its tasks."""
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(definition, plain)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
